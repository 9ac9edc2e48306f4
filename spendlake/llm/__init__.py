"""Operators that prepare text corpora for language model training. See this package's README.md."""

from spendlake.llm.decontamination import find_contamination
from spendlake.llm.html_extraction import describe_wrappers, extract_main_text
from spendlake.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_classifier,
)
from spendlake.llm.language_model import (
    load_language_model,
    score_texts,
    train_and_score,
    train_language_model,
)
from spendlake.llm.licenses import Signature, scan_licenses, standard_signatures
from spendlake.llm.minhash import MinHash
from spendlake.llm.mixing import mix_sources
from spendlake.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from spendlake.llm.quality import Rule, judge_quality
from spendlake.llm.token_counts import count_tokens
from spendlake.llm.warc import read_warc, write_warc
from spendlake.runtime.workers import pickle_module_by_value

pickle_module_by_value(__name__)

__all__ = [
    "UNDETERMINED",
    "MinHash",
    "Rule",
    "Signature",
    "count_tokens",
    "describe_wrappers",
    "drop_near_duplicates",
    "extract_main_text",
    "find_contamination",
    "find_near_duplicates",
    "identify_languages",
    "judge_quality",
    "load_language_model",
    "mix_sources",
    "read_warc",
    "scan_licenses",
    "score_texts",
    "standard_signatures",
    "train_and_score",
    "train_language_classifier",
    "train_language_model",
    "write_warc",
]
