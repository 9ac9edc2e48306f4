import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spendlake.llm.queries import document_tokens
from spendlake.llm.token_counts import (
    DEFAULT_TOKENIZER,
    TokenCounter,
    count_merges,
    count_tokens,
    read_tokenizer,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_extra_columns,
    write_corpus,
)
from tests.support.compare import rows_of

FRAGMENTS = st.text() | st.sampled_from(
    [" ", "  ", "\n", "'s", "'LL", "aaa", "<|endoftext|>"]
)


def read_tokenizer_file(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_str(read_tokenizer_file(DEFAULT_TOKENIZER))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(*read_tokenizer(read_tokenizer_file(DEFAULT_TOKENIZER)))


def test_merges_lowest_rank_first_with_leftmost_tie_break():
    assert (
        count_merges(b"abcd", {(b"b", b"c"): 0, (b"a", b"b"): 1, (b"c", b"d"): 2}) == 1
    )
    assert count_merges(b"aaa", {(b"a", b"a"): 0, (b"aa", b"a"): 1}) == 2
    assert count_merges(b"aaa", {(b"a", b"a"): 0, (b"a", b"aa"): 1}) == 1


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(FRAGMENTS).map("".join))
def test_token_count_matches_tokenizers_library(counter, library_count, text):
    assert counter.count(text) == library_count(text)


def test_counts_edge_case_and_long_texts_with_conflicting_columns(spark, library_count):
    texts = [*EDGE_CASE_TEXTS, prose(1, 50_000, "de"), "ab" * 100_000, "a࢏'s࢏1"]
    counts_df = count_tokens(
        with_extra_columns(make_documents_df(spark, texts), "n_tokens")
    ).orderBy("doc_id")
    expected = [(len((text or "").encode()), library_count(text)) for text in texts]
    assert rows_of(counts_df, "n_bytes", "n_tokens") == expected


def test_token_limit_boundary(spark, tmp_path):
    corpus = write_corpus(tmp_path, documents=[(1, " a" * 512), (2, " a" * 513)])
    assert rows_of(document_tokens(spark, corpus)) == [
        (1, 1024, 512, False),
        (2, 1026, 513, True),
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(read_tokenizer_file("word_bpe_49k.json"))
