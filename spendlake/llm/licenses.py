"""License detection using ordered signature rules.

A signature is a regular expression over the words of a text. It only runs on texts that contain
all its keywords, so most texts skip signature matching. Overlaps are resolved by priority and
containment: "GNU Lesser General Public License" is not also reported as a general public license.

All processing is row-wise and uses built-in functions: one scan and no shuffle.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.arrays import let
from spendlake.functions.predicates import evaluate_once
from spendlake.llm.rows import pack_row, unpack_row
from spendlake.llm.text import split_normalized_words

# Detection confidence for each match type, also used as its priority when matches overlap.
CONFIDENCE_BY_MATCH_TYPE = {
    "tag": 0.99,
    "address": 0.97,
    "text": 0.95,
    "version": 0.9,
    "name": 0.7,
    "hint": 0.4,
}

_RULE_TYPE = (
    "array<struct<rule: int, label: string, confidence: double, keywords: array<string>, "
    "expression: string>>"
)


@dataclass(frozen=True)
class Signature:
    """A regex `pattern` over lowercase words joined by single spaces, without punctuation.

    Keywords are written in uppercase and must be whole words that appear in every match.
    """

    label: str
    kind: str
    pattern: str

    @property
    def keywords(self) -> list[str]:
        return [
            word.lower() for word in re.findall(r"\b\d*[A-Z][A-Z0-9]*\b", self.pattern)
        ]

    @property
    def expression(self) -> str:
        """The regex for text with position-prefixed words, such as " 0:mit 1:license"."""
        return f" (?:{self.pattern.lower()})".replace(" ", r"(?: \d+:)") + r"(?!\S)"


def standard_signatures() -> list[Signature]:
    """Load the signatures from `license_signatures.txt` in file order."""
    content = (
        files(__package__)
        .joinpath("license_signatures.txt")
        .read_text(encoding="utf-8")
    )
    lines = (line for line in content.splitlines() if line and not line.startswith("#"))
    return [Signature(*line.split(maxsplit=2)) for line in lines]


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] | None = None
) -> DataFrame:
    """Match `signatures` (default: the standard set) against the full `text` of each row. Adds:

    - `n_words`: the word count, ignoring ASCII punctuation;
    - `detections`: all matches in text order, each with its `first` and `last` word index
      (zero-based), `rule` (the signature's index), `label`, `confidence` and `suppressed`;
    - `licenses`: the distinct, sorted labels of unsuppressed detections;
    - `score`: the highest confidence, or 0 if there are no detections.

    A detection is suppressed by an overlapping one with higher confidence, or by one with equal
    confidence that contains it. If confidence and span are identical, the earlier rule wins.

    Null or empty texts have no words and no detections. Rows are scanned independently, so
    duplicate rows, nulls in other columns and empty inputs need no special handling. Output columns
    overwrite input columns of the same name.
    """
    signatures = standard_signatures() if signatures is None else signatures
    words = F.col("words")
    all_keywords = sorted(
        {word for signature in signatures for word in signature.keywords}
    )
    matched_keywords = F.array_intersect(
        words, F.split(F.lit(" ".join(all_keywords)), " ")
    )
    candidate_rules = let(
        matched_keywords,
        lambda found: _filter_rules_by_keywords(
            _build_rules_literal(signatures), found
        ),
    )
    detections = let(
        let(candidate_rules, lambda rules: _find_matches(words, rules)),
        _mark_suppressed,
    )

    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    scanned_df = (
        docs.select(pack_row(), split_normalized_words("text").alias("words"))
        .select(
            "row",
            F.size(words).cast("long").alias("n_words"),
            evaluate_once(detections).alias("detections"),
        )
        .withColumn("licenses", F.sort_array(F.array_distinct(unsuppressed["label"])))
        .withColumn(
            "score", F.coalesce(F.array_max(unsuppressed["confidence"]), F.lit(0.0))
        )
    )
    return unpack_row(scanned_df, ["n_words", "detections", "licenses", "score"])


def _build_rules_literal(signatures: Sequence[Signature]) -> Column:
    """Encode all signatures as one literal to keep the query plan small for any number of rules."""
    rules = [
        {
            "rule": index,
            "label": signature.label,
            "confidence": CONFIDENCE_BY_MATCH_TYPE[signature.kind],
            "keywords": signature.keywords,
            "expression": signature.expression,
        }
        for index, signature in enumerate(signatures)
    ]
    return F.from_json(F.lit(json.dumps(rules)), _RULE_TYPE)


def _filter_rules_by_keywords(rules: Column, matched_keywords: Column) -> Column:
    """Return the rules whose keywords are all in `matched_keywords`."""
    return F.filter(
        rules,
        lambda rule: F.forall(
            rule["keywords"], lambda word: F.array_contains(matched_keywords, word)
        ),
    )


def _find_matches(words: Column, rules: Column) -> Column:
    """Return matches of `rules` sorted by start. Words are index-prefixed to recover each span."""

    def build_detection(rule: Column, match: Column) -> Column:
        def extract_index(pattern: str) -> Column:
            return F.regexp_extract(match, pattern, 1).cast("long")

        return F.struct(
            extract_index(r"^ (\d+):").alias("first"),
            extract_index(r" (\d+):\S*\z").alias("last"),
            *(rule[name].alias(name) for name in ("rule", "label", "confidence")),
        )

    def match_all_rules(indexed_text: Column) -> Column:
        def match_rule(rule: Column) -> Column:
            matches = F.regexp_extract_all(indexed_text, rule["expression"], 0)
            return F.transform(matches, lambda match: build_detection(rule, match))

        return F.sort_array(F.flatten(F.transform(rules, match_rule)))

    indexed_words = F.transform(
        words, lambda word, i: F.concat(F.lit(" "), i.cast("string"), F.lit(":"), word)
    )
    return let(
        F.when(F.size(rules) > 0, F.array_join(indexed_words, "")), match_all_rules
    )


def _mark_suppressed(found: Column) -> Column:
    """Flag detections that are suppressed by another detection.

    A rule matches at most once per start position, so only a bounded window of neighbours needs to
    be checked. The cost is therefore linear in the number of detections.
    """
    max_span = F.array_max(
        F.transform(found, lambda match: match["last"] - match["first"] + 1)
    )
    num_rules = F.size(F.array_distinct(found["rule"]))

    def mark_all(radius: Column) -> Column:
        def mark_detection(detection: Column, i: Column) -> Column:
            first = F.greatest(i - radius, F.lit(0))
            last = F.least(i + radius, F.size(found) - 1)
            is_suppressed = F.exists(
                F.sequence(first, last), lambda j: _suppresses(found[j], detection)
            )
            return detection.withField("suppressed", is_suppressed)

        return F.transform(found, mark_detection)

    return let(max_span * num_rules, mark_all)


def _suppresses(other: Column, detection: Column) -> Column:
    overlaps = (other["first"] <= detection["last"]) & (
        other["last"] >= detection["first"]
    )
    contains = (other["first"] <= detection["first"]) & (
        other["last"] >= detection["last"]
    )
    is_longer = other["last"] - other["first"] > detection["last"] - detection["first"]
    return F.when(
        other["confidence"] == detection["confidence"],
        contains & (is_longer | (other["rule"] < detection["rule"])),
    ).otherwise(overlaps & (other["confidence"] > detection["confidence"]))
