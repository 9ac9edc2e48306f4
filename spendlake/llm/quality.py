"""Quality filtering by weak supervision (Ratner et al., NeurIPS 2016).

Each rule votes good, votes bad or abstains. No labels are needed: expectation-maximisation
estimates each rule's accuracy from the agreement between rules, and a document is scored by its
posterior probability of being good. A single noisy rule therefore cannot override reliable ones.

Text metrics are computed in one scan with built-in functions, and texts are never shuffled.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.arrays import let
from spendlake.llm.rows import pack_row, unpack_row
from spendlake.llm.text import ngram_hashes, or_empty, split_on_whitespace
from spendlake.runtime.scratch import materialize

_REPEAT_WINDOW = 8

# The most frequent function words of English, French, German and Spanish.
_STOP_WORDS = """
    the of and to a in is that it for was on with as be by at this are from
    de la le et les des en un du une que est pour qui dans par sur pas avec
    der die und den von zu das mit sich auf für ist im dem nicht ein eine als
    el y los del se las por con no una su para es al lo
""".split()

# Prior on each rule's accuracy, expressed as a pseudo-count of votes with this accuracy.
_PRIOR_VOTES = 20
_PRIOR_ACCURACY = 0.8


@dataclass(frozen=True)
class Rule:
    """A labeling function defined by SQL predicates on text metrics. Abstains if neither holds."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


# The absence of one defect is weak evidence, so only rules that detect natural prose vote good.
RULES = (
    Rule(
        "stop_words",
        bad="n_stop_words < 0.05 * n_words",
        good="n_stop_words BETWEEN 0.15 * n_words AND 0.6 * n_words",
    ),
    Rule(
        "punctuation",
        bad="n_punctuation > 0.12 * word_chars",
        good="n_punctuation BETWEEN 0.01 * word_chars AND 0.08 * word_chars",
    ),
    Rule(
        "vocabulary",
        bad="n_distinct_words < pow(n_words, 0.6)",
        good="n_distinct_words > pow(n_words, 0.8)",
    ),
    Rule(
        "sentence_length",
        bad="n_words NOT BETWEEN 2 * n_sentences AND 80 * (n_sentences + 1)",
    ),
    Rule("word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule("shouting", bad="n_capital_runs > 0.3 * n_words"),
    Rule("duplicate_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_passages", bad="n_repeat_words > 0.2 * n_words"),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a document is good, and the accuracy of each rule's votes."""

    good_share: float
    accuracies: tuple[float, ...]

    def log_odds(self, votes: Sequence[int] | Column) -> float | Column:
        """Return the log odds that a document is good, given a list or array column of votes."""
        weighted_votes = (
            votes[i] * _logit(accuracy) for i, accuracy in enumerate(self.accuracies)
        )
        return sum(weighted_votes, _logit(self.good_share))


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    min_probability: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Score the `text` of every row. Returns `columns` (default: all), the text metrics, and:

    - `objections`: the names of the rules that voted bad;
    - `quality`: the posterior probability that the text is good;
    - `base_failed`: the text is too short or too repetitive, regardless of the votes;
    - `kept`: `base_failed` is false and `quality` is at least `min_probability`.

    A null text is treated as empty: its metrics are 0 and it is not kept. Texts are not truncated.
    Every row, including duplicates, contributes votes and is returned; empty input gives an empty
    result. Nulls in other columns pass through, and results replace input columns of the same name.
    """
    metrics = materialize(
        _measure(docs.select(pack_row(columns), or_empty("text").alias("text")))
    )
    with_votes = metrics.withColumn("votes", F.array(*(rule.vote() for rule in rules)))
    # This collects at most 3 ** len(rules) vote patterns, regardless of the document count.
    pattern_counts = {
        tuple(votes): count
        for votes, count in with_votes.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(rules))

    rule_names = F.lit([rule.name for rule in rules])
    scored = with_votes.withColumns(
        {
            "objections": F.filter(rule_names, lambda _, i: F.col("votes")[i] < 0),
            "quality": 1 / (1 + F.exp(-model.log_odds(F.col("votes")))),
            "base_failed": (F.col("n_words") < min_words)
            | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
        }
    ).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= min_probability))
    return unpack_row(scored, scored.drop("row", "votes").columns)


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int],
    rule_count: int,
    max_iterations: int = 200,
) -> LabelModel:
    """Estimate rule accuracies from vote pattern counts by expectation-maximisation.

    Accuracies are clamped to at least 0.5 to prevent label switching between "good" and "bad".
    """
    model = LabelModel(0.5, (_PRIOR_ACCURACY,) * rule_count)
    for _ in range(max_iterations):
        good_docs, total_docs = 1.0, 2.0
        correct_votes = [_PRIOR_VOTES * _PRIOR_ACCURACY] * rule_count
        total_votes = [_PRIOR_VOTES] * rule_count
        for votes, count in sorted(pattern_counts.items()):
            p_good = 1 / (1 + math.exp(-model.log_odds(votes)))
            good_docs += count * p_good
            total_docs += count
            for i, vote in enumerate(votes):
                if vote:
                    correct_votes[i] += count * (p_good if vote > 0 else 1 - p_good)
                    total_votes[i] += count
        accuracies = tuple(
            max(0.5, correct / total)
            for correct, total in zip(correct_votes, total_votes)
        )
        previous_model = model
        model = LabelModel(good_docs / total_docs, accuracies)
        if math.dist(previous_model.accuracies, model.accuracies) < 1e-9:
            break
    return model


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _measure(texts: DataFrame) -> DataFrame:
    """Compute the text metrics that rules can reference."""
    words, lines = F.col("words"), F.col("lines")
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count("text", F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(
            ngram_hashes(words, _REPEAT_WINDOW), _count_repeated_words
        ),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(_STOP_WORDS))),
        "n_punctuation": F.regexp_count("text", F.lit(r"\p{Punct}")),
        "n_sentences": F.regexp_count("text", F.lit(r"[.!?](?!\S)")),
        "n_capital_runs": F.regexp_count("text", F.lit(r"\p{Lu}{2,}")),
    }
    return texts.select(
        "*",
        split_on_whitespace("text").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
    ).select(
        "row", *(value.cast("long").alias(name) for name, value in metrics.items())
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting keeps this efficient for long texts."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                *(F.get(sorted_ngrams, i + offset)["hash"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(_REPEAT_WINDOW)
            ),
        )
        return F.aggregate(word_counts, F.lit(0), lambda total, count: total + count)

    indexed_ngrams = F.transform(
        windows, lambda ngram, i: F.struct(ngram.alias("hash"), i.alias("start"))
    )
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        let(
            let(F.sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        )
    )
