"""Column expressions for tokenizing and hashing text. A null text is treated as empty."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlake.functions.arrays import let

_ASCII_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def digest(text: Column | str) -> Column:
    """Return a 128-bit content hash, used as a join key so duplicate texts are processed once."""
    return F.unhex(F.substring(F.sha2(or_empty(text), 256), 1, 32))


def split_on_whitespace(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace, without normalizing them."""
    return F.array_remove(F.split(or_empty(text), r"\s+"), "")


def split_normalized_words(text: Column | str) -> Column:
    """Split text into words on non-alphanumeric ASCII characters, lowercasing only A-Z."""
    # A single `translate` is about 20x faster than a regex with these character ranges.
    normalized = F.translate(
        or_empty(text),
        ascii_uppercase + _ASCII_SEPARATORS,
        ascii_lowercase + " " * len(_ASCII_SEPARATORS),
    )
    return F.array_remove(F.split(normalized, " "), "")


def ngram_hashes(words: Column, n: int) -> Column:
    """Return a 64-bit hash of every word n-gram, in text order."""

    def combine_hashes(hashes: Column) -> Column:
        start_hashes = F.slice(
            hashes, 1, F.greatest(F.size(hashes) - (n - 1), F.lit(0))
        )
        return F.transform(
            start_hashes,
            lambda first, i: F.xxhash64(
                first, *(hashes[i + offset] for offset in range(1, n))
            ),
        )

    return let(F.transform(words, lambda word: F.xxhash64(word)), combine_hashes)
