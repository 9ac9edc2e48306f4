"""Count byte-level BPE tokens without materializing them.

The symbols of each pre-tokenized piece form a linked list, and a heap holds the adjacent pairs that
can merge. The lowest-ranked pair is merged until none remain. Each merge removes one token, so the
token count is the number of bytes minus the number of merges. No shuffle is needed.
"""

import json
import os
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from spendlake.llm.text import or_empty
from spendlake.runtime import files

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

MergeRanks = dict[tuple[bytes, bytes], int]

# The pattern byte-level tokenizers use to split text into pieces. Merges never span two pieces.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Limits of the per-task token count cache: number of entries, and piece length in characters.
_MAX_CACHED_PIECES = 500_000
_MAX_CACHED_PIECE_LENGTH = 64


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add `n_bytes` and `n_tokens`: the length of the full `text` in UTF-8 bytes and in tokens.

    `tokenizer_path` points to a byte-level BPE file from the `tokenizers` library, by default
    `$TOKENIZER_DIR/byte_bpe_50k.json`. No BOS or EOS token is added, and each special token in the
    text counts as one token.

    Both counts are 0 for a null or empty text. Rows are counted independently, so duplicate rows,
    nulls in other columns and empty input need no special handling. Results replace input columns
    of the same name.
    """
    spark = docs.sparkSession
    path = tokenizer_path or f"file:{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    # The broadcast holds one entry per vocabulary token, regardless of corpus size.
    tokenizer_broadcast = spark.sparkContext.broadcast(
        read_tokenizer(files.read_text(spark, path))
    )

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(*tokenizer_broadcast.value)
        for texts in batches:
            yield pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    text = or_empty("text")
    return docs.withColumns(
        {
            "n_bytes": F.octet_length(text).cast("long"),
            "n_tokens": count_tokens_udf(text),
        }
    )


def read_tokenizer(tokenizer_json: str) -> tuple[MergeRanks, list[str]]:
    """Parse the merge ranks and special tokens from a tokenizer's JSON definition.

    Raises ValueError unless it is a plain byte-level BPE tokenizer.
    """
    tokenizer = json.loads(tokenizer_json)
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    added_tokens = tokenizer["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or tokenizer["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")

    # The file encodes visible Latin-1 bytes as themselves, and the rest as U+0100 onwards.
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    to_latin1 = dict(enumerate(remapped_bytes, start=256))
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    ranks = {
        tuple(symbol.translate(to_latin1).encode("latin-1") for symbol in pair): rank
        for rank, pair in enumerate(pairs)
    }
    return ranks, [token["content"] for token in added_tokens]


def count_merges(piece: bytes, ranks: MergeRanks) -> int:
    """Count the BPE merges that apply to `piece`, in O(n log n). Ties merge from left to right."""
    size = len(piece)
    # Symbols are indexed by their first byte's offset. The empty end sentinel is also index -1.
    symbols = [piece[i : i + 1] for i in range(size + 1)]
    next_index = list(range(1, size + 2))
    prev_index = list(range(-1, size))
    heap = [
        (ranks[pair], i)
        for i, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in ranks
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = b""
        before = prev_index[left]
        after = next_index[right]
        next_index[left], prev_index[after] = after, left
        if (rank := ranks.get((symbols[before], merged))) is not None:
            heappush(heap, (rank, before))
        if (rank := ranks.get((merged, symbols[after]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class TokenCounter:
    """Counts the tokens in texts, caching the counts of common pieces."""

    def __init__(self, ranks: MergeRanks, special_tokens: list[str]) -> None:
        self._ranks = ranks
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = regex.compile(
            "|".join(map(regex.escape, longest_first)) or "(?!)"
        )
        self._known: dict[str, int] = {}

    def count(self, text: str) -> int:
        parts = self._special.split(text)
        get_cached = self._known.get
        count_piece = self._measure
        n_ordinary = sum(
            get_cached(piece) or count_piece(piece)
            for part in parts
            for piece in _pretokenize(part)
        )
        return n_ordinary + len(parts) - 1

    def _measure(self, piece: str) -> int:
        data = piece.encode()
        n_tokens = len(data) - count_merges(data, self._ranks)
        if len(self._known) >= _MAX_CACHED_PIECES:
            self._known.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self._known[piece] = n_tokens
        return n_tokens


def _pretokenize(text: str) -> list[str]:
    if text.isascii() or "Cn" not in map(unicodedata.category, set(text)):
        return _PRETOKENIZE_PATTERN.findall(text)
    # Libraries disagree on whether new Unicode characters are letters, so defer to `tokenizers`.
    spans = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return [text[start:end] for _, (start, end) in spans]
