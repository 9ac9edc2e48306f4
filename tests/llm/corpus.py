"""Helpers for building small test corpora. All texts, pages and URLs are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}

_LANGUAGES = {
    "en": ("the of and to in is", "th er ing sh wh ly ea ou ble nd st ha"),
    "de": ("der die und den von zu", "sch ung ei ich keit pf tz ä ü ver ge lich"),
    "fr": ("le la les des et une", "eau é è oi ment aux ier ç elle eux ré que"),
}


def table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows, filling omitted trailing columns with nulls."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "documents", enumerate(texts))


def write_corpus(corpus_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, tables.get(name, ())), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, using the name as its value."""
    return df.withColumns({name: F.lit(name) for name in names})


def prose(seed: int, words: int = 120, language: str = "en") -> str:
    """Generate deterministic synthetic text from a language's stop words and syllables."""
    rng = random.Random(f"{language}{seed}")
    stop_words, syllables = map(str.split, _LANGUAGES[language])

    def generate_word(position: int) -> str:
        is_stop_word = rng.random() < 0.3
        word = (
            rng.choice(stop_words)
            if is_stop_word
            else "".join(rng.choices(syllables, k=3))
        )
        return word + (
            ".\n" if position % 40 == 0 else ". " if position % 10 == 0 else " "
        )

    return "".join(map(generate_word, range(1, words + 1))).strip()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12 + 34 = 46 !",
    "ÉCOLE école Straße İ ΣΟΦΟΣ no break 漢字 🙂🙂 a\x00b \x1c \u0085  ",
    "a\r\na\r\na\n\n \n \na",
    "la " * 50,
    "x" * 3000,
]

EDGE_CASE_DOCUMENTS = [
    *((i, text, "en", "odd") for i, text in enumerate(EDGE_CASE_TEXTS)),
    *(
        (100 + i, prose(i, 80, lang), lang, lang)
        for i, lang in enumerate(["en", "de"] * 12)
    ),
    (None, prose(1), None, None),
    (None, None, None, None),
    (-5, prose(1), "en", "Zed"),
    (200, prose(2), "en", "é"),
    (200, prose(2), "en", "é"),
    (200, prose(3), None, None),
]
EDGE_CASE_ITEMS = [
    (1, prose(2, 30)),
    (1, prose(2, 30)),
    (None, prose(3, 15)),
    (2, None),
    (10, "ONE!"),
]
EDGE_CASE_PAGES = [
    *((i, "http://a.example/", text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    (20, None, "<p>same</p>"),
    (21, "not an address\r\nWARC-Type: x", "<p>same</p>"),
    (21, "not an address\r\nWARC-Type: x", "<p>same</p>"),
    (None, "http://b.example/ü", "<p>same</p>"),
    (None, None, None),
]
