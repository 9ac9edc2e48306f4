"""Tests for CSV field parsing. The malformed inputs are synthetic test data."""

import csv
import re
from datetime import date
from decimal import Decimal
from itertools import product

from pyspark.sql import functions as F

from spendlake.functions.csv_fields import parse_amount, parse_date, split_fields
from tests.support.compare import rows_of


def apply(spark, function, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(rows_of(df.select("text", function(F.col("text")).alias("result"))))


def test_split_fields_matches_csv_module_and_rejects_malformed_lines(spark):
    field_pattern = r'(?:"(?:[^"]|"")*"|[^",]*)'

    def expected_fields(line):
        if not re.fullmatch(f"{field_pattern}(?:,{field_pattern})*", line):
            return None
        return [value.replace(",", "") for value in next(csv.reader([line])) or [""]]

    lines = [
        "".join(chars) for length in range(9) for chars in product('é",', repeat=length)
    ]
    assert apply(spark, split_fields, lines) == {
        line: expected_fields(line) for line in lines
    }


def test_split_fields_handles_very_long_lines(spark):
    many_fields = '"a,b",' * 50_000
    many_quotes = '"' + 'x""' * 50_000
    assert apply(
        spark, split_fields, [many_fields, many_quotes, many_quotes + '"']
    ) == {
        many_fields: ["ab"] * 50_000 + [""],
        many_quotes: None,
        many_quotes + '"': ['x"' * 50_000],
    }


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-1-5",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01",
        "0000-01-01",
        "",
    ]
    expected = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid)
    assert apply(spark, parse_date, expected) == expected


def test_parse_amount_rounds_half_away_from_zero_and_rejects_overflow(spark):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "007": "7",
        "9999999999999.994": "9999999999999.99",
    }
    invalid = ["9999999999999.995", "1e3", ".5", "5.", "+1", " 1", "NaN", "٣", ""]
    expected = {
        text: Decimal(amount) for text, amount in valid.items()
    } | dict.fromkeys(invalid)
    assert apply(spark, parse_amount, expected) == expected
