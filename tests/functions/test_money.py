from decimal import Decimal
from fractions import Fraction
from itertools import product
from random import Random

from pyspark.sql import functions as F

from spendlake.functions.money import percent_change, rounded_quotient
from tests.support.compare import rows_of


def apply(spark, function, pairs, data_type):
    df = spark.createDataFrame(list(pairs), f"a {data_type}, b {data_type}")
    result_df = df.withColumn("result", function(F.col("a"), F.col("b")))
    return {(a, b): result for a, b, result in rows_of(result_df)}


def round_half_away_from_zero(value: Fraction) -> int:
    return int(value + (Fraction(1, 2) if value > 0 else Fraction(-1, 2)))


def test_percent_change_handles_null_zero_and_negative_baselines(spark):
    expected = {
        (Decimal(5), None): 0,
        (Decimal("1.23"), Decimal(0)): 123,
        (Decimal(-5), Decimal(-10)): -50,
        (Decimal(201), Decimal(200)): 1,
        (Decimal(199), Decimal(200)): -1,
    }
    assert apply(spark, percent_change, expected, "decimal(15,2)") == expected


def test_percent_change_is_exact_near_rounding_boundaries_for_large_totals(spark):
    rng = Random(0)
    large_cents = [
        base * 10**15 + offset
        for base in (-201, -200, 199, 200, 201)
        for offset in (-1, 0, 1)
    ]
    small_cents = [rng.randrange(-500, 500) for _ in range(40)]
    pairs = [
        (Decimal(a) / 100, Decimal(b) / 100)
        for a, b in (
            *product(large_cents, large_cents),
            *product(small_cents, small_cents),
        )
    ]
    assert apply(spark, percent_change, pairs, "decimal(25,2)") == {
        (a, b): round_half_away_from_zero(Fraction(a - b) / Fraction(b or 1) * 100)
        for a, b in pairs
    }


def test_rounded_quotient_is_exact_beyond_bigint_range(spark):
    dividends = [*range(-7, 8), 10**30 + 1, -(10**30) - 1, 5 * 10**19 - 1]
    pairs = [(Decimal(a), Decimal(b)) for a, b in product(dividends, (1, 2, 3, 10**20))]
    assert apply(spark, rounded_quotient, pairs, "decimal(38,0)") == {
        (a, b): round_half_away_from_zero(Fraction(a) / Fraction(b)) for a, b in pairs
    }
