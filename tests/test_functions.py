"""Scalar vectors for keys, amounts, periods and ratios, evaluated as Spark columns."""

import math

import pytest
from pyspark.sql import functions as F

from salesmetrics.functions import (
    amount_is_number,
    budget_key,
    growth_pct,
    guarded_ratio,
    month_label,
    quarter_label,
    revenue_amount,
    seller_key,
    site_key,
    unguarded_ratio,
)


def evaluate(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_seller_key(spark):
    got = evaluate(spark, ["  Juan  Pérez ", "a\tb\nc d", "   ", "", None, "juan perez", "x\x1cy"], seller_key)
    assert got == ["JUAN PÉREZ", "A B C D", "", "", "NAN", "JUAN PEREZ", "X Y"]


def test_site_key_strips_one_leading_code(spark):
    got = evaluate(spark, ["001  Juan Pérez", "001A", "12 34 A", "001-A", "123", "007First Last", None], site_key)
    assert got == ["JUAN PÉREZ", "A", "34 A", "-A", "", "FIRST LAST", "NAN"]


def test_budget_key_rotates_once(spark):
    got = evaluate(spark, ["PEREZ JUAN", "", "A", "A B", "A B C", "soto  lara raul", None], budget_key)
    assert got == ["JUAN PEREZ", "", "A", "B A", "B C A", "LARA RAUL SOTO", "NAN"]


def test_amounts(spark):
    texts = [" 12.5 ", "-60", "1,234.50", "$540", "540.00 MXN", "N/D", "", None, "NaN", "Infinity", "1e3", "+3", ".5", "5."]
    amounts = evaluate(spark, texts, lambda c: revenue_amount(c).cast("double"))
    numbers = evaluate(spark, texts, amount_is_number)
    assert amounts == [12.5, -60, 0, 0, 0, 0, 0, 0, 0, 0, 1000, 3, 0.5, 5]
    assert numbers == [True, True, False, False, False, False, False, False, False, False, True, True, True, True]


def test_periods(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ'2025-03-31 23:59:59' AS t UNION ALL SELECT TIMESTAMP_NTZ'2024-10-01 00:00:00'")
    got = {(r[0], r[1]) for r in df.select(month_label("t"), quarter_label("t")).collect()}
    assert got == {("2025-03", "2025Q1"), ("2024-10", "2024Q4")}


def test_ratios(spark):
    df = spark.createDataFrame([(10.0, 0.0), (-10.0, 0.0), (0.0, 0.0), (10.0, 4.0), (None, 1.0), (1.0, None)], "a double, b double")
    un = [r[0] for r in df.select(unguarded_ratio("a", "b")).collect()]
    gu = [r[0] for r in df.select(guarded_ratio("a", "b")).collect()]
    gr = [r[0] for r in df.select(growth_pct("a", "b")).collect()]
    assert un == [math.inf, -math.inf, None, 2.5, None, None]
    assert gu == [None, None, None, 2.5, None, None]
    assert gr[0] == math.inf and gr[2] is None and gr[3] == pytest.approx(150)


def test_amount_guard_equals_the_number_syntax(spark):
    """The cast-based guard accepts exactly the texts matching the number syntax."""
    import re

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    from salesmetrics.functions.amounts import NUMBER_TEXT, parse_amount

    alphabet = st.sampled_from(list("0123456789+-.eE ,$xN\t") + ["١", "１"])
    texts = []

    @settings(max_examples=400, suppress_health_check=list(HealthCheck), derandomize=True)
    @given(st.text(alphabet, max_size=8))
    def collect(t):
        texts.append(t)

    collect()
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_amount("s").isNotNull()).collect()]
    from decimal import Decimal

    pattern = re.compile(NUMBER_TEXT[1:-1])
    for t, g in zip(texts, got):
        number = pattern.fullmatch(t.strip(" ")) is not None
        # amounts are decimals with 22 integer digits; larger magnitudes are not read
        in_range = number and abs(Decimal(t.strip(" "))) < Decimal(10) ** 22
        assert g == in_range, repr(t)


def test_single_amounts_keep_their_value(spark):
    """Long, tiny and out-of-range numbers, and text that only a lenient cast would read."""
    from salesmetrics.functions.amounts import revenue_value

    texts = {"1e30": 1e30, "1" * 23: float("1" * 23), "0.000000001": 1e-9, " -12.5 ": -12.5, ".5": 0.5, "5.": 5.0, "1e400": 0.0,
             "Infinity": 0.0, "NaN": 0.0, "1d": 0.0, "1f": 0.0, "0x1p3": 0.0, "1e": 0.0, "+-1": 0.0, "\t1": 0.0, "\u0663": 0.0, "": 0.0}
    assert evaluate(spark, list(texts), revenue_value) == list(texts.values())
    assert evaluate(spark, [None, "-0"], lambda c: revenue_value(c).cast("string")) == ["0.0", "0.0"]
