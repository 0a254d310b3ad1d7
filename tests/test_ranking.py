"""Exact ranks and quantiles within groups, including one group holding most rows."""

import random
from decimal import Decimal

import numpy as np
import pytest


def _data(seed=7):
    rng = random.Random(seed)
    rows = []
    # one hot group with many rows and many ties, plus small groups, a single-row group,
    # negative and zero values
    for i in range(3000):
        rows.append(("hot", i, Decimal(rng.choice([0, 5, 10, 10, 20, 35.5, -3, rng.randint(0, 500)]))))
    for g in range(20):
        for i in range(rng.randint(1, 12)):
            rows.append((f"g{g}", i, Decimal(rng.randint(-5, 50))))
    rows.append(("solo", 1, Decimal("7.25")))
    return rows


def test_exactly_the_risk_percent_is_high(spark):
    from salesmetrics.operators.concentration import risk_label

    rows = spark.sql("""SELECT CAST(a AS DECIMAL(38,8)) top, CAST(b AS DECIMAL(38,8)) total FROM VALUES
        ('5.81', '8.30'), ('5.80', '8.30'), (NULL, '8.30'), ('1', '0'), ('-7', '-10'), ('-6', '-10'), ('0', NULL) AS t(a, b)""")
    got = [r[0] for r in rows.select(risk_label("top", "total")).collect()]
    assert got == ["HIGH", "NORMAL", "NORMAL", "NORMAL", "HIGH", "NORMAL", "NORMAL"]


def test_whole_days_ignore_clock_changes(spark):
    """Thirty days and half an hour over the start of daylight saving."""
    from pyspark.sql import functions as F

    from salesmetrics.operators.reactivation import whole_days

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT TIMESTAMP_NTZ '2024-02-20 10:00:00' a, TIMESTAMP_NTZ '2024-03-21 10:30:00' b")
        assert row.select(whole_days(F.col("a"), F.col("b"))).first()[0] == 30
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_concentration_of_very_large_revenues(spark):
    from fixtures import edge_inputs
    from pyspark.sql import functions as F

    from salesmetrics.operators.base import prepare_sales
    from salesmetrics.operators.concentration import region_concentration, seller_hhi
    from salesmetrics.sources.tables import SalesInputs

    i = edge_inputs(spark)
    p = prepare_sales(SalesInputs(i.operations.withColumn("revenue", F.lit("20000000000000000")), i.sites, i.budgets))
    found = [r["hhi"] for r in [*seller_hhi(p).collect(), *region_concentration(p).collect()] if r["hhi"] is not None]
    assert found and all(0 < h <= 1 for h in found)
