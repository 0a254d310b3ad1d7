"""Monthly revenue and quarterly growth.

Every table is an aggregate of the seller x month summary.  Rows whose
grouping key is missing are left out per level: breakdowns by region drop a
missing region, by city or seller a missing region or city.  So breakdowns
need not add up to the total.

Quarterly growth compares each quarter with the previous quarter of the same
group that has rows; empty quarters are skipped, not treated as zero.  The
growth window runs over aggregated rows (a few per group and year), never
over transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmetrics.functions import growth_pct, month_label, quarter_label
from salesmetrics.operators.base import PreparedSales

def _located_month(p: PreparedSales) -> DataFrame:
    return p.with_location(p.seller_month())


def _dbl(name: str, alias: str | None = None):
    return F.col(name).cast("double").alias(alias or name)


def monthly_total(p: PreparedSales) -> DataFrame:
    """Revenue per calendar month; no row is left out."""
    s = p.seller_month().groupBy(*p.scope, "month_start").agg(F.sum("revenue").alias("r"))
    return s.select(*p.scope, month_label("month_start").alias("month"), _dbl("r", "monthly_revenue"))


def monthly_region(p: PreparedSales) -> DataFrame:
    """Revenue per month and region, rows without a region left out."""
    s = (
        _located_month(p)
        .where(F.col("region").isNotNull())
        .groupBy(*p.scope, "month_start", "region")
        .agg(F.sum("revenue").alias("r"))
    )
    return s.select(
        *p.scope, month_label("month_start").alias("month"), "region", _dbl("r", "monthly_revenue")
    )


def monthly_city(p: PreparedSales) -> DataFrame:
    """Revenue per month, region and city; a city name in two regions stays apart."""
    s = (
        p.located(p.seller_month())
        .groupBy(*p.scope, "month_start", "region", "city")
        .agg(F.sum("revenue").alias("r"))
    )
    return s.select(
        *p.scope,
        month_label("month_start").alias("month"),
        "region",
        "city",
        _dbl("r", "monthly_revenue"),
    )


def monthly_seller(p: PreparedSales) -> DataFrame:
    """Revenue per month and seller with the seller's location."""
    s = p.located(p.seller_month())
    return s.select(
        *p.scope,
        month_label("month_start").alias("month"),
        "seller_key",
        "region",
        "city",
        _dbl("revenue", "monthly_revenue"),
    )


def monthly_all_levels(p: PreparedSales) -> DataFrame:
    """The four monthly tables in one, marked by ``level``; unused columns are null."""
    null = F.lit(None).cast("string")
    total = monthly_total(p).select(
        *p.scope, F.lit("total").alias("level"), "month", null.alias("region"),
        null.alias("city"), null.alias("seller_key"), "monthly_revenue",
    )
    region = monthly_region(p).select(
        *p.scope, F.lit("region").alias("level"), "month", "region",
        null.alias("city"), null.alias("seller_key"), "monthly_revenue",
    )
    city = monthly_city(p).select(
        *p.scope, F.lit("city").alias("level"), "month", "region", "city",
        null.alias("seller_key"), "monthly_revenue",
    )
    seller = monthly_seller(p).select(
        *p.scope, F.lit("seller").alias("level"), "month", "region", "city",
        "seller_key", "monthly_revenue",
    )
    return total.unionByName(region).unionByName(city).unionByName(seller)


def _with_growth(df: DataFrame, group: list[str]) -> DataFrame:
    w = Window.partitionBy(*group).orderBy("quarter_start") if group else Window.orderBy("quarter_start")
    return df.withColumn("growth_pct", growth_pct(F.col("r"), F.lag("r").over(w)))


def _quarterly(p: PreparedSales, df: DataFrame, dims: list[str]) -> DataFrame:
    return df.withColumn("quarter_start", F.trunc("month_start", "quarter")).groupBy(
        *p.scope, "quarter_start", *dims
    ).agg(F.sum("revenue").alias("r"))


def quarterly_total(p: PreparedSales) -> DataFrame:
    """Revenue per quarter and growth over the previous quarter with rows."""
    q = _with_growth(_quarterly(p, p.seller_month(), []), list(p.scope))
    return q.select(
        *p.scope,
        quarter_label("quarter_start").alias("quarter"),
        _dbl("r", "quarterly_revenue"),
        "growth_pct",
    )


def quarterly_region(p: PreparedSales) -> DataFrame:
    """Revenue per quarter and region, growth within the region."""
    src = _located_month(p).where(F.col("region").isNotNull())
    q = _with_growth(_quarterly(p, src, ["region"]), [*p.scope, "region"])
    return q.select(
        *p.scope,
        quarter_label("quarter_start").alias("quarter"),
        "region",
        _dbl("r", "quarterly_revenue"),
        "growth_pct",
    )


def quarterly_seller(p: PreparedSales) -> DataFrame:
    """Revenue per quarter and seller, growth within the seller."""
    src = p.located(p.seller_month())
    q = _with_growth(_quarterly(p, src, ["seller_key", "region", "city"]), [*p.scope, "seller_key"])
    return q.select(
        *p.scope,
        quarter_label("quarter_start").alias("quarter"),
        "seller_key",
        "region",
        "city",
        _dbl("r", "quarterly_revenue"),
        "growth_pct",
    )


def seller_monthly_growth(p: PreparedSales) -> DataFrame:
    """Revenue per month and located seller with growth over the seller's previous month with rows.

    The same rules as quarterly growth: months without rows are skipped, the
    first month has no growth, and a zero previous month gives +/-infinity
    or null.
    """
    src = p.located(p.seller_month())
    w = Window.partitionBy(*p.keys).orderBy("month_start")
    return src.select(
        *p.scope,
        month_label("month_start").alias("month"),
        "seller_key",
        "region",
        "city",
        _dbl("revenue", "monthly_revenue"),
        growth_pct(F.col("revenue"), F.lag("revenue").over(w)).alias("growth_pct"),
    )
