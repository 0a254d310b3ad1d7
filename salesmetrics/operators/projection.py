"""Annual projections and budget compliance.

A projection divides revenue by the number of months that have rows, not by
the calendar span, so a partial month counts in full and each seller uses
their own month count.  Compliance sets all revenue against one annual budget
with no proration; the budget repeats per seller and is never summed.
Compliance divides unguarded: a zero budget gives +/-infinity by the sign of
the revenue, and 0/0 or a missing budget gives null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmetrics.functions import guarded_ratio, month_label, unguarded_ratio
from salesmetrics.operators.base import PreparedSales

DEFAULT_HORIZON_MONTHS = 12


def projection_total(p: PreparedSales, horizon_months: int = DEFAULT_HORIZON_MONTHS) -> DataFrame:
    """One row per scope: first and last month, active months, revenue, average, projection.

    Over an empty base the job fails instead of returning a row.
    """
    agg = p.seller_month().groupBy(*p.scope).agg(
        F.min("month_start").alias("first"),
        F.max("month_start").alias("last"),
        F.count_distinct("month_start").alias("months"),
        F.sum("revenue").alias("acc"),
    )
    months = F.when(F.col("months") > 0, F.col("months")).otherwise(
        F.raise_error(F.lit("A year cannot be projected without an active month: there are no rows."))
    ).cast("bigint")
    avg = guarded_ratio("acc", "months_with_data")
    return (
        agg.select(
            *p.scope,
            month_label("first").alias("start_month"),
            month_label("last").alias("end_month"),
            months.alias("months_with_data"),
            F.col("acc").cast("double").alias("accumulated_revenue"),
            "acc",
        )
        .withColumn("avg_monthly_revenue", avg)
        .withColumn("annual_projection", F.col("avg_monthly_revenue") * F.lit(float(horizon_months)))
        .drop("acc")
    )


def projection_seller(p: PreparedSales, horizon_months: int = DEFAULT_HORIZON_MONTHS) -> DataFrame:
    """Per located seller: revenue, active months, budget, average and projection."""
    t = p.with_budget(p.located(p.seller_totals()))
    return t.select(
        *p.scope,
        "seller_key",
        "region",
        "city",
        F.col("accumulated_revenue").cast("double").alias("accumulated_revenue"),
        "months_with_data",
        F.col("budget").cast("double").alias("budget"),
    ).withColumn(
        "avg_monthly_revenue", guarded_ratio("accumulated_revenue", "months_with_data")
    ).withColumn(
        "annual_projection", F.col("avg_monthly_revenue") * F.lit(float(horizon_months))
    )


def budget_compliance(p: PreparedSales, horizon_months: int = DEFAULT_HORIZON_MONTHS) -> DataFrame:
    """Actual and projected revenue as a percent of the annual budget."""
    return (
        projection_seller(p, horizon_months)
        .withColumn("pct_budget_compliance", unguarded_ratio("accumulated_revenue", "budget") * 100.0)
        .withColumn("pct_projected_compliance", unguarded_ratio("annual_projection", "budget") * 100.0)
    )


def compliance_by_month_end(p: PreparedSales, horizon_months: int = DEFAULT_HORIZON_MONTHS) -> DataFrame:
    """Each located seller's compliance as it stood at the end of every month.

    For every month M of the base and every seller with rows up to M, the
    revenue and active months up to M.  The month list is bounded by the
    calendar span of the data, so expanding sellers over it is a broadcast
    range join, and the running totals are windows over one seller's months.
    """
    sm = p.seller_month()
    grid = month_grid(sm, p.keys, list(p.scope), p.located(sm))
    located = p.located(sm).select(*p.keys, "month_start", "revenue")
    filled = grid.join(located, [*p.keys, "month_start"], "left")
    w = Window.partitionBy(*p.keys).orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    run = filled.select(
        *p.keys,
        "month_start",
        F.sum("revenue").over(w).alias("acc"),
        F.count("revenue").over(w).alias("months_with_data"),
    )
    out = p.with_budget(run).select(
        *p.scope,
        month_label("month_start").alias("month"),
        "seller_key",
        F.col("acc").cast("double").alias("accumulated_revenue"),
        "months_with_data",
        F.col("budget").cast("double").alias("budget"),
    )
    annual = F.col("accumulated_revenue") / F.col("months_with_data") * F.lit(float(horizon_months))
    return out.withColumn(
        "pct_budget_compliance", unguarded_ratio("accumulated_revenue", "budget") * 100.0
    ).withColumn("pct_projected_compliance", unguarded_ratio(annual, "budget") * 100.0)


def month_grid(months_of: DataFrame, keys: list[str], scope: list[str], members: DataFrame) -> DataFrame:
    """Every month of ``months_of`` (per scope) from each member's first month on.

    ``members`` has ``keys`` and ``month_start``; the month list is bounded
    by the calendar span of the data, so without a scope it is broadcast to
    a range join.
    """
    months = months_of.select(
        *[F.col(c).alias(f"_s_{c}") for c in scope], F.col("month_start").alias("_m")
    ).distinct()
    first = members.groupBy(*keys).agg(F.min("month_start").alias("_first"))
    cond = [F.col(c) == F.col(f"_s_{c}") for c in scope] + [F.col("_m") >= F.col("_first")]
    return first.join(months if scope else F.broadcast(months), cond).select(*keys, F.col("_m").alias("month_start"))


def seller_trend_projection(
    p: PreparedSales,
    origin: str = "2024-01-01",
    horizon_months: int = DEFAULT_HORIZON_MONTHS,
) -> DataFrame:
    """Annual projection from a least-squares line through each seller's monthly revenue.

    Points are the months with rows, ``x`` counted in months from ``origin``
    and ``y`` that month's revenue.  The projection sums the line over the
    ``horizon_months`` months after the seller's last month.  Sellers need
    rows in at least two months.
    """
    x = F.months_between(F.col("month_start"), F.to_date(F.lit(origin))).cast("bigint")
    pts = p.seller_month().select(*p.keys, x.alias("x"), F.col("revenue").cast("double").alias("y"))
    fit = pts.groupBy(*p.keys).agg(
        F.count(F.lit(1)).alias("months"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.max("x").alias("last_x"),
    ).where(F.col("months") >= 2)
    h = float(horizon_months)
    # sum over j = 1..h of intercept + slope * (last_x + j)
    projection = F.col("intercept") * h + F.col("slope") * (F.col("last_x") * h + h * (h + 1) / 2)
    return fit.select(*p.keys, "months", "slope", "intercept", projection.alias("trend_projection"))


def budget_pacing(p: PreparedSales) -> DataFrame:
    """Revenue to date in each calendar year against the annual budget prorated to that month.

    For every month a located seller has rows, ``ytd_revenue`` sums its
    revenue from January of that year through the month, and
    ``expected_to_date`` is ``budget * month / 12``.  ``pct_of_pace`` divides
    the two, unguarded like compliance: a zero budget gives +/-infinity, a
    missing budget null.
    """
    sm = p.with_budget(p.located(p.seller_month()))
    year = F.year("month_start")
    w = Window.partitionBy(*p.keys, year).orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    out = sm.select(
        *p.scope,
        month_label("month_start").alias("month"),
        "seller_key",
        F.sum("revenue").over(w).cast("double").alias("ytd_revenue"),
        F.col("budget").cast("double").alias("budget"),
        (F.col("budget").cast("double") * F.month("month_start") / F.lit(12.0)).alias("expected_to_date"),
    )
    return out.withColumn("pct_of_pace", unguarded_ratio("ytd_revenue", "expected_to_date") * 100.0)
