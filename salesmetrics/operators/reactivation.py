"""Dormant high-value customers.

A customer is high value for a seller when their revenue reaches the seller's
linearly interpolated 80th percentile over its customers; the comparison is
inclusive, so a sole customer qualifies.  Dormancy is counted in whole 24-hour
days from the last purchase to the latest timestamp of the whole base, taken
before any filter.  High value is judged per seller before the dormancy filter,
so a customer can be dormant with one seller and active with another.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmetrics.functions import month_label, month_start, revenue_amount, seller_key
from salesmetrics.operators.base import PreparedSales
from salesmetrics.operators.projection import month_grid
from salesmetrics.operators.ranking import quantile_flags, rank_within, reaches_quantile
from salesmetrics.session import saved

DEFAULT_VALUE_QUANTILE = 0.8
DEFAULT_DORMANT_DAYS = 30


def whole_days(start: F.Column, end: F.Column) -> F.Column:
    """Whole 24-hour periods from ``start`` to ``end``, whatever clock changes the session's time zone has."""
    return F.extract(F.lit("DAY"), end - start).cast("bigint")


def customer_activity(p: PreparedSales) -> DataFrame:
    """Per seller and identified customer: revenue, purchases, first and last purchase, location."""
    sc = p.with_location(p.seller_customer())
    return sc.select(
        *p.keys,
        "customer_no",
        F.col("customer_revenue").cast("double").alias("total_revenue"),
        "purchases",
        "last_purchase",
        "first_purchase",
        "city",
        "region",
    )


def customer_recency(p: PreparedSales) -> DataFrame:
    """Whole days since each seller-customer pair last bought, as of the latest operation."""
    sc = p.scoped(p.seller_customer(), p.as_of())
    return sc.select(
        *p.keys,
        "customer_no",
        "last_purchase",
        "as_of",
        whole_days(F.col("last_purchase"), F.col("as_of")).alias("days_since_last_purchase"),
    )


def high_value_flags(sc: DataFrame, keys: list[str], q: float) -> DataFrame:
    """Seller-customer rows with ``threshold`` and ``high_value`` per seller."""
    ranked = rank_within(sc, keys, "customer_revenue", "customer_no")
    return quantile_flags(ranked, keys, "customer_revenue", q)


def high_value_only(sc: DataFrame, keys: list[str], q: float) -> DataFrame:
    """Seller-customer rows with ``high_value`` alone: no threshold value, no positions."""
    return rank_within(sc, keys, "customer_revenue").withColumn("high_value", reaches_quantile(q))


def high_value_customers(p: PreparedSales, value_quantile: float = DEFAULT_VALUE_QUANTILE) -> DataFrame:
    """Mark customers whose revenue reaches the seller's interpolated quantile."""
    flagged = high_value_flags(p.seller_customer(), p.keys, value_quantile)
    return flagged.select(
        *p.keys,
        "customer_no",
        F.col("customer_revenue").cast("double").alias("total_revenue"),
        "threshold",
        "high_value",
    )


def reactivate_customers(
    p: PreparedSales,
    value_quantile: float = DEFAULT_VALUE_QUANTILE,
    dormant_days: int = DEFAULT_DORMANT_DAYS,
) -> DataFrame:
    """High-value customers who have not bought from that seller for ``dormant_days`` or more."""
    flagged = high_value_only(p.seller_customer(), p.keys, value_quantile)
    days = whole_days(F.col("last_purchase"), F.col("as_of"))
    listed = (
        p.scoped(flagged, p.as_of())
        .withColumn("days_since_last_purchase", days)
        .where(F.col("high_value") & (F.col("days_since_last_purchase") >= dormant_days))
    )
    return p.with_location(listed).select(
        *p.keys,
        "customer_no",
        F.col("customer_revenue").cast("double").alias("total_revenue"),
        "purchases",
        "last_purchase",
        "first_purchase",
        "city",
        "region",
        "days_since_last_purchase",
    )


def reactivation_by_month_end(
    p: PreparedSales,
    value_quantile: float = DEFAULT_VALUE_QUANTILE,
    dormant_days: int = DEFAULT_DORMANT_DAYS,
) -> DataFrame:
    """The reactivation list as it would have stood at the end of every month.

    Each seller-customer pair is carried through every month of the base from
    its first purchase on, with revenue and last purchase up to that month.
    The quantile is then judged per (month, seller), and dormancy against the
    latest timestamp up to that month.  The transactions are scanned once, for
    their pair x month sums.  Those and the running state are saved to the
    checkpoint folder (eager jobs), since later steps read both several times.
    """
    spelled = p.raw.groupBy(*p.scope, "seller", "customer_no", month_start("op_ts").alias("month_start")).agg(
        F.sum(revenue_amount("revenue")).alias("rev"), F.max("op_ts").alias("last"))
    pair_keys = [*p.keys, "customer_no"]
    cells = saved(
        spelled.withColumn("seller_key", seller_key("seller"))
        .groupBy(*pair_keys, "month_start")
        .agg(F.sum("rev").alias("rev"), F.max("last").alias("last")),
        "pair_months",
    )
    pair_month = cells.where(F.col("customer_no").isNotNull())
    grid = month_grid(cells, pair_keys, list(p.scope), pair_month)
    filled = grid.join(pair_month, [*pair_keys, "month_start"], "left")
    w = Window.partitionBy(*pair_keys).orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    # The running state is read twice by the ranking; saving it cuts the lineage to the facts.
    run = saved(
        filled.select(
            *pair_keys,
            "month_start",
            F.sum("rev").over(w).alias("customer_revenue"),
            F.max("last").over(w).alias("last_purchase"),
        ),
        "pair_month_state",
    )
    # Latest timestamp up to each month: a running max over the months of each scope.
    mw = (Window.partitionBy(*p.scope) if p.scope else Window).orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, 0
    )
    as_of = (
        cells.groupBy(*p.scope, "month_start")
        .agg(F.max("last").alias("m"))
        .select(*p.scope, "month_start", F.max("m").over(mw).alias("as_of"))
    )
    month_keys = [*p.scope, "month_start", "seller_key"]
    flagged = high_value_only(run, month_keys, value_quantile)
    days = whole_days(F.col("last_purchase"), F.col("as_of"))
    return (
        flagged.join(as_of if p.scope else F.broadcast(as_of), [*p.scope, "month_start"])
        .withColumn("days_since_last_purchase", days)
        .where(F.col("high_value") & (F.col("days_since_last_purchase") >= dormant_days))
        .select(
            *p.scope,
            month_label("month_start").alias("month"),
            "seller_key",
            "customer_no",
            F.col("customer_revenue").cast("double").alias("total_revenue"),
            "days_since_last_purchase",
        )
    )


def customer_multi_seller(p: PreparedSales) -> DataFrame:
    """Customers buying from two or more seller keys, with revenue and rows across sellers."""
    return (
        p.seller_customer()
        .groupBy(*p.scope, "customer_no")
        .agg(
            F.count(F.lit(1)).alias("sellers"),
            F.sum("customer_revenue").cast("double").alias("revenue"),
            F.sum("rows").alias("rows"),
        )
        .where(F.col("sellers") >= 2)
    )


def customer_lifetime_value(p: PreparedSales) -> DataFrame:
    """Per seller and customer: revenue per month with purchases, tenure in months, and rank by that revenue.

    Ties go to the longer tenure, then to the lower customer number.
    """
    months = p.raw.where(F.col("customer_no").isNotNull()).groupBy(*p.scope, "seller", "customer_no", month_start("op_ts").alias("m")).agg(
        F.sum(revenue_amount("revenue")).alias("rev"))
    months = months.groupBy(*p.scope, seller_key("seller").alias("seller_key"), "customer_no", "m").agg(F.sum("rev").alias("rev"))
    span = (F.year(F.max("m")) - F.year(F.min("m"))) * 12 + F.month(F.max("m")) - F.month(F.min("m")) + 1
    pairs = months.groupBy(*p.keys, "customer_no").agg(
        F.sum("rev").cast("decimal(30,8)").alias("total"), F.count("*").alias("active_months"), span.cast("bigint").alias("tenure_months"))
    tie = -F.col("tenure_months").cast("decimal(15,0)") * F.lit(Decimal(10**20)) + F.col("customer_no")  # tenure first
    pairs = pairs.withColumns({"per_month": F.col("total") / F.col("active_months"), "tie": tie})
    ranked = rank_within(saved(pairs, "lifetime_value"), p.keys, "per_month", "tie")
    return ranked.select(
        *p.keys, "customer_no", F.col("total").cast("double").alias("total_revenue"), "active_months", "tenure_months",
        (F.col("total").cast("double") / F.col("active_months")).alias("revenue_per_active_month"),
        F.col("position").cast("bigint").alias("value_rank"))


def customer_cohort_retention(p: PreparedSales) -> DataFrame:
    """Per seller and first-purchase month, how many of those customers buy k months later.

    A customer's cohort is the month of their first purchase from the seller;
    ``months_since`` counts calendar months from it, and ``active`` the cohort
    customers with a purchase in that month.  ``retention`` is
    ``active / cohort_customers``.  Everything aggregates by (seller, cohort,
    months since), so no seller's customers gather in one task.
    """
    pair_keys = [*p.keys, "customer_no"]
    spelled = (
        p.raw.where(F.col("customer_no").isNotNull())
        .select(*p.scope, "seller", "customer_no", month_start("op_ts").alias("month_start"))
        .distinct()
    )
    active = spelled.withColumn("seller_key", seller_key("seller")).select(*pair_keys, "month_start").distinct()
    firsts = p.seller_customer().select(
        *pair_keys, F.trunc(F.to_date("first_purchase"), "month").alias("cohort_start")
    )
    k = F.months_between("month_start", "cohort_start").cast("bigint")
    counts = (
        active.join(firsts, pair_keys)
        .groupBy(*p.keys, "cohort_start", k.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    sizes = counts.where(F.col("months_since") == 0).select(
        *p.keys, "cohort_start", F.col("active").alias("cohort_customers")
    )
    return counts.join(sizes, [*p.keys, "cohort_start"]).select(
        *p.keys,
        month_label("cohort_start").alias("cohort"),
        "months_since",
        "cohort_customers",
        "active",
        (F.col("active") / F.col("cohort_customers")).alias("retention"),
    )
