"""Customer concentration per seller.

The seller total counts every row of the seller, including rows without a
customer, while per-customer figures count only identified customers.  So
shares can add up to less than one, and refunds can push the
Herfindahl-Hirschman index above one.  Only sellers whose location has both
region and city have a total.

Top-five figures use ``row_number() <= 5`` over a window by seller, which
Spark evaluates with a partial per-partition top-k before the shuffle, so at
most five rows per seller and task are exchanged.  The index needs no
window: it is the sum of squared customer revenues over the squared total.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmetrics.functions import guarded_ratio
from salesmetrics.operators.base import PreparedSales
from salesmetrics.operators.ranking import rank_within

DEFAULT_TOP_N = 5
DEFAULT_RISK_PCT = 70.0


def seller_revenue(p: PreparedSales) -> DataFrame:
    """Accumulated revenue per located seller, with city and region."""
    t = p.located(p.seller_revenue_totals())
    return t.select(
        *p.scope, "seller_key", "city", "region",
        F.col("accumulated_revenue").cast("double").alias("accumulated_revenue"),
    )


def seller_customer_revenue(p: PreparedSales) -> DataFrame:
    """Revenue per seller and identified customer; sellers without a site stay."""
    return p.seller_customer().select(
        *p.keys, "customer_no", F.col("customer_revenue").cast("double").alias("customer_revenue")
    )


def _totals(p: PreparedSales) -> DataFrame:
    return p.located(p.seller_revenue_totals()).select(*p.keys, F.col("accumulated_revenue").alias("total"))


def customer_share(p: PreparedSales) -> DataFrame:
    """Each customer's fraction of the seller total (not times 100)."""
    sc = p.seller_customer().join(_totals(p), p.keys, "left")
    return sc.select(
        *p.keys,
        "customer_no",
        F.col("customer_revenue").cast("double").alias("customer_revenue"),
        guarded_ratio("customer_revenue", "total").alias("share"),
    )


def customer_rank(p: PreparedSales) -> DataFrame:
    """Rank of each customer within the seller: revenue descending, ties to the lower number."""
    r = rank_within(p.seller_customer(), p.keys, "customer_revenue", "customer_no")
    return r.select(
        *p.keys,
        "customer_no",
        F.col("customer_revenue").cast("double").alias("customer_revenue"),
        F.col("position").cast("bigint").alias("customer_rank"),
    )


def top_customers(p: PreparedSales, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Each seller's ``top_n`` largest customers, never more even with ties."""
    w = Window.partitionBy(*p.keys).orderBy(F.desc("customer_revenue"), F.asc("customer_no"))
    return (
        p.seller_customer()
        .withColumn("customer_rank", F.row_number().over(w))
        .where(F.col("customer_rank") <= top_n)
        .select(
            *p.keys,
            F.col("customer_rank").cast("bigint").alias("customer_rank"),
            "customer_no",
            F.col("customer_revenue").cast("double").alias("customer_revenue"),
        )
    )


def _seller_figures(p: PreparedSales) -> DataFrame:
    """Per located seller: revenue over all rows, and the count and squared revenues of its customers.

    One aggregate over the customer grain gives all three. Revenues are squared as doubles, since squares
    outgrow decimals.
    """
    rev, known = F.col("customer_revenue"), F.col("customer_no").isNotNull()
    return p.located(p.customer_grain().groupBy(*p.keys).agg(
        F.sum(rev).alias("accumulated_revenue"),
        F.nullif(F.count("customer_no"), F.lit(0)).alias("unique_customers"),
        F.sum(F.when(known, F.pow(rev.cast("double"), F.lit(2)))).alias("sum_sq"),
    ))


def _top_sum(p: PreparedSales, top_n: int) -> DataFrame:
    w = Window.partitionBy(*p.keys).orderBy(F.desc("customer_revenue"), F.asc("customer_no"))
    return (
        p.seller_customer()
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= top_n)
        .groupBy(*p.keys)
        .agg(F.sum("customer_revenue").alias("top"))
    )


def _hhi(total: str) -> F.Column:
    t = F.col(total).cast("double")
    return F.when(F.col("unique_customers").isNull(), F.lit(None).cast("double")).when(
        t == 0, F.lit(0.0)
    ).otherwise(F.col("sum_sq").cast("double") / (t * t))


def portfolio_table(p: PreparedSales, top_n: int = DEFAULT_TOP_N, risk_pct: float = DEFAULT_RISK_PCT) -> DataFrame:
    """Every concentration figure per located seller, before final shaping."""
    t = _seller_figures(p).join(_top_sum(p, top_n), p.keys, "left")
    top = F.coalesce(F.col("top"), F.lit(0)).cast("double")
    pct = guarded_ratio(top, "accumulated_revenue") * 100.0
    return t.select(
        *p.keys,
        "city",
        "region",
        F.col("accumulated_revenue").cast("double").alias("accumulated_revenue"),
        F.col("unique_customers").cast("bigint").alias("unique_customers"),
        top.alias("top5_revenue"),
        _hhi("accumulated_revenue").alias("hhi"),
        pct.alias("pct_top5"),
        risk_label("top", "accumulated_revenue", risk_pct).alias("risk"),
    )


def risk_label(top: str, total: str, risk_pct: float = DEFAULT_RISK_PCT) -> F.Column:
    """``HIGH`` when the decimal ``top`` is at least ``risk_pct`` percent of ``total``, else ``NORMAL``.

    The amounts are compared exactly, without dividing: 5.81 of 8.30 is 70 percent. No top customers or
    a zero total are ``NORMAL``.
    """
    part = F.coalesce(F.col(top), F.lit(0)).cast("decimal(34,8)") * F.lit(Decimal(100))
    share = F.col(total).cast("decimal(34,8)") * F.lit(Decimal(str(risk_pct)))
    high = ((F.col(total) > 0) & (part >= share)) | ((F.col(total) < 0) & (part <= share))
    return F.when(high, "HIGH").otherwise("NORMAL")


def seller_portfolio(p: PreparedSales, top_n: int = DEFAULT_TOP_N, risk_pct: float = DEFAULT_RISK_PCT) -> DataFrame:
    """Revenue, customers, top-five revenue and share, HHI and risk per located seller."""
    return portfolio_table(p, top_n, risk_pct).select(
        *p.keys, "city", "region", "accumulated_revenue", "unique_customers",
        "top5_revenue", "hhi", "pct_top5", "risk",
    )


def top_customer_revenue(p: PreparedSales, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    return portfolio_table(p, top_n).select(
        *p.keys, "accumulated_revenue", "top5_revenue", "pct_top5"
    )


def portfolio_size(p: PreparedSales) -> DataFrame:
    """Exact distinct customers per located seller; null when it has none."""
    return _seller_figures(p).select(*p.keys, F.col("unique_customers").cast("bigint").alias("unique_customers"))


def seller_hhi(p: PreparedSales) -> DataFrame:
    """Herfindahl-Hirschman index on a 0 to 1 scale per located seller."""
    return _seller_figures(p).select(*p.keys, _hhi("accumulated_revenue").alias("hhi"))


def concentration_risk(p: PreparedSales, top_n: int = DEFAULT_TOP_N, risk_pct: float = DEFAULT_RISK_PCT) -> DataFrame:
    return portfolio_table(p, top_n, risk_pct).select(*p.keys, "pct_top5", "risk")


def region_concentration(p: PreparedSales) -> DataFrame:
    """How much each region depends on a few sellers.

    Over located sellers: the region's revenue, seller count, the
    Herfindahl-Hirschman index of seller shares (0 when the region's revenue
    is 0) and the largest seller with its share (ties to the lower key).
    """
    s = p.located(p.seller_revenue_totals()).select(*p.keys, "region", F.col("accumulated_revenue").alias("rev"))
    g = s.groupBy(*p.scope, "region").agg(
        F.count(F.lit(1)).alias("sellers"),
        F.sum("rev").alias("total"),
        F.sum(F.pow(F.col("rev").cast("double"), F.lit(2))).alias("sum_sq"),
        # the largest revenue first, ties to the lower key
        F.min(F.struct((-F.col("rev")).alias("neg"), "seller_key", "rev")).alias("_top"),
    )
    t = F.col("total").cast("double")
    return g.select(
        *p.scope,
        "region",
        "sellers",
        t.alias("region_revenue"),
        F.when(t == 0, F.lit(0.0)).otherwise(F.col("sum_sq").cast("double") / (t * t)).alias("hhi"),
        F.col("_top.seller_key").alias("top_seller_key"),
        guarded_ratio(F.col("_top.rev"), t).alias("top_seller_share"),
    )
