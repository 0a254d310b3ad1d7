"""Approximate seller figures from mergeable sketches.

For dashboards over very long histories: distinct customers from a
HyperLogLog sketch and the high-value threshold from a quantile sketch.
Both aggregate map-side with bounded memory per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.functions import seller_key
from salesmetrics.operators.base import PreparedSales
from salesmetrics.operators.concentration import DEFAULT_TOP_N
from salesmetrics.operators.top_summary import top_from_summaries

# log2 of the HyperLogLog buckets: 2^14 buckets, about 0.8% relative error.
HLL_LG_K = 14
# Quantile sketch accuracy: rank error about 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_portfolio_size(p: PreparedSales) -> DataFrame:
    """Estimated distinct customers per located seller, one pass over the transactions.

    Sketches are built per raw seller spelling and merged per key, so the
    key rules run per spelling; the sketches are mergeable, so the merge is
    exact with respect to the union of customers.
    """
    by_spelling = p.raw.groupBy(*p.scope, "seller").agg(
        F.hll_sketch_agg("customer_no", HLL_LG_K).alias("sketch")
    )
    est = (
        by_spelling.withColumn("seller_key", seller_key("seller"))
        .groupBy(*p.keys)
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_customers"))
    )
    return p.located(est).select(*p.keys, F.col("approx_customers").cast("double").alias("approx_customers"))


def approx_high_value_threshold(p: PreparedSales, q: float = 0.8) -> DataFrame:
    """Estimated per-seller ``q`` quantile of customer revenue, with the exact customer count."""
    return p.seller_customer().groupBy(*p.keys).agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx(F.col("customer_revenue").cast("double"), q, QUANTILE_ACCURACY).alias(
            "approx_threshold"
        ),
    )


def approx_top_customers(p: PreparedSales, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """The largest ``top_n`` customers per seller, from one summary of bounded size for each seller."""
    return top_from_summaries(p, top_n)
