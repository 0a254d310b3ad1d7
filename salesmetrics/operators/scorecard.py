"""One line per seller combining compliance, concentration and reactivation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.operators.base import PreparedSales
from salesmetrics.operators.concentration import portfolio_table
from salesmetrics.operators.projection import budget_compliance
from salesmetrics.operators.reactivation import reactivate_customers


def seller_scorecard(p: PreparedSales) -> DataFrame:
    """Budget compliance, HHI and risk, and how many customers to reactivate, per located seller."""
    comp = budget_compliance(p).select(
        *p.keys, "region", "city", "accumulated_revenue", "pct_budget_compliance"
    )
    port = portfolio_table(p).select(*p.keys, "hhi", "risk")
    react = reactivate_customers(p).groupBy(*p.keys).agg(F.count(F.lit(1)).alias("to_reactivate"))
    return (
        comp.join(port, p.keys, "left")
        .join(react, p.keys, "left")
        .withColumn("to_reactivate", F.coalesce(F.col("to_reactivate"), F.lit(0)).cast("bigint"))
    )
