"""Customers who bought in a month, and in the twelve months up to it, at every level of the company.

A purchase makes a customer active for twelve months, or until the next purchase renews that. So each month
with a purchase adds one customer when it comes and takes one away when it lapses, and running sums of these
changes count every customer once. No list of customers is kept for any group, however large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmetrics.functions import month_label, month_start, seller_key
from salesmetrics.operators.base import PreparedSales

GROUP = ["level", "region", "city", "seller_key"]


def active_customers(p: PreparedSales, months: int = 12) -> DataFrame:
    """Per level, group and month with rows: distinct customers of the month, and of the ``months`` months up to it.

    Rows without a customer count as rows of their group only.
    """
    cells = p.raw.select("seller", "customer_no", month_start("op_ts").alias("m")).distinct()
    cells = p.with_location(cells.select(seller_key("seller").alias("seller_key"), "customer_no", "m").distinct())
    none, region, city = F.lit(None).cast("string"), F.col("region"), F.col("city")
    located = region.isNotNull() & city.isNotNull()

    def group(*values: Column) -> Column:
        return F.struct(*(v.alias(c) for c, v in zip(GROUP, values, strict=True)))

    levels = F.array(
        group(F.lit("total"), none, none, none),
        F.when(region.isNotNull(), group(F.lit("region"), region, none, none)),
        F.when(located, group(F.lit("city"), region, city, none)),
        F.when(located, group(F.lit("seller"), region, city, F.col("seller_key"))))
    bought = cells.select(F.explode(F.array_compact(levels)).alias("g"), "customer_no", "m").select("g.*", "customer_no", "m").distinct()

    renewed = F.lead("m").over(Window.partitionBy(*GROUP, "customer_no").orderBy("m"))
    spans = bought.withColumn("lapse", F.least(renewed, F.add_months("m", months)))
    known = F.col("customer_no").isNotNull()
    changes = spans.select(*GROUP, F.explode(F.array(
        F.struct("m", F.lit(1).alias("rows"), known.cast("long").alias("customers"), known.cast("long").alias("change")),
        F.struct(F.col("lapse").alias("m"), F.lit(0).alias("rows"), F.lit(0).cast("long").alias("customers"), (-known.cast("long")).alias("change")),
    )).alias("c")).select(*GROUP, "c.*").groupBy(*GROUP, "m").agg(
        F.max("rows").alias("rows"), F.sum("customers").alias("customers"), F.sum("change").alias("change"))
    so_far = Window.partitionBy(*GROUP).orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    return changes.withColumn("customers_12m", F.sum("change").over(so_far)).where("rows > 0").select(
        "level", month_label("m").alias("month"), "region", "city", "seller_key", "customers", "customers_12m")
