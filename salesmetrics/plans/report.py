"""The report run: twelve tables from one validated base, plus a manifest.

All tables are lazy plans over two persisted summaries (seller x month and
seller x customer), so the transactions are aggregated twice per run however
many tables are written.  Only the enriched base is written at transaction
grain, partitioned by month so later reads can prune months.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from salesmetrics.operators import concentration, projection, reactivation, revenue
from salesmetrics.operators.base import PreparedSales, enriched_base
from salesmetrics.session import checkpoint_root

# The report tables in their fixed order.
REPORT_TABLES: list[tuple[str, Callable[[PreparedSales], DataFrame]]] = [
    ("merged_base", enriched_base),
    ("monthly_total", revenue.monthly_total),
    ("monthly_region", revenue.monthly_region),
    ("monthly_city", revenue.monthly_city),
    ("monthly_seller", revenue.monthly_seller),
    ("quarterly_total", revenue.quarterly_total),
    ("quarterly_region", revenue.quarterly_region),
    ("quarterly_seller", revenue.quarterly_seller),
    ("projection_total", projection.projection_total),
    ("budget_compliance", projection.budget_compliance),
    ("seller_portfolio", concentration.seller_portfolio),
    ("reactivate_customers", reactivation.reactivate_customers),
]

def report_order(name: str) -> list:
    """Row order of a written summary table; the base stays unordered."""
    return _report_order().get(name, [])


def _report_order() -> dict[str, list]:
    return {
        "monthly_total": ["month"],
        "monthly_region": ["month", "region"],
        "monthly_city": ["month", "region", "city"],
        "monthly_seller": ["month", "seller_key"],
        "quarterly_total": ["quarter"],
        "quarterly_region": ["region", "quarter"],
        "quarterly_seller": ["seller_key", "quarter"],
        "projection_total": [],
        "budget_compliance": [F.desc_nulls_last("pct_budget_compliance"), "seller_key"],
        "seller_portfolio": [F.desc_nulls_last("pct_top5"), "seller_key"],
        "reactivate_customers": [
            F.desc("days_since_last_purchase"), F.desc("total_revenue"), "seller_key", "customer_no",
        ],
    }

MANIFEST_SCHEMA = StructType(
    [
        StructField("position", IntegerType(), False),
        StructField("table_name", StringType(), False),
        StructField("row_count", LongType(), False),
    ]
)


class EmptyBaseError(ValueError):
    """The base has no rows: no projection exists, so nothing is written."""


def report_tables(p: PreparedSales) -> dict[str, DataFrame]:
    """The twelve report tables as lazy DataFrames, in report order."""
    return {name: build(p) for name, build in REPORT_TABLES}


def by_month(base: DataFrame) -> DataFrame:
    """Rows of a month together, so that its number of files follows its size; Spark splits large months."""
    return base.hint("rebalance", "month")


def _path(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name


def write_report(
    spark: SparkSession, p: PreparedSales, out_dir: str, concurrency: int = 4, replace: bool = False
) -> DataFrame:
    """Write every table to ``out_dir/<table>``, then the manifest.

    With ``replace`` an earlier report in ``out_dir`` is replaced table by
    table; without it the run fails rather than touch existing output.

    Fails before writing anything when the base is empty.  While the base is
    written, the two summaries are saved to the checkpoint folder; the eleven
    summary tables read only those and are small independent jobs, submitted
    ``concurrency`` at a time so the cluster is not idle between them.
    Returns the manifest as read back from ``out_dir/_manifest``.
    """
    if p.operations.isEmpty():
        raise EmptyBaseError("The base has no rows; no report is written.")
    tables = report_tables(p)
    mode = "overwrite" if replace else "errorifexists"

    def write(position: int, name: str) -> tuple[int, str, int]:
        df = tables[name]
        path = _path(out_dir, name)
        if name == "merged_base":
            by_month(df).write.mode(mode).partitionBy("month").parquet(path)
        else:
            order = report_order(name)
            (df.orderBy(*order) if order else df).write.mode(mode).parquet(path)
        return position, name, spark.read.schema(df.schema).parquet(path).count()

    names = list(tables)
    checkpoint_root(spark)
    with ThreadPoolExecutor(max_workers=max(2, concurrency)) as pool:
        base = pool.submit(write, 1, names[0])
        # save both summaries once; every summary table then reads the saved copy
        p.checkpoint_summaries()
        tables.update(report_tables(p))
        futures = [pool.submit(write, i, n) for i, n in enumerate(names[1:], start=2)]
        counts = [base.result()] + [f.result() for f in futures]
    manifest = spark.createDataFrame(sorted(counts), MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode(mode).parquet(_path(out_dir, "_manifest"))
    return spark.read.schema(MANIFEST_SCHEMA).parquet(_path(out_dir, "_manifest"))


def base_roundtrip(spark: SparkSession, p: PreparedSales, path: str, replace: bool = False) -> DataFrame:
    """Write the enriched base partitioned by month and read it back.

    With ``replace`` an earlier copy at ``path`` is replaced whole; without
    it the write fails if ``path`` exists.
    """
    base = enriched_base(p)
    by_month(base).write.mode("overwrite" if replace else "errorifexists").partitionBy("month").parquet(path)
    return spark.read.schema(base.schema).parquet(path).select(*base.columns)
