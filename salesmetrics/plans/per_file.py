"""The whole report once per accepted uploaded workbook, in one distributed job.

Instead of looping over files on the driver, every operator runs with the
file name prepended to its keys (``scope``), so all files are reported in the
same stages and each file's rows stay together only where the operator
already groups them.  Each table is written partitioned by file, so each
file's twelve tables sit under that file's name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmetrics.operators.base import prepare_sales
from salesmetrics.plans.report import REPORT_TABLES, report_tables
from salesmetrics.session import saved
from salesmetrics.sources import workbooks
from salesmetrics.sources.tables import SalesInputs

SCOPE = ("file_name",)


def workbook_inputs(records: DataFrame) -> SalesInputs:
    """The three report inputs of every accepted file, keyed by ``file_name``."""
    ops = workbooks.operation_rows(records)
    sites = workbooks.site_rows(records).withColumnRenamed("row_num", "row_ord")
    budgets = workbooks.budget_rows(records).withColumnRenamed("row_num", "row_ord")
    return SalesInputs(operations=ops, sites=sites, budgets=budgets)


def write_per_file_reports(spark: SparkSession, records: DataFrame, out_dir: str, replace: bool = False) -> DataFrame:
    """Write each accepted file's twelve tables and the quarantine; return row counts per file and table.

    The decoded records and both summaries are saved under the checkpoint
    folder first, so each file is decoded once and the twelve tables read
    the saved summaries.
    """
    root = out_dir.rstrip("/")
    # decode every file once: the rejects, the three sheets and the file list all read these records
    records = saved(records, "workbook_records")
    mode = "overwrite" if replace else "errorifexists"
    workbooks.rejects(records).write.mode(mode).parquet(f"{root}/_rejects")
    p = prepare_sales(workbook_inputs(records), scope=SCOPE).checkpoint_summaries()
    counts = None
    for name, df in report_tables(p).items():
        path = f"{root}/{name}"
        df.hint("rebalance", *SCOPE).write.mode(mode).partitionBy(*SCOPE).parquet(path)
        c = (
            spark.read.schema(df.schema).parquet(path)
            .groupBy(*SCOPE)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("table_name", F.lit(name))
        )
        counts = c if counts is None else counts.unionByName(c)
    accepted = records.where((F.col("record") == "file") & F.col("accepted")).select(*SCOPE)
    names = F.array(*[F.lit(n) for n, _ in REPORT_TABLES])
    grid = accepted.select(*SCOPE, F.explode(names).alias("table_name"))
    return grid.join(counts, [*SCOPE, "table_name"], "left").select(
        *SCOPE, "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )
