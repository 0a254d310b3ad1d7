"""The report in a warehouse: CSV exports become catalog tables, and so do the report's own tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from salesmetrics.operators.base import PreparedSales
from salesmetrics.plans.report import EmptyBaseError, report_order, report_tables


def read_csv_export(spark: SparkSession, path: str, types: Mapping[str, DataType]) -> DataFrame:
    """CSV files with a header row, every value as it was exported.

    An empty field is null and a quoted empty one is empty text. Quotes are doubled inside quoted fields, which
    may span lines; so a file is read by one task, and a large table should come in many files. Columns
    take their type from ``types``, others stay text. A value that its type cannot hold fails the job.
    """
    empty = uuid.uuid4().hex  # stands for empty text until nulls are told apart
    rows = spark.read.options(header=True, multiLine=True, escape='"', nullValue="", emptyValue=empty, mode="FAILFAST").csv(path)
    text = lambda c: F.when(F.col(f"`{c}`") == empty, "").otherwise(F.col(f"`{c}`"))
    return rows.select(*(text(c).cast(types.get(c, StringType())).alias(c) for c in rows.columns))


def publish_report(spark: SparkSession, p: PreparedSales, database: str) -> None:
    """Write the twelve report tables as tables of ``database``, each replacing an earlier one of its name whole.

    Fails before publishing anything when the base is empty.
    """
    if p.operations.isEmpty():
        raise EmptyBaseError("The base has no rows; no report is published.")
    p.checkpoint_summaries()
    for name, table in report_tables(p).items():
        order = report_order(name)
        (table.orderBy(*order) if order else table).write.mode("overwrite").saveAsTable(f"{database}.{name}")
