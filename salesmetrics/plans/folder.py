"""One report over a whole folder of uploaded workbooks.

The sheets of all accepted workbooks are stacked by file name and row, and reported on together. So the first row
of a seller over all files gives its location or budget, whenever the files arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmetrics.operators.base import prepare_sales
from salesmetrics.plans.report import write_report
from salesmetrics.session import saved
from salesmetrics.sources import workbooks
from salesmetrics.sources.tables import SalesInputs


def stacked_inputs(records: DataFrame) -> SalesInputs:
    """The three report inputs over all accepted files of a decoded record stream."""
    place = F.struct("file_name", "row_num")  # orders rows as the stack does, without numbering them
    return SalesInputs(
        operations=workbooks.operation_rows(records),
        sites=workbooks.site_rows(records).select(place.alias("row_ord"), "seller_label", "city", "region"),
        budgets=workbooks.budget_rows(records).select(place.alias("row_ord"), "seller_label", "budget"),
    )


def write_folder_report(spark: SparkSession, folder: str, out_dir: str, replace: bool = False) -> DataFrame:
    """Write the twelve report tables over the workbooks in ``folder``; return the manifest.

    Files that cannot be used are listed with their reason in ``out_dir/_rejects`` and change nothing else.
    Each file is decoded once.
    """
    records = saved(workbooks.decode_workbooks(workbooks.read_folder(spark, folder)), "workbook_records")
    workbooks.rejects(records).write.mode("overwrite" if replace else "errorifexists").parquet(out_dir.rstrip("/") + "/_rejects")
    return write_report(spark, prepare_sales(stacked_inputs(records)), out_dir, replace=replace)
