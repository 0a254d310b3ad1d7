"""The three raw inputs of a report run, read as Parquet files or catalog tables.

``operations`` holds one row per transaction line of an upload,
``seller_sites`` the location sheet and ``seller_budgets`` the budget sheet.
Required columns are checked by name, exactly and case-sensitively, while
the plan is built, so a bad input fails before any data is scanned.  Extra
columns pass through.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

REQUIRED_COLUMNS: dict[str, list[str]] = {
    "operations": ["op_ts", "seller", "revenue", "customer_no", "guide"],
    "seller_sites": ["row_ord", "seller_label", "city", "region"],
    "seller_budgets": ["row_ord", "seller_label", "budget"],
}

INPUT_TABLES = ("operations", "seller_sites", "seller_budgets")


class MissingColumnsError(ValueError):
    """Inputs lack columns that the job needs."""


def check_columns(tables: dict[str, DataFrame], needed: dict[str, list[str]] = REQUIRED_COLUMNS) -> None:
    """Compare the schemas of all ``tables`` with what is ``needed`` and report every gap in one error."""
    gaps = []
    for name, df in tables.items():
        if gone := [c for c in needed[name] if c not in df.columns]:
            gaps.append(f"{name} has no {', '.join(gone)} (it has {', '.join(df.columns) or 'no columns'})")
    if gaps:
        raise MissingColumnsError("; ".join(gaps))


@dataclass(frozen=True)
class SalesInputs:
    """The three inputs of one report run."""

    operations: DataFrame
    sites: DataFrame
    budgets: DataFrame

    def validated(self) -> "SalesInputs":
        check_columns({"operations": self.operations, "seller_sites": self.sites, "seller_budgets": self.budgets})
        return self


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; fail with the path when it does not exist."""
    path = os.path.join(data_dir, f"{name}.parquet")
    if "://" not in path and not os.path.exists(path):
        raise FileNotFoundError(f"Input table not found: {path}")
    return spark.read.parquet(path)


def read_inputs(spark: SparkSession, data_dir: str) -> SalesInputs:
    """Read and validate the three inputs stored as Parquet under ``data_dir``."""
    return SalesInputs(
        operations=read_table(spark, data_dir, "operations"),
        sites=read_table(spark, data_dir, "seller_sites"),
        budgets=read_table(spark, data_dir, "seller_budgets"),
    ).validated()


def read_catalog_inputs(spark: SparkSession, database: str) -> SalesInputs:
    """Read and validate the three inputs stored as tables of ``database``."""
    return SalesInputs(*(spark.table(f"{database}.{name}") for name in INPUT_TABLES)).validated()
