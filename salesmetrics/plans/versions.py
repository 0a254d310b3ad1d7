"""Successive reports in one store, each published whole.

A run first writes its tables to a folder of its own. Then it adds one record to the store's list of
publications, a single small file, and only that makes the report visible. Readers go by the list: during a
run, or after one that broke off, they see the reports published before. Publishing a version again replaces
it, and every other version stays as it is. One run publishes at a time.

    store/tables/<version>-<run>/<table>
    store/published
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmetrics.operators.base import PreparedSales
from salesmetrics.plans.report import write_report

PUBLISHED = "version int, publication long, folder string, position int, table_name string, row_count long"


class NoSuchVersion(LookupError):
    """Nothing was published under that version, or nothing at all."""


def published_versions(spark: SparkSession, store: str) -> DataFrame:
    """(version, publication, folder, position, table_name, row_count): the tables of every version that is in force."""
    try:
        listed = spark.read.schema(PUBLISHED).parquet(f"{store.rstrip('/')}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], PUBLISHED)
    newest = listed.groupBy("version").agg(F.max("publication").alias("publication"))
    return listed.join(newest, ["version", "publication"]).select(*listed.columns)


def publish_report(spark: SparkSession, p: PreparedSales, store: str, version: int) -> DataFrame:
    """Write the twelve report tables and make them ``version`` of the store; return the manifest.

    Fails before it writes anything when there are no operations.
    """
    folder = f"{version}-{uuid.uuid4().hex}"
    manifest = write_report(spark, p, f"{store.rstrip('/')}/tables/{folder}")
    last = published_versions(spark, store).agg(F.max("publication")).first()[0]
    record = manifest.select(
        F.lit(version).alias("version"), F.lit((last or 0) + 1).cast("long").alias("publication"), F.lit(folder).alias("folder"),
        "position", "table_name", "row_count")
    record.coalesce(1).write.mode("append").parquet(f"{store.rstrip('/')}/published")
    return manifest


def read_published(spark: SparkSession, store: str, table: str, version: int | None = None) -> DataFrame:
    """A report table of ``version``, or of the newest one."""
    held = published_versions(spark, store).where(F.col("table_name") == table)
    found = (held if version is None else held.where(F.col("version") == version)).orderBy(F.desc("version")).first()
    if found is None:
        raise NoSuchVersion(f"{store} has no published {table}" + ("" if version is None else f" of version {version}"))
    return spark.read.parquet(f"{store.rstrip('/')}/tables/{found['folder']}/{table}")
