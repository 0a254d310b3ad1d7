"""Keep the enriched base current per uploaded file: a later load replaces the file whole.

Loads (all rows of one file and load time) arrive as files, and one load may
span several micro-batches. Each micro-batch writes its rows to a folder of its
own batch number, so a replayed batch writes the same folder again. Nothing is
ever replaced by a part of a load. Readers take, per file, the rows of
its latest load, one per sheet row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from salesmetrics.operators.base import enriched_base, prepare_sales
from salesmetrics.session import saved
from salesmetrics.sources.tables import SalesInputs
from salesmetrics.streaming.base_append import read_operations_stream


def apply_loads(batch: DataFrame, sites: DataFrame, budgets: DataFrame, table_dir: str, batch_id: int) -> None:
    """Add one batch of load rows to the base."""
    base = enriched_base(prepare_sales(SalesInputs(batch, sites, budgets)))
    base.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch={batch_id}")


def start_file_refresh(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    sites: DataFrame,
    budgets: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the refresh job; it stops once the loads landed so far are applied."""
    stream = read_operations_stream(spark, landing_dir, schema, files_per_batch)
    return (
        stream.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, bid: apply_loads(df, sites, budgets, table_dir, bid))
        .trigger(availableNow=True)
        .start()
    )


def read_refreshed_base(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The rows of each file's latest load, in the ``schema`` of the base.

    The load times are saved first: Spark then knows their size and, if they are few, moves rows only once, to drop repeats.
    """
    held, key = spark.read.schema(schema).parquet(table_dir), ["row_num", "file_name"]  # numbers sort faster than names
    latest = saved(held.groupBy("file_name").agg(F.max("loaded_at").alias("loaded_at")), "latest_loads")
    return held.join(latest, ["file_name", "loaded_at"]).repartition(*key).dropDuplicates(key).select(schema.names)
