"""Ingest workbook files as they arrive, each exactly once.

New files under the landing folder are picked up by the binary file
source, decoded on the executors and split into accepted transaction rows and
quarantined files.  The source records which files it has handed out in the
checkpoint, so no file is processed twice; each micro-batch writes to folders
named by its batch id, so a replayed batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmetrics.sources import workbooks

# The fixed schema of Spark's binary file source.
BINARY_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def start_workbook_ingest(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the ingest; it stops once the files landed so far are processed."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    files = reader.load(landing_dir).select(workbooks.relative_name(F.col("path"), landing_dir).alias("file_name"), "content")
    records = workbooks.decode_workbooks(files)
    root = out_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            workbooks.operation_rows(batch).write.mode("overwrite").parquet(f"{root}/rows/batch_id={batch_id}")
            workbooks.rejects(batch).write.mode("overwrite").parquet(f"{root}/rejects/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return (
        records.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = workbooks.operation_rows(spark.createDataFrame([], workbooks.RECORD_SCHEMA)).schema
    return spark.read.parquet(out_dir.rstrip("/") + "/rows").select(*schema.fieldNames())


def quarantined_files(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = workbooks.rejects(spark.createDataFrame([], workbooks.RECORD_SCHEMA)).schema
    return spark.read.parquet(out_dir.rstrip("/") + "/rejects").select(*schema.fieldNames())
