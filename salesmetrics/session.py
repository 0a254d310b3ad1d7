"""Session settings and the shared work folder.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
Only a local session without one gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Workbook files travel to Python workers whole; keep Arrow batches small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.master(master).config(
        "spark.sql.shuffle.partitions", str(shuffle_partitions)
    )
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a new one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder every executor can reach; "
            "jobs write their tables there."
        )
    folder = tempfile.mkdtemp(prefix="salesmetrics-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return _join(root, "salesmetrics", job, uuid.uuid4().hex)


def shared_dir(spark: SparkSession, name: str) -> str:
    """The folder of that name that all runs share, under the checkpoint folder."""
    return _join(checkpoint_root(spark), "salesmetrics", name)


def _join(root: str, *parts: str) -> str:
    if "://" in root or root.startswith("file:"):
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as a table in a new folder under the checkpoint folder and read it back.

    This cuts the lineage: later reads, and recovery after a lost executor,
    start from the saved table, not from the inputs that built it.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_by(df: DataFrame, column: str, job: str) -> DataFrame:
    """As :func:`saved`, in as many buckets of ``column`` as shuffles have partitions.

    Joins and groups by that column then read the rows where they lie, without a shuffle.
    """
    spark, name = df.sparkSession, f"{job}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").bucketBy(buckets, column).option("path", work_dir(spark, job)).saveAsTable(name)
    found = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # from the catalog; the files stay
    return found
