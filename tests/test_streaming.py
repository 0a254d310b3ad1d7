"""Streaming jobs over files landed by the test: the final tables equal the batch ones."""

import pytest
from pyspark.sql import functions as F

from compare import diff, spark_pandas
from fixtures import edge_inputs
from salesmetrics.operators import revenue
from salesmetrics.operators.base import enriched_base, prepare_sales
from salesmetrics.session import work_dir


@pytest.fixture(scope="module")
def landed(spark):
    """The edge fixture in two arrivals; the second brings rows for months the first already had."""
    inputs = edge_inputs(spark, partitions=1)
    ops = inputs.operations.withColumn("_i", F.monotonically_increasing_id())
    root = work_dir(spark, "stream_test")
    first = ops.where(F.col("_i") % 2 == 0).drop("_i")
    second = ops.where(F.col("_i") % 2 == 1).drop("_i")
    return inputs, root, [first, second]


def test_refresh_keeps_the_newest_load_of_a_file_whole(spark):
    """A load in two batches, one of them replayed, then a late older load; the file name looks like a number."""
    from salesmetrics.streaming.file_refresh import apply_loads, read_refreshed_base

    inputs = edge_inputs(spark, partitions=1)
    one_file = inputs.operations.where(F.col("file_name") == "file_0.xlsx").withColumn("file_name", F.lit("0042"))
    newer = one_file.withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 5 DAYS")).withColumn("revenue", F.lit("1"))
    parts = newer.where(F.col("row_num") < 8), newer.where(F.col("row_num") >= 8)
    table = work_dir(spark, "refresh_test")
    for batch_id, part in ((0, parts[0]), (1, parts[1]), (1, parts[1]), (2, one_file)):
        apply_loads(part, inputs.sites, inputs.budgets, table, batch_id)
    got = read_refreshed_base(spark, table, enriched_base(prepare_sales(inputs)).schema).collect()
    assert parts[0].count() and parts[1].count()
    assert sorted(r["row_num"] for r in got) == sorted(r["row_num"] for r in newer.select("row_num").distinct().collect())
    assert {(r["file_name"], r["revenue"]) for r in got} == {("0042", 1.0)}
