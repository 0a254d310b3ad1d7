"""Report runs against brute-force versions of themselves."""

import os

import pytest
from pyspark.sql import functions as F

from compare import diff, spark_pandas
from test_plans import plan
from salesmetrics.operators.base import enriched_base, prepare_sales
from salesmetrics.plans import per_file
from salesmetrics.plans.report import REPORT_TABLES, report_tables, write_report
from salesmetrics.session import work_dir
from salesmetrics.sources import workbooks
from salesmetrics.sources.tables import SalesInputs, read_inputs


def test_shuffle_join_fallback_gives_the_same_base(spark, sf0001):
    inputs = read_inputs(spark, sf0001)
    broadcast = spark_pandas(enriched_base(prepare_sales(inputs)))
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        shuffled = enriched_base(prepare_sales(inputs, broadcast_rows=0))
        text = plan(shuffled)
        assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text
        assert diff(broadcast, spark_pandas(shuffled), rel=0) is None
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_manifest_counts_match_the_tables(spark, sf0001):
    p = prepare_sales(read_inputs(spark, sf0001))
    manifest = write_report(spark, p, work_dir(spark, "manifest_test")).orderBy("position").collect()
    assert [r["table_name"] for r in manifest] == [n for n, _ in REPORT_TABLES]
    fresh = prepare_sales(read_inputs(spark, sf0001))
    assert [r["row_count"] for r in manifest] == [df.count() for df in report_tables(fresh).values()]


def test_report_rerun_replaces_output(spark, sf0001):
    p = prepare_sales(read_inputs(spark, sf0001))
    out = work_dir(spark, "rerun_test")
    first = {r["table_name"]: r["row_count"] for r in write_report(spark, p, out).collect()}
    with pytest.raises(Exception):
        write_report(spark, prepare_sales(read_inputs(spark, sf0001)), out)  # existing output is kept
    again = write_report(spark, prepare_sales(read_inputs(spark, sf0001)), out, replace=True).collect()
    assert first == {r["table_name"]: r["row_count"] for r in again}
    assert spark.read.parquet(out + "/monthly_total").count() == first["monthly_total"]


def test_per_file_report_equals_one_run_per_file(spark, sf0001):
    wb = spark.read.parquet(os.path.join(sf0001, "workbooks.parquet"))
    records = workbooks.decode_workbooks(wb).cache()
    got = {
        (r["file_name"], r["table_name"]): r["row_count"]
        for r in per_file.write_per_file_reports(spark, records, work_dir(spark, "per_file_test")).collect()
    }
    inputs = per_file.workbook_inputs(records)
    files = [r["file_name"] for r in records.where("record = 'file' AND accepted").collect()]
    assert files
    for f in files:
        one = SalesInputs(
            inputs.operations.where(F.col("file_name") == f),
            inputs.sites.where(F.col("file_name") == f).drop("file_name"),
            inputs.budgets.where(F.col("file_name") == f).drop("file_name"),
        )
        for name, df in report_tables(prepare_sales(one)).items():
            assert got[(f, name)] == df.count(), (f, name)
