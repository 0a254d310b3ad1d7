"""Physical plans: pruned scans, pushed filters, broadcast dimensions, no Python in the KPI path."""

import contextlib
import io

import pytest

from salesmetrics import queries as q
from salesmetrics.streaming.file_refresh import read_refreshed_base

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

KPI_JOBS = [
    "monthly_total", "monthly_region", "monthly_city", "monthly_seller", "quarterly_total", "quarterly_region",
    "quarterly_seller", "projection_total", "budget_compliance", "seller_portfolio", "reactivate_customers",
    "customer_rank", "high_value_customers", "compliance_by_month_end", "merged_base",
]


def plan(df, mode="formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.mark.parametrize("name", KPI_JOBS)
def test_kpis_run_without_python(spark, sf0001, name):
    text = plan(getattr(q, name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES), name


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan(q.monthly_total(spark, sf0001))
    assert "ReadSchema: struct<op_ts:timestamp_ntz,seller:string,revenue:string>" in text


def test_customer_filter_reaches_the_scan(spark, sf0001):
    text = plan(q.seller_customer_revenue(spark, sf0001))
    assert "PushedFilters: [IsNotNull(customer_no)]" in text


def test_dimensions_are_broadcast_to_the_facts(spark, sf0001):
    text = plan(q.merged_base(spark, sf0001))
    assert text.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in text


def test_top_five_is_limited_before_the_shuffle(spark, sf0001):
    text = plan(q.top_customers_per_seller(spark, sf0001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_unpartitioned_growth_window_runs_on_aggregates(spark, sf0001):
    lines = plan(q.quarterly_total(spark, sf0001), "simple").splitlines()
    single = [i for i, ln in enumerate(lines) if "Exchange SinglePartition" in ln]
    assert single, "the growth window over all quarters gathers aggregated rows"
    for i in single:
        assert "HashAggregate" in lines[i + 1]


def test_rank_windows_are_split_by_value_slice(spark, sf0001):
    lines = plan(q.customer_rank(spark, sf0001), "simple").splitlines()
    windows = [ln for ln in lines if "Window [" in ln and "row_number()" in ln]
    assert windows and all("_slice" in ln for ln in windows)


def test_refreshed_base_moves_rows_once(spark, tmp_path):
    columns = "id % 3 AS file_name, id AS row_num, timestamp_ntz'2025-01-01' AS loaded_at, 'x' AS seller".split(", ")
    rows = spark.range(30).selectExpr(*columns)
    rows.write.parquet(f"{tmp_path}/batch=0")
    found = read_refreshed_base(spark, str(tmp_path), rows.schema)
    assert plan(found, "simple").count("Exchange hashpartitioning") == 1 and found.count() == 30
