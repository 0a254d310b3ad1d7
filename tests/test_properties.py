"""Laws the report must obey whatever the data and its partitioning."""


import pytest
from pyspark.sql import functions as F

from compare import diff, spark_pandas
from fixtures import edge_inputs
from salesmetrics import queries as q
from salesmetrics.operators import approx, concentration, revenue
from salesmetrics.operators.base import enriched_base, prepare_sales
from salesmetrics.sources.tables import SalesInputs, read_inputs


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return read_inputs(spark, sf001)


def test_base_keeps_every_transaction(inputs):
    assert enriched_base(prepare_sales(inputs)).count() == inputs.operations.count()


def test_totals_agree(inputs):
    p = prepare_sales(inputs)
    monthly = revenue.monthly_total(p).agg(F.sum("monthly_revenue")).first()[0]
    quarterly = revenue.quarterly_total(p).agg(F.sum("quarterly_revenue")).first()[0]
    from salesmetrics.operators.projection import projection_total

    acc = projection_total(p).first()["accumulated_revenue"]
    assert monthly == pytest.approx(acc, rel=1e-12) and quarterly == pytest.approx(acc, rel=1e-12)


def test_repartitioning_changes_nothing(spark, inputs):
    a = prepare_sales(inputs)
    b = prepare_sales(SalesInputs(inputs.operations.repartition(13), inputs.sites.repartition(3), inputs.budgets.repartition(2)))
    for build in (revenue.monthly_seller, concentration.seller_portfolio):
        assert diff(spark_pandas(build(a)), spark_pandas(build(b)), rel=0) is None


def test_hhi_between_zero_and_one_without_refunds(spark, inputs):
    ops = inputs.operations.where(~F.trim("revenue").startswith("-"))
    p = prepare_sales(SalesInputs(ops, inputs.sites, inputs.budgets))
    h = [r["hhi"] for r in concentration.seller_hhi(p).collect() if r["hhi"] is not None]
    assert h and all(0 <= x <= 1 + 1e-12 for x in h)


def test_approximations_within_their_bounds(spark, sf001):
    exact = {r["seller_key"]: r["unique_customers"] for r in q.portfolio_size(spark, sf001).collect()}
    for r in q.approx_portfolio_size(spark, sf001).collect():
        e = exact[r["seller_key"]] or 0
        assert abs(r["approx_customers"] - e) <= 0.05 * e
    values = {}
    for r in q.seller_customer_revenue(spark, sf001).collect():
        values.setdefault(r["seller_key"], []).append(r["customer_revenue"])
    for r in q.approx_high_value_threshold(spark, sf001).collect():
        v = sorted(values[r["seller_key"]])
        n = len(v)
        import math

        lo, hi = v[math.floor(0.79 * (n - 1))], v[math.ceil(0.81 * (n - 1))]
        assert r["customers"] == n and lo <= r["approx_threshold"] <= hi


def test_edge_fixture_in_one_or_many_partitions(spark):
    one = prepare_sales(edge_inputs(spark, partitions=1))
    many = prepare_sales(edge_inputs(spark, partitions=8))
    assert diff(spark_pandas(concentration.seller_portfolio(one)), spark_pandas(concentration.seller_portfolio(many)), rel=0) is None


def test_latest_upload_keeps_one_row_per_line(spark, sf001):
    latest = q.operations_latest_upload(spark, sf001)
    assert latest.count() == latest.select("file_name", "row_num").distinct().count()
