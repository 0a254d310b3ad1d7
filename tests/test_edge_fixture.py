"""The 16-row edge fixture: every report table against values worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from fixtures import edge_inputs
from salesmetrics.operators import concentration, projection, reactivation, revenue
from salesmetrics.operators.base import enriched_base, prepare_sales
from salesmetrics.plans.report import report_tables


@pytest.fixture(scope="module")
def p(spark):
    return prepare_sales(edge_inputs(spark))


def rows(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_row_counts(p):
    expected = {
        "merged_base": 16, "monthly_total": 4, "monthly_region": 9, "monthly_city": 8,
        "monthly_seller": 8, "quarterly_total": 3, "quarterly_region": 7, "quarterly_seller": 7,
        "projection_total": 1, "budget_compliance": 4, "seller_portfolio": 4, "reactivate_customers": 6,
    }
    got = {name: df.count() for name, df in report_tables(p).items()}
    assert got == expected


def test_monthly_total_and_breakdowns(p):
    assert rows(revenue.monthly_total(p), "month", "monthly_revenue") == {
        ("2025-01", 660.0), ("2025-02", 150.0), ("2025-04", 20.0), ("2025-07", 900.0),
    }
    total = lambda df: df.agg(F.sum("monthly_revenue")).first()[0]
    assert total(revenue.monthly_total(p)) == 1730
    assert total(revenue.monthly_region(p)) == 1220
    assert total(revenue.monthly_city(p)) == 1140
    assert total(revenue.monthly_seller(p)) == 1140


def test_keys_and_first_dimension_row(p):
    base = enriched_base(p)
    keys = rows(base, "seller_key", "city", "region")
    assert ("LUIS GOMEZ", None, None) in keys  # accent differs from the location sheet
    assert ("NAN", None, None) in keys  # blank seller
    assert ("EVA DIAZ", None, "Sur") in keys  # first location row wins with its null city
    assert ("JUAN PEREZ", "Monterrey", "Norte") in keys


def test_quarterly_growth(p):
    q = {r["quarter"]: r for r in revenue.quarterly_total(p).collect()}
    assert q["2025Q1"]["quarterly_revenue"] == 810 and q["2025Q1"]["growth_pct"] is None
    assert q["2025Q2"]["growth_pct"] == pytest.approx(-97.530864, abs=1e-6)
    assert q["2025Q3"]["growth_pct"] == pytest.approx(4400)
    s = {(r["seller_key"], r["quarter"]): r["growth_pct"] for r in revenue.quarterly_seller(p).collect()}
    assert s[("JUAN PEREZ", "2025Q3")] == pytest.approx(-57.142857, abs=1e-6)
    assert s[("ANA RUIZ", "2025Q3")] == math.inf
    assert s[("RAUL SOTO LARA", "2025Q2")] == pytest.approx(-200)


def test_projection_total(p):
    r = projection.projection_total(p).first()
    assert (r["start_month"], r["end_month"], r["months_with_data"]) == ("2025-01", "2025-07", 4)
    assert (r["accumulated_revenue"], r["avg_monthly_revenue"], r["annual_projection"]) == (1730, 432.5, 5190)


def test_budget_compliance(p):
    c = {r["seller_key"]: r for r in projection.budget_compliance(p).collect()}
    assert set(c) == {"ANA RUIZ", "JUAN PEREZ", "RAUL SOTO LARA", "SOL VEGA"}
    ana, juan, raul, sol = c["ANA RUIZ"], c["JUAN PEREZ"], c["RAUL SOTO LARA"], c["SOL VEGA"]
    assert (ana["accumulated_revenue"], ana["months_with_data"], ana["budget"]) == (100, 2, 0)
    assert ana["pct_budget_compliance"] == math.inf and ana["pct_projected_compliance"] == math.inf
    assert juan["avg_monthly_revenue"] == pytest.approx(333.333333, abs=1e-6)
    assert (juan["annual_projection"], juan["pct_budget_compliance"], juan["pct_projected_compliance"]) == (
        pytest.approx(4000), 50, pytest.approx(200))
    assert raul["budget"] is None and raul["pct_budget_compliance"] is None  # two surnames miss
    assert sol["budget"] is None and sol["annual_projection"] == 480  # unreadable first row wins


def test_seller_portfolio(p):
    s = {r["seller_key"]: r for r in concentration.seller_portfolio(p).collect()}
    juan = s["JUAN PEREZ"]
    assert (juan["unique_customers"], juan["top5_revenue"], juan["pct_top5"], juan["risk"]) == (6, 850, 85, "HIGH")
    assert juan["hhi"] == pytest.approx(0.225)
    ana = s["ANA RUIZ"]
    assert (ana["unique_customers"], ana["top5_revenue"], ana["pct_top5"], ana["risk"]) == (1, 70, 70, "HIGH")
    assert ana["hhi"] == pytest.approx(0.49)
    sol = s["SOL VEGA"]
    assert (sol["unique_customers"], sol["top5_revenue"], sol["hhi"], sol["pct_top5"], sol["risk"]) == (
        None, 0, None, 0, "NORMAL")
    raul = s["RAUL SOTO LARA"]
    assert (raul["unique_customers"], raul["top5_revenue"], raul["hhi"], raul["pct_top5"], raul["risk"]) == (
        2, 0, 0, None, "NORMAL")


def test_reactivate_customers(p):
    got = rows(
        reactivation.reactivate_customers(p),
        "seller_key", "customer_no", "total_revenue", "purchases", "city", "region", "days_since_last_purchase",
    )
    assert got == {
        ("RAUL SOTO LARA", 10, 60.0, 1, "Puebla", "Centro", 207),
        ("JUAN PEREZ", 1, 400.0, 1, "Monterrey", "Norte", 202),
        ("JUAN PEREZ", 2, 200.0, 1, "Monterrey", "Norte", 192),
        ("NAN", 12, 10.0, 1, None, None, 179),
        ("EVA DIAZ", 9, 80.0, 1, None, "Sur", 112),
        ("LUIS GOMEZ", 8, 500.0, 0, None, None, 30),
    }
    # 29 days and 23 hours are not 30 whole days.
    assert ("ANA RUIZ", 7) not in {(r[0], r[1]) for r in got}


def test_high_value_threshold_interpolates(p):
    hv = {(r["seller_key"], r["customer_no"]): r for r in reactivation.high_value_customers(p).collect()}
    assert hv[("RAUL SOTO LARA", 10)]["threshold"] == pytest.approx(36)
    assert hv[("JUAN PEREZ", 2)]["high_value"]  # exactly on the threshold
    assert hv[("EVA DIAZ", 9)]["high_value"]  # a sole customer
