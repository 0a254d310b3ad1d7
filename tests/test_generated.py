"""Randomly generated small inputs with odd rows, checked against DuckDB for many jobs.

All names, amounts and dates are made up for the test.
"""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import diff, duck_connection, run_duck, spark_pandas
from salesmetrics import queries as q
from salesmetrics.operators.duckdb_sql import SQL_BY_TABLE

SELLER_SPELLINGS = [
    "Ana Ruiz", "ANA RUIZ", "  ana   ruiz ", "Ana\tRuiz", "Ana Ruiz", "Ána Ruiz",
    "Raul Soto Lara", "raul soto lara", "Eva Diaz", "eva díaz", None, "", "   ", "Zoe",
]
AMOUNTS = ["100", "-40", " 12.50 ", "0", "abc", None, "", "1,000.00", "$5", "7.", ".25", "3e2", "N/D", "99.99"]
SITE_LABELS = ["001 Ana Ruiz", "  02ANA RUIZ ", "003 Raul Soto Lara", "004 Eva Díaz", "005 Eva Diaz", None, "", "006 Zoe"]
BUDGET_LABELS = ["RUIZ ANA", "Ruiz  Ana", "SOTO LARA RAUL", "LARA RAUL SOTO", "DIAZ EVA", "ZOE", None]
BUDGETS = ["1000", "0", "pendiente", "-5", None, "2,000", "500.5"]

JOBS = [
    "merged_base", "monthly_total", "monthly_region", "monthly_city", "monthly_seller", "quarterly_total",
    "quarterly_region", "quarterly_seller", "projection_total", "budget_compliance", "seller_portfolio",
    "customer_rank", "high_value_customers", "reactivate_customers", "reactivation_by_month_end",
    "compliance_by_month_end", "seller_month_gaps", "unmatched_sellers", "budget_quality", "site_conflicts",
    "refunds_by_seller", "seller_name_variants", "customer_multi_seller", "operations_latest_upload",
]


def _make(folder: str, seed: int) -> None:
    rng = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    ops = []
    loaded = {f: start + dt.timedelta(days=rng.randint(500, 520)) for f in range(4)}
    for i in range(rng.randint(40, 160)):
        f = rng.randint(0, 3)
        ts = start + dt.timedelta(days=rng.randint(0, 500), hours=rng.choice([0, 0, 9, 23]), minutes=rng.choice([0, 59]))
        row = (
            f"bd_{f}.xlsx", i + 2, ts, rng.choice(SELLER_SPELLINGS), rng.choice(AMOUNTS),
            rng.choice([None, 1, 2, 3, 4, 5, 6, 7]), rng.choice([None, "G1", "G2", f"G{i}"]), loaded[f], None,
        )
        ops.append(row)
        if rng.random() < 0.1:
            ops.append(row)  # an exact repeat within the load
        if f == 0:
            # file 0 is loaded again later, some amounts corrected
            ops.append(row[:4] + (rng.choice(AMOUNTS),) + row[5:7] + (loaded[0] + dt.timedelta(days=3), None))
    cols = ["file_name", "row_num", "op_ts", "seller", "revenue", "customer_no", "guide", "loaded_at", "notes"]
    types = [pa.string(), pa.int64(), pa.timestamp("us"), pa.string(), pa.string(), pa.int64(), pa.string(),
             pa.timestamp("us"), pa.string()]
    table = pa.table({c: pa.array([r[i] for r in ops], type=t) for i, (c, t) in enumerate(zip(cols, types))})
    pq.write_table(table, os.path.join(folder, "operations.parquet"))
    sites = [(i + 1, rng.choice(SITE_LABELS), rng.choice(["Merida", "Leon", None, "LEON"]), rng.choice(["Sur", "Centro", None, "Sur "]))
             for i in range(rng.randint(3, 12))]
    pq.write_table(pa.table({"row_ord": [s[0] for s in sites], "seller_label": [s[1] for s in sites],
                             "city": [s[2] for s in sites], "region": [s[3] for s in sites]}),
                   os.path.join(folder, "seller_sites.parquet"))
    budgets = [(i + 1, rng.choice(BUDGET_LABELS), rng.choice(BUDGETS)) for i in range(rng.randint(2, 10))]
    pq.write_table(pa.table({"row_ord": [b[0] for b in budgets], "seller_label": [b[1] for b in budgets],
                             "budget": [b[2] for b in budgets]}),
                   os.path.join(folder, "seller_budgets.parquet"))


@pytest.fixture(scope="module", params=[1, 2, 3])
def generated(request, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp(f"generated-{request.param}"))
    _make(folder, request.param)
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_generated_inputs_match_duckdb(spark, generated, name):
    problem = diff(spark_pandas(getattr(q, name)(spark, generated)), run_duck(duck_connection(generated), SQL_BY_TABLE[name]))
    assert problem is None, problem
