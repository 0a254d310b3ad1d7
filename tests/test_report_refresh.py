"""The incremental report state against rebuilding it from the loads in force, on made-up loads."""

import datetime as dt
import random

from compare import diff, spark_pandas
from fixtures import edge_inputs
from salesmetrics.session import work_dir
from salesmetrics.streaming import report_refresh

SCHEMA = ("file_name string, loaded_at timestamp_ntz, op_ts timestamp_ntz, seller string, revenue string, customer_no long, guide string")


def random_loads(rng, count):
    """Loads of few files, so that most replace one; some arrive late, some again unchanged, some in two parts."""
    files, out, lines = ["a", "b", "c"], [], []
    for n in range(count):
        if not lines or rng.random() < 0.8:
            lines = [(dt.datetime(2025, rng.randrange(1, 5), rng.randrange(1, 28), rng.randrange(24)), rng.choice(["Juan Perez", "juan  perez", "Ana Ruiz", None]),
                      rng.choice(["10", "-3.5", "n/a", "7.25"]), rng.choice([None, 1, 2, 3]), rng.choice(["g", None])) for _ in range(rng.randrange(1, 12))]
        at = dt.datetime(2025, 6, 1) + dt.timedelta(days=rng.choice([n, n, n // 2]))
        name = rng.choice(files)
        if all((name, at) != o[:2] for o in out):
            out.append((name, at, lines))
    return out


def test_half_written_batches_are_not_seen(spark):
    state, sheets = report_refresh.ReportState(spark, work_dir(spark, "refresh_test")), edge_inputs(spark)
    first = spark.createDataFrame([("a", dt.datetime(2025, 6, 1), dt.datetime(2025, 1, 1), "Juan Perez", "10", 1, "g")], SCHEMA)
    state.apply(first, 0)
    assert state.applied() == 1
    write = state._write
    state._write = lambda df, name, batch: write(df, name, batch) if name != "applied" else None
    state.apply(first.replace("a", "b", "file_name"), 1)
    assert state.report(sheets.sites, sheets.budgets, first.schema).seller_month().first().rows == 1
    state._write = write
    state.apply(first.replace("a", "b", "file_name"), 1)
    assert state.report(sheets.sites, sheets.budgets, first.schema).seller_month().first().rows == 2
