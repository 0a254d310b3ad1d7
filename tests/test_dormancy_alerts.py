"""Alerts from arriving transactions against a plain reading of their definition, on made-up purchases."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from salesmetrics.operators.past_standing import customers_above, weight_before
from salesmetrics.session import work_dir
from salesmetrics.streaming.dormancy_alerts import DormancyAlerts, start_dormancy_alerts

SCHEMA = "op_ts timestamp_ntz, seller string, revenue string, customer_no long"
WAIT = dt.timedelta(days=30)


def made_up_rows(rng, count):
    """Purchases on whole days, so that many gaps last exactly 30 days and many totals are equal."""
    return [(dt.datetime(2025, 1, 1) + dt.timedelta(days=rng.randrange(250)), rng.choice(["Ana Ruiz", " ana  ruiz", "Ana Ruiz", "Luz Gil", None]),
             rng.choice(["10", "10", "-10", "2.5", "n/a", None]), rng.choice([None, *range(1, 13)])) for _ in range(count)]


def plain_alerts(rows):
    pairs = defaultdict(lambda: defaultdict(Decimal))
    for at, seller, revenue, customer in rows:
        if customer is not None:
            key = "NAN" if seller is None else " ".join(seller.split()).upper()
            pairs[key, customer][at] += Decimal(revenue) if revenue not in ("n/a", None) else 0
    latest, out = max(r[0] for r in rows), {}
    for (seller, customer), times in pairs.items():
        for t in times:
            later = [u for u in times if u > t]
            if t + WAIT <= latest and not any(u <= t + WAIT for u in later):
                totals = {c: sum(a for u, a in ts.items() if u <= t + WAIT) for (s, c), ts in pairs.items() if s == seller and min(ts) <= t + WAIT}
                place, ordered = Decimal("0.8") * (len(totals) - 1), sorted(totals.values())
                low = int(place)
                limit = ordered[low] + (place - low) * (ordered[min(low + 1, len(ordered) - 1)] - ordered[low])
                out[seller, customer, t] = (t + WAIT, min(later, default=None), float(totals[customer]), totals[customer] >= limit)
    return out


def found(state):
    rows = state.alerts().collect()
    assert len({r[:3] for r in rows}) == len(rows)
    return {tuple(r[:3]): tuple(r[3:]) for r in rows}


def test_alerts_in_any_order_of_arrival(spark):
    rng = random.Random(5)
    rows, state = made_up_rows(rng, 240), DormancyAlerts(spark, work_dir(spark, "alerts_test"))
    for batch in range(4):
        part = spark.createDataFrame(rows[60 * batch:60 * batch + 60], SCHEMA)
        state.apply(part, batch)
        if batch == 2:
            state.apply(part, batch)  # a batch that is run again raises nothing twice
        assert found(state) == plain_alerts(rows[:60 * batch + 60]), batch
    history = defaultdict(list)
    for r in sorted(state.changes().collect(), key=lambda r: r.batch):
        history[tuple(r[:3])].append(r.change)
    assert any("withdrawn" in h for h in history.values())
    for changes in history.values():
        raised = [c for c in changes if c != "returned"]
        assert raised == [("raised", "withdrawn")[n % 2] for n in range(len(raised))]


def test_stream_resumes(spark):
    rows, root = made_up_rows(random.Random(6), 90), work_dir(spark, "alerts_test")
    state = DormancyAlerts(spark, f"{root}/state")
    for n in range(2):
        df = spark.createDataFrame(rows[45 * n:45 * n + 45], SCHEMA)
        df.coalesce(1).write.parquet(f"{root}/landing/{n}")
        query = start_dormancy_alerts(spark, f"{root}/landing", df.schema, state, f"{root}/checkpoint")
        query.awaitTermination()
        assert query.exception() is None
    assert state.applied() == 2
    assert found(state) == plain_alerts(rows)


def test_nothing_bought_yet(spark):
    state = DormancyAlerts(spark, work_dir(spark, "alerts_test"))
    assert found(state) == {}
    state.apply(spark.createDataFrame([(dt.datetime(2025, 1, 1), "Ana", "1", None)], SCHEMA), 0)
    assert found(state) == {}


@pytest.mark.parametrize("size", [0, 1, 2, 7, 64, 301])
def test_weight_before(size):
    rng = np.random.default_rng(size)
    places, weights = rng.permutation(size), rng.integers(-1, 2, size)
    assert weight_before(places, weights).tolist() == [int(weights[:i][places[:i] < places[i]].sum()) for i in range(size)]


@pytest.mark.parametrize("block_rows", [9, 1000])
def test_customers_above_over_blocks(spark, block_rows):
    rng = random.Random(block_rows)

    def some(count):
        return [(rng.choice("aaab"), n, rng.randrange(12), rng.randrange(9)) for n in range(count)]

    changes, asked = [(*r, rng.choice([1, -1])) for r in some(150)], [*some(40), ("a", 99, 6, None), ("c", 99, 6, 1)]
    got = customers_above(spark.createDataFrame(changes, "seller_key string, customer_no long, at int, value int, weight int"),
                          spark.createDataFrame(asked, "seller_key string, customer_no long, at int, value int"), block_rows)
    want = [(*q, sum(w for s, _, at, v, w in changes if s == q[0] and at <= q[2] and (q[3] is None or v > q[3]))) for q in asked]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_tasks_follow_the_number_of_rows(spark):
    """Else each task would hold more as history grows."""
    changes = spark.range(400).selectExpr("'a' AS seller_key", "id AS customer_no", "int(id) AS at", "int(id % 7) AS value", "1 AS weight")
    counted = customers_above(changes, changes.drop("weight"), 50)
    assert counted.rdd.getNumPartitions() == 800 // 50 + 1
