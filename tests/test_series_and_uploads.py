"""Jobs over histories of uploads and months, against plain Python versions that follow the definitions.

All rows are made up for the tests.
"""

import datetime as dt
import itertools
import math
import os
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from salesmetrics.operators import active, branch_lists, name_match, series, top_summary
from salesmetrics.operators.base import prepare_sales
from salesmetrics.plans import versions
from salesmetrics.session import work_dir
from salesmetrics.sources.tables import SalesInputs


def operations(spark, rows):
    """Rows of (op_ts, seller, revenue, customer_no)."""
    return spark.createDataFrame([(*r, "g") for r in rows], "op_ts timestamp_ntz, seller string, revenue string, customer_no long, guide string")


def prepared(spark, rows, sites=()):
    sheet = spark.createDataFrame([(i, *s) for i, s in enumerate(sites)], "row_ord long, seller_label string, city string, region string")
    return prepare_sales(SalesInputs(operations(spark, rows).repartition(3), sheet, sheet.select("row_ord", "seller_label", F.lit("1").alias("budget"))))


def month(t):
    return f"{t:%Y-%m}"


def test_active_customers(spark):
    rng = random.Random(4)
    start = dt.datetime(2023, 1, 1)
    rows = [(start + dt.timedelta(days=rng.randrange(900)), rng.choice(["Ana Ruiz", "ana  ruiz", "Luis Paz", "Eva Sol", None]), "1", rng.choice([None, *range(9)]))
            for _ in range(150)]
    sites = [("1 Ana Ruiz", "León", "Centro"), ("2 Luis Paz", None, "Centro"), ("3 Eva Sol", "León", "Sur")]
    place = {s.split(" ", 1)[1].upper(): (region, city) for s, city, region in sites}
    seen = defaultdict(set)
    for t, seller, _, customer in rows:
        key = " ".join(seller.upper().split()) if seller else "NAN"
        region, city = place.get(key, (None, None))
        groups = [("total", None, None, None), *([("region", region, None, None)] if region else []),
                  *([("city", region, city, None), ("seller", region, city, key)] if region and city else [])]
        for g in groups:
            seen[g, t.year * 12 + t.month - 1].add(customer)
    want = {(g[0], f"{m // 12}-{m % 12 + 1:02}", *g[1:], len(own - {None}), len(set().union(*(seen.get((g, k), set()) for k in range(m - 11, m + 1))) - {None}))
            for (g, m), own in [*seen.items()]}
    got = active.active_customers(prepared(spark, rows, sites)).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def every_cut(n, shortest):
    for cuts in range(n // shortest):
        for places in itertools.combinations(range(1, n), cuts):
            if all(b - a >= shortest for a, b in zip((0, *places), (*places, n), strict=True)):
                yield places


def test_cheapest_cuts_equal_trying_all():
    rng = random.Random(7)
    for _ in range(150):
        values = [rng.choice([0, 1, 5, 5, 90]) * rng.choice([1, 1, 10]) for _ in range(rng.randrange(0, 13))]
        n, best = len(values), None
        step = Fraction(sum((b - a) ** 2 for a, b in zip(values, values[1:], strict=False)), max(n - 1, 1))
        for places in every_cut(n, 3) if n > 2 else ():
            parts = [values[a:b] for a, b in zip((0, *places), (*places, n), strict=True)]
            cost = sum(sum((x - Fraction(sum(p), len(p))) ** 2 for x in p) for p in parts) + Fraction(math.log(n)) * step * len(places)
            best = min(best or (cost, len(places), places), (cost, len(places), places))
        assert series.cheapest_cuts(values) == (best[2] if best else ())
        assert series.cheapest_cuts([2 * v for v in values]) == series.cheapest_cuts(values)


def test_breaks_and_ranges_of_sellers(spark):
    months = [dt.datetime(2023 + m // 12, m % 12 + 1, 3) for m in range(18)]
    rows = [(t, "Ana Ruiz", str(100 + i % 2 if i < 9 else 400 + i % 2), 1) for i, t in enumerate(months)]
    rows += [(t, "Luis Paz", "0.1", 1) for t in months] + [(months[0], "Eva Sol", "7", 1)]
    p = prepared(spark, rows)
    assert [tuple(r) for r in series.revenue_trend_breaks(p).collect()] == [("ANA RUIZ", "2023-10", (5 * 100 + 4 * 101) / 9, (5 * 401 + 4 * 400) / 9)]
    ranges = {r.seller_key: tuple(r)[1:] for r in series.projection_ranges(p).collect()}
    assert ranges["EVA SOL"] == (1, 84.0, 84.0, 84.0) and ranges["LUIS PAZ"] == (18, 1.2, 1.2, 1.2)
    assert ranges["ANA RUIZ"][2] < ranges["ANA RUIZ"][1] < ranges["ANA RUIZ"][3]


def test_ranges_hold_their_share_of_all_redraws(spark):
    """Every possible redraw of five months is counted."""
    rng = random.Random(5)
    sellers = {f"S{i}": [rng.choice([1, 1, 2, 30, 200]) * rng.randrange(1, 9) for _ in range(5)] for i in range(12)}
    rows = [(dt.datetime(2024, m + 1, 1), s, str(v), 1) for s, own in sellers.items() for m, v in enumerate(own)]
    for r in series.projection_ranges(prepared(spark, rows)).collect():
        drawn = [sum(x) / 5 * 12 for x in itertools.product(sellers[r.seller_key], repeat=5)]
        share = lambda test: sum(map(test, drawn)) / len(drawn)
        assert share(lambda x: x < r.projection_low - 1e-6) <= 0.07 and share(lambda x: x <= r.projection_low + 1e-6) >= 0.03
        assert share(lambda x: x < r.projection_high - 1e-6) <= 0.97 and share(lambda x: x <= r.projection_high + 1e-6) >= 0.93


def distance(a, b):
    row = [*range(len(b) + 1)]
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_similar_names_equal_comparing_all(spark, edits):
    rng = random.Random(edits)
    names = sorted({"".join(rng.choice("ÁBé ") for _ in range(rng.randrange(0, 9))) for _ in range(250)})
    asked, known = names[::2] + [None, names[0]], names[1::2] + [None]
    got = name_match.similar_names(*(spark.createDataFrame([(n,) for n in x], "name string") for x in (asked, known)), edits).collect()
    want = {(a, b, d) for a in {*asked} - {None} for b in {*known} - {None} if (d := distance(a, b)) <= edits}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_branch_lists(spark):
    day = dt.datetime(2025, 3, 4)
    typed = [("dd/MM/yyyy", " 04/03/2025 ", day), ("MM/dd/yyyy", "03/04/2025", day), ("yyyy-MM-dd", "2025-03-04", day),
             ("dd.MM.yyyy HH:mm", "04.03.2025 09:30", day.replace(hour=9, minute=30)), ("dd/MM/yyyy", "31/02/2025", None), ("dd/MM/yyyy", "4/3/2025", None),
             ("dd/MM/yyyy", "2025-03-04", None), ("dd.MM.yyyy HH:mm", "04.03.2025 24:30", None), ("yyyy-MM-dd", "", None), ("yyyy-MM-dd", None, None), (None, "2025-03-04", None)]
    sellers = ["Ana Ruiz", "ana  riz", "Anna Ruis", "Ana Ruix", "Pepe Sol", "Pepa Sol", "Pepi Sol", None, "Nobody"]
    lists = spark.createDataFrame([(i, f, d, sellers[i % len(sellers)], "7", 1) for i, (f, d, _) in enumerate(typed)],
                                  "line_id long, date_format string, op_date string, seller string, revenue string, customer_no long")
    sites = spark.createDataFrame([(2, "01 Ana Ruiz", "León", "Sur"), (1, "ANA RUIZ", None, "Centro"), (3, "3 Pepe Sol", "A", "B"), (4, "4Pepa Sol", "C", "D")],
                                  "row_ord long, seller_label string, city string, region string")
    got = {r.line_id: r for r in branch_lists.branch_sales_intake(lists, sites).collect()}
    assert [got[i].op_ts for i in range(len(typed))] == [t for *_, t in typed]
    assert [(got[i].matched_key, got[i].edits, got[i].region) for i in range(9)] == [
        ("ANA RUIZ", 0, "Centro"), ("ANA RUIZ", 1, "Centro"), ("ANA RUIZ", 2, "Centro"), ("ANA RUIZ", 1, "Centro"), ("PEPE SOL", 0, "B"), ("PEPA SOL", 0, "D"),
        (None, None, None), (None, None, None), (None, None, None)]
    assert {r.line_id for r in branch_lists.doubtful(branch_lists.branch_sales_intake(lists, sites)).collect()} == {4, 5, 6, 7, 8, 9, 10}


@pytest.mark.parametrize("refunds", [0.0, 0.05, 0.49])
def test_top_customers_within_their_error(spark, refunds):
    rng = random.Random(9)
    rows = []
    for seller, customers in (("Big One", 6000), ("Small", 3), ("Even", 3000)):
        for _ in range(20000 if customers > 3 else 9):
            c = rng.randrange(customers) if seller == "Even" else min(int(rng.paretovariate(0.7)), customers)
            rows.append((dt.datetime(2024, 1, 1), seller, f"{rng.randrange(1, 90) * (-1 if rng.random() < refunds else 1)}", c))
    true = defaultdict(lambda: defaultdict(int))
    for _, seller, amount, c in rows:
        true[seller.upper()][c] += int(amount)
    got = defaultdict(dict)
    for r in top_summary.top_from_summaries(prepared(spark, rows), size=1000).collect():
        got[r.seller_key][r.customer_no] = r.approx_revenue
    for seller, own in true.items():
        room = 0.01 * sum(v for v in own.values() if v > 0)
        fifth = sorted(own.values(), reverse=True)[:5][-1]
        assert len(got[seller]) == min(5, len(own))
        assert all(own[c] >= fifth - room and abs(own[c] - v) <= room for c, v in got[seller].items())


def test_summaries_of_few_customers_send_no_customer_rows(spark):
    rows = [(dt.datetime(2024, 1, 1), "A", str(i), i) for i in range(50)]
    summary = top_summary.customer_summaries(prepared(spark, rows), size=10).collect()
    assert len(summary) == 1 and len(summary[0].customers) <= 8 * 20


def test_readers_see_whole_versions(spark, monkeypatch):
    """With reports of two tables, which break off after the first one when told to."""
    store, breaks = work_dir(spark, "versions_test"), []

    def write_report(spark, p, folder):
        for name in ("monthly_total", "monthly_region"):
            spark.range(p).write.parquet(f"{folder}/{name}")
            if breaks:
                raise OSError("the cluster went away")
        return spark.createDataFrame([(1, "monthly_total", p), (2, "monthly_region", p)], "position int, table_name string, row_count long")

    monkeypatch.setattr(versions, "write_report", write_report)

    def seen(version=None):
        return [versions.read_published(spark, store, name, version).count() for name in ("monthly_total", "monthly_region")]

    with pytest.raises(versions.NoSuchVersion):
        seen()
    versions.publish_report(spark, 5, store, 2024)
    breaks.append(True)
    with pytest.raises(OSError):
        versions.publish_report(spark, 7, store, 2025)
    assert seen() == [5, 5]
    breaks.clear()
    versions.publish_report(spark, 7, store, 2025)
    assert seen() == [7, 7] and seen(2024) == [5, 5]
    versions.publish_report(spark, 3, store, 2024)  # replaces that version alone
    assert seen() == [7, 7] and seen(2024) == [3, 3]
    listed = versions.published_versions(spark, store).collect()
    assert sorted((r.version, r.table_name, r.row_count) for r in listed) == [
        (2024, "monthly_region", 3), (2024, "monthly_total", 3), (2025, "monthly_region", 7), (2025, "monthly_total", 7)]
