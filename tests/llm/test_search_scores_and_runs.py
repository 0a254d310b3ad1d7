"""Ranked search, language-model scores and periodic runs against plain Python versions, on small made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from test_corpus import docs, empty, frame, rows

from salesmetrics.llm import periodic, search

WORD = re.compile("[^\x20\x09-\x0d]+")
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def best(found, items, k):
    """Scores of every document for every item, one by one."""
    held = [(i, Counter(TERM.findall(lower(t)))) for i, t in found]
    n, total = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in TERM.findall(lower(text))}
        scores = [(sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * (10 + 90 * sum(c.values()) * n // total))) for t, w in weights.items() if t in c), i)
                  for i, c in held]
        ranked = sorted(((-s, i is None, i or 0) for s, i in scores if s > 0))[:k]
        out += [(item, rank, None if none else i, -s) for rank, (s, none, i) in enumerate(ranked, 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("leaf,tree", [(64, 1 << 14), (2, 7)])
def test_search_ranks_like_scoring_all(spark, docs, rows, monkeypatch, leaf, tree):
    monkeypatch.setattr(search, "LEAF_DOCS", leaf)
    monkeypatch.setattr(search, "TREE_DOCS", tree)
    words = rows[7][1].split()
    items = [(1, " ".join(words[:9])), (2, "RED1 é!one"), (3, None), (4, ""), (5, "nowhere"), (None, rows[9][1][:300]), (6, "one"), (6, "one")]
    got = search.search(docs, spark.createDataFrame(items, "item_id int, text string"), k=4)
    assert sorted(map(tuple, got.collect()), key=str) == best([(i, t) for i, t, *_ in rows], items, 4)


def test_search_in_several_passes(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_CHARS", 20)
    items = [(n, t) for n, t in enumerate(rows[6][1].split()[:8])]
    got = search.search(docs, spark.createDataFrame(items, "item_id int, text string"), k=3)
    assert sorted(map(tuple, got.collect()), key=str) == best([(i, t) for i, t, *_ in rows], items, 3)


def test_bounds_spare_most_leaves():
    """Documents of two kinds: a query for one of them hardly looks at the other."""
    n = 4000
    terms = np.concatenate([[i % 2 * 2, i % 2 * 2 + 1] for i in range(n)])
    found = search.Rows(np.arange(0, 2 * n + 1, 2), terms, np.repeat(np.arange(n), 2) + 1000)
    tree, seen = search.BallTree(found, np.full(4, 10), [np.array([0, 1])]), []
    leaves = dict(tree.leaves)
    tree.leaves = type("Seen", (dict,), {"__getitem__": lambda self, k: seen.append(k) or leaves[k]})()
    assert tree.search(0, np.full(4, 10), list(range(n)), 2) == [(-20 * 4998, False, 3998), (-20 * 4996, False, 3996)]
    assert len(seen) < len(leaves) / 4


def counted(texts):
    """Counts of all n-grams of up to three words, each text closed by an end."""
    held = [[*t.split(), "\n"] for t in texts]
    return Counter(tuple(ws[i:i + n]) for ws in held for n in (1, 2, 3) for i in range(len(ws) - n + 1))


def all_runs(words, exponent, least):
    out = []
    for q in range(1, len(words) // exponent + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            own = words[i:j + q]
            if j > i and len(own) >= max(least, exponent * q) and not any(own[p:] == own[:-p] for p in range(1, q)):
                out.append((i, len(own), q))
            i = max(j, i) + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("exponent,least", [(4, 6), (3, 3)])
def test_runs(spark, exponent, least):
    rng = random.Random(exponent)
    texts = [None, "", " \n", "a", "a " * 6, "a " * 5, "x y " * 4000, "the end " + "a b c d e f g " * 5 + "a b c z"]
    for _ in range(400):
        letters = "abcdefgh"[:rng.choice([1, 2, 3, 8])]
        pieces = [[rng.choice(letters) for _ in range(rng.randrange(1, 8))] * rng.choice([1, 1, 2, 4, 6]) for _ in range(rng.randrange(1, 9))]
        texts.append(" ".join(w for p in pieces for w in p))
    found = {r.doc_id: r for r in periodic.periodic_runs(frame(spark, [(i, t, None, None) for i, t in enumerate(texts)]), exponent, least).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        want = all_runs(words, exponent, least)
        drop = {k for a, n, q in want for k in range(a + q, a + n)}
        assert [tuple(r) for r in found[i].runs] == want
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in drop)


def test_run_report_names_the_longest(spark):
    got = periodic.run_report(frame(spark, [(1, "q " + "a b " * 5 + "c " * 10, None, None), (2, None, None, None)])).collect()
    assert [tuple(r)[:6] for r in sorted(got)] == [(1, 2, 1, 10, 2, 5000), (2, 0, None, None, None, None)]
