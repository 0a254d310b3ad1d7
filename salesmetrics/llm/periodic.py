"""Runs: stretches of text that repeat the same few words over and over.

A run is a maximal stretch of words with a smallest period q, repeated at least
``least_exponent`` times. In a run, every word recurs within q words, which few
stretches of prose do. Each stretch that does is compressed with Re-Pair: the
most frequent pair of neighbours becomes a new symbol, again and again. A run
that crosses the middle of a symbol is looked for once, at the symbol's first
place, and translated to every place where the symbol was put. Below the lowest
symbol that holds a run whole, only parts of it are found; these are merged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text that a task holds in words and results at a time.
SLICE_BYTES = 4_000_000
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def repair(s: list[int]) -> Iterator[tuple[list[int], int, int]]:
    """(places, length, length of the left part) of each symbol that Re-Pair makes of ``s``.

    Pairs of equal frequency are taken in the order in which they arose, which keeps symbols shallow.
    What is left in the end has no repeated pair; neighbours are then joined two by two up to one root.
    """
    n = len(s)
    symbol, size, after, before = [*s, -1], [1] * n, [*range(1, n + 1), n], [*range(-1, n)]
    places, new = defaultdict(list), count(max(s, default=0) + 1)
    for i, pair in enumerate(zip(s, s[1:], strict=False)):
        places[pair].append(i)
    serial = count()
    queue = [(-len(at), next(serial), pair) for pair, at in places.items() if len(at) > 1]
    heapify(queue)
    while queue:
        claimed, _, pair = heappop(queue)
        (a, b), at, end = pair, [], -1
        for i in places.pop(pair, ()):
            if i >= end and symbol[i] == a and symbol[after[i]] == b:
                at.append(i)
                end = after[after[i]]
        if len(at) < 2:
            continue
        if len(at) < -claimed:  # other pairs took some of its places
            places[pair] = at
            heappush(queue, (-len(at), next(serial), pair))
            continue
        x, left = next(new), size[at[0]]
        fresh: dict[tuple[int, int], None] = {}
        for i in at:
            gone = after[i]
            right = after[gone]
            size[i] += size[gone]
            symbol[i], symbol[gone], after[i], before[right] = x, -2, right, i
            if (k := before[i]) >= 0:
                places[symbol[k], x].append(k)
                fresh[symbol[k], x] = None
            if right < n:
                places[x, symbol[right]].append(i)
                fresh[x, symbol[right]] = None
        yield at, size[at[0]], left
        for pair in fresh:
            if len(places[pair]) > 1:
                places[pair].sort()
                heappush(queue, (-len(places[pair]), next(serial), pair))
    top = [i for i in range(n) if symbol[i] != -2]
    bounds = [*top, n]
    while len(bounds) > 2:
        for i in range(0, len(bounds) - 2, 2):
            yield [bounds[i]], bounds[i + 2] - bounds[i], bounds[i + 1] - bounds[i]
        bounds = [*bounds[:-1:2], n]


def common(s: list[int], i: int, j: int, most: int) -> int:
    """How many words, up to ``most``, are the same from ``i`` and from ``j`` on."""
    k, step = 0, 1
    while step:
        if k + step <= most and s[i + k:i + k + step] == s[j + k:j + k + step]:
            k, step = k + step, step * 2
        else:
            step //= 2
    return k


def runs_in(s: list[int], least_exponent: int, least_words: int) -> list[tuple[int, int, int]]:
    """(start, end, period) of all runs of ``s``, by period and start."""
    n, back, last, following = len(s), s[::-1], {}, [len(s)] * len(s)
    previous = [-1] * n
    for i, w in enumerate(s):
        if (j := last.get(w, -1)) >= 0:
            previous[i], following[j] = j, i
        last[w] = i
    found = set()
    for places, size, left in repair(s):
        if size < least_words:
            continue
        start, most = places[0], size // least_exponent
        end, mid = start + size, start + left
        periods = set()  # a run has over one period on one side of the middle, so the word there recurs
        j = previous[mid - 1]
        while j >= start and mid - 1 - j <= most:
            periods.add(mid - 1 - j)
            j = previous[j]
        j = following[mid]
        while j < end and j - mid <= most:
            periods.add(j - mid)
            j = following[j]
        own = []
        for q in sorted(periods):
            for i in (mid - q, mid):  # a period before the middle, and one after it
                # two words of a run whose period divides q lead to that run alone
                if start <= i and i + q <= end and not any(q % p == 0 and a <= i and i + q < b for a, b, p in own):
                    a = i - common(back, n - i, n - i - q, i - start)
                    b = i + q + common(s, i, i + q, end - i - q)
                    shorter = any(q % p == 0 and c <= a and b <= d for c, d, p in own)
                    if a < mid < b and b - a >= max(least_words, least_exponent * q) and not shorter:
                        own.append((a, b, q))
        found.update((a - start + i, b - start + i, q) for a, b, q in own for i in places)
    merged: list[tuple[int, int, int]] = []
    for q, a, b in sorted((q, a, b) for a, b, q in found):
        if merged and merged[-1][2] == q and a <= merged[-1][1] - q:
            merged[-1] = merged[-1][0], max(b, merged[-1][1]), q
        else:
            merged.append((a, b, q))
    return merged


def recurring(s: np.ndarray, least_exponent: int, least_words: int) -> list[tuple[int, int]]:
    """Stretches outside of which no run can lie, since some word does not recur soon enough."""
    order = np.argsort(s, kind="stable")
    same = s[order[1:]] == s[order[:-1]]
    distance = np.full(len(s), len(s), np.int64)
    distance[order[:-1][same]] = np.diff(order)[same]
    out, limit = [], 1

    def stretches(limit: int, least: int) -> np.ndarray:
        near = np.zeros(len(s) + 2, np.int8)
        near[1:-1] = distance <= limit
        edges = np.flatnonzero(np.diff(near)).reshape(-1, 2)
        return edges[edges[:, 1] - edges[:, 0] >= least]

    if not len(stretches(len(s) // least_exponent, least_words - 1)):
        return []
    while limit // 2 + 1 <= len(s) // least_exponent:  # periods over half the limit and up to it
        shortest = limit // 2 + 1
        least = max(least_words - limit, (least_exponent - 1) * shortest)
        out += [(a, min(b + limit, len(s))) for a, b in stretches(limit, least).tolist()]
        limit *= 2
    merged: list[tuple[int, int]] = []
    for a, b in sorted(out):
        if merged and a < merged[-1][1]:
            merged[-1] = merged[-1][0], max(b, merged[-1][1])
        else:
            merged.append((a, b))
    return merged


def text_runs(text: bytes | None, least_exponent: int = 4, least_words: int = 6) -> tuple[list[dict[str, int]], bytes]:
    """The runs of a text by start and period, and the text with each run cut to its first period."""
    words = (text or b"").split()
    if len(words) < least_words:
        return [], b" ".join(words)
    first: dict[bytes, int] = {}
    s = np.array([*map(first.setdefault, words, range(len(words)))], np.int64)
    found = [(a + i, b + i, q) for i, j in recurring(s, least_exponent, least_words)
             for a, b, q in runs_in(s[i:j].tolist(), least_exponent, least_words)]
    if found:
        keep = np.ones(len(words), bool)
        for a, b, q in found:
            keep[a + q:b] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return [{"start": a, "length": b - a, "period": q} for a, b, q in sorted(found, key=lambda r: (r[0], r[2]))], b" ".join(words)


def periodic_runs(docs: DataFrame, least_exponent: int = 4, least_words: int = 6) -> DataFrame:
    """(doc_id, text_hash, runs, collapsed) for every row of ``docs``.

    ``runs`` has the start word, length and period of each run of at least ``least_exponent`` periods,
    three or more, and ``least_words`` words. ``collapsed`` is the text with only the first period of each
    run left, its words joined by one space. Words are separated by ASCII white space. Null and blank texts have
    no words, no runs and an empty ``collapsed``. Repeated rows are each answered.
    """
    if least_exponent < 3:
        raise ValueError("Runs are found from three periods on.")
    least_words = max(least_words, least_exponent)
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, hashes, texts = b.column(0), b.column(1), b.column(2)
            start, held, found = 0, 0, []
            for i, text in enumerate(texts):
                text = text.as_py()
                found.append(text_runs(text, least_exponent, least_words))
                held += len(text or b"")
                if held > SLICE_BYTES or i + 1 == len(texts):
                    runs, kept = zip(*found, strict=True)
                    yield pa.record_batch([ids[start:i + 1], hashes[start:i + 1], pa.array(runs, pa.list_(RUN)),
                                           pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "text_hash", "runs", "collapsed"])
                    start, held, found = i + 1, 0, []

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(
        run, f"doc_id {key}, text_hash long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs, the one that starts first counts, then the one with the shorter period.
    """
    longest = F.expr("array_max(transform(runs, r -> struct(r.length AS length, -r.start AS start, -r.period AS period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
