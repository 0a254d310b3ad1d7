"""Near-duplicate documents by 64-bit SimHash fingerprints.

Documents link when their fingerprints differ in at most ``max_bits`` bits. The
links are found with the generalised pigeonhole principle. The 64 bits are cut
into parts, and part ``i`` gets its own threshold ``t_i``. When the thresholds
add up to ``max_bits - parts + 1``, any linked pair differs in at most ``t_i``
bits of some part ``i``. Bits that vary together share a part. A dynamic program
spreads the thresholds so that the fewest rows are probed and compared.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.llm.graph import connected_components
from salesmetrics.llm.rows import join_rows
from salesmetrics.session import saved

BITS = 64
SEED = 42
#: Rows of one part value that are compared in one task; larger groups are cut into a grid of cells.
CELL_ROWS = 16_384
#: Moving a row through a shuffle costs about as much as comparing so many pairs.
ROW_COST = 50.0
#: Pairs compared at once inside a task.
PAIR_BLOCK = 2_000_000
#: Bits of every byte value, highest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as an unsigned integer; no words give zero."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) > shingle_words else [words]
    digests = b"".join([xxhash.xxh64_digest(x, SEED) for x in map(b" ".join, shingles)])
    n = len(digests) // 8
    places = np.frombuffer(digests, np.uint8).reshape(n, 8) + np.arange(0, 2048, 256)
    per_byte = np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
    return int.from_bytes(np.packbits(2 * (per_byte @ BYTE_BITS).ravel() > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, text_hash, fingerprint) of each row; the fingerprint's 64 bits are held in a signed long.

    Words are runs without ASCII white space, A-Z lower-cased. Repeated shingles count each time,
    and a text of fewer words is one shingle. ``text_hash`` tells rows of one doc_id apart.
    """
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            marks = np.fromiter((simhash(x.as_py(), shingle_words) for x in b.column(2)), np.uint64, b.num_rows)
            yield pa.record_batch([b.column(0), b.column(1), pa.array(marks.view(np.int64))],
                                  names=["doc_id", "text_hash", "fingerprint"])

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(run, f"doc_id {key}, text_hash long, fingerprint long")


@dataclass(frozen=True)
class Part:
    """The bits of one part (numbers from the lowest bit) and how many of them may differ."""

    bits: tuple[int, ...]
    threshold: int


def bit_counts(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each pair of bits how many have both set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((BITS, BITS)), 0
        for b in batches:
            marks = b.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for i in range(0, len(marks), 50_000):
                bits = ((marks[i:i + 50_000, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(np.float32)
                total += bits.T @ bits
            n += len(marks)
        yield pa.record_batch([pa.array(range(BITS * BITS + 1)), pa.array([*total.ravel().astype(int), n])],
                              names=["place", "n"])

    summed = distinct.select("fingerprint").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n"))
    counts = np.zeros(BITS * BITS + 1)
    for place, n in summed.collect():  # 4,097 rows whatever the size of the corpus
        counts[place] = n
    return int(counts[-1]), counts[:-1].reshape(BITS, BITS)


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bits into parts of near-equal width, each gathering the bits most correlated with its first ones."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    likeness = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(likeness, 0)
    free, groups = list(range(BITS)), []
    for k in range(parts):
        width = len(free) // (parts - k)
        group = [max(free, key=lambda b: likeness[b, free].max())]
        free.remove(group[0])
        while len(group) < width:
            group.append(max(free, key=lambda b: likeness[b, group].sum()))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def _costs(n: int, p: np.ndarray, bits: list[int], most: int) -> list[float]:
    """Estimated cost of thresholds -1 (part unused), 0, 1, ... for one part."""
    apart = np.array([1.0])  # chance that two fingerprints differ in 0, 1, ... of the bits
    for b in bits:
        q = 2 * p[b] * (1 - p[b])
        apart = np.convolve(apart, [1 - q, q])
    out, probes, variants = [0.0], 1.0, 1.0
    for t in range(most + 1):
        if t:
            variants *= (len(bits) - t + 1) / t
            probes += variants / 2
        out.append(ROW_COST * n * probes + n * n / 2 * apart[:t + 1].sum())
    return out


def plan_parts(n: int, both: np.ndarray, max_bits: int) -> list[Part]:
    """The parts and thresholds of least estimated cost."""
    p, best = np.diag(both) / max(n, 1), (float("inf"), [])
    for count in range(2, max_bits + 2):
        groups, total = group_bits(n, both, count), max_bits - count + 1
        # spent[s]: least cost and thresholds of the parts so far whose thresholds add up to s
        spent: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
        for g in groups:
            costs, nxt = _costs(n, p, g, max_bits), {}
            for (s, (cost, ts)), t in itertools.product(spent.items(), range(-1, max_bits + 1)):
                option = (cost + costs[t + 1], (*ts, t))
                nxt[s + t] = min(nxt.get(s + t, option), option)
            spent = nxt
        best = min(best, (spent[total][0], [Part(tuple(g), t) for g, t in zip(groups, spent[total][1], strict=True)]),
                   key=lambda x: x[0])
    return [x for x in best[1] if x.threshold >= 0]


def _probes(distinct: DataFrame, parts: list[Part]) -> DataFrame:
    """Rows (key, probe, fingerprint): each fingerprint under its own value of every part, and as a probe under
    each larger value within the part's threshold. Of two that differ, the smaller finds the larger."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in (whole.slice(i, 5000) for i in range(0, whole.num_rows, 5000)):
                marks = b.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
                for k, part in enumerate(parts):
                    own = np.zeros(len(marks), np.int64)
                    for at, bit in enumerate(part.bits):
                        own |= ((marks >> np.uint64(bit)) & np.uint64(1)).astype(np.int64) << at
                    base = k << 58
                    yield pa.record_batch([pa.array(own | base), pa.array(np.zeros(len(marks), bool)), b.column(0)],
                                          names=["key", "probe", "fingerprint"])
                    masks = [sum(1 << i for i in c) for t in range(1, part.threshold + 1)
                             for c in itertools.combinations(range(len(part.bits)), t)]
                    for at in range(0, len(masks), 64):
                        flipped = own[:, None] ^ np.array(masks[at:at + 64], np.int64)
                        row, col = np.nonzero(flipped > own[:, None])
                        yield pa.record_batch([pa.array(flipped[row, col] | base), pa.array(np.ones(len(row), bool)),
                                               pa.array(marks[row].view(np.int64))], names=["key", "probe", "fingerprint"])

    return distinct.select("fingerprint").mapInArrow(run, "key long, probe boolean, fingerprint long")


def _cells(probes: DataFrame) -> DataFrame:
    """Give each row the cells it is compared in: one for most keys, a grid for keys with very many rows.

    In a grid of k x k cells a fingerprint lies in one row and one column, a probe in one row, so
    that every probe and every fingerprint meets every fingerprint of the key in some cell.
    """
    large = probes.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > CELL_ROWS).select(
        "key", F.ceil(F.col("n") / CELL_ROWS).cast("int").alias("k"))
    at = F.pmod(F.xxhash64("fingerprint"), "k")
    line = F.sequence(F.lit(0), F.col("k") - 1)
    across, down = F.transform(line, lambda c: at * F.col("k") + c), F.transform(line, lambda r: r * F.col("k") + at)
    cells = F.when(F.col("k").isNull(), F.array(F.lit(0).cast("long"))).when(F.col("probe"), across).otherwise(
        F.array_union(across, down))
    return probes.join(large, "key", "left").select("key", F.explode(cells).alias("cell"), "probe", "fingerprint")


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that join the same nodes: each node to the smallest of its component."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right, root = ends[:len(a)], ends[len(a):], np.arange(len(nodes))
    while True:
        x, y = root[left], root[right]
        if (x == y).all():
            break
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != root[root]).any():
            root = root[root]
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]


def _compare(cells: np.ndarray, probe: np.ndarray, marks: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the rows of sorted cells, in each of which the fingerprints stand before the probes."""
    first = np.concatenate([[True], (cells[1:] != cells[:-1]).any(1)])
    start = np.flatnonzero(first)[np.cumsum(first) - 1]
    held = np.add.reduceat((~probe).astype(np.int64), np.flatnonzero(first))[np.cumsum(first) - 1]
    partners = np.minimum(np.arange(len(marks)) - start, held)
    ends = np.cumsum(partners)
    found_a, found_b, row = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
    while row < len(marks):
        done = ends[row] - partners[row]
        stop = max(row + 1, int(np.searchsorted(ends, done + PAIR_BLOCK, "right")))
        n = partners[row:stop]
        left = np.repeat(np.arange(row, stop), n)
        right = np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start[row:stop], n)
        near = np.bitwise_count((marks[left] ^ marks[right]).view(np.uint64)) <= max_bits
        a, b = spanning_links(marks[left[near]], marks[right[near]])
        found_a.append(a)
        found_b.append(b)
        row = stop
    return spanning_links(np.concatenate(found_a), np.concatenate(found_b))


def links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """(a, b) links that connect every two fingerprints at ``max_bits`` or fewer bits, directly or through others.

    Each task emits at most one link for each fingerprint that it holds, not every close pair, so
    a large family of near copies stays linear.
    """
    n, both = bit_counts(distinct)
    cells = _cells(_probes(distinct, plan_parts(n, both, max_bits)))
    cells = cells.repartition("key", "cell").sortWithinPartitions("key", "cell", "probe")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(held: list[tuple]) -> pa.RecordBatch:
            a, b = _compare(*(np.concatenate(x) for x in zip(*held, strict=True)), max_bits)
            return pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

        held: list[tuple] = []
        for batch in batches:
            key, cell, probe, marks = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            if not len(key):
                continue
            cells = np.column_stack([key, cell])
            held.append((cells, probe.astype(bool), marks))
            if sum(len(x[1]) for x in held) < 200_000:
                continue
            last = (cells != cells[-1]).any(1)
            if last.any():  # the last cell may go on in the next batch
                cut = int(np.flatnonzero(last)[-1]) + 1
                held[-1] = tuple(x[:cut] for x in held[-1])
                yield out(held)
                held = [(cells[cut:], probe[cut:].astype(bool), marks[cut:])]
        if held:
            yield out(held)

    return cells.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component_id, kept) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that can be reached over links. In each component the
    row with the smallest doc_id has ``kept`` set; of equal ids the smallest text hash, and of equal
    rows all, which ``drop_near_duplicates`` reduces to one. A null doc_id sorts last; a component of
    null ids has a null component_id. Null and empty texts have fingerprint zero and link like others.
    """
    marks = saved(fingerprints(docs, shingle_words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")).alias("first")
    groups = saved(marks.groupBy("fingerprint").agg(first), "fingerprint_groups")
    found = connected_components(links(groups, max_bits))
    named = groups.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    named = named.select("component", "fingerprint").join(
        named.groupBy("component").agg(F.min("first").alias("first")), "component").drop("component")
    return marks.join(named, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", F.col("first.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate component, all columns kept."""
    kept = near_duplicates(docs, shingle_words, max_bits).where("kept").select("doc_id", "text_hash").distinct()
    return join_rows(docs, kept, "left_semi").dropDuplicates(["_id", "_hash"]).select("row.*")


def near_duplicate_groups(spark, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document: 4-word shingles, at most 4 differing bits."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
