"""Ranked lexical search with exact scores.

A document is a sparse vector with a weight for each of its terms, which grows
with the term's occurrences and levels off sooner in short documents. A query
is the vector of its terms' rarities, and a score their inner product in whole
numbers. Documents are indexed in ball trees: every node knows the centroid and
radius of its documents, which bound what any of them can score. A search takes
the most promising node first and ends when no bound reaches the worst hit kept.
Only leaves are scored.

Terms that no query has add nothing to any score, so vectors leave them out.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmetrics.llm.decontaminate import WORD_BYTES
from salesmetrics.session import saved

#: Query text that is searched for in one pass over the documents.
BLOCK_CHARS = 1_000_000
#: Documents of a tree, and of a leaf.
TREE_DOCS = 1 << 14
LEAF_DOCS = 64


def terms(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of digits, letters and non-ASCII characters."""
    return (text or b"").translate(WORD_BYTES).split()


@dataclass
class Queries:
    """Distinct terms of each query, by their numbers in the vocabulary of all."""

    ids: list
    vocabulary: dict[bytes, int] = field(default_factory=dict)
    terms: list[np.ndarray] = field(default_factory=list)

    def add(self, text: bytes | None) -> None:
        own = {self.vocabulary.setdefault(t, len(self.vocabulary)) for t in terms(text)}
        self.terms.append(np.array(sorted(own), np.int64))


@dataclass
class Rows:
    """Sparse vectors of documents, row after row."""

    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Rows:
        sizes = np.diff(self.starts)[rows]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(starts[-1]) + np.repeat(self.starts[rows] - starts[:-1], sizes)
        return Rows(starts, self.terms[at], self.values[at])

    def times(self, vector: np.ndarray) -> np.ndarray:
        """The inner product of each row with a dense vector; exact for whole numbers."""
        sums = np.concatenate([[0], np.cumsum(self.values * vector[self.terms])])
        return sums[self.starts[1:]] - sums[self.starts[:-1]]


class BallTree:
    """Documents in nested balls, with what each of the queries can score in each ball at most."""

    def __init__(self, rows: Rows, weights: np.ndarray, queries: list[np.ndarray]) -> None:
        self.rows, self.queries = rows, queries
        # a term's weight is shared out evenly between both sides of the inner product
        self.root = np.sqrt(weights.astype(float))
        self.scaled = Rows(rows.starts, rows.terms, rows.values * self.root[rows.terms])
        self.norms = Rows(rows.starts, rows.terms, self.scaled.values ** 2).times(np.ones(len(weights)))
        self.flat = np.concatenate([*queries, np.empty(0, np.int64)])
        self.owner = np.repeat(np.arange(len(queries)), [len(q) for q in queries])
        self.lengths = np.sqrt(np.bincount(self.owner, weights[self.flat], len(queries)))
        self.most: list[np.ndarray] = []
        self.children: list[tuple[int, int] | None] = []
        self.leaves: dict[int, np.ndarray] = {}
        self._grow(np.arange(len(rows.starts) - 1))

    def _grow(self, docs: np.ndarray) -> int:
        node, own = len(self.most), self.scaled.take(docs)
        centre = np.bincount(own.terms, own.values, len(self.root)) / len(docs)
        away = self.norms[docs] - 2 * own.times(centre) + centre @ centre
        # sums of doubles err by far less than this share of the largest vector
        slack = 1e-9 * (self.norms[docs].max() + centre @ centre)
        radius = math.sqrt(max(away.max(), 0) + slack)
        middle = np.bincount(self.owner, (centre * self.root)[self.flat], len(self.queries))
        self.most.append((middle + self.lengths * radius) * (1 + 1e-9) + 1)
        self.children.append(None)
        if len(docs) <= LEAF_DOCS or away.max() <= slack:
            self.leaves[node] = docs
            return node
        # between the document farthest from the centre and the one farthest from that
        one = self._dense(docs[away.argmax()])
        gap = self.norms[docs] - 2 * own.times(one)
        order = np.argsort(own.times(self._dense(docs[gap.argmax()]) - one), kind="stable")
        half = len(docs) // 2
        self.children[node] = self._grow(docs[order[:half]]), self._grow(docs[order[half:]])
        return node

    def _dense(self, doc: int) -> np.ndarray:
        own = self.scaled.take(np.array([doc]))
        return np.bincount(own.terms, own.values, len(self.root))

    def search(self, query: int, weights: np.ndarray, ids: list, k: int) -> list[tuple[int, bool, object]]:
        """(-score, id is null, id) of the best ``k`` documents that score, ties to the smaller id."""
        own = np.zeros(len(weights), np.int64)
        own[self.queries[query]] = weights[self.queries[query]]
        best: list[tuple[int, bool, object]] = []
        queue = [(-self.most[0][query], 0)]
        while queue:
            most, node = heappop(queue)
            least = -best[-1][0] if len(best) == k else 1
            if -most < least:
                break
            if self.children[node]:
                for child in self.children[node]:
                    heappush(queue, (-self.most[child][query], child))
                continue
            docs = self.leaves[node]
            scores = self.rows.take(docs).times(own)
            hits = np.flatnonzero(scores >= least)
            if len(hits) > k:  # keeps all that tie with the last
                hits = hits[scores[hits] >= np.partition(scores[hits], -k)[-k]]
            found = [(-int(scores[i]), ids[docs[i]] is None, ids[docs[i]]) for i in hits]
            best = sorted([*best, *found], key=lambda x: (x[0], x[1], 0 if x[1] else x[2]))[:k]
        return best


def vectors(docs: DataFrame, queries: Queries) -> DataFrame:
    """(doc_id, n, terms, counts): number of terms of each document, and those that queries have."""
    known, key = docs.sparkSession.sparkContext.broadcast(queries.vocabulary), docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n, own, counts = [], [], []
            for text in b.column(1):
                found = terms(text.as_py())
                held = Counter(map(known.value.get, found))
                held.pop(None, None)
                n.append(len(found))
                own.append(np.fromiter(held, "<i4", len(held)).tobytes())
                counts.append(np.fromiter(held.values(), "<i4", len(held)).tobytes())
            yield pa.record_batch([b.column(0), pa.array(n, pa.int64()), pa.array(own, pa.binary()), pa.array(counts, pa.binary())],
                                  names=["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, f"doc_id {key}, n long, terms binary, counts binary")


def statistics(found: DataFrame, size: int) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and the documents that hold each of ``size`` query terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size, np.int64)
        for b in batches:
            held = np.frombuffer(b"".join(x.as_py() for x in b.column(0)), "<i4")
            seen += np.bincount(held, minlength=size)
        yield pa.record_batch([pa.array(range(size), pa.int64()), pa.array(seen)], names=["term", "docs"])

    docs, words = found.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    out = np.zeros(size, np.int64)
    if size:  # one row a query term, whatever the number of documents
        for term, n in found.select("terms").mapInArrow(run, "term long, docs long").groupBy("term").agg(F.sum("docs")).collect():
            out[term] = n
    return docs, words, out


def ranked(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """(query, doc_id, score): the best ``k`` documents of each tree for each query."""
    session, key = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    found = saved(vectors(docs, queries), "search_vectors")
    n_docs, n_words, held = statistics(found, len(queries.vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held], np.int64)
    known = session.sparkContext.broadcast((weights, queries.terms))

    def hits(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        weights, own = known.value
        table = pa.Table.from_batches(batches)
        ids, n = table["doc_id"].to_pylist(), table["n"].to_numpy()
        terms = [np.frombuffer(x, "<i4") for x in table["terms"].to_pylist()]
        sizes = np.array([len(x) for x in terms], np.int64)
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), "<i4").astype(np.int64)
        longer = np.repeat(10 + 90 * n * n_docs // max(n_words, 1), sizes)
        rows = Rows(np.concatenate([[0], np.cumsum(sizes)]), np.concatenate(terms), 10**9 * counts // (1000 * counts + 8 * longer))
        tree = BallTree(rows, weights, own)
        best = [(q, x[2], -x[0]) for q in range(len(own)) for x in tree.search(q, weights, ids, k)]
        query, doc, score = zip(*best, strict=True) if best else ((), (), ())
        return pa.record_batch([pa.array(query, pa.int32()), pa.array(doc, table["doc_id"].type), pa.array(score, pa.int64())],
                               names=["query", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for b in batches:
            for at in range(0, len(b), TREE_DOCS):
                part = b.slice(at, TREE_DOCS)
                if size + len(part) > TREE_DOCS:
                    yield hits(held)
                    held, size = [], 0
                held.append(part)
                size += len(part)
        if size:
            yield hits(held)

    return found.mapInArrow(run, f"query int, doc_id {key}, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best of ``docs(doc_id, text)`` for each row of ``items(item_id, text)``.

    Only scores above 0 count; equal ones go by doc_id, null last. Null and blank texts have no terms:
    such an item finds nothing and such a document is never found. Of repeated rows, each document is a
    hit of its own, and each item is answered. Items go through Spark's driver in blocks of bounded size.
    """
    session = docs.sparkSession
    rows = items.select("item_id", F.col("text").cast("binary").alias("text"))
    chars = rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = -(-chars // BLOCK_CHARS) or 1
    out = None
    for block in range(blocks):
        own = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        queries = Queries([r["item_id"] for r in own])
        for r in own:
            queries.add(bytes(r["text"] or b""))
        names = session.createDataFrame(list(enumerate(queries.ids)), f"query int, item_id {rows.schema['item_id'].dataType.simpleString()}")
        best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = ranked(docs, queries, k).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        found = found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        out = found if out is None else out.unionByName(found)
    return out


def benchmark_matches(spark, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
