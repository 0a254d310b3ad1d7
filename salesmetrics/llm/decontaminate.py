"""Benchmark decontamination with a suffix automaton.

All benchmark items go into one generalised suffix automaton over words. A
document's words are streamed through it, which gives at each word the longest
item passage that ends there. Every run of ``window`` words that also stands in
an item is a hit, as is any whole shorter item.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from salesmetrics.llm.rows import join_rows
from salesmetrics.session import saved

#: Benchmark text that one automaton takes; a larger benchmark is matched in several passes.
BLOCK_CHARS = 8_000_000
#: Words, and the runs of them that are cut out.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
PASSAGES = "array<struct<start: long, length: long>>"
#: Lower-cases A-Z and turns every ASCII byte that is neither a digit nor a letter into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Lower-cased runs of digits, letters and non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class ItemAutomaton:
    """A suffix automaton of all items that knows which items each window belongs to."""

    def __init__(self, items: list[tuple[str, str | None]], window: int) -> None:
        self.window, self.ids = window, {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [(item, [self.ids.setdefault(w, len(self.ids)) for w in words(text)]) for item, text in items]
        texts = [x for x in texts if x[1]]
        self.shortest = min((min(len(t), window) for _, t in texts), default=0)
        for _, t in texts:
            last = 0
            for w in t:
                last = self._extend(last, w)
        self._name(texts)

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.next) - 1

    def _split(self, parent: int, w: int) -> int:
        """The state for ``parent`` followed by ``w``, cut off from longer passages that share it."""
        child = self.next[parent][w]
        if self.length[child] == self.length[parent] + 1:
            return child
        copy = self._state(self.length[parent] + 1, self.link[child], dict(self.next[child]))
        self.link[child] = copy
        while parent >= 0 and self.next[parent].get(w) == child:
            self.next[parent][w] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, w: int) -> int:
        if w in self.next[last]:
            return self._split(last, w)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and w not in self.next[last]:
            self.next[last][w] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, w)
        return new

    def _name(self, texts: list[tuple[str, list[int]]]) -> None:
        """Note the items of each window, and for each state the nearest shorter one that is a whole short item."""
        self.base = list(range(len(self.link)))  # the state of the last ``window`` words
        order = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        for s in order:
            if self.length[self.link[s]] >= self.window:
                self.base[s] = self.base[self.link[s]]
        self.items: dict[int, set[str]] = defaultdict(set)
        self.short: dict[int, tuple[int, set[str]]] = {}
        for item, t in texts:
            state = 0
            for n, w in enumerate(t, 1):
                state = self.next[state][w]
                if n >= self.window:
                    self.items[self.base[state]].add(item)
            if len(t) < self.window:
                self.short.setdefault(state, (len(t), set()))[1].add(item)
        self.whole = [-1] * len(self.link)
        for s in order:
            self.whole[s] = s if s in self.short else self.whole[self.link[s]]

    def match(self, text: str | None) -> tuple[int, list[int], set[str]]:
        """Number of words, positions of hit words, and the items with a window in the text."""
        found = words(text)
        ids = np.array([*map(self.ids.get, found, [-1] * len(found))], np.int64)
        gaps = np.concatenate([[-1], np.flatnonzero(ids < 0), [len(ids)]])
        hit, items = np.zeros(len(found) + 1, np.int64), set()
        for gap in np.flatnonzero(np.diff(gaps) > self.shortest) if self.shortest else ():
            state = length = 0
            for at in range(gaps[gap] + 1, gaps[gap + 1]):
                w = int(ids[at])
                while state and w not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                if w not in self.next[state]:
                    continue
                state, length = self.next[state][w], length + 1
                if length >= self.window:
                    hit[at + 1 - self.window] += 1
                    hit[at + 1] -= 1
                    items |= self.items[self.base[state]]
                whole = self.whole[state]
                while whole > 0:
                    n, names = self.short[whole]
                    if n <= length:
                        hit[at + 1 - n] += 1
                        hit[at + 1] -= 1
                        items |= names
                    whole = self.whole[self.link[whole]]
        return len(found), np.flatnonzero(np.cumsum(hit)[:-1] > 0).tolist(), items


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """(doc_id, text_hash, n_words, hits, items) for every row of ``docs``.

    ``hits`` has the positions of the words inside any occurrence of a window of ``benchmark(item_id,
    text)``, ``items`` the item_ids with an occurring window, sorted as strings. Null texts have no
    words. An item without words matches nothing; a null item_id counts as an empty one.
    """
    session, key = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = -(-chars // BLOCK_CHARS) or 1

    def scan(block: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        automaton = session.sparkContext.broadcast(ItemAutomaton([tuple(x) for x in own], window))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                n, hits, names = zip(*(automaton.value.match(x.as_py()) for x in b.column(2)), strict=True) if len(b) else ((),) * 3
                yield pa.record_batch([b.column(0), b.column(1), pa.array(n, pa.int64()), pa.array(hits, pa.list_(pa.int64())),
                                       pa.array([sorted(x) for x in names], pa.list_(pa.string()))],
                                      names=["doc_id", "text_hash", "n_words", "hits", "items"])

        rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
        return rows.mapInArrow(run, f"doc_id {key}, text_hash long, n_words long, hits array<long>, items array<string>")

    found = scan(0)
    if blocks == 1:
        return found
    for block in range(1, blocks):
        found = found.unionByName(scan(block))
    merged = found.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"), (F.count("*") / blocks).cast("int").alias("rows"),
        F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return merged.withColumn("rows", F.explode(F.array_repeat("rows", F.col("rows")))).drop("rows")


def is_contaminated(one_in: int) -> Column:
    """Whether at least one word in ``one_in`` of a document of :func:`benchmark_hits` is a hit."""
    return (F.size("hits") > 0) & (one_in * F.size("hits") >= F.col("n_words"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20) -> DataFrame:
    """The rows of ``docs`` less those in which benchmark passages cover at least one word in ``one_in``.

    Documents with fewer hits stay as they are. All columns are kept.
    """
    bad = benchmark_hits(docs, benchmark, window).where(is_contaminated(one_in)).select("doc_id", "text_hash").distinct()
    return join_rows(docs, bad, "left_anti").select("row.*")


def benchmark_passages(found: DataFrame) -> DataFrame:
    """(doc_id, text_hash, start, length): the unbroken runs of hit words in :func:`benchmark_hits`, repeated rows once."""
    places = found.select("doc_id", "text_hash", F.posexplode(F.array_sort("hits")).alias("place", "word")).distinct()
    return places.groupBy("doc_id", "text_hash", (F.col("word") - F.col("place")).alias("run")).agg(
        F.min("word").alias("start"), F.count("*").alias("length")).drop("run")


@F.pandas_udf(StringType())
def cut_words(texts: pd.Series, passages: pd.Series) -> pd.Series:
    """Each text without the given (start, length) runs of words; what stands between other words stays."""
    def cut(text: str, runs: list[dict[str, int]]) -> str:
        places, out, at = [m.span() for m in WORD.finditer(text)], [], 0
        for start, length in sorted((r["start"], r["length"]) for r in runs):
            out.append(text[at:places[start][0]])
            at = places[start + length - 1][1]
        return "".join([*out, text[at:]])

    return pd.Series([text if runs is None else cut(text, runs) for text, runs in zip(texts, passages, strict=True)], dtype=object)


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, longest: int = 12, one_in: int = 20) -> DataFrame:
    """The rows of ``docs`` without benchmark passages of over ``longest`` words.

    Documents in which all passages together cover one word in ``one_in`` or more go whole. Shorter passages in
    the others stay, as do texts without words. All columns are kept, and repeated rows are treated alike.
    """
    found = saved(benchmark_hits(docs, benchmark, window).where(F.size("hits") > 0), "benchmark_hits")
    bad = found.where(is_contaminated(one_in)).select("doc_id", "text_hash", F.lit(None).cast(PASSAGES).alias("passages"))
    long = benchmark_passages(found.where(~is_contaminated(one_in))).where(F.col("length") > longest)
    long = long.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "length")).cast(PASSAGES).alias("passages"))
    marked = join_rows(docs, long.unionByName(bad.distinct()).withColumn("marked", F.lit(True)), "left")
    kept = marked.where(F.col("marked").isNull() | F.col("passages").isNotNull())
    text = cut_words("row.text", "passages").alias("text")
    return kept.select(*(text if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def benchmark_contamination(spark, data_dir: str) -> DataFrame:
    """Benchmark overlap of every document: 13-word windows, contaminated from a twentieth of the words."""
    found = benchmark_hits(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(20).alias("contaminated"))
