"""Removing passages that repeat earlier ones, by content-defined chunking.

Each text is cut where the gear hash of the last bytes is the smallest for
``REACH`` bytes around. A cut depends on the bytes near it alone, so a copied passage is cut alike
wherever it stands and whatever was inserted before it. Chunks are compared by
digest. The first place of a chunk, by doc_id and position, owns it; runs of chunks that
others own are repeats, and long enough ones are cut out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.llm.rows import join_rows

#: Bytes on either side among which a cut has the smallest hash; chunks are about twice as long.
REACH = 16
#: A random number for each byte value.
GEAR = np.random.default_rng(20).integers(0, 1 << 32, 256, dtype=np.uint32)

SPACE = b" \t\n\r\x0b\x0c"
#: Characters, in UTF-8, of East Asian and of Southeast Asian scripts, which set no spaces between words.
EAST = rb"(?:[\xe3-\xe9][\x80-\xbf]{2}|\xef[\xbc-\xbe][\x80-\xbf]|\xf0[\xa0-\xbf][\x80-\xbf]{2})"
SOUTHEAST = rb"(?:\xe0[\xb8-\xbf][\x80-\xbf]|\xe1[\x80-\x82\x9e\x9f][\x80-\xbf])"
UNSPACED = re.compile(EAST + rb"|" + SOUTHEAST)
#: Bytes of the longest word. Longer ones, such as encoded data, count as several and are cut between any two characters.
LONGEST = 100
#: A word; two East Asian or four Southeast Asian characters stand for one.
WORD = re.compile(EAST + rb"{1,2}|" + SOUTHEAST + rb"{1,4}|(?:(?!" + UNSPACED.pattern + rb")[^ \t\n\r\x0b\x0c]){1,%d}" % LONGEST)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """The rolling hash at each byte: the sum of the last eight gear numbers, older ones shifted further."""
    h = GEAR[data]
    for step in (1, 2, 4):
        h[step:] += h[:-step] << np.uint32(step)
    return h


def _smallest_before(h: np.ndarray) -> np.ndarray:
    """At each place the smallest of the ``REACH`` hashes before it."""
    low, held = h.copy(), 1
    while held < REACH:
        low[held:] = np.minimum(low[held:], low[:-held])
        held *= 2
    return np.concatenate([np.full(1, 1 << 32, np.uint64), low[:-1].astype(np.uint64)])


def cut_points(data: bytes) -> np.ndarray:
    """Chunk borders of a text, from 0 to its length."""
    if len(data) <= 2 * REACH:
        return np.array([0, len(data)]) if data else np.array([0])
    h = gear_hash(np.frombuffer(data, np.uint8))
    cuts = np.flatnonzero((h < _smallest_before(h)) & (h <= _smallest_before(h[::-1])[::-1]))
    return np.concatenate([[0], cuts[(cuts > 0)], [len(data)]])


def chunks(docs: DataFrame) -> DataFrame:
    """(digest, doc_id, text_hash, start, length) for every chunk of every text, in bytes of its UTF-8 form."""
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in (whole.slice(i, 500) for i in range(0, whole.num_rows, 500)):
                rows, digests, borders = [], [], []
                for i, text in enumerate(b.column(2)):
                    data = (text.as_py() or "").encode("utf-8", "replace")
                    cuts = cut_points(data)
                    places = cuts.tolist()
                    digests += [xxhash.xxh64_digest(data[x:y]) for x, y in zip(places, places[1:], strict=False)]
                    borders.append(np.column_stack([cuts[:-1], np.diff(cuts)]))
                    rows.append(np.full(len(cuts) - 1, i))
                at, border = pa.array(np.concatenate(rows)), np.concatenate(borders).astype(np.int32)
                yield pa.record_batch([
                    pa.array(np.frombuffer(b"".join(digests), np.int64)), b.column(0).take(at), b.column(1).take(at),
                    pa.array(np.ascontiguousarray(border[:, 0])), pa.array(np.ascontiguousarray(border[:, 1]))],
                    names=["digest", "doc_id", "text_hash", "start", "length"])

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(run, f"digest long, doc_id {key}, text_hash long, start int, length int")


def _inside_character(data: bytes, at: int) -> bool:
    return 0 < at < len(data) and data[at] & 0xC0 == 0x80


def _beside_unspaced(data: bytes, at: int) -> bool:
    """Whether the character before or after a border of characters is of a script without spaces."""
    before = at - 1
    while _inside_character(data, before):
        before -= 1
    return UNSPACED.match(data, at) is not None or UNSPACED.match(data, before) is not None


def _word_border(data: bytes, at: int, step: int, last: int) -> int:
    """The first place from ``at`` towards ``last`` between words, or between characters if a word is too long."""
    while at != last and _inside_character(data, at):
        at += step
    nearest = at
    while at != last and 0 < at < len(data):
        if data[at - 1 if step > 0 else at] in SPACE or not _inside_character(data, at) and _beside_unspaced(data, at):
            return at
        if abs(at - nearest) == LONGEST:
            return nearest
        at += step
    return at


def long_runs(data: bytes, repeats: list[tuple[int, int]], least_words: int) -> list[tuple[int, int]]:
    """Join adjoining repeated chunks and keep, in whole words, the runs of at least ``least_words``."""
    runs: list[list[int]] = []
    for start, stop in sorted(repeats):
        if runs and runs[-1][1] == start:
            runs[-1][1] = stop
        else:
            runs.append([start, stop])
    out = []
    for start, stop in runs:
        start = _word_border(data, start, 1, stop)
        stop = _word_border(data, stop, -1, start)
        run = data[start:stop]
        if len(run.split()) >= least_words or len(run) >= least_words and len(WORD.findall(run)) >= least_words:
            out.append((start, stop))
    return out


def drop_repeated_passages(docs: DataFrame, least_words: int = 20) -> DataFrame:
    """``docs`` with passages cut out of ``text`` that stand in an earlier document or earlier in the same one.

    Adds ``removed`` (in place of a column of that name), the (start, stop) bytes of the old text that went. The chunks at both ends of a
    copied passage differ, so one of 50 words shows as a run of 30 to 45: ``least_words`` is the least run.
    All rows and columns stay. Null and short texts lose nothing. Rows with the same doc_id count as one
    text. One without takes its text's hash instead.
    """
    place = F.struct(F.coalesce("doc_id", "text_hash"), "start")
    found = chunks(docs)
    owners = found.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeats = found.join(owners, "digest").where(place != F.col("first"))
    repeats = repeats.groupBy("doc_id", "text_hash").agg(F.array_distinct(F.collect_list(F.struct("start", (F.col("start") + F.col("length")).alias("stop")))).alias("repeats"))

    @F.pandas_udf("text string, removed array<struct<start: int, stop: int>>")
    def cut(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, repeats, strict=True):
            runs = []
            if own is not None:
                data = text.encode("utf-8", "replace")
                runs = long_runs(data, [(r["start"], r["stop"]) for r in own], least_words)
                edges = [0, *(x for r in runs for x in r), len(data)]
                text = b"".join(data[x:y] for x, y in zip(edges[::2], edges[1::2], strict=True)).decode("utf-8")
            out.append((text, [{"start": x, "stop": y} for x, y in runs]))
        return pd.DataFrame(out, columns=["text", "removed"])

    rows = join_rows(docs, repeats, "left").select("row", cut("row.text", "repeats").alias("cut"))
    return rows.select(*(F.col("cut.text" if c == "text" else f"row.`{c}`") for c in docs.columns if c != "removed"), "cut.removed")


def repeated_passages(spark, data_dir: str) -> DataFrame:
    """Every document without the passages that repeat earlier text."""
    return drop_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", "text", "removed")
