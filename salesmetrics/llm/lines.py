"""Removing runs of lines that repeat earlier ones, by winnowing.

Of every ``run`` consecutive lines the one with the smallest hash is a fingerprint. Two equal runs have
the same fingerprint at the same place, so only lines around a fingerprint that occurs more than
once can repeat. There, runs are compared on both sides of the fingerprint, and those with an earlier equal are deleted.

Shorter runs, down to single lines, are deleted too when they hold enough words. Blank lines and lines of
one word repeat in any text, so no shorter run may contain one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.llm.rows import join_rows

#: One word. Where a script sets no spaces, two characters (East Asian) or four (Southeast Asian) stand for a word.
WORD = (r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]{1,2}|[\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]{1,4}"
        r"|[\p{L}\p{M}\p{N}&&[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]]+")


def _later(runs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, start, size) of those runs that have an earlier equal, by their digests ``a`` and ``b``."""
    earliest = runs.groupBy("a", "b").agg(F.min(F.struct("doc_id", "text_hash", "start")).alias("e"), F.count("*").alias("n"))
    later = runs.join(earliest.where("n > 1"), ["a", "b"]).where(
        (F.struct("doc_id", "text_hash") != F.struct("e.doc_id", "e.text_hash")) | (F.col("start") - F.col("e.start") >= F.col("size")))
    return later.select("doc_id", "text_hash", "start", "size")


def repeated_short_runs(docs: DataFrame, run: int, least_words: int) -> DataFrame:
    """(doc_id, text_hash, start, size) of repeated runs of under ``run`` lines that hold ``least_words`` words or more."""
    enough = max(2, least_words)  # Most lines show so many words near their start; only the others are counted whole.
    many = rf"^(?:[^\p{{L}}\p{{N}}]*+[\p{{L}}\p{{M}}\p{{N}}]++){{{enough}}}"
    line = F.transform(F.split("text", "\n"), lambda x: F.struct(
        F.xxhash64(F.trim(x)).alias("a"), F.xxhash64(F.lit(1), F.trim(x)).alias("b"),
        F.when(x.rlike(many), enough).otherwise(F.regexp_count(x, F.lit(WORD))).alias("words")))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), line.alias("lines"))
    # Explodes to one row for each line and size; a run that would pass the last line comes out shorter.
    rows = rows.select("doc_id", "text_hash", "lines", F.explode(F.sequence(F.lit(1), F.lit(run - 1))).alias("size"))
    rows = rows.select("doc_id", "text_hash", "size", F.posexplode(F.transform(
        "lines", lambda _, i: F.slice("lines", i + 1, F.col("size")))).alias("start", "part"))
    words = F.aggregate("part.words", F.lit(0), lambda total, n: total + n)
    rows = rows.where((F.size("part") == F.col("size")) & F.forall("part.words", lambda n: n > 1) & (words >= least_words))
    return _later(rows.select("doc_id", "text_hash", "start", "size", F.xxhash64("part.a").alias("a"), F.xxhash64("part.b").alias("b")))


def repeated_runs(docs: DataFrame, run: int = 3) -> DataFrame:
    """(doc_id, text_hash, start, size): runs of ``run`` lines that have an earlier equal.

    Lines count as equal when they are so without spaces around them. Earlier is by doc_id, null
    first, then text hash and line; a run that overlaps its own first occurrence is no repeat.
    """
    lines = F.transform(F.split("text", "\n"), lambda x: F.xxhash64(F.trim(x)))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), lines.alias("lines")).where(F.size("lines") >= run)
    rows = rows.select("doc_id", "text_hash", "lines", F.transform("lines", lambda x, i: F.struct(x.alias("hash"), i.alias("at"))).alias("marks"))
    windows = F.transform(F.sequence(F.lit(1), F.size("marks") - run + 1), lambda i: F.array_min(F.slice("marks", i, run)))
    marks = rows.select("doc_id", "text_hash", "lines", F.explode(F.array_distinct(windows)).alias("mark"))
    first = F.greatest(F.lit(0), F.col("mark.at") - run + 1)
    marks = marks.select("doc_id", "text_hash", F.col("mark.hash").alias("mark"), first.alias("first"),
                         F.slice("lines", first + 1, F.col("mark.at") + run - first).alias("near"))
    repeated = marks.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1").select("mark")
    near = marks.join(repeated, "mark")
    runs = near.select("doc_id", "text_hash", "first", "near", F.explode(F.sequence(F.lit(0), F.size("near") - run)).alias("offset"))
    content = F.slice("near", F.col("offset") + 1, run)
    runs = runs.select("doc_id", "text_hash", (F.col("first") + F.col("offset")).alias("start"),
                       F.xxhash64(content).alias("a"), F.xxhash64(F.lit(1), content).alias("b"))
    return _later(runs.withColumn("size", F.lit(run)))


def drop_repeated_lines(docs: DataFrame, run: int = 3, least_words: int = 5) -> DataFrame:
    """``docs`` without the lines of every run that repeats an earlier one and has ``run`` lines or ``least_words`` words.

    Adds ``removed_lines``, in place of a column of that name. All rows and columns stay; a null text stays null. Rows with
    the same doc_id and text count as one place.
    """
    runs = repeated_runs(docs, run)
    if run > 1:
        runs = runs.unionByName(repeated_short_runs(docs, run, least_words))
    runs = runs.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "size")).alias("runs"))
    gone = F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["start"], r["start"] + r["size"] - 1))))
    rows = join_rows(docs, runs, "left").select("row", F.split("row.text", "\n").alias("lines"), gone.alias("gone"))
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone"), lambda i: F.get("lines", i))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n")).alias("text")
    return rows.select(*(text if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "removed_lines"),
                       F.coalesce(F.array_size("gone"), F.lit(0)).alias("removed_lines"))


def repeated_lines(spark, data_dir: str) -> DataFrame:
    """Every document without lines that repeat earlier text."""
    return drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", "text", "removed_lines")
