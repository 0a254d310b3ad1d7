"""Mixing sources to target weights.

Every source gets a budget of words. It is first used in whole epochs, all of
its documents once each. What is left of the budget is filled by weighted
sampling without replacement: each document draws an exponential key divided by
its quality weight, and documents are taken in order of their keys until the
budget is spent. Word counts take the last one in part; the mixed corpus takes it whole or not at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmetrics.llm.rows import join_rows

#: Slices of the key range by which a source is summed before its cut is looked for.
SLICES = 1 << 12
MAX_EPOCHS = 3
WEIGHTS = (5.0, 2.0, 1.0)


def word_count() -> Column:
    """Runs of characters other than ASCII white space in the text; null has none."""
    spaced = F.translate(F.coalesce(F.col("text"), F.lit("")), "\t\n\x0b\x0c\r", " " * 5)
    return F.size(F.array_remove(F.split(spaced, " "), "")).cast("long")


def budgets(sizes: list[tuple[str | None, int]], weights: tuple[float, ...] = WEIGHTS, most: float = MAX_EPOCHS) -> dict[str | None, float]:
    """Words to take of each (source, size).

    Sources in code-point order, null last, weigh ``weights`` in turn and share the sum of all sizes.
    None gets over ``most`` times its size. What that frees is shared again by weight.
    """
    order = sorted(sizes, key=lambda s: (s[0] is None, (s[0] or "").encode("utf-32-be", "replace")))
    weight = {name: weights[i % len(weights)] for i, (name, _) in enumerate(order)}
    left, open_ = float(sum(n for _, n in sizes)), dict(order)
    out: dict[str | None, float] = {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s, n in open_.items() if unit * weight[s] > most * n]
        if not full:
            return out | {s: unit * weight[s] for s in open_}
        for s in full:
            out[s] = float(most * open_.pop(s))
            left -= out[s]
    return out


def mix(docs: DataFrame, quality: DataFrame | None = None, weights: tuple[float, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """(doc_id, text_hash, source, copy, size, source_size, target, epochs, part, taken) for every row of ``docs``.

    ``epochs`` whole copies are taken, then the first ``part`` words of one more; ``taken`` has the
    words of all. ``quality(doc_id, weight)`` gives the sampling weights, 1 where it has none or none
    above zero. The draw depends on ``seed`` and the row alone, so a rerun takes the same. Of equal
    rows each draws its own key by its ``copy`` number.

    The list of sources goes through the driver: a mix has a weight for each, so it is short.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", word_count().alias("size"))
    rows = rows.groupBy("doc_id", "text_hash", "source", "size").agg(F.count("*").cast("int").alias("copies"))
    sizes = [tuple(r) for r in rows.groupBy("source").agg(F.sum(F.col("size") * F.col("copies"))).collect()]
    planned = budgets(sizes, weights)
    plan = [(s, s is None, n, planned[s], int(min(MAX_EPOCHS, planned[s] // n)) if n else 0) for s, n in sizes]
    sources = F.broadcast(spark.createDataFrame(plan, "source string, none boolean, source_size long, target double, epochs int"))
    rows = rows.join(sources, rows["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    if quality is not None:
        best = quality.groupBy("doc_id").agg(F.max("weight").alias("weight"))
        rows = rows.join(best, "doc_id", "left")
    else:
        rows = rows.withColumn("weight", F.lit(1.0))
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_hash", "copy"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(1.0)
    rows = rows.withColumn("key", -F.log(uniform) / weight).withColumn("slice", ((1 - F.exp(-F.col("key"))) * SLICES).cast("int"))

    rest = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    up_to = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("words").over(up_to), F.lit(0)))
    own = slices.select(F.col("source").alias("_source"), F.col("slice").alias("_slice"), "before", "words")
    rows = rows.join(own, rows["source"].eqNullSafe(own["_source"]) & (rows["slice"] == own["_slice"])).withColumn("rest", rest)
    whole, none = F.col("before") + F.col("words") <= F.col("rest"), F.col("before") >= F.col("rest")
    within = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "text_hash", "copy").rowsBetween(Window.unboundedPreceding, -1)
    cut = rows.where(~whole & ~none).withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0)))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("before")))
    rows = rows.where(whole | none).withColumn("part", F.when(whole, F.col("size")).otherwise(0)).unionByName(cut.withColumn("part", part))
    return rows.select("doc_id", "text_hash", "source", "copy", "size", "source_size", "target", "epochs", "part",
                       (F.col("epochs") * F.col("size") + F.col("part")).alias("taken"))


def mixed_corpus(docs: DataFrame, quality: DataFrame | None = None, weights: tuple[float, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated for every epoch, all of them whole.

    The last sampled document of a source is taken if that brings the source nearer to its target than leaving it
    out. Null and blank texts have no words and are never taken. Of equal rows each is taken as often as its own
    draw says; rows that share an id and text but not their source count for their own source.
    """
    taken = mix(docs, quality, weights, seed).where("taken > 0").groupBy("doc_id", "text_hash", "source").agg(
        F.sum(F.col("epochs") + (2 * F.col("part") >= F.col("size")).cast("int")).cast("int").alias("copies"))
    same_source = F.col("row.source").eqNullSafe(F.col("source"))
    rows = join_rows(docs, taken).where(same_source & (F.col("copies") > 0)).dropDuplicates(["_id", "_hash", "source"])
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def label_weights(labels: DataFrame) -> DataFrame:
    """Sampling weights of rated documents: good ones count double, poor ones half."""
    return labels.select("doc_id", F.when(F.col("quality") > 0, 2.0).when(F.col("quality") == 0, 0.5).alias("weight"))


def source_mix(spark, data_dir: str) -> DataFrame:
    """Words that a training mix takes from every document, sources weighing 5, 2 and 1 in turn."""
    found = mix(spark.read.parquet(f"{data_dir}/documents.parquet"), label_weights(spark.read.parquet(f"{data_dir}/labels.parquet")))
    return found.select("doc_id", "size", "source_size", "target", "taken", "epochs")
