"""How a customer stood among a seller's customers at a past moment.

Each purchase changes its customer's total. Seen over time, a total counts from one purchase to the next, so it
enters with weight 1 and leaves with weight -1. The customers above a value at some moment are then the summed
weights of all changes up to that moment whose total is greater: a count over two orders, time and value.

Both orders run over all sellers at once, one with sellers ascending and one with them descending. A change of another
seller never comes first in both, so no seller is ever gathered in one task. Each order is cut into blocks of bounded
size, and a change that comes first in both orders is counted in one of three ways:

* in the same block by time: within that block;
* in an earlier block by time and the same one by value: within the block by value;
* in an earlier block by both: from the summed weights of pairs of blocks.

Rows are dealt out to as many tasks as there are blocks, so a task holds no more rows when there are more of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmetrics.operators.ranking import reaches_quantile
from salesmetrics.session import saved

#: Rows that one task counts at a time.
BLOCK_ROWS = 1 << 18
MOMENT = ["seller_key", "customer_no", "at"]


def weight_before(places: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each row, the summed weight of the rows before it that have a smaller place.

    Neighbouring stretches of rows are merged until one is left; each merge counts the left rows for the right ones.
    """
    total, by_place, width = np.zeros(len(places), np.int64), np.argsort(places), 1
    while width < len(places):
        rows = by_place[np.argsort(by_place // (2 * width), kind="stable")]
        right = rows // width % 2 == 1
        left_weight = np.concatenate([[0], np.cumsum(np.where(right, 0, weights[rows]))])
        total[rows[right]] += (left_weight[:-1] - left_weight[rows // (2 * width) * 2 * width])[right]
        width *= 2
    return total


def blocks_of(rows: DataFrame, block_rows: int = BLOCK_ROWS) -> int:
    """The number of tasks among which ``rows`` are dealt out."""
    return rows.count() // block_rows + 1


def _in_order(rows: DataFrame, order: Sequence[Column], name: str, blocks: int) -> DataFrame:
    """``rows`` with their place in ``order`` as ``name`` and their block as ``name_block``; places have gaps."""
    placed = rows.repartitionByRange(blocks, *order).sortWithinPartitions(*order).withColumn(name, F.monotonically_increasing_id())
    return saved(placed.withColumn(f"{name}_block", F.shiftright(name, 33)), "ordered_changes")


def _within(points: DataFrame, block: str, first: Sequence[str], place: str, blocks: int) -> DataFrame:
    """Weights that come first in both orders within one block."""

    def count(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(list(first), ignore_index=True)
        counted = pdf.assign(above=weight_before(pdf[place].to_numpy(), pdf["weight"].to_numpy()))
        return counted.loc[counted["weight"] == 0, ["by_time", "above"]]

    dealt = points.select(block, *{"by_time", "weight", place, *first}).repartition(blocks, block)
    return dealt.groupBy(block).applyInPandas(count, "by_time long, above long")


def _between(points: DataFrame) -> DataFrame:
    """Weights of blocks that are earlier in both orders.

    The blocks by time form a binary tree: all that are earlier than one are the left neighbours on its way to the root.
    """
    pair = ["by_time_block", "by_value_block"]
    cells = points.groupBy(*pair).agg(F.sum("weight").alias("weight"), F.min(F.abs("weight")).alias("least"))
    levels = max(1, int(points.agg(F.max("by_time_block")).first()[0] or 0).bit_length())
    tree = cells.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels - 1)))).withColumns({
        "node": F.expr("shiftright(by_time_block, level + 1)"), "right": F.expr("shiftright(by_time_block, level) % 2 = 1")})
    node = ["level", "node", "by_value_block"]
    earlier = Window.partitionBy("level", "node").orderBy("by_value_block").rangeBetween(Window.unboundedPreceding, -1)
    left = tree.groupBy(*node).agg(F.sum(F.when(F.col("right"), 0).otherwise(F.col("weight"))).alias("weight"))
    left = left.select(*node, F.sum("weight").over(earlier).alias("above"))
    above = tree.where("right and least = 0").join(left, node).groupBy(*pair).agg(F.sum("above").alias("above"))
    return points.where("weight = 0").join(above, pair).select("by_time", "above")


def customers_above(changes: DataFrame, asked: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each row of ``asked``, how many customers of its seller had a greater total at its moment.

    ``changes`` has (seller_key, customer_no, at, value, weight), with weights 1 and -1, and ``asked`` has
    (seller_key, customer_no, at, value). A null value asks for all customers. Returns ``asked`` with ``above``.
    """
    points = changes.select(*MOMENT, "value", "weight").unionByName(asked.select(*MOMENT, "value", F.lit(0).alias("weight")))
    is_asked, blocks = F.col("weight") == 0, blocks_of(points, block_rows)
    points = _in_order(points, [F.col("seller_key"), F.col("at"), is_asked, F.col("customer_no"), F.col("value"), F.col("weight")],
                       "by_time", blocks)
    points = _in_order(points, [F.desc("seller_key"), F.desc_nulls_last("value"), is_asked.desc(), F.col("customer_no"), F.col("by_time")],
                       "by_value", blocks)
    changed = points.withColumn("changes", F.col("weight") != 0)  # of one block by time, askers come first
    parts: Iterable[DataFrame] = (
        _within(points, "by_time_block", ["by_time"], "by_value", blocks),
        _within(changed, "by_value_block", ["by_time_block", "changes"], "by_value", blocks),
        _between(points),
    )
    first, *others = parts
    for other in others:
        first = first.unionByName(other)
    above = first.repartition(blocks, "by_time").groupBy("by_time").agg(F.sum("above").alias("above"))
    return points.where(is_asked).repartition(blocks, "by_time").join(above, "by_time").select(*MOMENT, "value", "above")


def high_value_at(purchases: DataFrame, moments: DataFrame, value_quantile: float, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``moments`` with the customer's total then, and whether it reached the quantile of the seller's customers.

    ``purchases`` has (seller_key, customer_no, op_ts, amount), one row for each time; ``moments`` has distinct
    (seller_key, customer_no, last_purchase, at) and any further columns. The quantile is taken over the totals of all
    customers who had bought by then, linearly interpolated and compared exactly.
    """
    pair = Window.partitionBy("seller_key", "customer_no").orderBy("op_ts")
    total = F.sum("amount").over(pair.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = purchases.withColumn("total", total).withColumn("former", F.lag("total").over(pair))
    totals = saved(totals.select("seller_key", "customer_no", "op_ts", "total", "former"), "running_totals")
    blocks, keys = blocks_of(totals, block_rows), ["seller_key", "customer_no", "last_purchase"]
    then = totals.withColumnRenamed("op_ts", "last_purchase").drop("former")
    valued = saved(moments.repartition(blocks, *keys).join(then.repartition(blocks, *keys), keys), "valued_moments")

    entered = totals.select("seller_key", "customer_no", F.col("op_ts").alias("at"), F.col("total").alias("value"), F.lit(1).alias("weight"))
    left = totals.where("former is not null").select(
        "seller_key", "customer_no", F.col("op_ts").alias("at"), F.col("former").alias("value"), F.lit(-1).alias("weight"))
    own = valued.select(*MOMENT, F.col("total").alias("value"))
    everyone = valued.select(*MOMENT, F.lit(None).cast(own.schema["value"].dataType).alias("value"))
    counted = customers_above(entered.unionByName(left), own.unionByName(everyone), block_rows).repartition(blocks, *MOMENT).groupBy(*MOMENT).agg(
        F.max(F.when(F.col("value").isNotNull(), F.col("above"))).alias("greater_rows"),
        F.max(F.when(F.col("value").isNull(), F.col("above"))).alias("group_rows"))
    return valued.repartition(blocks, *MOMENT).join(counted, MOMENT).withColumn("high_value", reaches_quantile(value_quantile)).drop("greater_rows", "group_rows")
