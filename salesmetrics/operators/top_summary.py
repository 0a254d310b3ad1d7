"""The largest customers of each seller from summaries of bounded size.

A summary keeps up to ``size`` customers of a seller with what they brought in and gave back. When it overflows,
the amount of the largest customer that no longer fits is taken off all, and those left with nothing go. Every
sum is then too low by no more than what was taken off, which is noted. Summaries of different rows merge the
same way, so tasks send a summary a seller, however many customers they met.

What was taken off never exceeds the seller's turnover divided by ``size``. Where refunds are so large that
this is too much of what remains, the seller's customers are summed exactly instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmetrics.functions import revenue_value, seller_key
from salesmetrics.operators.base import PreparedSales
from salesmetrics.session import saved

SIZE = 2048
#: Rows that a task sums at a time.
BLOCK_ROWS = 200_000
#: Summaries that meet in one task when they are merged.
FAN_IN = 64
SUMMARY = "customers binary, gained binary, refunded binary, gain_off double, refund_off double, total double"


def _shortened(sums: np.ndarray, size: int) -> tuple[np.ndarray, float]:
    """The sums less the largest one that has no room among ``size``, and that amount."""
    if np.count_nonzero(sums) <= size:
        return sums, 0.0
    off = float(np.partition(sums, -size - 1)[-size - 1])
    return np.maximum(sums - off, 0), off


def summarized(customers: np.ndarray, gained: np.ndarray, refunded: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, float, float]:
    """One summary of rows with a customer, what they brought in and what they gave back."""
    known, place = np.unique(customers, return_inverse=True)
    gained, gain_off = _shortened(np.bincount(place, gained, len(known)), size)
    refunded, refund_off = _shortened(np.bincount(place, refunded, len(known)), size)
    kept = (gained > 0) | (refunded > 0) if gain_off or refund_off else np.ones(len(known), bool)
    return known[kept], gained[kept], refunded[kept], gain_off, refund_off


def gathered(batches: Iterator[pa.RecordBatch], rows: int = BLOCK_ROWS) -> Iterator[pd.DataFrame]:
    """The batches put together to blocks of about ``rows`` rows, so that each seller is summed once a block."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= rows:
            yield pa.Table.from_batches(held).to_pandas()
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held).to_pandas()


def customer_summaries(p: PreparedSales, size: int = SIZE) -> DataFrame:
    """One summary for each seller, merged from those of all tasks."""
    keys, key_columns = p.keys, ", ".join(f"{k} string" for k in p.keys)

    def row(own: tuple, parts: list[tuple], total: float) -> tuple:
        """A summary of the rows or summaries in ``parts``."""
        customers, gained, refunded, gain_off, refund_off = summarized(*(np.concatenate([x[i] for x in parts]) for i in range(3)), size)
        return (*own, customers.tobytes(), gained.tobytes(), refunded.tobytes(), gain_off + sum(x[3] for x in parts),
                refund_off + sum(x[4] for x in parts), total)

    names = [*keys, *(c.split()[0] for c in SUMMARY.split(", "))]

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, tuple] = {}
        for block in gathered(batches):
            for own, rows in block.groupby(keys, sort=False):
                amounts = rows["amount"].to_numpy()
                parts = [(rows["customer_no"].to_numpy(), np.maximum(amounts, 0), np.maximum(-amounts, 0), 0.0, 0.0)]
                total = float(amounts.sum())
                if own in held:
                    parts.append(read(held[own]))
                    total += held[own][-1]
                held[own] = row(own, parts, total)
        if held:
            fields = [*((c, pa.string()) for c in keys), *((c, pa.binary()) for c in names[len(keys):-3]), *((c, pa.float64()) for c in names[-3:])]
            yield pa.record_batch([pa.array(c, kind) for c, (_, kind) in zip(zip(*held.values(), strict=True), fields, strict=True)], schema=pa.schema(fields))

    def read(summary: tuple) -> tuple:
        customers, gained, refunded, gain_off, refund_off, _ = summary[len(keys):]
        return np.frombuffer(customers, "<i8"), np.frombuffer(gained), np.frombuffer(refunded), gain_off, refund_off

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        rows = [*group[names].itertuples(index=False, name=None)]
        return pd.DataFrame([row(rows[0][:len(keys)], [read(r) for r in rows], sum(r[-1] for r in rows))], columns=names)

    schema = f"{key_columns}, {SUMMARY}"
    sales = p.raw.where(F.col("customer_no").isNotNull()).select(
        *p.scope, seller_key("seller").alias("seller_key"), F.col("customer_no").cast("long").alias("customer_no"), revenue_value("revenue").alias("amount"))
    found = sales.mapInArrow(collect, schema)
    # a seller's summaries first merge in many groups, so that no task gets those of all others
    found = found.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(FAN_IN)))
    found = found.groupBy(*keys, "part").applyInPandas(merge, schema)
    return found.groupBy(*keys).applyInPandas(merge, schema)


def top_from_summaries(p: PreparedSales, top_n: int = 5, error: float = 0.01, size: int = SIZE) -> DataFrame:
    """Each seller's ``top_n`` largest customers and their revenue, wrong by ``error`` of the seller's revenue at most.

    Revenue is that of customers who brought in more than they gave back. Half the error is for the sums and
    half for who is listed. Sellers whose summary can't promise that are summed by customer.
    """
    names = p.keys

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for summary in batch.itertuples(index=False, name=None):
                customers, gained, refunded, gain_off, refund_off, total = summary[len(names):]
                customers, net = np.frombuffer(customers, "<i8"), np.frombuffer(gained) - np.frombuffer(refunded)
                sure = max(total, float(np.maximum(net - refund_off, 0).sum()))  # the seller's revenue is no less
                exact = gain_off + refund_off == 0 or gain_off + refund_off <= error / 2 * sure and np.sum(net > 0) >= top_n
                order = np.lexsort((customers, -net))[:top_n] if exact else []
                found += [(*summary[:len(names)], int(customers[i]), float(net[i])) for i in order] or [(*summary[:len(names)], None, None)]
            yield pd.DataFrame(found, columns=[*names, "customer_no", "approx_revenue"]).astype({"customer_no": "Int64"})

    keys = ", ".join(f"{k} string" for k in names)
    found = saved(customer_summaries(p, size).mapInPandas(best, f"{keys}, customer_no long, approx_revenue double"), "top_customers")
    listed, open_ = found.where("customer_no IS NOT NULL"), found.where("customer_no IS NULL").select(*names)
    if open_.isEmpty():
        return listed
    order = Window.partitionBy(*names).orderBy(F.desc("customer_revenue"), "customer_no")
    summed = p.seller_customer().join(open_, names, "left_semi").withColumn("place", F.row_number().over(order)).where(F.col("place") <= top_n)
    return listed.unionByName(summed.select(*names, "customer_no", F.col("customer_revenue").cast("double").alias("approx_revenue")))
