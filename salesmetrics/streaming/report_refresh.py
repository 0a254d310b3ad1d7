"""Keep every report table current while files are loaded again and again.

A load is all rows of one file with one load time, and replaces the file's earlier loads whole. The report's
summaries come from one table of cells: revenue, purchases and first and last purchase by seller, customer and
month. A batch of loads changes cells like this:

* the cells of replaced loads are taken back and those of the new loads added, so only cells that either has change;
* a first or last purchase is looked up again only where a replaced load had it.

Each batch adds the changed cells under its own number, and a replayed batch writes the same folder again. The newest
value of a cell counts. Every ``COMPACT_EVERY`` batches the whole state is written anew, and only that is read from
then on, so replaced loads are not carried along. A last, small record makes a batch visible to readers.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from salesmetrics.functions import month_start, revenue_amount, seller_key
from salesmetrics.operators.base import PreparedSales, prepare_sales
from salesmetrics.operators.restatements import loads_in_force
from salesmetrics.session import saved
from salesmetrics.sources.tables import SalesInputs
from salesmetrics.streaming.base_append import read_operations_stream

COMPACT_EVERY = 20
CELL = ["seller_key", "customer_no", "month_start"]
MEASURES = ["revenue", "rows", "purchases", "first", "last"]
CELLS = ("seller_key string, customer_no long, month_start date, "
         "revenue decimal(38,8), rows long, purchases long, first timestamp_ntz, last timestamp_ntz")
LOADS = f"file_name string, loaded_at timestamp_ntz, {CELLS}"


def _same_cell(a: DataFrame, b: DataFrame) -> Column:
    return (a["seller_key"] == b["seller_key"]) & a["customer_no"].eqNullSafe(b["customer_no"]) & (a["month_start"] == b["month_start"])


def _summed(cells: DataFrame, *keys: str) -> DataFrame:
    return cells.groupBy(*keys).agg(
        F.sum("revenue").cast("decimal(38,8)").alias("revenue"), F.sum("rows").alias("rows"), F.sum("purchases").alias("purchases"),
        F.min("first").alias("first"), F.max("last").alias("last"))


def load_cells(rows: DataFrame) -> DataFrame:
    """The cells of each load."""
    spelled = rows.groupBy("file_name", "loaded_at", "seller", "customer_no", month_start("op_ts").alias("month_start")).agg(
        F.sum(revenue_amount("revenue")).alias("revenue"), F.count("*").alias("rows"), F.count("guide").alias("purchases"),
        F.min("op_ts").alias("first"), F.max("op_ts").alias("last"))
    return _summed(spelled.withColumn("seller_key", seller_key("seller")), "file_name", "loaded_at", *CELL)


class ReportState:
    """The tables behind a current report, in one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")

    def _batches(self, name: str, schema: str, before: int) -> DataFrame:
        """Rows of ``name`` since it was last written whole, with the batch that wrote them."""
        try:
            held = self.spark.read.schema(f"{schema}, base long, batch long").parquet(f"{self.folder}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], f"{schema}, base long, batch long")
        held = held.where(F.col("batch") < before)
        base = held.agg(F.max("base")).first()[0]
        return held.where(F.col("base") == (base or 0))

    def _base(self, batch: int) -> int:
        return batch // COMPACT_EVERY * COMPACT_EVERY

    def _write(self, df: DataFrame, name: str, batch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.folder}/{name}/base={self._base(batch)}/batch={batch}")

    def applied(self) -> int:
        """The number of batches that readers may see."""
        last = self._batches("applied", "done boolean", 1 << 62).agg(F.max("batch")).first()[0]
        return 0 if last is None else last + 1

    def cells(self, before: int) -> DataFrame:
        """The newest value of every cell that has rows."""
        newest = self._batches("cells", CELLS, before).groupBy(*CELL).agg(F.max_by(F.struct(*MEASURES), "batch").alias("v"))
        return newest.select(*CELL, "v.*").where("rows > 0")

    def loads(self, before: int) -> DataFrame:
        """The cells of the loads in force."""
        return loads_in_force(self._batches("loads", LOADS, before).drop("base", "batch"))

    def apply(self, rows: DataFrame, batch: int) -> None:
        """Take in one batch of load rows."""
        held, old = self.loads(batch), self.cells(batch)
        self._write(rows, "rows", batch)
        known = held.groupBy("file_name").agg(F.max("loaded_at").alias("known_at"))
        new = loads_in_force(load_cells(rows)).join(known, "file_name", "left")
        new = saved(new.where(F.col("known_at").isNull() | (F.col("loaded_at") >= F.col("known_at"))), "new_loads")
        replaced = new.where(F.col("loaded_at") > F.col("known_at")).select("file_name").distinct()
        new, gone = new.drop("known_at"), held.join(replaced, "file_name", "left_semi")

        taken = gone.select(*CELL, *(-F.col(c) for c in ("revenue", "rows", "purchases")), F.lit(None), F.lit(None), "first", "last")
        given = new.select(*CELL, *MEASURES, F.lit(None), F.lit(None))
        names = [*CELL, *MEASURES, "first_gone", "last_gone"]
        change = given.toDF(*names).unionByName(taken.toDF(*names)).groupBy(*CELL).agg(
            *(F.sum(c).alias(c) for c in names[3:6]), *((F.min if "first" in c else F.max)(c).alias(c) for c in names[6:]))
        before = F.struct(*(old[c] for c in MEASURES)).alias("before")
        change = saved(change.join(old, _same_cell(change, old), "left").select(*(change[c] for c in names), before), "changed_cells")

        total = {c: (F.coalesce(f"before.{c}", F.lit(0)) + F.col(c)).alias(c) for c in ("revenue", "rows", "purchases")}
        total["revenue"] = total["revenue"].cast("decimal(38,8)").alias("revenue")
        open_ = F.coalesce((F.col("first_gone") <= F.col("before.first")) | (F.col("last_gone") >= F.col("before.last")), F.lit(False))
        merged = change.where(~open_).select(
            *CELL, *total.values(), F.least("first", "before.first").alias("first"), F.greatest("last", "before.last").alias("last"))
        lost = change.where(open_).select(*CELL, *total.values())
        in_force = held.join(replaced, "file_name", "left_anti").unionByName(new)
        ends = in_force.join(lost, _same_cell(in_force, lost), "left_semi").groupBy(*CELL).agg(F.min("first").alias("first"), F.max("last").alias("last"))
        looked_up = lost.join(ends, _same_cell(lost, ends), "left").select(*(lost[c] for c in lost.columns), "first", "last")
        changed = merged.unionByName(looked_up)

        if batch and self._base(batch) == batch:  # the whole state
            changed = changed.unionByName(old.join(changed, _same_cell(old, changed), "left_anti"))
            new = in_force
        self._write(changed, "cells", batch)
        self._write(new, "loads", batch)
        self._write(self.spark.createDataFrame([(True,)], "done boolean").coalesce(1), "applied", batch)

    def report(self, sites: DataFrame, budgets: DataFrame, schema: StructType) -> PreparedSales:
        """Everything that the report tables are made of, as of the last batch.

        The enriched base reads the rows of the loads in force; all other tables come from the cells.
        """
        before = self.applied()
        rows = self.spark.createDataFrame([], schema)
        if before:
            held = self.spark.read.schema(StructType(schema.fields).add("base", "long").add("batch", "long")).parquet(f"{self.folder}/rows")
            rows = held.where(F.col("batch") < before).select(*schema.names)
        p, cells = prepare_sales(SalesInputs(loads_in_force(rows), sites, budgets)), self.cells(before)
        p._cache["seller_month"] = _summed(cells, "seller_key", "month_start").select(
            "seller_key", "month_start", "revenue", "rows", F.col("last").alias("max_op_ts"))
        p._cache["customer_grain"] = _summed(cells, "seller_key", "customer_no").select(
            "seller_key", "customer_no", F.col("revenue").alias("customer_revenue"), "purchases", F.col("last").alias("last_purchase"),
            F.col("first").alias("first_purchase"), "rows")
        return p


def start_report_refresh(
    spark: SparkSession, landing_dir: str, schema: StructType, state_dir: str, checkpoint_dir: str, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the job; it stops once the loads landed so far are taken in."""
    state = ReportState(spark, state_dir)
    return (
        read_operations_stream(spark, landing_dir, schema, files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(state.apply)
        .trigger(availableNow=True)
        .start()
    )
