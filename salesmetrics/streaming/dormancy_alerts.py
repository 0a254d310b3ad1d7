"""Alert when a customer has stopped buying from a seller, and note when they come back.

An alert is due once ``days`` have passed since a purchase without another one, by the latest operation seen. Rows may
arrive in any order: one that falls into a gap withdraws the alert that the gap had raised.

Each batch adds its purchases and the changes of alerts under its own number, so a replayed batch writes the same
folders again and no alert is raised twice. Only pairs that the batch touches, or whose last purchase has just grown
old enough, are looked at. A record of the latest operation time, written last, makes the batch visible. The number
of tasks follows that of purchases, so that none has to hold more as history grows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from salesmetrics.functions import revenue_amount, seller_key
from salesmetrics.operators.past_standing import blocks_of, high_value_at
from salesmetrics.session import saved
from salesmetrics.streaming.base_append import read_operations_stream

PAIR = ["seller_key", "customer_no"]
ALERT = [*PAIR, "last_purchase"]
PURCHASES = "seller_key string, customer_no long, op_ts timestamp_ntz, amount decimal(38,8)"
CHANGES = "seller_key string, customer_no long, last_purchase timestamp_ntz, returned_at timestamp_ntz, change string"


class DormancyAlerts:
    """Alerts and the purchases behind them, in one folder."""

    def __init__(self, spark: SparkSession, folder: str, days: int = 30) -> None:
        self.spark, self.folder, self.days = spark, folder.rstrip("/"), days
        self.wait = F.make_dt_interval(F.lit(days))

    def _read(self, name: str, schema: str, before: int) -> DataFrame:
        try:
            return self.spark.read.schema(f"{schema}, batch long").parquet(f"{self.folder}/{name}").where(F.col("batch") < before)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], f"{schema}, batch long")

    def _write(self, df: DataFrame, name: str, batch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.folder}/{name}/batch={batch}")

    def _clock(self, before: int) -> DataFrame:
        return self._read("clock", "latest timestamp_ntz", before)

    def applied(self) -> int:
        """The number of batches that readers may see."""
        last = self._clock(1 << 62).agg(F.max("batch")).first()[0]
        return 0 if last is None else last + 1

    def purchases(self, before: int) -> DataFrame:
        """What each pair bought at each time."""
        held = self._read("purchases", PURCHASES, before)
        return held.repartition(blocks_of(held), *PAIR).groupBy(*PAIR, "op_ts").agg(F.sum("amount").cast("decimal(38,8)").alias("amount"))

    def changes(self) -> DataFrame:
        """Every change of an alert, with its batch: ``raised``, ``returned`` (the next purchase is known or another) or ``withdrawn``."""
        return self._read("changes", CHANGES, self.applied())

    def _standing(self, before: int, tasks: int) -> DataFrame:
        held = self._read("changes", CHANGES, before).repartition(tasks, *PAIR)
        newest = held.groupBy(*ALERT).agg(F.max_by(F.struct("returned_at", "change"), "batch").alias("v"))
        return newest.select(*ALERT, "v.*").where("change <> 'withdrawn'").drop("change")

    def apply(self, rows: DataFrame, batch: int) -> None:
        """Take in one batch of transactions; those without a customer only move the time on."""
        keyed = rows.where("customer_no is not null").select(
            seller_key("seller").alias("seller_key"), "customer_no", "op_ts", revenue_amount("revenue").alias("amount"))
        bought = keyed.repartition(blocks_of(rows), *PAIR).groupBy(*PAIR, "op_ts").agg(F.sum("amount").cast("decimal(38,8)").alias("amount"))
        self._write(bought, "purchases", batch)
        earlier = self._clock(batch).agg(F.max("latest").alias("t"))
        was = earlier.first().t
        clock = saved(rows.agg(F.max("op_ts").alias("t")).unionByName(earlier).agg(F.max("t").alias("latest")), "clock")

        held = self._read("purchases", PURCHASES, batch + 1)
        tasks = blocks_of(held)
        aged = F.lit(True) if was is None else F.col("op_ts") + self.wait > F.lit(was)
        due = held.where(aged & (F.col("op_ts") + self.wait <= clock.scalar()))
        pairs = held.where(F.col("batch") == batch).select(*PAIR).unionByName(due.select(*PAIR)).distinct()
        looked_at = saved(pairs, "pairs").repartition(tasks, *PAIR)
        times = held.repartition(tasks, *PAIR).join(looked_at, PAIR, "left_semi").select(*PAIR, F.col("op_ts").alias("last_purchase")).distinct()
        next_time = F.lead("last_purchase").over(Window.partitionBy(*PAIR).orderBy("last_purchase"))
        alert_at = F.col("last_purchase") + self.wait
        gaps = times.withColumn("returned_at", next_time).where(
            (alert_at <= clock.scalar()) & (F.col("returned_at").isNull() | (F.col("returned_at") > alert_at)))

        known = self._standing(batch, tasks).join(looked_at, PAIR, "left_semi").select(*ALERT, F.struct("returned_at").alias("known"))
        found = gaps.select(*ALERT, F.struct("returned_at").alias("found"))
        both = found.repartition(tasks, *ALERT).join(known.repartition(tasks, *ALERT), ALERT, "full")
        change = F.when(F.col("known").isNull(), "raised").when(F.col("found").isNull(), "withdrawn").otherwise("returned")
        changed = both.where(~F.col("found").eqNullSafe(F.col("known")))
        self._write(changed.select(*ALERT, "found.returned_at", change.alias("change")), "changes", batch)
        self._write(clock.coalesce(1), "clock", batch)

    def alerts(self, value_quantile: float = 0.8) -> DataFrame:
        """All alerts in force, with the pair's revenue up to then and whether that made it one of the seller's best customers."""
        before = self.applied()
        tasks = blocks_of(self._read("purchases", PURCHASES, before))
        standing = self._standing(before, tasks).withColumn("at", F.col("last_purchase") + self.wait)
        return high_value_at(self.purchases(before), standing, value_quantile).select(
            *ALERT, F.col("at").alias("alert_at"), "returned_at", F.col("total").cast("double").alias("total_revenue"), "high_value")


def start_dormancy_alerts(
    spark: SparkSession, landing_dir: str, schema: StructType, state: DormancyAlerts, checkpoint_dir: str, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the job; it stops once the transactions landed so far are taken in."""
    return (
        read_operations_stream(spark, landing_dir, schema, files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(state.apply)
        .trigger(availableNow=True)
        .start()
    )
