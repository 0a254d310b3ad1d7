"""What changed for each seller from one uploaded sheet to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmetrics.functions import number_value
from salesmetrics.functions.keys import budget_key, site_key


def _changes(uploads: DataFrame, key: Column, values: Column) -> DataFrame:
    """(uploaded_at, seller_key, old, new) where a seller's ``values`` differ from those of the sheet before.

    Each kept row stands for its own sheet as new and for the next one as old. Both
    meet in one grouping, which also shows sellers that came or went.
    """
    kept = uploads.groupBy("uploaded_at", key.alias("seller_key")).agg(F.min(F.struct("row_id", values.alias("v"))).alias("r"))
    by_time = Window.orderBy("uploaded_at")  # one row for each upload
    times = uploads.select("uploaded_at").distinct().select(
        "uploaded_at", F.lead("uploaded_at").over(by_time).alias("next_at"), (F.row_number().over(by_time) == 1).alias("first"))
    rows = kept.join(times, "uploaded_at").select("seller_key", F.explode(F.array(
        F.struct(F.when(~F.col("first"), F.col("uploaded_at")).alias("at"), F.lit(None).alias("old"), F.col("r.v").alias("new")),
        F.struct(F.col("next_at").alias("at"), F.col("r.v").alias("old"), F.lit(None).alias("new")))).alias("side"))
    pairs = rows.where("side.at IS NOT NULL").groupBy(F.col("side.at").alias("uploaded_at"), "seller_key").agg(
        F.max("side.old").alias("old"), F.max("side.new").alias("new"))
    fields = pairs.schema["new"].dataType.names
    same = [F.col(f"old.{f}").eqNullSafe(F.col(f"new.{f}")) for f in fields]
    return pairs.where(~F.array_min(F.array(*same)))


def seller_sheet_changes(site_uploads: DataFrame, budget_uploads: DataFrame) -> DataFrame:
    """Sellers whose location or budget changed between two successive sheets, with old and new values.

    Of a seller's rows in one sheet the first counts. Places are compared as typed, budgets as numbers.
    """
    places = _changes(site_uploads, site_key("seller_label"), F.struct("city", "region"))
    amounts = _changes(budget_uploads, budget_key("seller_label"), F.struct(number_value("budget").alias("budget")))
    columns = ("city", "region", "budget")

    def shaped(df: DataFrame, sheet: str) -> DataFrame:
        held = df.schema["new"].dataType.names
        value = lambda side, c: F.col(f"{side}.{c}") if c in held else F.lit(None).cast("double" if c == "budget" else "string")
        return df.select(F.lit(sheet).alias("sheet"), "uploaded_at", "seller_key",
                         *(value(side, c).alias(f"{side}_{c}") for c in columns for side in ("old", "new")))

    return shaped(places, "location").unionByName(shaped(amounts, "budget"))
