"""Sales lists typed by hand in the branches: own date formats, and seller names with typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmetrics.functions import revenue_value, seller_key
from salesmetrics.operators.base import dedupe_sites
from salesmetrics.operators.name_match import DEFAULT_EDITS, nearest_names

#: How a branch may write dates: the text's pattern, and the same moment as ``yyyy-MM-dd HH:mm``.
DATE_FORMATS = {
    "dd/MM/yyyy": (r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$", "$3-$2-$1 00:00"),
    "MM/dd/yyyy": (r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$", "$3-$1-$2 00:00"),
    "yyyy-MM-dd": (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})$", "$1 00:00"),
    "dd.MM.yyyy HH:mm": (r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4}) ([0-9]{2}:[0-9]{2})$", "$3-$2-$1 $4"),
}


def typed_time(text: Column, date_format: Column) -> Column:
    """The moment that ``text`` names in ``date_format``; null for other text, impossible dates and unknown formats."""
    text, out = F.trim(text), F.lit(None).cast("timestamp_ntz")
    for name, (pattern, moment) in DATE_FORMATS.items():
        read = F.when(text.rlike(pattern), F.regexp_replace(text, pattern, moment).try_cast("timestamp_ntz"))
        out = F.when(date_format == name, read).otherwise(out)
    return out


def branch_sales_intake(lists: DataFrame, sites: DataFrame, edits: int = DEFAULT_EDITS) -> DataFrame:
    """Every line with its time, amount, and the location of the seller whose name is nearest, up to ``edits`` edits.

    Names are matched once for each spelling. A name as near to two sellers has none.
    """
    keyed = lists.withColumn("seller_key", seller_key("seller"))
    geo = dedupe_sites(sites)
    matches = nearest_names(keyed.select(F.col("seller_key").alias("name")), geo.select(F.col("seller_key").alias("name")), edits)
    matches = matches.join(geo.withColumnRenamed("seller_key", "known"), "known").select(
        F.col("name").alias("seller_key"), F.col("known").alias("matched_key"), "edits", "city", "region")
    return keyed.join(matches, "seller_key", "left").select(
        "line_id", typed_time(F.col("op_date"), F.col("date_format")).alias("op_ts"), "seller_key", "matched_key", "edits", "city", "region",
        "customer_no", revenue_value("revenue").alias("revenue"))


def doubtful(lines: DataFrame) -> DataFrame:
    """The lines of an intake that need a second look: no readable date, or no seller."""
    return lines.where(F.col("op_ts").isNull() | F.col("matched_key").isNull())
