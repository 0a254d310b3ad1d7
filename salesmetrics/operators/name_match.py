"""Names matched despite typing errors, without comparing every name with every other.

Cut a name into one piece more than the edits allowed: whatever was edited, one piece is left as it was. It
stands in the other name as well, moved by no more places than there were edits. So only names that share a
piece in about the same place are compared in full, and no match is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_EDITS = 2


def _piece(length: Column, number: Column, pieces: int) -> tuple[Column, Column]:
    """Start (from 0) and size of a piece of a name of some length; sizes differ by one at most."""
    start = F.floor(length * number / pieces)
    return start, F.floor(length * (number + 1) / pieces) - start


def similar_names(names: DataFrame, known: DataFrame, edits: int = DEFAULT_EDITS) -> DataFrame:
    """(name, known, edits): all pairs of ``names(name)`` and ``known(name)`` within ``edits`` edits.

    An edit inserts, deletes or replaces one character. Null names match nothing; repeated ones count once.
    """
    pieces, numbers = edits + 1, F.sequence(F.lit(0), F.lit(edits))

    def shared(length: Column, number: Column, text: Column, moved: Column | int) -> Column:
        start, size = _piece(length, number, pieces)
        at = start + moved
        inside = (at >= 0) & (at + size <= F.length(text))
        return F.when(inside, F.struct(length.cast("int").alias("length"), number.alias("number"), F.substring(text, at.cast("int") + 1, size.cast("int")).alias("piece")))

    own = known.where("name IS NOT NULL").distinct().select(
        F.col("name").alias("known"), F.explode(F.transform(numbers, lambda n: shared(F.length("name"), n, F.col("name"), 0))).alias("part"))
    lengths = F.sequence(F.greatest(F.length("name") - edits, F.lit(0)), F.length("name") + edits)
    moves = F.sequence(F.lit(-edits), F.lit(edits))
    wanted = F.flatten(F.transform(lengths, lambda size: F.flatten(F.transform(numbers, lambda n: F.transform(
        moves, lambda moved: shared(size, n, F.col("name"), moved))))))
    asked = names.where("name IS NOT NULL").distinct().select("name", F.explode(F.array_distinct(F.array_compact(wanted))).alias("part"))
    pairs = asked.join(own, "part").select("name", "known").distinct()
    return pairs.withColumn("edits", F.levenshtein("name", "known", edits).cast("long")).where("edits >= 0")


def nearest_names(names: DataFrame, known: DataFrame, edits: int = DEFAULT_EDITS) -> DataFrame:
    """(name, known, edits): the one known name nearest to each name; names with two equally near ones are left out."""
    found = similar_names(names, known, edits).groupBy("name").agg(
        F.min("edits").alias("least"), F.collect_list(F.struct("edits", "known")).alias("all"))
    nearest = F.filter("all", lambda x: x["edits"] == F.col("least"))
    return found.select("name", nearest.alias("near")).where(F.size("near") == 1).select("name", F.col("near")[0]["known"].alias("known"), F.col("near")[0]["edits"].alias("edits"))
