"""Repeated uploads: exact repeats and re-loads of the same file.

The same file may be loaded again days later, possibly with corrected
amounts.  Two views follow from that:

* per line (file and row number) keep the row of the latest load;
* per file keep only the rows of its latest load, replacing the file whole.

Both are aggregates or semi-joins keyed by file, never a window over one
file, so a single very large upload does not gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.operators.base import DEFAULT_BROADCAST_ROWS, sized_broadcast

LINE_KEY = ("file_name", "row_num")
LOAD_KEY = ("file_name", "loaded_at")


def latest_line_versions(operations: DataFrame) -> DataFrame:
    """One row per (file_name, row_num): the row with the greatest ``loaded_at``.

    Rows agreeing on file, row and load time are copies, so ties collapse.
    ``max`` over a struct led by ``loaded_at`` combines map-side.
    """
    cols = operations.columns
    rest = [c for c in cols if c not in (*LINE_KEY, "loaded_at")]
    winner = F.max(F.struct("loaded_at", *rest)).alias("w")
    g = operations.groupBy(*LINE_KEY).agg(winner)
    return g.select(*LINE_KEY, *[F.col(f"w.{c}").alias(c) for c in ("loaded_at", *rest)]).select(*cols)


def latest_file_loads(operations: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rows of each file's latest load only, one per row number.

    A later load replaces every earlier row of its file, also rows that the
    later load no longer has.
    """
    latest = operations.groupBy("file_name").agg(F.max("loaded_at").alias("loaded_at"))
    kept = operations.join(sized_broadcast(latest, broadcast_rows), list(LOAD_KEY), "left_semi")
    return kept.dropDuplicates(list(LINE_KEY))
