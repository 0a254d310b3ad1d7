"""Calendar periods of a timestamp without time zone.

Periods are computed on dates (``trunc`` of ``to_date``), never on zoned
timestamps, so the session time zone cannot move a row to another month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: Column | str) -> Column:
    """First day of the calendar month."""
    return F.trunc(F.to_date(_col(c)), "month")


def quarter_start(c: Column | str) -> Column:
    """First day of the calendar quarter."""
    return F.trunc(F.to_date(_col(c)), "quarter")


def month_label(c: Column | str) -> Column:
    """``yyyy-MM`` label of a date or timestamp."""
    return F.date_format(_col(c), "yyyy-MM")


def quarter_label(c: Column | str) -> Column:
    """``yyyyQn`` label of a date or timestamp, n from 1 to 4."""
    c = _col(c)
    return F.concat(F.year(c).cast("string"), F.lit("Q"), F.quarter(c).cast("string"))
