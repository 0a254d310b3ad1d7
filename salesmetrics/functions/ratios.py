"""Division with the two zero-denominator conventions of the reports.

* Growth and budget compliance divide *unguarded*: ``x / 0`` is plus or minus
  infinity by the sign of ``x`` and ``0 / 0`` is missing.
* Averages, shares and the top-five percent are *guarded*: a zero
  denominator gives a missing value.

Missing is always null, never NaN: Spark orders NaN above every number, so a
NaN percent would pass a ``>= 70`` test.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _dbl(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def unguarded_ratio(a: Column | str, b: Column | str) -> Column:
    """``a / b``; for ``b == 0`` +/-infinity by the sign of ``a``, null if ``a == 0``."""
    a, b = _dbl(a), _dbl(b)
    return (
        F.when(b != 0, a / b)
        .when((b == 0) & (a > 0), F.lit(float("inf")))
        .when((b == 0) & (a < 0), F.lit(float("-inf")))
    )


def guarded_ratio(a: Column | str, b: Column | str) -> Column:
    """``a / b``, null when ``b`` is 0 or null."""
    a, b = _dbl(a), _dbl(b)
    return F.when(b != 0, a / b)


def growth_pct(current: Column | str, previous: Column | str) -> Column:
    """Percent change ``(current / previous - 1) * 100`` with unguarded division."""
    return (unguarded_ratio(current, previous) - F.lit(1.0)) * F.lit(100.0)
