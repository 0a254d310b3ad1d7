"""Money amounts typed as text.

An amount is read when its trimmed text is a plain decimal number: optional
sign, digits with an optional point and fraction, and an optional exponent.
Anything else (``1,234.50``, ``$540``, ``540.00 MXN``, ``N/D``, blank, null,
``NaN``, ``Infinity``) is not a number.  Revenue that is not a number counts
as zero; a budget that is not a number stays null.

Single amounts are reported as the double nearest to their text.  Sums add
decimals, so they are exact and do not depend on how the data is partitioned,
and convert to double at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Up to 22 integer digits and 8 fractional digits; sums widen to 38 digits.
AMOUNT_TYPE = DecimalType(30, 8)

# Characters Spark's numeric cast would trim itself but that make text no number here.
_CONTROL_ENDS = "".join(chr(c) for c in range(0, 32))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c: Column | str) -> Column:
    """Decimal value of a number text (``NUMBER_TEXT`` after trimming spaces), else null.

    Spark's decimal cast accepts exactly that syntax, except that it also
    reads non-ASCII digits and trims control characters.  Rather than a
    regular expression on every row, the text must be ASCII (as many bytes
    as characters) and have no control character at either end.
    """
    t = F.trim(_col(c))
    plain = (F.length(t) == F.octet_length(t)) & (F.trim(t, F.lit(_CONTROL_ENDS)) == t)
    return F.when(plain, t.try_cast(AMOUNT_TYPE))


def number_value(c: Column | str) -> Column:
    """Double nearest to a number text of any length, else null; beyond the range of doubles it is no number."""
    t = F.trim(_col(c))
    value = t.try_cast("double") + F.lit(0.0)  # no negative zero
    # the cast also reads names such as Infinity, type suffixes and hexadecimal
    plain = F.translate(t, "0123456789+-.eE", "") == ""
    return F.when(plain & (F.abs(value) < F.lit(float("inf"))), value)


def amount_is_number(c: Column | str) -> Column:
    """True when the text reads as a number (never null)."""
    return number_value(c).isNotNull()


def revenue_value(c: Column | str) -> Column:
    """Revenue of one row as reported: the number as a double, or 0 when the text is not a number."""
    return F.coalesce(number_value(c), F.lit(0.0))


def revenue_amount(c: Column | str) -> Column:
    """Revenue amount for sums: the number as a decimal, or 0 when the text is not a number."""
    return F.coalesce(parse_amount(c), F.lit(0).cast(AMOUNT_TYPE))
