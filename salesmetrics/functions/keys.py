"""Seller name keys.

Sellers are typed by hand in three sheets, in three layouts:

* transactions: ``First Last`` with stray case and white space,
* location sheet: a numeric seller code, then ``First Last``,
* budget sheet: ``LAST FIRST`` (surname first).

All three are reduced to one key so the sheets can be joined.  Matching is
exact apart from white space and case: accents survive, so ``PÉREZ`` and
``PEREZ`` are different sellers.  A missing name becomes the key ``NAN`` so
blank sellers still group together; a blank one becomes ``""``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.split() treats as white space: Java's Unicode
# \s (25 characters, including the no-break space) plus the four separators
# U+001C..U+001F.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"

# One leading run of decimal digits and the spaces right after it: the seller
# code of the location sheet ("007 First Last", "007First Last").
LEADING_CODE = r"(?U)^\d+ *"

# First word, then the rest: "PEREZ JUAN CARLOS" -> "JUAN CARLOS PEREZ".
FIRST_WORD_AND_REST = r"^([^ ]+) (.+)$"

MISSING_KEY = "NAN"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_spaces(c: Column | str) -> Column:
    """Each run of white space becomes one space; leading and trailing are removed."""
    return F.trim(F.regexp_replace(_col(c), WHITESPACE_RUN, " "))


def seller_key(c: Column | str, missing_key: str = MISSING_KEY) -> Column:
    """Transaction-style key: collapsed white space, upper case; null -> ``NAN``."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(missing_key)).otherwise(F.upper(collapse_spaces(c)))


def site_key(c: Column | str, missing_key: str = MISSING_KEY) -> Column:
    """Location-sheet key: the seller key without its leading seller code."""
    return F.regexp_replace(seller_key(c, missing_key), LEADING_CODE, "")


def budget_key(c: Column | str, missing_key: str = MISSING_KEY) -> Column:
    """Budget-sheet key: the seller key with its first word moved to the end.

    This is one rotation, not a reversal: ``SOTO LARA RAUL`` becomes
    ``LARA RAUL SOTO`` and therefore misses ``RAUL SOTO LARA``.
    """
    return F.regexp_replace(seller_key(c, missing_key), FIRST_WORD_AND_REST, "$2 $1")
