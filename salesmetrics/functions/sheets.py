"""Worksheet names: what a spreadsheet accepts, and no name twice in one workbook."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

LONGEST = 31
#: Repeats of one name are numbered up to here.
LAST_NUMBER = 999


class SheetNamesExhausted(ValueError):
    """More sellers want one sheet name than there are numbers for it."""


def shaped_name(key: Column) -> Column:
    """The key as a sheet would show it: trimmed, ``_`` for ``/``, at most 31 characters."""
    return F.substring(F.translate(F.trim(key), "/", "_"), 1, LONGEST)


def name_stem(shaped: Column) -> Column:
    """The part that two names must share for one to be numbered into the other.

    Numbering replaces or adds an ending of ``_`` and up to three digits, and never touches the
    first 27 characters. Names of different stems can therefore be numbered apart from each other.
    """
    return F.regexp_replace(F.substring(shaped, 1, LONGEST - 4), r"(_[0-9]{0,3})+$", "")


class SheetNames:
    """Names of one workbook, with the numbers that are taken behind each beginning."""

    def __init__(self) -> None:
        self.names: set[str] = set()
        self.free: dict[str, set[int]] = defaultdict(lambda: set(range(1, LAST_NUMBER + 1)))

    def take(self, name: str) -> str:
        """``name`` itself when nobody has it, else with the lowest number that still fits behind it."""
        if name in self.names:
            fitting = [(number, name[:LONGEST - 1 - digits]) for digits in range(1, len(str(LAST_NUMBER)) + 1)
                       if (number := min((n for n in self.free[name[:LONGEST - 1 - digits]] if len(str(n)) == digits), default=0))]
            if not fitting:
                raise SheetNamesExhausted(f"more than {LAST_NUMBER + 1} sheets would be called {name!r}")
            name = "{0[1]}_{0[0]}".format(min(fitting))
        self.names.add(name)
        beginning, _, number = name.rpartition("_")
        if number.isascii() and number.isdigit() and str(int(number)) == number:
            self.free[beginning].discard(int(number))
        return name


def number_repeats(shaped: Iterable[str]) -> list[str]:
    """The names in their order, repeats told apart by numbers."""
    return list(map(SheetNames().take, shaped))
