"""What a seller's monthly revenue tells beyond its mean: lasting breaks, and how far a projection can be trusted.

Both work on one short series a seller, its months with rows in order, in whole units of 1e-8, so that sums are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.operators.base import PreparedSales

UNIT = 10**8
#: Redraws of a seller's months: enough for both ends of a range to be right within half a percent of all redraws.
REDRAWS = 10_000


def monthly_series(p: PreparedSales) -> DataFrame:
    """(keys, months, amounts): each seller's months with rows in order and their revenue."""
    months = F.array_sort(F.collect_list(F.struct("month_start", "revenue")))
    return p.seller_month().groupBy(*p.keys).agg(months.alias("s")).select(
        *p.keys, F.transform("s", lambda x: F.date_format(x["month_start"], "yyyy-MM")).alias("months"),
        F.transform("s", lambda x: x["revenue"].cast("string")).alias("amounts"))


def _units(amounts: list[str]) -> list[int]:
    return [int(Fraction(a) * UNIT) for a in amounts]


def cheapest_cuts(series: list[int], shortest: int = 3) -> tuple[int, ...]:
    """Where to cut a series into segments of ``shortest`` or more so that the cost is least.

    The cost is the squared distance of all values from their segment's mean, and for each cut ``ln(n)`` times
    the mean squared difference of neighbours. Equal costs go to fewer cuts, then to the earlier first
    differing one. Costs are exact fractions, so that ties are found whatever the size of the values.
    """
    n = len(series)
    sums, squares = [0], [0]
    for x in series:
        sums.append(sums[-1] + x)
        squares.append(squares[-1] + x * x)
    steps = sum((b - a) ** 2 for a, b in zip(series, series[1:], strict=False))
    cut_cost = Fraction(math.log(n)) * Fraction(steps, n - 1) if n > 1 else Fraction(0)
    best: dict[int, tuple[Fraction, int, tuple[int, ...]]] = {0: (-cut_cost, -1, ())}
    for end in range(shortest, n + 1):
        best[end] = min(
            (cost + cut_cost + squares[end] - squares[start] - Fraction((sums[end] - sums[start]) ** 2, end - start),
             cuts + 1, (*places, start) if start else ())
            for start, (cost, cuts, places) in best.items() if end - start >= shortest)
    return best[n][2] if n in best else ()


def revenue_trend_breaks(p: PreparedSales) -> DataFrame:
    """The months in which a seller's revenue moved to a new level, with the means before and after."""
    names = p.keys

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for *keys, months, amounts in batch.itertuples(index=False):
                series = _units(amounts)
                cuts = cheapest_cuts(series)
                ends = [0, *cuts, len(series)]
                means = [float(Fraction(sum(series[a:b]), (b - a) * UNIT)) for a, b in zip(ends, ends[1:], strict=False)]
                found += [(*keys, months[cut], *pair) for cut, pair in zip(cuts, zip(means, means[1:], strict=False), strict=True)]
            yield pd.DataFrame(found, columns=[*names, "month", "mean_before", "mean_after"])

    keys = ", ".join(f"{k} string" for k in names)
    return monthly_series(p).mapInPandas(run, f"{keys}, month string, mean_before double, mean_after double")


@cache
def redraws(months: int) -> np.ndarray:
    """How often each redraw picks each of ``months`` months; the same on every machine."""
    return np.random.default_rng(months).multinomial(months, [1 / months] * months, REDRAWS)


def projection_ranges(p: PreparedSales, low: float = 0.05, high: float = 0.95, horizon_months: int = 12) -> DataFrame:
    """Each seller's annual projection with the ``low`` and ``high`` quantile of what redrawn months would project.

    A redraw picks as many of the seller's months as there are, any of them more than once. The range depends
    on the sums of the months alone.
    """
    names = p.keys

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for *keys, _, amounts in batch.itertuples(index=False):
                series = sorted(_units(amounts))
                picks = redraws(len(series))
                order = np.argsort(picks @ np.array(series, float), kind="stable")
                ends = [picks[order[math.ceil(q * REDRAWS) - 1]].tolist() for q in (low, high)]
                found.append((*keys, len(series), *(
                    float(Fraction(horizon_months * sum(n * x for n, x in zip(own, series, strict=True)), len(series) * UNIT))
                    for own in ([1] * len(series), *ends))))
            yield pd.DataFrame(found, columns=[*names, "months_with_data", "annual_projection", "projection_low", "projection_high"])

    keys = ", ".join(f"{k} string" for k in names)
    return monthly_series(p).mapInPandas(
        run, f"{keys}, months_with_data long, annual_projection double, projection_low double, projection_high double")
