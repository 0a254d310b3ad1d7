"""Cleaning, seller dimensions and the two summaries every KPI derives from.

The transaction table is the only large input.  Its rows get a seller key, a
decimal amount and a calendar month; they are never deduplicated.  The two
sheets are reduced to one row per seller key, the first sheet row winning
whole.

All KPI tables derive from two aggregates of the facts, built with map-side
partial aggregation so a seller holding a large share of the rows is combined
before the shuffle:

* seller x month: revenue, row count and latest timestamp;
* seller x customer: revenue, purchases, first and last purchase.

The location and budget are joined to these summaries, not to the facts, so
facts are shuffled once per summary and never for a join.  Only the enriched
base itself joins at fact grain, broadcasting a dimension when its checked row
count allows it and falling back to a shuffle join (with adaptive skew
splitting) when it does not.

``scope`` names extra grouping columns prepended to every key.  An empty scope
is one report over all rows; ``("file_name",)`` runs an independent report per
uploaded file in the same job.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.functions import (
    budget_key,
    month_label,
    month_start,
    number_value,
    quarter_label,
    revenue_amount,
    revenue_value,
    seller_key,
    site_key,
)
from salesmetrics.session import saved
from salesmetrics.sources.tables import SalesInputs

# Largest dimension (rows after deduplication) that is broadcast to the facts.
DEFAULT_BROADCAST_ROWS = 1_000_000

DERIVED_COLUMNS = ("month", "quarter", "seller_key", "city", "region", "budget")


class ColumnClashError(ValueError):
    """A transaction column would be shadowed by a derived or joined column."""


def keyed_operations(operations: DataFrame) -> DataFrame:
    """Transactions with ``seller_key``, decimal ``amount`` and ``month_start`` added."""
    return operations.withColumns(
        {
            "seller_key": seller_key("seller"),
            "amount": revenue_amount("revenue"),
            "month_start": month_start("op_ts"),
        }
    )


def keyed_sites(sites: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Location sheet rows with their seller key (code digits removed)."""
    return sites.select(
        *scope, site_key("seller_label").alias("seller_key"), "row_ord", "seller_label", "city", "region"
    )


def keyed_budgets(budgets: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Budget sheet rows with their seller key (first word moved last)."""
    return budgets.select(
        *scope,
        budget_key("seller_label").alias("seller_key"),
        "row_ord",
        "seller_label",
        F.col("budget").cast("string").alias("budget_text"),
    )


def dedupe_sites(sites: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One location per seller key: the lowest ``row_ord`` row wins, whole.

    ``min`` over a struct led by ``row_ord`` is an ordinary aggregate, so it
    combines map-side and never gathers all rows of one key in one task.
    """
    winner = F.min(F.struct("row_ord", "city", "region")).alias("w")
    return (
        keyed_sites(sites, scope)
        .groupBy(*scope, "seller_key")
        .agg(winner)
        .select(*scope, "seller_key", "w.row_ord", "w.city", "w.region")
    )


def dedupe_budgets(budgets: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One budget per seller key: the lowest ``row_ord`` row wins, readable or not."""
    winner = F.min(F.struct("row_ord", "budget_text")).alias("w")
    return (
        keyed_budgets(budgets, scope)
        .groupBy(*scope, "seller_key")
        .agg(winner)
        .select(*scope, "seller_key", "w.row_ord", "w.budget_text")
        .withColumn("budget", number_value("budget_text"))
    )


def sized_broadcast(dim: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``dim`` for broadcast when its row count is at most ``max_rows``.

    The count is a job over the (small) dimension; a dimension above the
    limit joins by shuffle instead.
    """
    if max_rows > 0 and dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


@dataclass
class PreparedSales:
    """Keyed transactions plus deduplicated seller dimensions for one or more reports."""

    operations: DataFrame
    geo: DataFrame
    budgets: DataFrame
    raw: DataFrame
    scope: tuple[str, ...] = ()
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS
    _cache: dict = field(default_factory=dict, repr=False)

    @property
    def keys(self) -> list[str]:
        return [*self.scope, "seller_key"]

    # -- summaries -------------------------------------------------------
    # Both summaries aggregate by the raw seller spelling first and key the
    # (few) aggregated rows afterwards, so the white-space and case rules run
    # once per spelling and group instead of once per transaction.
    def _by_spelling(self, extra: list, aggs: list) -> DataFrame:
        return self.raw.groupBy(*self.scope, "seller", *extra).agg(*aggs).withColumn(
            "seller_key", seller_key("seller")
        )

    def seller_month(self) -> DataFrame:
        """Revenue, rows and latest timestamp per seller and calendar month."""
        if "seller_month" not in self._cache:
            pre = self._by_spelling(
                [month_start("op_ts").alias("month_start")],
                [
                    F.sum(revenue_amount("revenue")).alias("revenue"),
                    F.count(F.lit(1)).alias("rows"),
                    F.max("op_ts").alias("max_op_ts"),
                ],
            )
            self._cache["seller_month"] = pre.groupBy(*self.keys, "month_start").agg(
                F.sum("revenue").alias("revenue"),
                F.sum("rows").alias("rows"),
                F.max("max_op_ts").alias("max_op_ts"),
            )
        return self._cache["seller_month"]

    def customer_grain(self) -> DataFrame:
        """Per seller and customer, rows without a customer kept as one group of their own.

        Customer figures filter that group out; seller totals, which count
        rows without a customer, sum all of it, so both come from one scan.
        """
        if "customer_grain" not in self._cache:
            pre = self._by_spelling(
                ["customer_no"],
                [
                    F.sum(revenue_amount("revenue")).alias("customer_revenue"),
                    F.count("guide").alias("purchases"),
                    F.max("op_ts").alias("last_purchase"),
                    F.min("op_ts").alias("first_purchase"),
                    F.count(F.lit(1)).alias("rows"),
                ],
            )
            self._cache["customer_grain"] = pre.groupBy(*self.keys, "customer_no").agg(
                F.sum("customer_revenue").alias("customer_revenue"),
                F.sum("purchases").alias("purchases"),
                F.max("last_purchase").alias("last_purchase"),
                F.min("first_purchase").alias("first_purchase"),
                F.sum("rows").alias("rows"),
            )
        return self._cache["customer_grain"]

    def seller_customer(self) -> DataFrame:
        """Per seller and non-null customer: revenue, purchases, first and last purchase."""
        return self.customer_grain().where(F.col("customer_no").isNotNull())

    def seller_revenue_totals(self) -> DataFrame:
        """Revenue per seller over all its rows, customers or not, from the customer grain."""
        return self.customer_grain().groupBy(*self.keys).agg(F.sum("customer_revenue").alias("accumulated_revenue"))

    def seller_totals(self) -> DataFrame:
        """Revenue (customers or not) and distinct months per seller."""
        return self.seller_month().groupBy(*self.keys).agg(
            F.sum("revenue").alias("accumulated_revenue"),
            F.count(F.lit(1)).alias("months_with_data"),
        )

    def as_of(self) -> DataFrame:
        """Latest timestamp of the whole base per scope, taken before any filter.

        Taken from a summary that is already built, else from a scan of the timestamp column alone.
        """
        if "customer_grain" in self._cache:
            return self._cache["customer_grain"].groupBy(*self.scope).agg(F.max("last_purchase").alias("as_of"))
        return self.raw.groupBy(*self.scope).agg(F.max("op_ts").alias("as_of"))

    def persist_summaries(self) -> "PreparedSales":
        """Keep both summaries for reuse by the tables of one report."""
        self.seller_month().persist()
        self.customer_grain().persist()
        return self

    def checkpoint_summaries(self, names: Sequence[str] = ("seller_month", "seller_customer")) -> "PreparedSales":
        """Save summaries as tables under the session's checkpoint folder and read them from there.

        Use it when a plan reads a summary more than once.  It cuts the lineage
        back to the transactions: the facts are scanned once, and a lost
        executor costs a re-read of the saved summary, not a re-scan.
        """
        summaries = {"seller_month": ("seller_month", self.seller_month), "seller_customer": ("customer_grain", self.customer_grain)}
        builds = {summaries[name][0]: summaries[name][1]() for name in names}
        with ThreadPoolExecutor(max_workers=2) as pool:
            done = {name: pool.submit(saved, df, name) for name, df in builds.items()}
            for name, future in done.items():
                self._cache[name] = future.result()
        return self

    def unpersist_summaries(self) -> None:
        for name in ("seller_month", "customer_grain"):
            if name in self._cache:
                self._cache[name].unpersist()

    # -- dimension joins ----------------------------------------------------
    def geo_side(self) -> DataFrame:
        """The location dimension for joins, broadcast when its checked size allows."""
        if "geo_side" not in self._cache:
            geo = self.geo.select(*self.keys, "city", "region")
            self._cache["geo_side"] = sized_broadcast(geo, self.broadcast_rows)
        return self._cache["geo_side"]

    def budget_side(self) -> DataFrame:
        """The budget dimension for joins, broadcast when its checked size allows."""
        if "budget_side" not in self._cache:
            bud = self.budgets.select(*self.keys, "budget")
            self._cache["budget_side"] = sized_broadcast(bud, self.broadcast_rows)
        return self._cache["budget_side"]

    def with_location(self, df: DataFrame) -> DataFrame:
        return df.join(self.geo_side(), self.keys, "left")

    def located(self, df: DataFrame) -> DataFrame:
        """Rows whose seller has a location with both region and city."""
        return self.with_location(df).where(F.col("region").isNotNull() & F.col("city").isNotNull())

    def with_budget(self, df: DataFrame) -> DataFrame:
        return df.join(self.budget_side(), self.keys, "left")

    def scoped(self, df: DataFrame, other: DataFrame) -> DataFrame:
        """Attach a per-scope value (one row per scope, e.g. ``as_of``).

        Without a scope the value is a scalar subquery, evaluated once.
        """
        if self.scope:
            return df.join(other, list(self.scope), "left")
        (name,) = [c for c in other.columns]
        return df.withColumn(name, other.scalar())


def prepare_sales(
    inputs: SalesInputs,
    scope: Sequence[str] = (),
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> PreparedSales:
    """Validate the inputs and build keyed facts and deduplicated dimensions."""
    inputs = inputs.validated()
    clash = [c for c in (*DERIVED_COLUMNS, "amount", "month_start") if c in inputs.operations.columns]
    if clash:
        raise ColumnClashError(
            f"Transaction columns {clash} clash with derived columns; rename them first."
        )
    return PreparedSales(
        operations=keyed_operations(inputs.operations),
        raw=inputs.operations,
        geo=dedupe_sites(inputs.sites, scope),
        budgets=dedupe_budgets(inputs.budgets, scope),
        scope=tuple(scope),
        broadcast_rows=broadcast_rows,
    )


def enriched_base(p: PreparedSales) -> DataFrame:
    """The merged base: one row per transaction, repeats and re-loads included.

    Every transaction column is kept, revenue replaced by its amount; then
    month, quarter, seller key, city, region and budget.  Dimensions are
    broadcast when their checked size allows, so the facts are not shuffled.
    """
    geo, bud = p.geo_side(), p.budget_side()
    ops = p.operations
    original = [c for c in ops.columns if c not in ("seller_key", "amount", "month_start")]
    joined = ops.join(geo, p.keys, "left").join(bud, p.keys, "left")
    cols = [
        revenue_value("revenue").alias("revenue") if c == "revenue" else F.col(c)
        for c in original
    ]
    return joined.select(
        *cols,
        month_label("op_ts").alias("month"),
        quarter_label("op_ts").alias("quarter"),
        "seller_key",
        "city",
        "region",
        F.col("budget").cast("double").alias("budget"),
    )

