"""Data-quality audits of the raw inputs.

These tables explain the report: how dirty the seller names are, which
sellers miss their location or budget and why, which amounts were unreadable,
which lines were loaded twice or late, and which months are empty.  All are
aggregates with map-side combining; none gathers a group in one task.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from salesmetrics.functions import (
    amount_is_number,
    month_label,
    month_start,
    number_value,
    quarter_label,
    quarter_start,
    revenue_amount,
    revenue_value,
    seller_key,
)
from salesmetrics.operators.base import PreparedSales, keyed_budgets, keyed_sites
from salesmetrics.sources.tables import SalesInputs


# -- keys and amounts ---------------------------------------------------------
def seller_key_table(operations: DataFrame) -> DataFrame:
    """Every distinct raw seller spelling (null included) with its key and row count."""
    return (
        operations.groupBy("seller")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("seller", seller_key("seller").alias("seller_key"), "rows")
    )


def site_key_table(sites: DataFrame) -> DataFrame:
    """Each location sheet row with its key (seller code removed)."""
    return keyed_sites(sites).select("row_ord", "seller_label", "seller_key")


def budget_key_table(budgets: DataFrame) -> DataFrame:
    """Each budget sheet row with its key (first word moved last)."""
    return keyed_budgets(budgets).select("row_ord", "seller_label", "seller_key")


def coerce_amounts(operations: DataFrame) -> DataFrame:
    """Every distinct raw revenue text (null included) with its amount and whether it is a number."""
    return (
        operations.groupBy(F.col("revenue").alias("revenue_text"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "revenue_text",
            revenue_value("revenue_text").alias("amount"),
            amount_is_number("revenue_text").alias("is_number"),
            "rows",
        )
    )


def calendar_periods(operations: DataFrame) -> DataFrame:
    """Distinct calendar months of the operations with their quarter and row count."""
    m = operations.groupBy(month_start("op_ts").alias("month_start")).agg(F.count(F.lit(1)).alias("rows"))
    return m.select(
        month_label("month_start").alias("month"),
        "month_start",
        quarter_label("month_start").alias("quarter"),
        quarter_start("month_start").alias("quarter_start"),
        "rows",
    )


def amount_quarantine(operations: DataFrame) -> DataFrame:
    """Rows whose revenue is not a number (null and blank included); they count as 0."""
    return operations.where(~amount_is_number("revenue")).select(
        "file_name", "row_num", "loaded_at", "seller", F.col("revenue").alias("revenue_text")
    )


# -- sellers and sheets ----------------------------------------------------------
def seller_name_variants(operations: DataFrame) -> DataFrame:
    """Distinct raw spellings (a null seller counting as one) and rows per seller key."""
    return (
        seller_key_table(operations)
        .groupBy("seller_key")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("rows").alias("rows"))
    )


def _seller_rows(p: PreparedSales) -> DataFrame:
    return p.seller_month().groupBy(*p.keys).agg(
        F.sum("rows").alias("rows"), F.sum("revenue").alias("revenue")
    )


def unmatched_sellers(p: PreparedSales, sites: DataFrame, budgets: DataFrame) -> DataFrame:
    """Seller keys of the base with no equal site key or no equal budget key."""
    site_keys = keyed_sites(sites).select("seller_key").distinct().withColumn("has_site", F.lit(True))
    budget_keys = keyed_budgets(budgets).select("seller_key").distinct().withColumn("has_budget", F.lit(True))
    s = _seller_rows(p).join(site_keys, "seller_key", "left").join(budget_keys, "seller_key", "left")
    s = s.select(
        "seller_key",
        "rows",
        F.col("revenue").cast("double").alias("revenue"),
        F.coalesce("has_site", F.lit(False)).alias("has_site"),
        F.coalesce("has_budget", F.lit(False)).alias("has_budget"),
    )
    return s.where(~(F.col("has_site") & F.col("has_budget")))


@F.pandas_udf(StringType())
def fold_accents(s: pd.Series) -> pd.Series:
    """Canonical decomposition with combining marks removed ("PÉREZ" -> "PEREZ")."""

    def fold(v):
        if v is None:
            return None
        return "".join(ch for ch in unicodedata.normalize("NFD", v) if not unicodedata.combining(ch))

    return s.map(fold)


def _word_signature(c: F.Column) -> F.Column:
    """The sorted words of the accent-folded key: equal for the same multiset of words."""
    return F.array_join(F.array_sort(F.split(fold_accents(c), " ")), " ")


def seller_match_candidates(p: PreparedSales, sites: DataFrame, budgets: DataFrame) -> DataFrame:
    """Sheet keys that could be meant for an unmatched seller: same words once accents are folded.

    The word signature turns the search into an equi-join on distinct keys,
    so no pair of keys is compared unless the signatures agree.
    """
    sellers = _seller_rows(p).select("seller_key", "rows")
    out = None
    for sheet, keyed in (("sites", keyed_sites(sites)), ("budgets", keyed_budgets(budgets))):
        sheet_keys = keyed.select(F.col("seller_key").alias("candidate_key")).distinct()
        unmatched = sellers.join(sheet_keys, sellers.seller_key == sheet_keys.candidate_key, "left_anti")
        a = unmatched.withColumn("_sig", _word_signature(F.col("seller_key")))
        b = sheet_keys.withColumn("_sig", _word_signature(F.col("candidate_key")))
        m = a.join(b, "_sig").select("seller_key", F.lit(sheet).alias("sheet"), "candidate_key", "rows")
        out = m if out is None else out.unionByName(m)
    return out


def site_conflicts(sites: DataFrame) -> DataFrame:
    """Site keys on two or more rows: the winning row and how many distinct cities compete."""
    k = keyed_sites(sites)
    return (
        k.groupBy("seller_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(F.struct("row_ord", "city", "region")).alias("w"),
            F.count_distinct("city").alias("cities"),
        )
        .where(F.col("rows") >= 2)
        .select(
            "seller_key",
            "rows",
            F.col("w.row_ord").alias("kept_row_ord"),
            F.col("w.city").alias("kept_city"),
            F.col("w.region").alias("kept_region"),
            "cities",
        )
    )


def budget_quality(budgets: DataFrame) -> DataFrame:
    """Budget keys whose kept budget is unreadable, zero or negative, or that repeat or conflict."""
    k = keyed_budgets(budgets)
    g = k.groupBy("seller_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(F.struct("row_ord", "budget_text")).alias("w"),
        # count_distinct of a struct counts a null text as a value of its own
        F.count_distinct(F.struct("budget_text")).alias("texts"),
    )
    amount = number_value(F.col("w.budget_text"))
    issues = F.array(
        F.when(amount.isNull(), F.lit("unreadable")),
        F.when(amount == 0, F.lit("zero")),
        F.when(amount < 0, F.lit("negative")),
        F.when(F.col("rows") >= 2, F.lit("repeated")),
        F.when(F.col("texts") >= 2, F.lit("later_differs")),
    )
    return (
        g.select(
            "seller_key",
            F.col("w.row_ord").alias("kept_row_ord"),
            F.col("w.budget_text").alias("kept_budget"),
            F.filter(issues, lambda x: x.isNotNull()).alias("issues"),
        )
        .where(F.size("issues") > 0)
    )


# -- revenue audits ---------------------------------------------------------------
def revenue_reconciliation(p: PreparedSales) -> DataFrame:
    """Per month: total revenue and what the region and city breakdowns lose."""
    sm = p.with_location(p.seller_month())
    region_ok = F.col("region").isNotNull()
    city_ok = region_ok & F.col("city").isNotNull()
    zero = F.lit(0).cast("decimal(38,8)")
    g = sm.groupBy(*p.scope, "month_start").agg(
        F.sum("revenue").alias("t"),
        F.coalesce(F.sum(F.when(region_ok, F.col("revenue"))), zero).alias("r"),
        F.coalesce(F.sum(F.when(city_ok, F.col("revenue"))), zero).alias("c"),
    )
    return g.select(
        *p.scope,
        month_label("month_start").alias("month"),
        F.col("t").cast("double").alias("total"),
        F.col("r").cast("double").alias("by_region"),
        F.col("c").cast("double").alias("by_city"),
        (F.col("t") - F.col("r")).cast("double").alias("unassigned_region"),
        (F.col("t") - F.col("c")).cast("double").alias("unassigned_city"),
    )


def refunds_by_seller(p: PreparedSales) -> DataFrame:
    """Per seller: count and value of negative amounts, gross positive and net revenue."""
    a = F.col("amount")
    zero = F.lit(0).cast("decimal(38,8)")
    g = p.operations.groupBy(*p.keys).agg(
        F.count(F.when(a < 0, F.lit(1))).alias("refund_rows"),
        F.coalesce(F.sum(F.when(a < 0, a)), zero).alias("refund"),
        F.coalesce(F.sum(F.when(a > 0, a)), zero).alias("gross"),
        F.sum(a).alias("net"),
    )
    return g.select(
        *p.keys,
        "refund_rows",
        F.col("refund").cast("double").alias("refund_amount"),
        F.col("gross").cast("double").alias("gross_revenue"),
        F.col("net").cast("double").alias("net_revenue"),
    )


def file_load_stats(operations: DataFrame) -> DataFrame:
    """Per upload load (file and load time): rows, date range, revenue, unreadable amounts."""
    g = operations.groupBy("file_name", "loaded_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("op_ts").alias("first_op_ts"),
        F.max("op_ts").alias("last_op_ts"),
        F.sum(revenue_amount("revenue")).alias("rev"),
        F.count(F.when(~amount_is_number("revenue"), F.lit(1))).alias("bad_amount_rows"),
    )
    return g.select(
        "file_name", "loaded_at", "rows", "first_op_ts", "last_op_ts",
        F.col("rev").cast("double").alias("revenue"), "bad_amount_rows",
    )


def duplicate_operations(operations: DataFrame) -> DataFrame:
    """Lines (file, row, load time) occurring more than once within one load."""
    return (
        operations.groupBy("file_name", "row_num", "loaded_at")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def late_arrivals(operations: DataFrame) -> DataFrame:
    """Per operation month: rows and revenue, and those loaded after the following month ended."""
    m = month_start("op_ts")
    late = F.to_date("loaded_at") >= F.add_months(m, 2)
    amt = revenue_amount("revenue")
    zero = F.lit(0).cast("decimal(38,8)")
    g = operations.groupBy(m.alias("month_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(amt).alias("rev"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
        F.coalesce(F.sum(F.when(late, amt)), zero).alias("late_rev"),
    )
    return g.select(
        month_label("month_start").alias("month"),
        "rows",
        F.col("rev").cast("double").alias("revenue"),
        "late_rows",
        F.col("late_rev").cast("double").alias("late_revenue"),
    )


def seller_month_gaps(p: PreparedSales) -> DataFrame:
    """Months without rows strictly inside each seller's first and last month."""
    sm = p.seller_month().select(*p.keys, "month_start")
    span = sm.groupBy(*p.keys).agg(F.min("month_start").alias("a"), F.max("month_start").alias("b"))
    every = span.select(
        *p.keys,
        F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("month_start"),
    )
    gaps = every.join(sm, [*p.keys, "month_start"], "left_anti")
    return gaps.select(*p.keys, month_label("month_start").alias("month"))


def run_stats(inputs: SalesInputs, p: PreparedSales) -> DataFrame:
    """One-row profile: input sizes, distinct sellers and customers, first and last date.

    ``base_rows`` counts the keyed transactions the base is built from; the
    dimension joins are many-to-one, so it always equals ``operations_rows``.
    """
    sm = p.seller_month()
    sites = inputs.sites.agg(F.count(F.lit(1)))
    budgets = inputs.budgets.agg(F.count(F.lit(1)))
    customers = p.seller_customer().select("customer_no").distinct().agg(F.count(F.lit(1)))
    return sm.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("base_rows"),
        F.count_distinct("seller_key").alias("unique_sellers"),
    ).select(
        inputs.operations.agg(F.count(F.lit(1))).scalar().alias("operations_rows"),
        sites.scalar().alias("sites_rows"),
        budgets.scalar().alias("budgets_rows"),
        F.col("base_rows").cast("bigint").alias("base_rows"),
        "unique_sellers",
        customers.scalar().alias("unique_customers"),
        F.to_date(inputs.operations.agg(F.min("op_ts")).scalar()).alias("date_min"),
        F.to_date(inputs.operations.agg(F.max("op_ts")).scalar()).alias("date_max"),
    )
