"""Ready-made jobs: each function reads the inputs under ``data_dir`` and returns one table.

``data_dir`` holds the inputs as Parquet: ``operations.parquet``,
``seller_sites.parquet``, ``seller_budgets.parquet`` and, for the workbook
jobs, ``workbooks.parquet``.  Each returns a DataFrame over
the whole input; jobs that save summaries or write output do that when called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmetrics.operators import (
    active,
    approx,
    branch_lists,
    dormancy,
    concentration,
    projection,
    quality,
    reactivation,
    revenue,
    scorecard,
    series,
    sheet_changes,
    uploads,
)
from salesmetrics.operators.base import (
    PreparedSales,
    dedupe_budgets,
    dedupe_sites,
    enriched_base,
    prepare_sales,
)
from salesmetrics.plans import per_file, report, versions
from salesmetrics.session import checkpoint_root, saved, shared_dir, work_dir
from salesmetrics.sources import workbooks
from salesmetrics.sources.tables import (
    SalesInputs,
    check_columns,
    read_inputs,
    read_table,
)


def _prepared(spark: SparkSession, data_dir: str, *saved: str) -> PreparedSales:
    """Prepared inputs; the ``saved`` summaries are checkpointed because the job reads them twice or more."""
    p = prepare_sales(read_inputs(spark, data_dir))
    if saved:
        checkpoint_root(spark)
        p.checkpoint_summaries(saved)
    return p


def _operations(spark: SparkSession, data_dir: str) -> DataFrame:
    ops = read_table(spark, data_dir, "operations")
    check_columns({"operations": ops})
    return ops


# -- inputs and keys -------------------------------------------------------------
def load_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each of the three inputs, after checking their required columns."""
    inputs = read_inputs(spark, data_dir)
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in (
            ("operations", inputs.operations),
            ("seller_sites", inputs.sites),
            ("seller_budgets", inputs.budgets),
        )
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def seller_key_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key of every distinct raw seller spelling in the transactions."""
    return quality.seller_key_table(_operations(spark, data_dir))


def seller_key_strip_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key of each location sheet row, seller code removed."""
    return quality.site_key_table(read_inputs(spark, data_dir).sites)


def seller_key_rotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key of each budget sheet row, surname moved last."""
    return quality.budget_key_table(read_inputs(spark, data_dir).budgets)


def calendar_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each calendar month of the operations with its quarter, start dates and row count."""
    return quality.calendar_periods(_operations(spark, data_dir))


def coerce_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw revenue text with its amount (0 when not a number) and row count."""
    return quality.coerce_amounts(_operations(spark, data_dir))


def dedupe_sites_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One location per seller key: the first sheet row, whole."""
    return dedupe_sites(read_inputs(spark, data_dir).sites)


def dedupe_budgets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One budget per seller key: the first sheet row, readable or not."""
    d = dedupe_budgets(read_inputs(spark, data_dir).budgets)
    return d.withColumn("budget", F.col("budget").cast("double"))


# -- the enriched base ---------------------------------------------------------------
def merged_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction with keys, periods, amount, location and budget."""
    return enriched_base(_prepared(spark, data_dir))


def enrich_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction with its seller's location (left join)."""
    p = _prepared(spark, data_dir)
    return p.operations.join(p.geo_side(), "seller_key", "left").select(
        "file_name", "row_num", "loaded_at", "seller", "seller_key", "city", "region"
    )


def enrich_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction with its seller's annual budget (left join)."""
    p = _prepared(spark, data_dir)
    return p.operations.join(p.budget_side(), "seller_key", "left").select(
        "file_name", "row_num", "loaded_at", "seller", "seller_key",
        F.col("budget").cast("double").alias("budget"),
    )


# -- revenue ----------------------------------------------------------------------------
def monthly_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per calendar month over every transaction."""
    return revenue.monthly_total(_prepared(spark, data_dir))


def monthly_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month and region; rows without a region are left out."""
    return revenue.monthly_region(_prepared(spark, data_dir))


def monthly_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month, region and city; rows without a region or city are left out."""
    return revenue.monthly_city(_prepared(spark, data_dir))


def monthly_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month and located seller."""
    return revenue.monthly_seller(_prepared(spark, data_dir))


def monthly_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The total, region, city and seller monthly tables in one, marked by level."""
    return revenue.monthly_all_levels(_prepared(spark, data_dir, "seller_month"))


def seller_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per located seller with growth over its previous month with rows."""
    return revenue.seller_monthly_growth(_prepared(spark, data_dir))


def quarterly_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per quarter with growth over the previous quarter that has rows."""
    return revenue.quarterly_total(_prepared(spark, data_dir))


def quarterly_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per quarter and region with growth within the region."""
    return revenue.quarterly_region(_prepared(spark, data_dir))


def quarterly_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per quarter and located seller with growth within the seller."""
    return revenue.quarterly_seller(_prepared(spark, data_dir))


# -- projection and compliance ----------------------------------------------------------
def projection_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last month, active months, revenue, monthly average and annual projection; fails on an empty base."""
    return projection.projection_total(_prepared(spark, data_dir))


def projection_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per located seller: revenue, active months, budget, monthly average and annual projection."""
    return projection.projection_seller(_prepared(spark, data_dir))


def budget_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and projected revenue of each located seller as a percent of its annual budget."""
    return projection.budget_compliance(_prepared(spark, data_dir))


def compliance_by_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each located seller's budget compliance as it stood at the end of every month."""
    return projection.compliance_by_month_end(_prepared(spark, data_dir, "seller_month"))


def budget_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date revenue of each located seller against its budget prorated to the month."""
    return projection.budget_pacing(_prepared(spark, data_dir))


def seller_trend_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller, an annual projection from a least-squares line through its monthly revenue."""
    return projection.seller_trend_projection(_prepared(spark, data_dir))


# -- concentration ----------------------------------------------------------------------
def seller_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulated revenue per located seller."""
    return concentration.seller_revenue(_prepared(spark, data_dir))


def seller_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per seller and identified customer."""
    return concentration.seller_customer_revenue(_prepared(spark, data_dir))


def customer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's fraction of the seller's total revenue."""
    return concentration.customer_share(_prepared(spark, data_dir))


def customer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each customer within the seller by revenue, ties to the lower customer number."""
    return concentration.customer_rank(_prepared(spark, data_dir, "seller_customer"))


def top_customers_per_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seller's five largest customers, never more even with ties."""
    return concentration.top_customers(_prepared(spark, data_dir))


def top_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of each located seller's top five customers and its percent of the seller total."""
    return concentration.top_customer_revenue(_prepared(spark, data_dir, "seller_customer"))


def portfolio_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct customers per located seller."""
    return concentration.portfolio_size(_prepared(spark, data_dir))


def seller_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Herfindahl-Hirschman customer concentration per located seller, 0 to 1."""
    return concentration.seller_hhi(_prepared(spark, data_dir))


def concentration_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-five percent and HIGH/NORMAL risk flag per located seller."""
    return concentration.concentration_risk(_prepared(spark, data_dir, "seller_customer"))


def seller_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, customers, top-five revenue and percent, HHI and risk per located seller."""
    return concentration.seller_portfolio(_prepared(spark, data_dir, "seller_customer"))


def region_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller concentration within each region: revenue, sellers, HHI, largest seller and share."""
    return concentration.region_concentration(_prepared(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget compliance, concentration and customers to reactivate in one line per located seller."""
    return scorecard.seller_scorecard(_prepared(spark, data_dir, "seller_month", "seller_customer"))


# -- customers -----------------------------------------------------------------------
def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller and customer: revenue, purchases, first and last purchase, location."""
    return reactivation.customer_activity(_prepared(spark, data_dir))


def customer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days since each seller-customer pair last bought, as of the latest operation."""
    return reactivation.customer_recency(_prepared(spark, data_dir))


def high_value_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each customer reaches the seller's interpolated 80th percentile of customer revenue."""
    return reactivation.high_value_customers(_prepared(spark, data_dir, "seller_customer"))


def reactivate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-value customers who have not bought from that seller for 30 days or more."""
    return reactivation.reactivate_customers(_prepared(spark, data_dir, "seller_customer"))


def reactivation_by_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reactivation list as it would have stood at the end of every month."""
    return reactivation.reactivation_by_month_end(_prepared(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller and first-purchase month, the share of those customers buying k months later."""
    return reactivation.customer_cohort_retention(_prepared(spark, data_dir))


def customer_multi_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who buy from two or more sellers, with their revenue across sellers."""
    return reactivation.customer_multi_seller(_prepared(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per active month, tenure and rank of every customer of a seller."""
    return reactivation.customer_lifetime_value(_prepared(spark, data_dir))


def seller_sheet_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers whose location or budget changed from one uploaded sheet to the next."""
    return sheet_changes.seller_sheet_changes(
        read_table(spark, data_dir, "site_uploads"), read_table(spark, data_dir, "budget_uploads"))


def revenue_trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a seller's revenue moved to a lasting new level."""
    return series.revenue_trend_breaks(_prepared(spark, data_dir))


def projection_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seller's annual projection with the range that its varying months allow for."""
    return series.projection_ranges(_prepared(spark, data_dir))


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers of each month and of the twelve months up to it, at every level."""
    return active.active_customers(_prepared(spark, data_dir))


def branch_sales_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-typed sales lists with dates read and sellers matched; doubtful lines also go to a quarantine table."""
    lines = saved(branch_lists.branch_sales_intake(read_table(spark, data_dir, "branch_sales"), read_table(spark, data_dir, "seller_sites")), "branch_sales")
    branch_lists.doubtful(lines).write.parquet(work_dir(spark, "branch_sales_quarantine"))
    return lines


# -- approximate ------------------------------------------------------------------------
def approx_portfolio_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per located seller from a HyperLogLog++ sketch."""
    return approx.approx_portfolio_size(_prepared(spark, data_dir))


def approx_high_value_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated per-seller 80th percentile of customer revenue from a quantile sketch."""
    return approx.approx_high_value_threshold(_prepared(spark, data_dir))


def approx_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest customers per seller, from summaries of bounded size."""
    return approx.approx_top_customers(_prepared(spark, data_dir))


# -- audits ----------------------------------------------------------------------------
def run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the inputs: sizes, distinct sellers and customers, date range."""
    inputs = read_inputs(spark, data_dir)
    return quality.run_stats(inputs, prepare_sales(inputs).checkpoint_summaries())


def unmatched_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller keys of the transactions without an equal location key or budget key."""
    inputs = read_inputs(spark, data_dir)
    return quality.unmatched_sellers(prepare_sales(inputs), inputs.sites, inputs.budgets)


def seller_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw spellings map to each seller key."""
    return quality.seller_name_variants(_operations(spark, data_dir))


def seller_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet keys that match an unmatched seller once accents and word order are ignored."""
    inputs = read_inputs(spark, data_dir)
    return quality.seller_match_candidates(prepare_sales(inputs), inputs.sites, inputs.budgets)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the revenue the region and city breakdowns lose to missing locations."""
    return quality.revenue_reconciliation(_prepared(spark, data_dir))


def site_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location keys on several sheet rows: the winning row and how many cities compete."""
    return quality.site_conflicts(read_inputs(spark, data_dir).sites)


def budget_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget keys whose kept budget is unreadable, zero or negative, or that repeat or conflict."""
    return quality.budget_quality(read_inputs(spark, data_dir).budgets)


def refunds_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund count and value per seller against gross and net revenue."""
    return quality.refunds_by_seller(_prepared(spark, data_dir))


def file_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload load: rows, date range, revenue and unreadable amounts."""
    return quality.file_load_stats(_operations(spark, data_dir))


def duplicate_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines appearing more than once within one load."""
    return quality.duplicate_operations(_operations(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per operation month, rows and revenue loaded after the following month ended."""
    return quality.late_arrivals(_operations(spark, data_dir))


def seller_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months without sales inside each seller's active span."""
    return quality.seller_month_gaps(_prepared(spark, data_dir, "seller_month"))


def amount_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose revenue is not a number, written to a quarantine table and read back.

    The base is not changed: those rows still count as zero revenue.
    """
    rows = quality.amount_quarantine(_operations(spark, data_dir))
    path = work_dir(spark, "amount_quarantine")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def operations_latest_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per uploaded line: the version from its latest load."""
    return uploads.latest_line_versions(_operations(spark, data_dir))


# -- uploaded workbooks ------------------------------------------------------------------
def _workbook_records(spark: SparkSession, data_dir: str) -> DataFrame:
    wb = read_table(spark, data_dir, "workbooks")
    check_columns({"workbooks": wb}, {"workbooks": ["file_name", "content"]})
    return workbooks.decode_workbooks(wb)


def workbook_ingest_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction rows of every accepted workbook, decoded on the executors."""
    return workbooks.operation_rows(_workbook_records(spark, data_dir))


def workbook_ingest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location sheet rows of every accepted workbook."""
    return workbooks.site_rows(_workbook_records(spark, data_dir))


def workbook_ingest_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget sheet rows of every accepted workbook."""
    return workbooks.budget_rows(_workbook_records(spark, data_dir))


def workbook_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that cannot feed the report, written to a quarantine table and read back."""
    rejected = workbooks.rejects(_workbook_records(spark, data_dir))
    path = work_dir(spark, "workbook_rejects")
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook sheet, the required header names it lacks."""
    return workbooks.required_columns(_workbook_records(spark, data_dir))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operation date cells of uploaded workbooks as timestamps, null where unparsable."""
    return workbooks.date_cells(_workbook_records(spark, data_dir))


def invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook transaction rows whose date is empty or not a valid date."""
    return workbooks.invalid_dates(_workbook_records(spark, data_dir))


# -- report runs and exports -----------------------------------------------------------
def sales_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the twelve report tables in place of the last run's; return the manifest."""
    return versions.publish_report(spark, _prepared(spark, data_dir), shared_dir(spark, "sales_report"), version=1)


def report_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched base written partitioned by month and read back."""
    path = work_dir(spark, "report_roundtrip")
    return report.base_roundtrip(spark, _prepared(spark, data_dir), path)


def workbook_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report run separately for each accepted workbook; row counts per file and table."""
    return per_file.write_per_file_reports(
        spark, _workbook_records(spark, data_dir), work_dir(spark, "workbook_report_run")
    )


def dormancy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dormancy probability per seller-customer pair from a model fitted on the history."""
    p = _prepared(spark, data_dir)
    days = saved(dormancy.pair_days(p), "pair_days")
    return dormancy.score_pairs(days, p.keys, dormancy.fit_dormancy(days, p.keys))
