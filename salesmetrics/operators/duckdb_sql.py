"""The same tables written as plain DuckDB SQL, used to test the Spark jobs.

Each constant is one query over the views ``operations``, ``seller_sites``
and ``seller_budgets``.  The SQL works row by row from the definitions,
without the summaries, slicing or map-side tricks of the Spark operators, so
an agreement between the two is evidence that the optimizations keep the
meaning.
"""

from __future__ import annotations

# Python's white space (str.split): ASCII controls, U+001C..U+001F, space,
# U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
_WS = (
    r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
)
_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _key(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN 'NAN' ELSE upper(trim(regexp_replace({c}, '{_WS}', ' ', 'g'))) END"


def _amount(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim(CAST({c} AS VARCHAR)), '{_NUM}') "
        f"THEN TRY_CAST(trim(CAST({c} AS VARCHAR)) AS DECIMAL(30,8)) END"
    )


PREFIX = f"""
WITH ops AS (
  SELECT *, {_key('seller')} AS seller_key,
         COALESCE({_amount('revenue')}, 0::DECIMAL(30,8)) AS amount,
         {_amount('revenue')} IS NOT NULL AS is_number,
         strftime(op_ts, '%Y-%m') AS month,
         CAST(year(op_ts) AS VARCHAR) || 'Q' || CAST(quarter(op_ts) AS VARCHAR) AS quarter,
         date_trunc('month', op_ts)::DATE AS month_start
  FROM operations
),
site_rows AS (
  SELECT *, regexp_replace({_key('seller_label')}, '^[0-9]+ *', '') AS seller_key FROM seller_sites
),
budget_rows AS (
  SELECT *, regexp_replace({_key('seller_label')}, '^([^ ]+) (.+)$', '\\2 \\1') AS seller_key,
         CAST(budget AS VARCHAR) AS budget_text
  FROM seller_budgets
),
geo AS (
  SELECT seller_key, row_ord, city, region FROM (
    SELECT *, row_number() OVER (PARTITION BY seller_key ORDER BY row_ord) AS rn FROM site_rows
  ) WHERE rn = 1
),
bud AS (
  SELECT seller_key, row_ord, budget_text, {_amount('budget_text')} AS budget FROM (
    SELECT *, row_number() OVER (PARTITION BY seller_key ORDER BY row_ord) AS rn FROM budget_rows
  ) WHERE rn = 1
),
base AS (
  SELECT o.*, g.city, g.region, b.budget
  FROM ops o LEFT JOIN geo g USING (seller_key) LEFT JOIN bud b USING (seller_key)
),
located AS (SELECT * FROM base WHERE region IS NOT NULL AND city IS NOT NULL),
sc AS (
  SELECT seller_key, customer_no, sum(amount) AS rev, count(guide) AS purchases,
         max(op_ts) AS last_purchase, min(op_ts) AS first_purchase, count(*) AS n
  FROM base WHERE customer_no IS NOT NULL GROUP BY ALL
),
totals AS (
  SELECT seller_key, any_value(city) AS city, any_value(region) AS region,
         sum(amount) AS acc, count(DISTINCT month) AS months
  FROM located GROUP BY seller_key
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY seller_key ORDER BY rev DESC, customer_no) AS rk,
         count(*) OVER (PARTITION BY seller_key) AS ncust,
         quantile_cont(CAST(rev AS DOUBLE), 0.8) OVER (PARTITION BY seller_key) AS threshold
  FROM sc
),
as_of AS (SELECT max(op_ts) AS as_of FROM operations)
"""


def _div(a: str, b: str) -> str:
    """Unguarded division: +/-infinity for x/0, null for 0/0."""
    return (
        f"(CASE WHEN {b} IS NULL OR {a} IS NULL THEN NULL WHEN {b} <> 0 THEN CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE) "
        f"WHEN {a} > 0 THEN 'inf'::DOUBLE WHEN {a} < 0 THEN '-inf'::DOUBLE END)"
    )


def _growth(group: str) -> str:
    part = f"PARTITION BY {group} " if group else ""
    prev = f"lag(r) OVER ({part}ORDER BY quarter)"
    return f"({_div('r', prev)} - 1) * 100"


MERGED_BASE_SQL = PREFIX + """
SELECT file_name, row_num, op_ts, seller, CAST(amount AS DOUBLE) AS revenue, customer_no, guide,
       loaded_at, notes, month, quarter, seller_key, city, region, CAST(budget AS DOUBLE) AS budget
FROM base"""

ENRICH_GEO_SQL = PREFIX + """
SELECT file_name, row_num, loaded_at, seller, seller_key, city, region FROM base"""

ENRICH_BUDGET_SQL = PREFIX + """
SELECT file_name, row_num, loaded_at, seller, seller_key, CAST(budget AS DOUBLE) AS budget FROM base"""

DEDUPE_SITES_SQL = PREFIX + "SELECT seller_key, row_ord, city, region FROM geo"

DEDUPE_BUDGETS_SQL = PREFIX + "SELECT seller_key, row_ord, budget_text, CAST(budget AS DOUBLE) AS budget FROM bud"

SELLER_KEY_SQL = PREFIX + "SELECT seller, any_value(seller_key) AS seller_key, count(*) AS rows FROM ops GROUP BY seller"

SELLER_KEY_STRIP_ID_SQL = PREFIX + "SELECT row_ord, seller_label, seller_key FROM site_rows"

SELLER_KEY_ROTATE_SQL = PREFIX + "SELECT row_ord, seller_label, seller_key FROM budget_rows"

CALENDAR_PERIODS_SQL = PREFIX + """
SELECT month, month_start, any_value(quarter) AS quarter,
       date_trunc('quarter', month_start)::DATE AS quarter_start, count(*) AS rows
FROM ops GROUP BY month, month_start"""

COERCE_AMOUNTS_SQL = PREFIX + """
SELECT revenue AS revenue_text, CAST(any_value(amount) AS DOUBLE) AS amount,
       bool_and(is_number) AS is_number, count(*) AS rows
FROM ops GROUP BY revenue"""

LOAD_INPUTS_SQL = """
SELECT 'operations' AS table_name, count(*) AS row_count FROM operations
UNION ALL SELECT 'seller_sites', count(*) FROM seller_sites
UNION ALL SELECT 'seller_budgets', count(*) FROM seller_budgets"""

MONTHLY_TOTAL_SQL = PREFIX + """
SELECT month, CAST(sum(amount) AS DOUBLE) AS monthly_revenue FROM base GROUP BY month"""

MONTHLY_REGION_SQL = PREFIX + """
SELECT month, region, CAST(sum(amount) AS DOUBLE) AS monthly_revenue
FROM base WHERE region IS NOT NULL GROUP BY month, region"""

MONTHLY_CITY_SQL = PREFIX + """
SELECT month, region, city, CAST(sum(amount) AS DOUBLE) AS monthly_revenue
FROM located GROUP BY month, region, city"""

MONTHLY_SELLER_SQL = PREFIX + """
SELECT month, seller_key, region, city, CAST(sum(amount) AS DOUBLE) AS monthly_revenue
FROM located GROUP BY month, seller_key, region, city"""

MONTHLY_ALL_LEVELS_SQL = PREFIX + """
SELECT 'total' AS level, month, NULL::VARCHAR AS region, NULL::VARCHAR AS city, NULL::VARCHAR AS seller_key,
       CAST(sum(amount) AS DOUBLE) AS monthly_revenue FROM base GROUP BY month
UNION ALL
SELECT 'region', month, region, NULL, NULL, CAST(sum(amount) AS DOUBLE)
FROM base WHERE region IS NOT NULL GROUP BY month, region
UNION ALL
SELECT 'city', month, region, city, NULL, CAST(sum(amount) AS DOUBLE) FROM located GROUP BY month, region, city
UNION ALL
SELECT 'seller', month, region, city, seller_key, CAST(sum(amount) AS DOUBLE)
FROM located GROUP BY month, region, city, seller_key"""

QUARTERLY_TOTAL_SQL = PREFIX + f"""
, q AS (SELECT quarter, sum(amount) AS r FROM base GROUP BY quarter)
SELECT quarter, CAST(r AS DOUBLE) AS quarterly_revenue, {_growth('')} AS growth_pct FROM q"""

QUARTERLY_REGION_SQL = PREFIX + f"""
, q AS (SELECT quarter, region, sum(amount) AS r FROM base WHERE region IS NOT NULL GROUP BY ALL)
SELECT quarter, region, CAST(r AS DOUBLE) AS quarterly_revenue, {_growth('region')} AS growth_pct FROM q"""

QUARTERLY_SELLER_SQL = PREFIX + f"""
, q AS (SELECT quarter, seller_key, region, city, sum(amount) AS r FROM located GROUP BY ALL)
SELECT quarter, seller_key, region, city, CAST(r AS DOUBLE) AS quarterly_revenue,
       {_growth('seller_key')} AS growth_pct FROM q"""

PROJECTION_TOTAL_SQL = PREFIX + """
SELECT min(month) AS start_month, max(month) AS end_month, count(DISTINCT month) AS months_with_data,
       CAST(sum(amount) AS DOUBLE) AS accumulated_revenue,
       CAST(sum(amount) AS DOUBLE) / count(DISTINCT month) AS avg_monthly_revenue,
       CAST(sum(amount) AS DOUBLE) / count(DISTINCT month) * 12 AS annual_projection
FROM base"""

_SELLER_PROJECTION = """
, sp AS (
  SELECT t.seller_key, t.region, t.city, CAST(t.acc AS DOUBLE) AS accumulated_revenue,
         t.months AS months_with_data, CAST(b.budget AS DOUBLE) AS budget,
         CAST(t.acc AS DOUBLE) / t.months AS avg_monthly_revenue,
         CAST(t.acc AS DOUBLE) / t.months * 12 AS annual_projection
  FROM totals t LEFT JOIN bud b USING (seller_key)
)"""

PROJECTION_SELLER_SQL = PREFIX + _SELLER_PROJECTION + "\nSELECT * FROM sp"

BUDGET_COMPLIANCE_SQL = PREFIX + _SELLER_PROJECTION + f"""
SELECT *, {_div('accumulated_revenue', 'budget')} * 100 AS pct_budget_compliance,
          {_div('annual_projection', 'budget')} * 100 AS pct_projected_compliance
FROM sp"""

COMPLIANCE_BY_MONTH_END_SQL = PREFIX + f"""
, months AS (SELECT DISTINCT month FROM base),
sellers AS (SELECT DISTINCT seller_key FROM located),
grid AS (
  SELECT m.month, s.seller_key, sum(l.amount) AS acc, count(DISTINCT l.month) AS months
  FROM months m JOIN sellers s ON TRUE JOIN located l ON l.seller_key = s.seller_key AND l.month <= m.month
  GROUP BY m.month, s.seller_key
)
SELECT g.month, g.seller_key, CAST(g.acc AS DOUBLE) AS accumulated_revenue, g.months AS months_with_data,
       CAST(b.budget AS DOUBLE) AS budget,
       {_div('g.acc', 'b.budget')} * 100 AS pct_budget_compliance,
       {_div('CAST(g.acc AS DOUBLE) / g.months * 12', 'b.budget')} * 100 AS pct_projected_compliance
FROM grid g LEFT JOIN bud b USING (seller_key)"""

SELLER_REVENUE_SQL = PREFIX + """
SELECT seller_key, city, region, CAST(acc AS DOUBLE) AS accumulated_revenue FROM totals"""

SELLER_CUSTOMER_REVENUE_SQL = PREFIX + """
SELECT seller_key, customer_no, CAST(rev AS DOUBLE) AS customer_revenue FROM sc"""

CUSTOMER_SHARE_SQL = PREFIX + """
SELECT sc.seller_key, sc.customer_no, CAST(sc.rev AS DOUBLE) AS customer_revenue,
       CASE WHEN t.acc <> 0 THEN CAST(sc.rev AS DOUBLE) / CAST(t.acc AS DOUBLE) END AS share
FROM sc LEFT JOIN totals t USING (seller_key)"""

CUSTOMER_RANK_SQL = PREFIX + """
SELECT seller_key, customer_no, CAST(rev AS DOUBLE) AS customer_revenue, rk AS customer_rank FROM ranked"""

TOP_CUSTOMERS_PER_SELLER_SQL = PREFIX + """
SELECT seller_key, rk AS customer_rank, customer_no, CAST(rev AS DOUBLE) AS customer_revenue
FROM ranked WHERE rk <= 5"""

_PORTFOLIO = """
, port AS (
  SELECT t.seller_key, t.city, t.region, CAST(t.acc AS DOUBLE) AS accumulated_revenue,
         (SELECT count(*) FROM sc WHERE sc.seller_key = t.seller_key) AS n_cust,
         COALESCE((SELECT sum(rev) FROM ranked r WHERE r.seller_key = t.seller_key AND rk <= 5), 0) AS top5,
         (SELECT sum(CASE WHEN t.acc = 0 THEN 0
                          ELSE power(CAST(sc.rev AS DOUBLE) / CAST(t.acc AS DOUBLE), 2) END)
          FROM sc WHERE sc.seller_key = t.seller_key) AS hhi
  FROM totals t
),
port2 AS (
  SELECT seller_key, city, region, accumulated_revenue,
         CASE WHEN n_cust > 0 THEN n_cust END AS unique_customers,
         CAST(top5 AS DOUBLE) AS top5_revenue, hhi,
         CASE WHEN accumulated_revenue <> 0 THEN CAST(top5 AS DOUBLE) / accumulated_revenue * 100 END AS pct_top5
  FROM port
)"""

SELLER_PORTFOLIO_SQL = PREFIX + _PORTFOLIO + """
SELECT seller_key, city, region, accumulated_revenue, unique_customers, top5_revenue, hhi, pct_top5,
       CASE WHEN pct_top5 >= 70 THEN 'HIGH' ELSE 'NORMAL' END AS risk
FROM port2"""

TOP_CUSTOMER_REVENUE_SQL = PREFIX + _PORTFOLIO + """
SELECT seller_key, accumulated_revenue, top5_revenue, pct_top5 FROM port2"""

PORTFOLIO_SIZE_SQL = PREFIX + _PORTFOLIO + "\nSELECT seller_key, unique_customers FROM port2"

SELLER_HHI_SQL = PREFIX + _PORTFOLIO + "\nSELECT seller_key, hhi FROM port2"

CONCENTRATION_RISK_SQL = PREFIX + _PORTFOLIO + """
SELECT seller_key, pct_top5, CASE WHEN pct_top5 >= 70 THEN 'HIGH' ELSE 'NORMAL' END AS risk FROM port2"""

CUSTOMER_ACTIVITY_SQL = PREFIX + """
SELECT sc.seller_key, sc.customer_no, CAST(sc.rev AS DOUBLE) AS total_revenue, sc.purchases,
       sc.last_purchase, sc.first_purchase, g.city, g.region
FROM sc LEFT JOIN geo g USING (seller_key)"""

CUSTOMER_RECENCY_SQL = PREFIX + """
SELECT seller_key, customer_no, last_purchase, as_of,
       CAST(floor(epoch(as_of - last_purchase) / 86400) AS BIGINT) AS days_since_last_purchase
FROM sc, as_of"""

HIGH_VALUE_CUSTOMERS_SQL = PREFIX + """
SELECT seller_key, customer_no, CAST(rev AS DOUBLE) AS total_revenue, threshold,
       CAST(rev AS DOUBLE) >= threshold AS high_value
FROM ranked"""

REACTIVATE_CUSTOMERS_SQL = PREFIX + """
, d AS (
  SELECT r.*, CAST(floor(epoch(a.as_of - r.last_purchase) / 86400) AS BIGINT) AS days
  FROM ranked r, as_of a
)
SELECT d.seller_key, d.customer_no, CAST(d.rev AS DOUBLE) AS total_revenue, d.purchases, d.last_purchase,
       d.first_purchase, g.city, g.region, d.days AS days_since_last_purchase
FROM d LEFT JOIN geo g USING (seller_key)
WHERE CAST(d.rev AS DOUBLE) >= d.threshold AND d.days >= 30"""

REACTIVATION_BY_MONTH_END_SQL = PREFIX + """
, months AS (SELECT month, max(op_ts) AS m_max FROM base GROUP BY month),
cut AS (
  SELECT m.month, max(m2.m_max) AS as_of FROM months m JOIN months m2 ON m2.month <= m.month GROUP BY m.month
),
pairs AS (
  SELECT c.month, b.seller_key, b.customer_no, sum(b.amount) AS rev, max(b.op_ts) AS last_purchase
  FROM cut c JOIN base b ON b.month <= c.month AND b.customer_no IS NOT NULL
  GROUP BY c.month, b.seller_key, b.customer_no
),
q AS (
  SELECT *, quantile_cont(CAST(rev AS DOUBLE), 0.8) OVER (PARTITION BY month, seller_key) AS threshold FROM pairs
)
SELECT q.month, q.seller_key, q.customer_no, CAST(q.rev AS DOUBLE) AS total_revenue,
       CAST(floor(epoch(c.as_of - q.last_purchase) / 86400) AS BIGINT) AS days_since_last_purchase
FROM q JOIN cut c USING (month)
WHERE CAST(q.rev AS DOUBLE) >= q.threshold AND floor(epoch(c.as_of - q.last_purchase) / 86400) >= 30"""

CUSTOMER_MULTI_SELLER_SQL = PREFIX + """
SELECT customer_no, count(DISTINCT seller_key) AS sellers, CAST(sum(amount) AS DOUBLE) AS revenue,
       count(*) AS rows
FROM base WHERE customer_no IS NOT NULL GROUP BY customer_no HAVING count(DISTINCT seller_key) >= 2"""

# 5354228880 is the least common multiple of 1 to 24: the ranks of up to 24 active months compare whole numbers.
CUSTOMER_LIFETIME_VALUE_SQL = PREFIX + """
, pairs AS (
  SELECT seller_key, customer_no, sum(amount) AS total, count(DISTINCT month) AS active_months,
         date_diff('month', min(month_start), max(month_start)) + 1 AS tenure_months
  FROM base WHERE customer_no IS NOT NULL GROUP BY ALL
)
SELECT seller_key, customer_no, CAST(total AS DOUBLE) AS total_revenue, active_months, tenure_months,
       CAST(total AS DOUBLE) / active_months AS revenue_per_active_month,
       row_number() OVER (PARTITION BY seller_key ORDER BY
         CAST(total * 100000000 AS HUGEINT) * 5354228880 // active_months DESC, tenure_months DESC, customer_no) AS value_rank
FROM pairs"""


def _sheet_changes(table: str, key: str, values: dict[str, str]) -> str:
    """Each sheet of ``table`` fully joined to the one before it."""
    names = ", ".join(f"{v} AS {n}" for n, v in values.items())
    shown = ", ".join(f"{f'{side}.{n}' if n in values else 'NULL'} AS {label}_{n}"
                      for n in ("city", "region", "budget") for side, label in (("o", "old"), ("n", "new")))
    return f"""
SELECT '{'budget' if 'budget' in values else 'location'}' AS sheet, t.at AS uploaded_at, COALESCE(n.k, o.k) AS seller_key, {shown}
FROM (SELECT uploaded_at AS at, lag(uploaded_at) OVER (ORDER BY uploaded_at) AS before FROM (SELECT DISTINCT uploaded_at FROM {table})) t
JOIN (SELECT DISTINCT {key} AS k FROM {table}) keys ON t.before IS NOT NULL
LEFT JOIN (SELECT uploaded_at, {key} AS k, {names} FROM {table}
           QUALIFY row_number() OVER (PARTITION BY uploaded_at, {key} ORDER BY row_id) = 1) n ON n.uploaded_at = t.at AND n.k = keys.k
LEFT JOIN (SELECT uploaded_at, {key} AS k, {names} FROM {table}
           QUALIFY row_number() OVER (PARTITION BY uploaded_at, {key} ORDER BY row_id) = 1) o ON o.uploaded_at = t.before AND o.k = keys.k
WHERE {' OR '.join(f'n.{c} IS DISTINCT FROM o.{c}' for c in values)}"""


SELLER_SHEET_CHANGES_SQL = _sheet_changes(
    "site_uploads", f"regexp_replace({_key('seller_label')}, '^[0-9]+ *', '')", {"city": "city", "region": "region"},
) + "\nUNION ALL" + _sheet_changes(
    "budget_uploads", f"regexp_replace({_key('seller_label')}, '^([^ ]+) (.+)$', '\\2 \\1')", {"budget": f"CAST({_amount('budget')} AS DOUBLE)"})

REFUNDS_BY_SELLER_SQL = PREFIX + """
SELECT seller_key, count(*) FILTER (WHERE amount < 0) AS refund_rows,
       CAST(COALESCE(sum(amount) FILTER (WHERE amount < 0), 0) AS DOUBLE) AS refund_amount,
       CAST(COALESCE(sum(amount) FILTER (WHERE amount > 0), 0) AS DOUBLE) AS gross_revenue,
       CAST(sum(amount) AS DOUBLE) AS net_revenue
FROM base GROUP BY seller_key"""

FILE_LOAD_STATS_SQL = PREFIX + """
SELECT file_name, loaded_at, count(*) AS rows, min(op_ts) AS first_op_ts, max(op_ts) AS last_op_ts,
       CAST(sum(amount) AS DOUBLE) AS revenue, count(*) FILTER (WHERE NOT is_number) AS bad_amount_rows
FROM ops GROUP BY file_name, loaded_at"""

DUPLICATE_OPERATIONS_SQL = """
SELECT file_name, row_num, loaded_at, count(*) AS copies
FROM operations GROUP BY ALL HAVING count(*) >= 2"""

LATE_ARRIVALS_SQL = PREFIX + """
SELECT month, count(*) AS rows, CAST(sum(amount) AS DOUBLE) AS revenue,
       count(*) FILTER (WHERE loaded_at >= month_start + INTERVAL 2 MONTH) AS late_rows,
       CAST(COALESCE(sum(amount) FILTER (WHERE loaded_at >= month_start + INTERVAL 2 MONTH), 0) AS DOUBLE)
         AS late_revenue
FROM ops GROUP BY month"""

SELLER_MONTH_GAPS_SQL = PREFIX + """
, sm AS (SELECT DISTINCT seller_key, month_start FROM ops),
span AS (SELECT seller_key, min(month_start) AS a, max(month_start) AS b FROM sm GROUP BY seller_key),
every AS (
  SELECT seller_key, unnest(generate_series(a, b, INTERVAL 1 MONTH))::DATE AS month_start FROM span
)
SELECT e.seller_key, strftime(e.month_start, '%Y-%m') AS month
FROM every e ANTI JOIN sm USING (seller_key, month_start)"""

UNMATCHED_SELLERS_SQL = PREFIX + """
SELECT seller_key, count(*) AS rows, CAST(sum(amount) AS DOUBLE) AS revenue,
       seller_key IN (SELECT seller_key FROM site_rows) AS has_site,
       seller_key IN (SELECT seller_key FROM budget_rows) AS has_budget
FROM ops GROUP BY seller_key
HAVING NOT (seller_key IN (SELECT seller_key FROM site_rows) AND seller_key IN (SELECT seller_key FROM budget_rows))"""

SELLER_NAME_VARIANTS_SQL = PREFIX + """
SELECT seller_key, count(DISTINCT COALESCE(seller, chr(0) || 'null')) AS variants, count(*) AS rows
FROM ops GROUP BY seller_key"""

REVENUE_RECONCILIATION_SQL = PREFIX + """
, m AS (
  SELECT month, sum(amount) AS t,
         COALESCE(sum(amount) FILTER (WHERE region IS NOT NULL), 0) AS r,
         COALESCE(sum(amount) FILTER (WHERE region IS NOT NULL AND city IS NOT NULL), 0) AS c
  FROM base GROUP BY month
)
SELECT month, CAST(t AS DOUBLE) AS total, CAST(r AS DOUBLE) AS by_region, CAST(c AS DOUBLE) AS by_city,
       CAST(t - r AS DOUBLE) AS unassigned_region, CAST(t - c AS DOUBLE) AS unassigned_city
FROM m"""

AMOUNT_QUARANTINE_SQL = PREFIX + """
SELECT file_name, row_num, loaded_at, seller, revenue AS revenue_text FROM ops WHERE NOT is_number"""

SITE_CONFLICTS_SQL = PREFIX + """
SELECT s.seller_key, count(*) AS rows, any_value(g.row_ord) AS kept_row_ord, any_value(g.city) AS kept_city,
       any_value(g.region) AS kept_region, count(DISTINCT s.city) AS cities
FROM site_rows s JOIN geo g USING (seller_key)
GROUP BY s.seller_key HAVING count(*) >= 2"""

BUDGET_QUALITY_SQL = PREFIX + """
, k AS (
  SELECT b.seller_key, b.row_ord AS kept_row_ord, b.budget_text AS kept_budget, b.budget,
         (SELECT count(*) FROM budget_rows r WHERE r.seller_key = b.seller_key) AS n,
         (SELECT count(*) FROM budget_rows r WHERE r.seller_key = b.seller_key
            AND r.budget_text IS DISTINCT FROM b.budget_text) AS differ
  FROM bud b
),
i AS (
  SELECT seller_key, kept_row_ord, kept_budget,
         list_filter([CASE WHEN budget IS NULL THEN 'unreadable' END,
                      CASE WHEN budget = 0 THEN 'zero' END,
                      CASE WHEN budget < 0 THEN 'negative' END,
                      CASE WHEN n >= 2 THEN 'repeated' END,
                      CASE WHEN differ > 0 THEN 'later_differs' END], lambda x: x IS NOT NULL) AS issues
  FROM k
)
SELECT * FROM i WHERE len(issues) > 0"""

OPERATIONS_LATEST_UPLOAD_SQL = """
SELECT DISTINCT file_name, row_num, op_ts, seller, revenue, customer_no, guide, loaded_at, notes
FROM operations o
WHERE loaded_at = (SELECT max(loaded_at) FROM operations p WHERE p.file_name = o.file_name AND p.row_num = o.row_num)"""

RUN_STATS_SQL = PREFIX + """
SELECT (SELECT count(*) FROM operations) AS operations_rows, (SELECT count(*) FROM seller_sites) AS sites_rows,
       (SELECT count(*) FROM seller_budgets) AS budgets_rows, (SELECT count(*) FROM base) AS base_rows,
       (SELECT count(DISTINCT seller_key) FROM ops) AS unique_sellers,
       (SELECT count(DISTINCT customer_no) FROM ops) AS unique_customers,
       (SELECT min(op_ts)::DATE FROM ops) AS date_min, (SELECT max(op_ts)::DATE FROM ops) AS date_max"""

SELLER_TREND_PROJECTION_SQL = PREFIX + """
, pts AS (
  SELECT seller_key, (year(month_start) - 2024) * 12 + month(month_start) - 1 AS x, CAST(sum(amount) AS DOUBLE) AS y
  FROM ops GROUP BY seller_key, month_start
),
fit AS (
  SELECT seller_key, count(*) AS months, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
         max(x) AS last_x
  FROM pts GROUP BY seller_key HAVING count(*) >= 2
)
SELECT seller_key, months, slope, intercept,
       (SELECT sum(intercept + slope * (last_x + j)) FROM range(1, 13) t(j)) AS trend_projection
FROM fit"""

SELLER_SCORECARD_SQL = PREFIX + _SELLER_PROJECTION + _PORTFOLIO + f"""
, react AS (
  SELECT r.seller_key, count(*) AS n FROM ranked r, as_of a
  WHERE CAST(r.rev AS DOUBLE) >= r.threshold AND floor(epoch(a.as_of - r.last_purchase) / 86400) >= 30
  GROUP BY r.seller_key
)
SELECT sp.seller_key, sp.region, sp.city, sp.accumulated_revenue,
       {_div('sp.accumulated_revenue', 'sp.budget')} * 100 AS pct_budget_compliance,
       p.hhi, CASE WHEN p.pct_top5 >= 70 THEN 'HIGH' ELSE 'NORMAL' END AS risk,
       COALESCE(react.n, 0) AS to_reactivate
FROM sp LEFT JOIN port2 p USING (seller_key) LEFT JOIN react USING (seller_key)"""

BASE_FILE_REFRESH_SQL = PREFIX.replace(
    "  FROM operations\n),",
    "  FROM (SELECT DISTINCT * FROM operations o WHERE loaded_at = "
    "(SELECT max(loaded_at) FROM operations p WHERE p.file_name = o.file_name))\n),",
    1,
) + """
SELECT file_name, row_num, op_ts, seller, CAST(amount AS DOUBLE) AS revenue, customer_no, guide,
       loaded_at, notes, month, quarter, seller_key, city, region, CAST(budget AS DOUBLE) AS budget
FROM base"""

SELLER_MONTHLY_GROWTH_SQL = PREFIX + f"""
, m AS (SELECT month, seller_key, region, city, sum(amount) AS r FROM located GROUP BY ALL)
SELECT month, seller_key, region, city, CAST(r AS DOUBLE) AS monthly_revenue,
       ({_div('r', 'lag(r) OVER (PARTITION BY seller_key ORDER BY month)')} - 1) * 100 AS growth_pct
FROM m"""

REGION_CONCENTRATION_SQL = PREFIX + """
, r AS (
  SELECT region, count(*) AS sellers, sum(acc) AS total,
         sum(power(CAST(acc AS DOUBLE), 2)) AS sq,
         arg_min(seller_key, (-acc, seller_key)) AS top_seller_key, max(acc) AS top_rev
  FROM totals GROUP BY region
)
SELECT region, sellers, CAST(total AS DOUBLE) AS region_revenue,
       CASE WHEN total = 0 THEN 0 ELSE sq / power(CAST(total AS DOUBLE), 2) END AS hhi,
       top_seller_key, CASE WHEN total <> 0 THEN CAST(top_rev AS DOUBLE) / CAST(total AS DOUBLE) END AS top_seller_share
FROM r"""

CUSTOMER_COHORT_RETENTION_SQL = PREFIX + """
, act AS (SELECT DISTINCT seller_key, customer_no, month_start FROM base WHERE customer_no IS NOT NULL),
firsts AS (SELECT seller_key, customer_no, min(month_start) AS cohort_start FROM act GROUP BY ALL),
c AS (
  SELECT a.seller_key, f.cohort_start, datediff('month', f.cohort_start, a.month_start) AS months_since,
         count(*) AS active
  FROM act a JOIN firsts f USING (seller_key, customer_no) GROUP BY ALL
)
SELECT c.seller_key, strftime(c.cohort_start, '%Y-%m') AS cohort, c.months_since, s.active AS cohort_customers,
       c.active, c.active / s.active AS retention
FROM c JOIN c s ON s.seller_key = c.seller_key AND s.cohort_start = c.cohort_start AND s.months_since = 0"""

BUDGET_PACING_SQL = PREFIX + f"""
, m AS (
  SELECT seller_key, month_start, sum(amount) AS r, any_value(budget) AS budget
  FROM located GROUP BY seller_key, month_start
),
y AS (
  SELECT seller_key, month_start,
         CAST(sum(r) OVER (PARTITION BY seller_key, year(month_start) ORDER BY month_start) AS DOUBLE) AS ytd,
         CAST(budget AS DOUBLE) AS budget
  FROM m
)
SELECT strftime(month_start, '%Y-%m') AS month, seller_key, ytd AS ytd_revenue, budget,
       budget * month(month_start) / 12.0 AS expected_to_date,
       {_div('ytd', 'budget * month(month_start) / 12.0')} * 100 AS pct_of_pace
FROM y"""

POINT_IN_TIME_BASE_SQL = f"""
WITH ops AS (
  SELECT *, {_key('seller')} AS seller_key, CAST(COALESCE({_amount('revenue')}, 0) AS DOUBLE) AS amount,
         (SELECT max(uploaded_at) FROM site_uploads WHERE uploaded_at <= op_ts) AS site_sheet,
         (SELECT max(uploaded_at) FROM budget_uploads WHERE uploaded_at <= op_ts) AS budget_sheet
  FROM operations
),
sites AS (
  SELECT uploaded_at, regexp_replace({_key('seller_label')}, '^[0-9]+ *', '') AS k, row_id, city, region FROM site_uploads
  QUALIFY row_number() OVER (PARTITION BY uploaded_at, k ORDER BY row_id) = 1
),
budgets AS (
  SELECT uploaded_at, regexp_replace({_key('seller_label')}, '^([^ ]+) (.+)$', '\\2 \\1') AS k, row_id, CAST({_amount('budget')} AS DOUBLE) AS budget
  FROM budget_uploads
  QUALIFY row_number() OVER (PARTITION BY uploaded_at, k ORDER BY row_id) = 1
)
SELECT o.file_name, o.row_num, o.loaded_at, o.op_ts, o.seller_key, o.customer_no, o.amount AS revenue, s.city, s.region, b.budget
FROM ops o LEFT JOIN sites s ON s.uploaded_at = o.site_sheet AND s.k = o.seller_key
LEFT JOIN budgets b ON b.uploaded_at = o.budget_sheet AND b.k = o.seller_key"""

REVENUE_VINTAGES_SQL = PREFIX + """
, days AS (SELECT DISTINCT loaded_at::DATE AS vintage FROM operations),
numbered AS (SELECT vintage, row_number() OVER (ORDER BY vintage) AS n FROM days),
known AS (
  SELECT n, vintage, month, amount FROM numbered JOIN ops ON loaded_at::DATE <= vintage
  QUALIFY row_number() OVER (PARTITION BY vintage, file_name, row_num ORDER BY loaded_at DESC) = 1
),
m AS (SELECT n, vintage, month, sum(amount) AS r, count(*) AS lines FROM known GROUP BY ALL)
SELECT m.vintage, m.month, CAST(m.r AS DOUBLE) AS revenue, m.lines, CAST(m.r - b.r AS DOUBLE) AS revenue_change
FROM m LEFT JOIN m b ON b.month = m.month AND b.n = m.n - 1"""

QUARTERLY_GROWTH_DRIVERS_SQL = PREFIX + """
, sq AS (
  SELECT seller_key, quarter AS q, lag(quarter) OVER (PARTITION BY seller_key ORDER BY quarter) AS p, sum(amount) AS r
  FROM ops GROUP BY seller_key, quarter
),
c AS (SELECT seller_key, customer_no, quarter, sum(amount) AS r FROM ops GROUP BY ALL),
f AS (SELECT seller_key, customer_no, min(quarter) AS first FROM c GROUP BY ALL),
both_ AS (
  SELECT s.seller_key, s.q, f.customer_no, f.first, n.r AS now, b.r AS before
  FROM sq s JOIN f ON f.seller_key = s.seller_key
  LEFT JOIN c n ON n.seller_key = s.seller_key AND n.customer_no IS NOT DISTINCT FROM f.customer_no AND n.quarter = s.q
  LEFT JOIN c b ON b.seller_key = s.seller_key AND b.customer_no IS NOT DISTINCT FROM f.customer_no AND b.quarter = s.p
  WHERE s.p IS NOT NULL
),
parts AS (
  SELECT seller_key, q,
         sum(now) FILTER (WHERE customer_no IS NOT NULL AND first = q) AS new_revenue,
         sum(now) FILTER (WHERE customer_no IS NOT NULL AND first < q AND before IS NULL) AS returning_revenue,
         -sum(before) FILTER (WHERE customer_no IS NOT NULL AND now IS NULL) AS lost_revenue,
         sum(now - before) FILTER (WHERE customer_no IS NOT NULL AND now > before) AS growth_revenue,
         sum(now - before) FILTER (WHERE customer_no IS NOT NULL AND now < before) AS decline_revenue,
         sum(COALESCE(now, 0) - COALESCE(before, 0)) FILTER (WHERE customer_no IS NULL) AS unidentified_change
  FROM both_ GROUP BY ALL
)
SELECT s.seller_key, s.q AS quarter, s.p AS previous_quarter, CAST(s.r AS DOUBLE) AS revenue, CAST(b.r AS DOUBLE) AS previous_revenue,
       CAST(COALESCE(new_revenue, 0) AS DOUBLE) AS new_revenue, CAST(COALESCE(returning_revenue, 0) AS DOUBLE) AS returning_revenue,
       CAST(COALESCE(lost_revenue, 0) AS DOUBLE) AS lost_revenue, CAST(COALESCE(growth_revenue, 0) AS DOUBLE) AS growth_revenue,
       CAST(COALESCE(decline_revenue, 0) AS DOUBLE) AS decline_revenue, CAST(COALESCE(unidentified_change, 0) AS DOUBLE) AS unidentified_change
FROM sq s JOIN sq b ON b.seller_key = s.seller_key AND b.q = s.p
LEFT JOIN parts t ON t.seller_key = s.seller_key AND t.q = s.q"""

PROJECTION_BACKTEST_SQL = PREFIX + f"""
, sm AS (SELECT seller_key, month_start, sum(amount) AS r FROM ops GROUP BY ALL),
span AS (SELECT seller_key, min(month_start) AS a, (SELECT max(month_start) FROM sm) - INTERVAL 12 MONTH AS b FROM sm GROUP BY seller_key),
every_ AS (SELECT seller_key, unnest(generate_series(a::TIMESTAMP, b, INTERVAL 1 MONTH))::DATE AS m FROM span),
t AS (
  SELECT seller_key, strftime(m, '%Y-%m') AS month, count(*) FILTER (WHERE month_start <= m) AS months_with_data,
         CAST(sum(r) FILTER (WHERE month_start <= m) AS DOUBLE) AS acc,
         CAST(COALESCE(sum(r) FILTER (WHERE month_start > m AND month_start <= m + INTERVAL 12 MONTH), 0) AS DOUBLE) AS actual
  FROM every_ JOIN sm USING (seller_key) GROUP BY seller_key, m
)
SELECT seller_key, month, months_with_data, acc / months_with_data * 12 AS annual_projection, actual AS actual_revenue,
       ({_div('acc / months_with_data * 12', 'actual')} - 1) * 100 AS pct_error
FROM t"""

DORMANCY_ALERTS_SQL = PREFIX + """
, buys AS (SELECT seller_key, customer_no, op_ts, sum(amount) AS amount FROM ops WHERE customer_no IS NOT NULL GROUP BY ALL),
seen AS (
  SELECT *, op_ts + INTERVAL 720 HOUR AS alert_at, lead(op_ts) OVER w AS returned_at, sum(amount) OVER w AS total
  FROM buys WINDOW w AS (PARTITION BY seller_key, customer_no ORDER BY op_ts)
),
alerts AS (SELECT * FROM seen WHERE alert_at <= (SELECT max(op_ts) FROM ops) AND (returned_at IS NULL OR returned_at > alert_at))
SELECT a.seller_key, a.customer_no, a.op_ts AS last_purchase, a.alert_at, a.returned_at, CAST(a.total AS DOUBLE) AS total_revenue,
       count(*) FILTER (WHERE s.total > a.total) <= (count(*) - 1) * 0.2 AS high_value
FROM alerts a JOIN seen s ON s.seller_key = a.seller_key AND s.op_ts <= a.alert_at AND (s.returned_at IS NULL OR s.returned_at > a.alert_at)
GROUP BY a.seller_key, a.customer_no, a.op_ts, a.alert_at, a.returned_at, a.total"""


def _collect() -> dict[str, str]:
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value
    return out


SQL_BY_TABLE: dict[str, str] = _collect()
