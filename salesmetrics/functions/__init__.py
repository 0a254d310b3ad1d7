"""Column expressions shared by every operator: keys, amounts, periods, ratios."""

from salesmetrics.functions.amounts import (
    AMOUNT_TYPE,
    amount_is_number,
    number_value,
    parse_amount,
    revenue_amount,
    revenue_value,
)
from salesmetrics.functions.keys import (
    budget_key,
    collapse_spaces,
    seller_key,
    site_key,
)
from salesmetrics.functions.periods import (
    month_label,
    month_start,
    quarter_label,
    quarter_start,
)
from salesmetrics.functions.ratios import growth_pct, guarded_ratio, unguarded_ratio

__all__ = [
    "AMOUNT_TYPE",
    "amount_is_number",
    "number_value",
    "parse_amount",
    "revenue_amount",
    "revenue_value",
    "budget_key",
    "collapse_spaces",
    "seller_key",
    "site_key",
    "month_label",
    "month_start",
    "quarter_label",
    "quarter_start",
    "growth_pct",
    "guarded_ratio",
    "unguarded_ratio",
]
