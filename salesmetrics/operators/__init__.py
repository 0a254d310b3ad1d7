"""DataFrame operators: cleaning, summaries and every KPI table."""
