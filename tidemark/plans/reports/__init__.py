"""Jobs that build business reports from the lake."""

from tidemark.plans.reports.business import (
    customer_ltv,
    daily_volume,
    latest_transactions,
    row_count,
    top_merchants,
)
from tidemark.plans.reports.customers import (
    approx_active_customers,
    customer_value_forecast,
)
from tidemark.plans.reports.linked import (
    link_and_report,
    linked_sql_time_range,
    live_append_freshness,
    source_to_customer_ltv,
)

__all__ = [
    "approx_active_customers",
    "customer_ltv",
    "customer_value_forecast",
    "daily_volume",
    "latest_transactions",
    "link_and_report",
    "linked_sql_time_range",
    "live_append_freshness",
    "row_count",
    "source_to_customer_ltv",
    "top_merchants",
]
