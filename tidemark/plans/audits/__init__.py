"""Jobs for source-to-lake reconciliation, sync monitoring and sync tuning."""

from tidemark.plans.audits.fleet import (
    run_history,
    sync_health,
    sync_status,
    window_coverage_audit,
)
from tidemark.plans.audits.reconciliation import (
    customer_join_audit,
    drift_by_key,
    duplicate_key_audit,
    narrow_drift_windows,
    reconcile_by_day,
    reconcile_counts,
    sampled_drift_estimate,
    source_lake_drift,
    window_volume_anomalies,
)
from tidemark.plans.audits.statistics import (
    approx_amount_histogram,
    approx_column_distincts,
    approx_common_values,
    table_statistics,
)
from tidemark.plans.audits.tuning import (
    approx_arrival_delays,
    interval_choice,
    late_rows_missed,
    lateness_choice,
    reload_horizon,
)

__all__ = [
    "approx_amount_histogram",
    "approx_arrival_delays",
    "approx_column_distincts",
    "approx_common_values",
    "customer_join_audit",
    "drift_by_key",
    "duplicate_key_audit",
    "interval_choice",
    "late_rows_missed",
    "lateness_choice",
    "narrow_drift_windows",
    "reconcile_by_day",
    "reconcile_counts",
    "reload_horizon",
    "run_history",
    "sampled_drift_estimate",
    "source_lake_drift",
    "sync_health",
    "sync_status",
    "table_statistics",
    "window_coverage_audit",
    "window_volume_anomalies",
]
