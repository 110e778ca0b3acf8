"""Jobs for mutable sources: merges, change feeds, reloads and repairs."""

from tidemark.plans.changes.merges import (
    change_feed_apply,
    incremental_customer_ltv,
    incremental_daily_volume,
    late_version_merge,
    merge_upsert,
    transaction_history,
    updated_at_merge_sync,
)
from tidemark.plans.changes.repairs import (
    deleted_row_sweep,
    drift_repair,
    late_row_catch_up,
    rolling_reload,
)
from tidemark.plans.changes.scheduled import scheduled_mutable_syncs

__all__ = [
    "change_feed_apply",
    "deleted_row_sweep",
    "drift_repair",
    "incremental_customer_ltv",
    "incremental_daily_volume",
    "late_row_catch_up",
    "late_version_merge",
    "merge_upsert",
    "rolling_reload",
    "scheduled_mutable_syncs",
    "transaction_history",
    "updated_at_merge_sync",
]
