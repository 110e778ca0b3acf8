"""Jobs that backfill a table and then append each new range exactly once."""

from tidemark.plans.syncs.commands import custom_command_enrich, custom_command_rollup
from tidemark.plans.syncs.lifecycle import (
    catalog_table_sync,
    chunked_backfill,
    drop_and_redeclare_sync,
    resume_from_stored_mark,
    sync_restart_exactly_once,
)
from tidemark.plans.syncs.other_tables import (
    event_log_sync,
    multi_table_sync,
    sequence_append_sync,
)
from tidemark.plans.syncs.windows import (
    backfill_then_sync,
    history_backfill,
    inflight_guard_sync,
    lateness_allowance_sync,
    open_window_holdback,
)

__all__ = [
    "backfill_then_sync",
    "catalog_table_sync",
    "chunked_backfill",
    "custom_command_enrich",
    "custom_command_rollup",
    "drop_and_redeclare_sync",
    "event_log_sync",
    "history_backfill",
    "inflight_guard_sync",
    "lateness_allowance_sync",
    "multi_table_sync",
    "open_window_holdback",
    "resume_from_stored_mark",
    "sequence_append_sync",
    "sync_restart_exactly_once",
]
