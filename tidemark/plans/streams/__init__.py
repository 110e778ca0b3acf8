"""Jobs that incrementally update tables and reports with Structured Streaming.

If ``landing`` is set, a job reads files from that landing zone. Otherwise it replays its whole input table in
several micro-batches, restarting partway through. Checkpoints are stored in the lake, so later calls resume from them.
"""

from tidemark.plans.streams.reports import (
    stream_closed_windows,
    stream_customer_ltv,
    stream_daily_volume,
    stream_top_merchants,
)
from tidemark.plans.streams.tables import (
    stream_append_sync,
    stream_change_apply,
    stream_change_archive,
    stream_merge_upsert,
    stream_validated_append,
)

__all__ = [
    "stream_append_sync",
    "stream_change_apply",
    "stream_change_archive",
    "stream_closed_windows",
    "stream_customer_ltv",
    "stream_daily_volume",
    "stream_merge_upsert",
    "stream_top_merchants",
    "stream_validated_append",
]
