"""Jobs that create, load, link, maintain and drop lake tables."""

from tidemark.plans.store.links import (
    auto_refresh,
    catalog_discovery,
    read_only_link,
    reads_during_rewrite,
    snapshot_refresh,
)
from tidemark.plans.store.loading import (
    generate_transactions,
    planner_statistics,
    rejected_requests,
    seed_store,
    shadow_table_create,
    time_clustered_range_scan,
    validated_append,
)
from tidemark.plans.store.upkeep import (
    compact_synced_table,
    table_sizes,
    teardown_store,
)

__all__ = [
    "auto_refresh",
    "catalog_discovery",
    "compact_synced_table",
    "generate_transactions",
    "planner_statistics",
    "read_only_link",
    "reads_during_rewrite",
    "rejected_requests",
    "seed_store",
    "shadow_table_create",
    "snapshot_refresh",
    "table_sizes",
    "teardown_store",
    "time_clustered_range_scan",
    "validated_append",
]
