"""Drop a schema, its syncs and its links in dependency order, leaving no dangling references."""

from collections.abc import Iterable

from tidemark.lake import Lake, LakeTable, Link
from tidemark.storage import normalize_name
from tidemark.sync.runner import Syncs


def tear_down(lake: Lake, schema: str, links: Iterable[Link] = ()) -> None:
    """Drop the syncs that write to ``schema``, then ``links``, then the schema and its tables.

    This is idempotent: objects that no longer exist are skipped, so an interrupted teardown can be rerun.
    Other schemas and their syncs are unaffected, and no data files are deleted.
    """
    syncs = Syncs(lake)
    for name in syncs.control.names():
        target = syncs.target(syncs.control.load(name).sync)
        if isinstance(target, LakeTable) and target.name.startswith(
            f"{normalize_name(schema)}."
        ):
            syncs.drop(name)
    for link in links:
        link.drop()
    lake.drop_schema(schema, cascade=True)
