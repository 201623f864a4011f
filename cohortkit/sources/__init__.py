"""Sources and sinks: the feed tables, partitioned tables and catalog tables."""

from cohortkit.sources.partitioned import (
    read_events,
    read_manifest,
    read_snapshot,
    read_snapshot_table,
    read_source_dir,
    snapshot_present,
)
from cohortkit.sources.sinks import (
    append_to_table,
    partition_dir,
    partition_scope,
    replace_partition,
    replace_partitions,
    write_partitioned,
)
from cohortkit.sources.tables import FeedTables

__all__ = [
    "FeedTables",
    "append_to_table",
    "partition_dir",
    "partition_scope",
    "read_events",
    "read_manifest",
    "read_snapshot",
    "read_snapshot_table",
    "read_source_dir",
    "replace_partition",
    "replace_partitions",
    "snapshot_present",
    "write_partitioned",
]
