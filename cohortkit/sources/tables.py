"""The feed's tables in one data folder, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.schema import (
    FEED_SCHEMA,
    REGISTRY_SCHEMA,
    REQUEST_SCHEMA,
    SNAPSHOT_SCHEMA,
)


class FeedTables:
    """Readers for ``<data_dir>/<table>.parquet``.

    Every read passes its declared schema, so no footer sampling decides a
    column's type and a partition value like ``src=007`` is never read as a
    number. Scans are lazy; filters and projections applied later reach the
    Parquet reader as pushed filters and a pruned read schema.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, table: str) -> str:
        """The Parquet path of one table in the folder."""
        return f"{self.data_dir}/{table}.parquet"

    def _read(self, table: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    def feed_events(self) -> DataFrame:
        """Raw feed records: one row per delivered record, copies included."""
        return self._read("feed_events", FEED_SCHEMA)

    def cohort_snapshots(self) -> DataFrame:
        """Stored cohorts ``(did, src, dt)``, as earlier weekly runs wrote them."""
        return self._read("cohort_snapshots", SNAPSHOT_SCHEMA)

    def sample_store(self) -> DataFrame:
        """Records extracted by earlier daily runs; same columns as the feed."""
        return self._read("sample_store", FEED_SCHEMA)

    def feed_registry(self) -> DataFrame:
        """Registered feeds with their owners' sampling fractions."""
        return self._read("feed_registry", REGISTRY_SCHEMA)

    def sampling_requests(self) -> DataFrame:
        """Queued sampling requests."""
        return self._read("sampling_requests", REQUEST_SCHEMA)
