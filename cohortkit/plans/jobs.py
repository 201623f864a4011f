"""Batch jobs that store cohorts and extracted records.

A weekly ID job draws one source's cohort for a week and stores it as the
snapshot ``(src, dt = week end)``; a daily record job reads a stored snapshot
and extracts one day of records for it. Both replace exactly the partitions
they own by default, so a rerun changes nothing; append mode keeps the
original accumulate-on-every-run behaviour. Every job reports the rows it
wrote, observed during the write.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.dates import as_day, check_window
from cohortkit.functions.hashing import check_fraction, is_drawn, is_drawn_at
from cohortkit.operators.extraction import backfill_records, cohort_records, records_for_ids
from cohortkit.operators.filters import is_timestamp
from cohortkit.operators.joins import BROADCAST_MAX_IDS, broadcast_if_small
from cohortkit.operators.sampling import sample_ids
from cohortkit.operators.snapshots import damaged_snapshots, snapshot_dedup
from cohortkit.schema import MANIFEST_SCHEMA, snapshot_schema
from cohortkit.sources.partitioned import (
    MANIFEST_DIR,
    path_exists,
    read_manifest,
    read_snapshot,
    read_snapshot_table,
    read_source_dir,
    snapshot_present,
)
from cohortkit.sources.sinks import (
    finish_rewrites,
    replace_partition,
    replace_partitions,
    rewrite_partitions,
    write_partitioned,
)

SNAPSHOT_FILES = 50
# Partition lists up to this size are broadcast.
MAX_PARTITIONS = 100_000


class MissingSnapshot(LookupError):
    """The named cohort snapshot is not stored."""


@dataclass(frozen=True)
class JobReport:
    """What a job wrote: the row count and where."""

    rows: int
    path: str


def record_manifest(
    spark: SparkSession,
    ids_root: str,
    source: str,
    end: _dt.date,
    *,
    start: _dt.date,
    fraction: float,
    seed: int,
    salt: str | None,
    method: str,
    ids: int,
) -> None:
    """Record one stored cohort (also an empty one) in the table's manifest."""
    row = [(start, float(fraction), int(seed), salt, method, int(ids), source, end)]
    frame = spark.createDataFrame(row, MANIFEST_SCHEMA)
    replace_partition(frame, f"{ids_root.rstrip('/')}/{MANIFEST_DIR}", {"src": source, "dt": end})


def record_manifests(ids_root: str, cohorts: DataFrame) -> None:
    """Record several cohorts in a single write.

    ``cohorts`` has the columns of the manifest; the manifest partition of
    each row's source and date is replaced.
    """
    if cohorts.isEmpty():
        return
    frame = cohorts.select(*[F.col(field.name).cast(field.dataType) for field in MANIFEST_SCHEMA])
    replace_partitions(frame, f"{ids_root.rstrip('/')}/{MANIFEST_DIR}", frame.select("src", "dt"))


@dataclass(frozen=True)
class CohortJobs:
    """One source's events bound to its snapshot table and its record table.

    ``run_records`` reads the snapshot that ``run_ids`` stored, so the two
    jobs share state only through the snapshot table on disk. ``key`` is the
    column that is sampled, of any text or integer type. An event log of another shape
    names its source column and its day column, which may be a timestamp;
    all its columns are payload and come back from ``stored_records``.
    """

    events: DataFrame
    source: str
    ids_root: str
    records_root: str
    key: str = "did"
    source_col: str = "src"
    day_col: str = "dt"

    @property
    def spark(self) -> SparkSession:
        return self.events.sparkSession

    @property
    def record_partitions(self) -> tuple[str, str]:
        """Names of the source and day directories of the record table.

        A log that carries timestamps has no day column, so its records are
        filed under one of a name that the log does not use.
        """
        day = self.day_col
        if is_timestamp(self.events, day):
            day = f"{day}_day"
            while day in self.events.columns:
                day += "_"
        return self.source_col, day

    def run_ids(
        self,
        start: str | _dt.date,
        end: str | _dt.date,
        fraction: float = 0.05,
        *,
        seed: int = 42,
        method: str = "hash",
        redraw: bool = True,
        salt: str | None = None,
        num_files: int | None = SNAPSHOT_FILES,
        mode: str = "replace",
    ) -> JobReport:
        """Draw the week's cohort and store it as snapshot ``(source, end)``.

        ``redraw=True`` salts the draw with ``"<source>:<end>"`` so each
        week's cohort is fresh; ``redraw=False`` keeps a stable panel. In
        replace mode the snapshot partition is overwritten as a whole, so an
        empty draw leaves it present and empty, and a rerun changes nothing.
        """
        first, last = check_window(start, end)
        fraction = check_fraction(fraction)
        if salt is None and redraw and method == "hash":
            salt = f"{self.source}:{last.isoformat()}"
        cohort = sample_ids(
            self.events, first, last, fraction, source=self.source, seed=seed, salt=salt,
            method=method, key=self.key, source_col=self.source_col, day_col=self.day_col,
        ).select(self.key, F.lit(self.source).alias("src"), F.lit(last).alias("dt"))
        if mode == "replace":
            written = replace_partition(
                cohort, self.ids_root, {"src": self.source, "dt": last}, num_files=num_files
            )
        else:
            written = write_partitioned(cohort, self.ids_root, mode=mode, num_files=num_files)
        record_manifest(
            self.spark, self.ids_root, self.source, last, start=first, fraction=fraction,
            seed=seed, salt=salt, method=method, ids=written,
        )
        return JobReport(written, self.ids_root)

    def run_records(
        self,
        snapshot_date: str | _dt.date,
        day: str | _dt.date,
        *,
        all_sources: bool = False,
        keep_duplicates: bool = False,
        allow_empty: bool = False,
        mode: str = "replace",
        num_files: int | None = None,
        broadcast_max_ids: int = BROADCAST_MAX_IDS,
    ) -> JobReport:
        """Extract one day's records for snapshot ``(source, snapshot_date)``.

        Fails if that snapshot is not stored, unless ``allow_empty``. With
        ``all_sources`` the cohort is followed into every source, and each
        record lands under its own ``src``: give such runs a records root of
        the cohort source's own. Replace mode owns the day's partitions in
        that root (one partition without ``all_sources``).
        """
        snap, day = as_day(snapshot_date), as_day(day)
        if not allow_empty and not snapshot_present(self.spark, self.ids_root, self.source, snap):
            raise MissingSnapshot(f"no stored snapshot ({self.source!r}, {snap}) under {self.ids_root}")
        records = self.extraction(
            snap, day, all_sources=all_sources, keep_duplicates=keep_duplicates,
            broadcast_max_ids=broadcast_max_ids,
        )
        filed = self.record_partitions
        records = records.withColumn(filed[1], F.lit(day))
        if mode != "replace":
            written = write_partitioned(
                records, self.records_root, mode=mode, num_files=num_files, partition_by=filed
            )
        elif all_sources:
            written = replace_partitions(
                records, self.records_root, F.col(filed[1]) == F.lit(day), num_files=num_files, partition_by=filed
            )
        else:
            written = replace_partition(
                records, self.records_root, dict(zip(filed, (self.source, day))), num_files=num_files
            )
        return JobReport(written, self.records_root)

    def stored_records(self) -> DataFrame:
        """All records stored so far, in the columns and types of the events."""
        return self.spark.read.schema(self.events.schema).parquet(self.records_root).select(
            *[F.col(f"`{name}`") for name in self.events.columns]
        )

    def recorded_draw(self, snapshot_date: str | _dt.date, ids: DataFrame) -> Column | None:
        """The hash draw that every ID of snapshot ``(source, snapshot_date)`` passes, if the manifest names one.

        The manifest names the draw of the last job that stored the
        snapshot. Others may have appended to or replaced it since, so the
        draw is tested on the stored IDs themselves.
        """
        snap = as_day(snapshot_date)
        if not path_exists(self.spark, f"{self.ids_root.rstrip('/')}/{MANIFEST_DIR}"):
            return None
        rows = read_manifest(self.spark, self.ids_root).where(
            (F.col("src") == F.lit(self.source)) & (F.col("dt") == F.lit(snap))
        ).collect()
        if len(rows) != 1 or rows[0]["method"] != "hash":
            return None
        entry = rows[0]
        drawn = is_drawn(F.col(self.key), entry["fraction"], entry["seed"], entry["salt"])
        return drawn if ids.where(F.col(self.key).isNotNull() & ~drawn).isEmpty() else None

    def extraction(
        self,
        snapshot_date: str | _dt.date,
        day: str | _dt.date,
        *,
        all_sources: bool = False,
        keep_duplicates: bool = False,
        broadcast_max_ids: int = BROADCAST_MAX_IDS,
    ) -> DataFrame:
        """The records ``run_records`` stores, as a lazy DataFrame.

        When the manifest proves which hash draw made the snapshot, that
        draw filters the day's records right after the scan, so only rows of
        possibly drawn IDs reach the membership join.
        """
        snap = as_day(snapshot_date)
        schema = snapshot_schema(self.key, self.events.schema[self.key].dataType)
        if path_exists(self.spark, self.ids_root):
            ids = read_snapshot(self.spark, self.ids_root, self.source, snap, self.key, schema)
        else:
            ids = self.spark.createDataFrame([], schema).select(self.key)
        return records_for_ids(
            self.events, ids, day, source=None if all_sources else self.source,
            keep_duplicates=keep_duplicates, key=self.key, draw=self.recorded_draw(snap, ids),
            broadcast_max_ids=broadcast_max_ids, source_col=self.source_col, day_col=self.day_col,
        )


def store_source_ids(
    spark: SparkSession,
    source_dir: str,
    ids_root: str,
    start: str | _dt.date,
    end: str | _dt.date,
    fraction: float = 0.1,
    *,
    seed: int = 42,
    salt: str | None = None,
    key: str = "did",
    num_files: int | None = SNAPSHOT_FILES,
) -> JobReport:
    """Draw and store a cohort from a single source's ``src=<name>`` directory.

    The source name comes from the directory, as text, not from the files.
    The snapshot partition ``(name, end)`` is replaced as a whole.
    """
    first, last = check_window(start, end)
    events = read_source_dir(spark, source_dir)
    names = [r[0] for r in events.select("src").distinct().collect()]
    if len(names) != 1:
        raise ValueError(f"expected one source under {source_dir}, found {names}")
    source = names[0]
    cohort = sample_ids(events, first, last, fraction, seed=seed, salt=salt, key=key, keep_source=True)
    written = replace_partition(cohort, ids_root, {"src": source, "dt": last}, num_files=num_files)
    record_manifest(
        spark, ids_root, source, last, start=first, fraction=fraction, seed=seed, salt=salt,
        method="hash", ids=written,
    )
    return JobReport(written, ids_root)


def one_shot_cohort(
    events: DataFrame,
    out_root: str,
    id_window: tuple,
    record_window: tuple,
    fraction: float,
    *,
    source: str | None = None,
    seed: int = 42,
    salt: str | None = None,
    key: str = "did",
    num_files: int | None = SNAPSHOT_FILES,
) -> JobReport:
    """Sample IDs in one window, store all their records of another, and count them.

    The sample is computed once: the count is observed while the records
    are written, not by a second action.
    """
    records = cohort_records(events, id_window, record_window, fraction, source=source, seed=seed,
                             salt=salt, key=key)
    written = write_partitioned(records, out_root, mode="replace", num_files=num_files)
    return JobReport(written, out_root)


def weekly_ids_all_feeds(
    events: DataFrame,
    registry: DataFrame,
    ids_root: str,
    start: str | _dt.date,
    end: str | _dt.date,
    *,
    seed: int = 42,
    key: str = "did",
    num_files: int | None = None,
    max_feeds: int = 10_000,
) -> JobReport:
    """Weekly cohorts of every live registered feed at once, each at its own fraction.

    A feed is live when it is not retired before the window's end. Each
    feed's draw is salted ``"<feed>:<end>"``. One pass over the week draws
    all feeds: the live feeds are joined to the events, by broadcast up to
    ``max_feeds`` of them. Each live feed's snapshot partition is
    replaced; the manifest records a feed with an empty draw as present. A feed without
    a fraction has no cohort; a fraction outside [0, 1] is an error.
    """
    first, last = check_window(start, end)
    live = registry.where(F.col("retired").isNull() | (F.col("retired") >= F.lit(last))).select(
        "src", F.col("default_fraction").alias("fraction")
    ).where(F.col("fraction").isNotNull())
    bad = [row["src"] for row in live.where(~F.col("fraction").between(0, 1)).limit(20).collect()]
    if bad:
        raise ValueError(f"default_fraction outside [0, 1] for {', '.join(bad)}")
    live = live.checkpoint(eager=True)
    rows = events.where(F.col("dt").between(F.lit(first), F.lit(last)) & F.col(key).isNotNull())
    rows = rows.join(broadcast_if_small(live, max_feeds), "src", "inner")
    salt = F.concat(F.col("src"), F.lit(f":{last.isoformat()}"))
    drawn = rows.where(is_drawn_at(F.col(key), F.col("fraction"), F.lit(seed), salt))
    cohort = drawn.select(key, "src").distinct().withColumn("dt", F.lit(last))
    scope = live.select("src", F.lit(last).alias("dt"))
    written = replace_partitions(cohort, ids_root, scope, num_files=num_files)
    # Per-feed sizes from the small table just written, not a second pass over the events.
    stored = cohort.limit(0)
    if written:
        stored = events.sparkSession.read.schema(cohort.schema).parquet(ids_root).where(F.col("dt") == F.lit(last))
    sizes = stored.groupBy("src").agg(F.count(F.lit(1)).alias("ids"))
    cohorts = live.join(sizes, "src", "left").select(
        F.lit(first).alias("window_start"), "fraction", F.lit(int(seed)).alias("seed"), salt.alias("salt"),
        F.lit("hash").alias("method"), F.coalesce("ids", F.lit(0)).alias("ids"), "src", F.lit(last).alias("dt"),
    ).checkpoint(eager=True)
    record_manifests(ids_root, cohorts)
    return JobReport(written, ids_root)


def repair_snapshots(spark: SparkSession, ids_root: str, key: str = "did") -> JobReport:
    """Rewrite only the stored snapshots holding repeated or NULL IDs, each ID once.

    A run that is stopped loses no ID: the next one first completes what it
    began. A snapshot of only NULL IDs ends present and empty. Returns the
    number of rows written.
    """
    finish_rewrites(spark, ids_root)
    table = read_snapshot_table(spark, ids_root, snapshot_schema(key))
    # One row per damaged snapshot partition: a catalog-sized list.
    damaged = damaged_snapshots(table, key).checkpoint(eager=True)
    if damaged.isEmpty():
        return JobReport(0, ids_root)
    owned = table.join(broadcast_if_small(damaged, MAX_PARTITIONS), ["src", "dt"], "left_semi")
    written = rewrite_partitions(snapshot_dedup(owned, key), ids_root, damaged)
    return JobReport(written, ids_root)


def backfill(
    events: DataFrame,
    snapshots: DataFrame,
    records_root: str,
    source: str,
    start: str | _dt.date,
    end: str | _dt.date,
    *,
    key: str = "did",
    num_files: int | None = None,
) -> JobReport:
    """Extract each day of a range against the latest snapshot stored before that day.

    The source's partitions for the days of the range are replaced, so any
    day can be rerun on its own with the same result.
    """
    first, last = check_window(start, end)
    records = backfill_records(events, snapshots, source, first, last, key=key)
    scope = (F.col("src") == F.lit(source)) & F.col("dt").between(F.lit(first), F.lit(last))
    written = replace_partitions(records, records_root, scope, num_files=num_files)
    return JobReport(written, records_root)
