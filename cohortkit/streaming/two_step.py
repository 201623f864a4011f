"""Both sampling steps on one stream: each week's cohort is drawn and followed as its records arrive.

A record belongs to the result when its ID was seen in the week before and
that week's draw takes it. Either may arrive first: the record, or the row
that puts its ID into the cohort. So both are kept, cohort members and records
that may still find one, and every micro-batch joins its new records with all
members and its new members with all earlier records. The draw depends on the
ID and the week alone, so rows that neither side can use are dropped on
arrival. Nothing is late, and the result does not depend on the order of
arrival or on how it is divided into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortkit.functions.dates import day_text, week_end
from cohortkit.functions.hashing import is_drawn
from cohortkit.schema import FEED_SCHEMA
from cohortkit.streaming.batch_table import EPOCH, BatchTable


def _tables(root: str, schema: T.StructType, key: str, epoch: int) -> tuple[BatchTable, BatchTable, BatchTable]:
    """Cohort members, records that an ID's membership may still call for, and the result."""
    week = T.StructField("snapshot_dt", T.DateType())
    member = T.StructType([T.StructField(key, schema[key].dataType), week])
    record = T.StructType([*schema.fields, week])
    return (
        BatchTable(f"{root}/members", member, DataFrame.distinct, epoch),
        BatchTable(f"{root}/waiting", record, epoch=epoch),
        BatchTable(f"{root}/records", record, epoch=epoch),
    )


def two_step_stream(
    stream: DataFrame,
    root: str,
    checkpoint: str,
    fraction: float,
    *,
    source: str,
    seed: int = 42,
    key: str = "did",
    epoch: int = EPOCH,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a query that draws a source's weekly cohorts and stores their records of the week after under ``root``.

    A week runs from Sunday to Saturday and its draw is salted
    ``"<source>:<saturday>"``. ``two_step_records`` reads the result.
    """
    members, waiting, records = _tables(root.rstrip("/"), stream.schema, key, epoch)
    week = week_end(F.col("dt"))
    before = F.date_sub(week, 7)
    drawn = lambda saturday: is_drawn(F.col(key), fraction, seed, F.concat(F.lit(f"{source}:"), day_text(saturday)))
    rows = stream.where((F.col("src") == F.lit(source)) & F.col(key).isNotNull())
    rows = rows.withColumns({"__joins": drawn(week), "__follows": drawn(before)}).where("__joins or __follows")

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        same = [key, "snapshot_dt"]
        batch = batch.persist()
        try:
            joining = batch.where("__joins").select(key, week.alias("snapshot_dt")).distinct()
            known = members.read(spark, before=batch_id)
            new_members = members.add(joining.join(known, same, "left_anti"), batch_id)
            new_rows = waiting.add(batch.where("__follows").withColumn("snapshot_dt", before), batch_id)
        finally:
            batch.unpersist()
        # Weeks that the new members belong to: older files without them are skipped by their statistics.
        first, last = new_members.agg(F.min("snapshot_dt"), F.max("snapshot_dt")).first()
        old_rows = waiting.read(spark, before=batch_id).where(F.col("snapshot_dt").between(F.lit(first), F.lit(last)))
        found = new_rows.join(known.unionByName(new_members), same, "left_semi")
        records.add(found.unionByName(old_rows.join(new_members, same, "left_semi")), batch_id)

    writer = rows.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def two_step_records(
    spark: SparkSession, root: str, schema: T.StructType = FEED_SCHEMA, key: str = "did", epoch: int = EPOCH
) -> DataFrame:
    """The records found so far, with ``snapshot_dt``, the Saturday of the cohort that each belongs to."""
    return _tables(root.rstrip("/"), schema, key, epoch)[2].read(spark)
