"""Command-line entry for the batch jobs, for ``spark-submit`` or ``python -m``.

Examples::

    spark-submit --py-files cohortkit.zip cohortkit/plans/cli.py weekly-ids --events /feeds/events --source bidgrid \\
        --ids-root /shared/snapshots --start 2022-12-11 --end 2022-12-17 --fraction 0.05
    python -m cohortkit.plans.cli daily-records --events /feeds/events --source bidgrid \\
        --ids-root /shared/snapshots --records-root /shared/samples \\
        --snapshot-date 2022-12-17 --day 2022-12-20

Each command prints one JSON line with the rows written and the output root.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.plans.history import fill_snapshot_gaps
from cohortkit.plans.jobs import CohortJobs, backfill, repair_snapshots, weekly_ids_all_feeds
from cohortkit.plans.purge import purge_withdrawn
from cohortkit.plans.requests import run_request_batch
from cohortkit.schema import FEED_SCHEMA, REGISTRY_SCHEMA, REQUEST_SCHEMA, SNAPSHOT_SCHEMA
from cohortkit.session import RECOMMENDED_CONF
from cohortkit.sources.partitioned import read_events, read_snapshot_table


def _add_shape(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--key", default="did", help="the column that is sampled")
    parser.add_argument("--source-column", default="src")
    parser.add_argument("--day-column", default="dt", help="a date or timestamp column")
    parser.add_argument("--columns", help='the event table\'s columns as DDL, e.g. "ts timestamp, user_id bigint"')


def _jobs(spark: SparkSession, args: argparse.Namespace, records_root: str) -> CohortJobs:
    schema = T.StructType.fromDDL(args.columns) if args.columns else FEED_SCHEMA
    return CohortJobs(
        read_events(spark, args.events, schema), args.source, args.ids_root, records_root,
        key=args.key, source_col=args.source_column, day_col=args.day_column,
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortkit", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    weekly = sub.add_parser("weekly-ids", help="draw a source's cohort for a window and store it")
    weekly.add_argument("--events", required=True, help="event table: a Parquet file or a src=/dt= root")
    weekly.add_argument("--source", required=True)
    weekly.add_argument("--ids-root", required=True)
    weekly.add_argument("--start", required=True)
    weekly.add_argument("--end", required=True)
    weekly.add_argument("--fraction", type=float, default=0.05)
    weekly.add_argument("--seed", type=int, default=42)
    weekly.add_argument("--stable-panel", action="store_true", help="no weekly salt: the same draw every week")
    weekly.add_argument("--method", choices=("hash", "bernoulli"), default="hash")
    weekly.add_argument("--num-files", type=int, default=50)
    weekly.add_argument("--append", action="store_true", help="append instead of replacing the snapshot")
    _add_shape(weekly)

    daily = sub.add_parser("daily-records", help="extract one day's records for a stored cohort")
    daily.add_argument("--events", required=True)
    daily.add_argument("--source", required=True)
    daily.add_argument("--ids-root", required=True)
    daily.add_argument("--records-root", required=True)
    daily.add_argument("--snapshot-date", required=True)
    daily.add_argument("--day", required=True)
    daily.add_argument("--all-sources", action="store_true")
    daily.add_argument("--keep-duplicates", action="store_true", help="plain join: one copy per stored ID copy")
    daily.add_argument("--allow-empty", action="store_true")
    daily.add_argument("--append", action="store_true")
    _add_shape(daily)

    fill = sub.add_parser("backfill", help="extract each day of a range against its latest earlier snapshot")
    fill.add_argument("--events", required=True)
    fill.add_argument("--ids-root", required=True)
    fill.add_argument("--records-root", required=True)
    fill.add_argument("--source", required=True)
    fill.add_argument("--start", required=True)
    fill.add_argument("--end", required=True)

    feeds = sub.add_parser("all-feeds-weekly", help="weekly cohorts of every live registered feed")
    feeds.add_argument("--events", required=True)
    feeds.add_argument("--registry", required=True)
    feeds.add_argument("--ids-root", required=True)
    feeds.add_argument("--start", required=True)
    feeds.add_argument("--end", required=True)
    feeds.add_argument("--seed", type=int, default=42)

    batch = sub.add_parser("request-batch", help="run every queued sampling request")
    batch.add_argument("--events", required=True)
    batch.add_argument("--requests", required=True)
    batch.add_argument("--registry", required=True)
    batch.add_argument("--out-root", required=True)

    gaps = sub.add_parser("fill-gaps", help="draw the weekly cohorts that live registered feeds lack")
    gaps.add_argument("--events", required=True)
    gaps.add_argument("--registry", required=True)
    gaps.add_argument("--ids-root", required=True)
    gaps.add_argument("--first-saturday", required=True)
    gaps.add_argument("--last-saturday", required=True)
    gaps.add_argument("--seed", type=int, default=42)

    purge = sub.add_parser("purge-withdrawn", help="remove devices that withdrew consent from the stored tables")
    purge.add_argument("--events", required=True)
    purge.add_argument("--ids-root", required=True)
    purge.add_argument("--records-root", required=True)

    repair = sub.add_parser("repair-snapshots", help="rewrite snapshots holding repeated or NULL IDs")
    repair.add_argument("--ids-root", required=True)
    return parser


def session() -> SparkSession:
    """The submitted session, with the settings the jobs are designed around."""
    builder = SparkSession.builder.appName("cohortkit")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> dict:
    """Run one command; print and return its JSON summary."""
    args = _parser().parse_args(argv)
    spark = spark or session()
    if args.command == "weekly-ids":
        report = _jobs(spark, args, args.ids_root).run_ids(
            args.start, args.end, args.fraction, seed=args.seed, method=args.method,
            redraw=not args.stable_panel, num_files=args.num_files,
            mode="append" if args.append else "replace",
        )
    elif args.command == "daily-records":
        report = _jobs(spark, args, args.records_root).run_records(
            args.snapshot_date, args.day, all_sources=args.all_sources, keep_duplicates=args.keep_duplicates,
            allow_empty=args.allow_empty, mode="append" if args.append else "replace",
        )
    elif args.command == "backfill":
        report = backfill(read_events(spark, args.events), read_snapshot_table(spark, args.ids_root),
                          args.records_root, args.source, args.start, args.end)
    elif args.command == "all-feeds-weekly":
        registry = spark.read.schema(REGISTRY_SCHEMA).parquet(args.registry)
        report = weekly_ids_all_feeds(read_events(spark, args.events), registry, args.ids_root,
                                      args.start, args.end, seed=args.seed)
    elif args.command == "request-batch":
        requests = spark.read.schema(REQUEST_SCHEMA).parquet(args.requests)
        registry = spark.read.schema(REGISTRY_SCHEMA).parquet(args.registry)
        summary = run_request_batch(read_events(spark, args.events), requests, registry, args.out_root)
        result = {"requests": summary.count(), "ok": summary.where("status = 'ok'").count(),
                  "path": args.out_root}
        print(json.dumps(result))
        return result
    elif args.command in ("fill-gaps", "purge-withdrawn"):
        if args.command == "fill-gaps":
            registry = spark.read.schema(REGISTRY_SCHEMA).parquet(args.registry)
            done = fill_snapshot_gaps(read_events(spark, args.events), registry, args.ids_root,
                                      args.first_saturday, args.last_saturday, seed=args.seed)
            counted = "ids"
        else:
            tables = {"records": (args.records_root, FEED_SCHEMA), "cohorts": (args.ids_root, SNAPSHOT_SCHEMA)}
            done = purge_withdrawn(read_events(spark, args.events), tables)
            counted = "removed"
        partitions, rows = done.agg(F.count(F.lit(1)), F.coalesce(F.sum(counted), F.lit(0))).first()
        result = {"command": args.command, "partitions": partitions, "rows": rows}
        print(json.dumps(result))
        return result
    else:
        report = repair_snapshots(spark, args.ids_root)
    result = {"command": args.command, "rows": report.rows, "path": report.path}
    print(json.dumps(result))
    return result


if __name__ == "__main__":
    main()
