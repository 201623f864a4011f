"""Jobs survive failed task attempts: retried tasks neither duplicate files nor counts."""

import json
import os
import subprocess
import sys
import textwrap
from pathlib import Path

REPO = Path(__file__).resolve().parent.parent

SCRIPT = textwrap.dedent(
    """
    import json, sys
    from pyspark import TaskContext
    from pyspark.sql import SparkSession, functions as F, types as T
    from cohortkit.plans.jobs import CohortJobs
    from cohortkit.session import fresh_path, scratch_root
    from cohortkit.sources import FeedTables, read_events, read_snapshot_table, write_partitioned

    # Up to three attempts per task, as a cluster allows.
    spark = (SparkSession.builder.master("local[4,3]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "4").getOrCreate())
    spark.sparkContext.setLogLevel("OFF")
    scratch_root(spark)

    @F.udf(T.StringType())
    def flaky(did):
        # The first attempt of every task dies, as if its executor were lost.
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("attempt lost")
        return did

    tables = FeedTables(spark, sys.argv[1])
    clean = tables.feed_events()
    failing = clean.withColumn("did", flaky(F.col("did")))
    root = fresh_path(spark, "records")
    written = write_partitioned(failing.where(F.col("src") == "bidgrid"), root, mode="replace")
    stored = read_events(spark, root)
    expected = clean.where(F.col("src") == "bidgrid")
    ids_root = fresh_path(spark, "ids")
    report = CohortJobs(failing, "bidgrid", ids_root, root).run_ids("2022-12-11", "2022-12-17", 0.2)
    snapshot = read_snapshot_table(spark, ids_root)
    plain = CohortJobs(clean, "bidgrid", fresh_path(spark, "ids"), root).run_ids("2022-12-11", "2022-12-17", 0.2)
    print(json.dumps({
        "written": written,
        "stored": stored.count(),
        "expected": expected.count(),
        "same_rows": stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0,
        "snapshot_rows": report.rows,
        "snapshot_stored": snapshot.count(),
        "snapshot_clean": plain.rows,
    }))
    """
)


def test_retried_tasks_leave_exact_output(data_root, tmp_path):
    script = tmp_path / "flaky_job.py"
    script.write_text(SCRIPT)
    env = dict(os.environ, PYTHONPATH=str(REPO))
    result = subprocess.run(
        [sys.executable, str(script), str(data_root / "sf0.01")],
        cwd=REPO, env=env, capture_output=True, text=True, timeout=600,
    )
    lines = [line for line in result.stdout.splitlines() if line.startswith("{")]
    assert lines, result.stderr[-2000:]
    out = json.loads(lines[-1])
    assert out["written"] == out["stored"] == out["expected"] > 0
    assert out["same_rows"]
    assert out["snapshot_rows"] == out["snapshot_stored"] == out["snapshot_clean"] > 0
