"""Every standard run with reference SQL matches DuckDB on the same tables."""

import pytest
from oracle import SQL_DIR, compare, duck_connection

from cohortkit.plans import draws, extracts, job_runs, reads, reports

RUNS = {}
for module in (reads, draws, extracts, job_runs, reports):
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
            RUNS[name] = fn
# The SQL file is named for what the run computes; one run has a longer name.
RUNS["records_for_ids"] = extracts.records_for_stored_ids

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
# Columns a run fixes; where rows tie on these, any one of them may be returned.
FIXED_COLUMNS = {
    "dedup_redeliveries": ["event_id", "received_at", "dt", "src"],
    # Pseudonyms depend on the run's secret.
    "anonymised_sample_release": ["src", "dt", "os", "country", "app_bundle"],
}


def test_every_sql_has_a_run():
    assert set(NAMES) <= set(RUNS)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_run_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    con = duck_connection(data_dir)
    result = RUNS[name](spark, data_dir)
    if name in FIXED_COLUMNS:
        result = result.select(*FIXED_COLUMNS[name])
    ok, message = compare(result, con, (SQL_DIR / f"{name}.sql").read_text())
    assert ok, message
