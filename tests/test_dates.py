"""Day parsing and weeks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortkit.functions import as_day, check_window, saturday_on_or_after, strict_day, week_end


def test_strict_day_column(spark):
    texts = ["2022-12-11", "2023-1-1", "12/11/2022", "2022-02-30", "2022-12-11 ", None, "20221211"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in frame.select(strict_day(F.col("t")).alias("d")).collect()]
    assert got == [dt.date(2022, 12, 11), None, None, None, None, None, None]


def test_python_days():
    assert as_day("2022-12-11") == dt.date(2022, 12, 11)
    assert as_day(dt.datetime(2022, 12, 11, 5)) == dt.date(2022, 12, 11)
    for bad in ("2023-1-1", "12/11/2022", 20221211):
        with pytest.raises(ValueError):
            as_day(bad)
    with pytest.raises(ValueError):
        check_window("2022-12-17", "2022-12-11")
    assert check_window("2022-12-11", "2022-12-11") == (dt.date(2022, 12, 11),) * 2


def test_weeks_end_on_saturday(spark):
    days = [dt.date(2022, 12, 4) + dt.timedelta(days=i) for i in range(14)]
    frame = spark.createDataFrame([(d,) for d in days], "d date")
    ends = [r.e for r in frame.select(week_end(F.col("d")).alias("e")).collect()]
    assert ends == [dt.date(2022, 12, 10)] * 7 + [dt.date(2022, 12, 17)] * 7
    assert [saturday_on_or_after(d) for d in days] == ends
