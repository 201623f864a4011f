"""Files in two formats read as one table."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from cohortkit.sources.formats import FileFormat, read_formats

PARTITION = [T.StructField("src", T.StringType()), T.StructField("dt", T.DateType())]
NOW = T.StructType([T.StructField("n", T.LongType()), T.StructField("price", T.DecimalType(6, 2)), T.StructField("note", T.StringType()), *PARTITION])
OLD = T.StructType([T.StructField("n", T.StringType()), T.StructField("price", T.StringType()), *PARTITION])
FORMATS = [FileFormat(OLD, last="2022-12-31"), FileFormat(NOW, first="2023-01-01")]
OLD_DAY, NEW_DAY = dt.date(2022, 12, 31), dt.date(2023, 1, 1)


def store(spark, root, old):
    spark.createDataFrame([(*row, "007", OLD_DAY) for row in old], OLD).write.partitionBy("src", "dt").parquet(root)
    new = spark.createDataFrame([(3, Decimal("2.50"), "x", "007", NEW_DAY)], NOW)
    new.write.mode("append").partitionBy("src", "dt").parquet(root)


def test_both_formats_come_in_one_schema(spark, scratch):
    store(spark, scratch, [("12", "-1.5"), (None, None), ("12", "-1.5")])
    table = read_formats(spark, scratch, FORMATS, NOW)
    assert [f.dataType for f in table.schema] == [f.dataType for f in NOW]
    twelve = (12, Decimal("-1.50"), None, "007", OLD_DAY)
    want = [twelve, twelve, (None, None, None, "007", OLD_DAY), (3, Decimal("2.50"), "x", "007", NEW_DAY)]
    assert sorted(map(repr, map(tuple, table.collect()))) == sorted(map(repr, want))


@pytest.mark.parametrize("row, column", [(("12x", "1"), "n"), (("1.5", "1"), "n"), (("1", "1.005"), "price"), (("1", "12345.00"), "price"), (("", "1"), "n")])
def test_values_that_do_not_fit_stop_the_read(spark, scratch, row, column):
    store(spark, scratch, [("1", "1"), row])
    with pytest.raises(Exception, match=f"column '{column}' holds a value"):
        read_formats(spark, scratch, FORMATS, NOW).collect()


def test_ranges_must_not_overlap(spark, scratch):
    with pytest.raises(ValueError):
        read_formats(spark, scratch, [FileFormat(OLD, last="2023-01-01"), FileFormat(NOW, first="2023-01-01")], NOW)
    with pytest.raises(ValueError):
        FileFormat(OLD, last="12/31/2022")
