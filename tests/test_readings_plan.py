"""Parsing the feed costs one split per line, whatever is asked of the readings."""

from pyspark.sql import functions as F

from sluice.operators.readings import valid_readings


def test_each_line_is_split_once(spark):
    # Lines made up for the test: two valid ones, a header, a short line and bad numbers.
    lines = ["a,1,2", ",5,-6,x", "id,ts,vc", "a,1", "a, 1,2", "a,1,99999999999", None]
    readings = valid_readings(spark.createDataFrame(list(enumerate(lines)), "line_id long, value string"), keep=["line_id"])
    found = readings.where(F.col("vc") < 100)
    assert sorted(map(tuple, found.collect())) == [(0, "a", 1, 2), (1, "", 5, -6)]
    assert found._jdf.queryExecution().executedPlan().toString().count("split(") == 1
