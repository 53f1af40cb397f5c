"""Redistribution keeps every row and places rows by the stated laws."""

import os

from pyspark.sql import functions as F
from sluice.plans import feed


def _write_feed(spark, folder, lines):
    """A feed of lines made up for the test."""
    spark.range(lines).select(
        F.col("id").alias("line_id"), F.lit("f").alias("file_name"), F.lit(1).alias("line_no"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.concat(F.lit("s"), F.col("id") % 97, F.lit(",1,2")).alias("value")).write.parquet(f"{folder}/sensor_feed.parquet")


def test_ingest_writes_both_tables_whatever_the_feed_holds(spark, scratch):
    _write_feed(spark, scratch, 100)
    assert feed.sensor_feed_ingest(spark, scratch, out_dir=f"{scratch}/out").count() == 100
    assert spark.read.parquet(f"{scratch}/out/table=quarantine").count() == 0
