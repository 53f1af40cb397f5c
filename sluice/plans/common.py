"""Pieces shared by the jobs: reading the feed and choosing output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators.readings import valid_readings
from sluice.session import job_dir
from sluice.sources.tables import read_table


def feed_readings(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Valid readings of the sensor feed with the kept feed columns (default ``line_id``)."""
    keep = ["line_id"] if keep is None else keep
    return valid_readings(read_table(spark, data_dir, "sensor_feed"), keep=keep)


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else job_dir(spark, job)
