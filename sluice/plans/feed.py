"""Sensor feed jobs: ingest, validation, per-sensor totals and running aggregates.

The feed is raw ``id,ts,vc`` lines with an arrival sequence ``line_id``.
Every job parses lines with the same strict rules (see
:mod:`sluice.functions.readings`) and orders a sensor's readings by
``line_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.readings import reading_json, reading_record_text
from sluice.operators.readings import rejected_lines, validation_counts, with_parsed
from sluice.operators.rolling import (
    DEFAULT_BLOCK_ROWS,
    PreviousMax,
    RunningFirst,
    RunningMax,
    RunningMaxBy,
    RunningSum,
    running,
)
from sluice.plans.common import feed_readings, output_dir
from sluice.sinks.files import write_json_lines, write_labelled_text
from sluice.sources.tables import read_table


def sensor_feed_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       ) -> DataFrame:
    """Parse the feed into a typed readings table and quarantine the rest.

    Lines are read with the declared schema and checked one by one.  Valid
    lines land in ``<out>/table=readings`` and rejected lines, with their raw
    text and reason, in ``<out>/table=quarantine``.  Each table is written from
    its own pass over the feed: one write into both would sort every task's
    lines by table, and hold them for that.  Each run
    writes a new folder (the write fails rather than add to an existing
    one), so a rerun on the same input gives the same tables and never
    duplicates rows.  Returns the readings table.
    """
    out = output_dir(spark, "sensor_feed_ingest", out_dir)
    parsed = with_parsed(read_table(spark, data_dir, "sensor_feed"))
    ok = F.col("reason").isNull()
    rows = parsed.select("line_id", "file_name", "line_no", "id", "ts", "vc",
                         F.when(~ok, F.col("value")).alias("value"), "reason")
    rows.where(ok).write.mode("errorifexists").parquet(f"{out}/table=readings")
    rows.where(~ok).write.mode("errorifexists").parquet(f"{out}/table=quarantine")
    return _ingested(spark, out, "readings").select(
        "line_id", "file_name", "line_no", "id", "ts", "vc")


def _ingested(spark: SparkSession, ingest_dir: str, table: str) -> DataFrame:
    """One table of an ingest folder; without any line of its kind it is empty."""
    schema = ("line_id long, file_name string, line_no int, id string, ts long, vc int, "
              "value string, reason string, `table` string")
    return spark.read.schema(schema).parquet(ingest_dir).where(F.col("table") == table)


def quarantine_of(spark: SparkSession, ingest_dir: str) -> DataFrame:
    """The rejected lines written by :func:`sensor_feed_ingest`."""
    return _ingested(spark, ingest_dir, "quarantine").select(
        "line_id", "file_name", "line_no", "value", "reason")


def sensor_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line that fails strict parsing, with the first reason it fails."""
    return rejected_lines(read_table(spark, data_dir, "sensor_feed"), keep=["line_id"])


def sensor_feed_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per status: valid, missing_field, bad_ts and bad_vc (0 when none)."""
    return validation_counts(read_table(spark, data_dir, "sensor_feed"))


def sensor_feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: lines, valid lines, arrival span and largest line number."""
    parsed = with_parsed(read_table(spark, data_dir, "sensor_feed"))
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reason").isNull()).alias("n_valid"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.max("line_no").alias("max_line_no"))


def sensor_vc_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor id: number of valid readings and the 64-bit sum of their levels."""
    return feed_readings(spark, data_dir, keep=[]).groupBy("id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.sum("vc").cast("bigint").alias("sum_vc"))


def readings_final_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state of the running aggregates per sensor.

    Count, sum and maximum of the level, the first reading's timestamp and the
    latest reading, all in one grouped aggregate: ``min_by``/``max_by`` on
    ``line_id`` pick the first and latest readings.  Every buffer is
    fixed-width, so Spark uses hash aggregation, and every aggregate is
    combined per partition before the shuffle, so a hot sensor costs one
    partial row per partition.
    """
    r = feed_readings(spark, data_dir)
    return r.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.sum("vc").cast("bigint").alias("sum_vc"),
        F.max("vc").alias("max_vc"),
        F.min_by("ts", "line_id").alias("first_ts"),
        F.max("line_id").alias("last_line_id"),
        F.max_by("ts", "line_id").alias("last_ts"),
        F.max_by("vc", "line_id").alias("last_vc"))


def readings_dedupe_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct reading once, at its first arrival, with its number of copies."""
    return feed_readings(spark, data_dir).groupBy("id", "ts", "vc").agg(
        F.min("line_id").alias("line_id"), F.count(F.lit(1)).alias("copies"))


def approx_distinct_sensors(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct sensor ids among valid readings (HyperLogLog++)."""
    return feed_readings(spark, data_dir, keep=[]).agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("n_sensors"))


def readings_out_of_order(spark: SparkSession, data_dir: str,
                          block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Readings older than an earlier reading of the same sensor, with the lag."""
    r = running(feed_readings(spark, data_dir), ["id"], ["line_id"],
                {"max_prev_ts": PreviousMax("ts")}, block_rows=block_rows)
    return (r.where(F.col("ts") < F.col("max_prev_ts"))
            .select("line_id", "id", "ts", "max_prev_ts",
                    (F.col("max_prev_ts") - F.col("ts")).alias("lag_ms")))


def readings_running_sum(spark: SparkSession, data_dir: str,
                         block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Running 64-bit sum of the level per sensor, one row per reading."""
    r = running(feed_readings(spark, data_dir), ["id"], ["line_id"],
                {"sum_vc": RunningSum("vc")}, block_rows=block_rows)
    return r.select("line_id", "id", "vc", F.col("sum_vc").cast("bigint"))


def readings_running_sum_by_range(spark: SparkSession, data_dir: str,
                                  block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Running level sum per sensor over all landing files, with the file of each reading.

    The arrival order is cut into ranges of ``block_rows`` lines, whatever files they came
    in, and each range takes on the sums of those before it.
    """
    r = running(feed_readings(spark, data_dir, keep=["line_id", "file_name"]), ["id"], ["line_id"],
                {"sum_vc": RunningSum("vc")}, block_rows=block_rows)
    return r.select("line_id", "file_name", "id", "vc", F.col("sum_vc").cast("bigint"))


def readings_running_max(spark: SparkSession, data_dir: str,
                         block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Running maximum level per sensor; ``ts`` stays that of the sensor's first reading."""
    r = running(feed_readings(spark, data_dir), ["id"], ["line_id"],
                {"first_ts": RunningFirst("ts"), "max_vc": RunningMax("vc")},
                block_rows=block_rows)
    return r.select("line_id", "id", F.col("first_ts").alias("ts"), F.col("max_vc").alias("vc"))


def _running_max_by(spark: SparkSession, data_dir: str, tie: str, block_rows: int) -> DataFrame:
    r = running(feed_readings(spark, data_dir), ["id"], ["line_id"],
                {"best": RunningMaxBy("vc", "line_id", ["line_id", "ts"], tie=tie, packed=True)},
                block_rows=block_rows)
    return r.select("line_id", "id", F.col("best.line_id").alias("src_line_id"),
                    F.col("best.ts").alias("ts"), F.col("best.v").alias("vc"))


def readings_running_max_by_first(spark: SparkSession, data_dir: str,
                                  block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """At every reading, the sensor's reading with the largest level so far; earliest wins a tie."""
    return _running_max_by(spark, data_dir, "first", block_rows)


def readings_running_max_by_last(spark: SparkSession, data_dir: str,
                                 block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """At every reading, the sensor's reading with the largest level so far; latest wins a tie."""
    return _running_max_by(spark, data_dir, "last", block_rows)


def readings_running_reduce(spark: SparkSession, data_dir: str,
                            block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Left fold per sensor keeping the first reading's ``ts`` and summing ``vc`` (64-bit)."""
    r = running(feed_readings(spark, data_dir), ["id"], ["line_id"],
                {"first_ts": RunningFirst("ts"), "sum_vc": RunningSum("vc")},
                block_rows=block_rows)
    return r.select("line_id", "id", F.col("first_ts").alias("ts"),
                    F.col("sum_vc").cast("bigint").alias("vc"))


def readings_json_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         ) -> DataFrame:
    """Every valid reading as compact JSON, written as JSON-lines files to a folder."""
    out = output_dir(spark, "readings_json_export", out_dir)
    rows = feed_readings(spark, data_dir).select("line_id", reading_json().alias("json"))
    write_json_lines(rows, "json", out)
    return rows


def readings_print_text(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        label: str = "sensor") -> DataFrame:
    """Every valid reading as ``WaterSensor(...)`` text, written with a task prefix."""
    out = output_dir(spark, "readings_print_text", out_dir)
    rows = feed_readings(spark, data_dir).select("line_id", reading_record_text().alias("record"))
    write_labelled_text(rows, "record", out, label=label)
    return rows
