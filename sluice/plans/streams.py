"""Stream jobs over the landing tables, run until the input is drained.

Each job streams the files of an input table (``<folder>/<table>.parquet``)
with the table's declared schema, runs the stream job from
:mod:`sluice.streaming.jobs` with ``availableNow`` so it processes what has
landed and stops, and returns what the job wrote.  Pointed at a folder that
keeps receiving files, the same ``start_*`` functions run continuously and
resume from their checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sluice.plans.common import output_dir
from sluice.sources.tables import DEFAULT_FILES_PER_TRIGGER, read_or_empty, read_table_stream
from sluice.streaming import jobs
from sluice.streaming.folds import CountFold


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream failed: {err}")


def _dirs(spark: SparkSession, job: str, out_dir: str | None) -> tuple[str, str]:
    out = output_dir(spark, job, out_dir)
    return out, f"{out}/_checkpoint"


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a stream has written so far: no rows before anything has landed."""
    return read_or_empty(spark, path, f"{schema}, batch_id bigint").drop("batch_id")


def sensor_feed_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Stream landed feed files into the readings table, quarantining rejects."""
    out, ck = _dirs(spark, "sensor_feed_stream_ingest", out_dir)
    lines = read_table_stream(spark, data_dir, "sensor_feed", max_files_per_trigger)
    drain(jobs.start_ingest(lines, out, ck, available_now=True))
    return _read_batches(spark, f"{out}/readings", "line_id bigint, file_name string, line_no int, id string, ts bigint, vc int")


def readings_running_sum_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Running level sum per sensor over the feed stream, appended to a table."""
    out, ck = _dirs(spark, "readings_running_sum_stream", out_dir)
    lines = read_table_stream(spark, data_dir, "sensor_feed", max_files_per_trigger)
    drain(jobs.start_running_sum(lines, out, ck, available_now=True))
    return _read_batches(spark, f"{out}/table", "line_id bigint, id string, vc int, sum_vc bigint")


def readings_running_reduce_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                   max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Feed read once as a stream, folded per sensor (first ts, level sum), every step printed."""
    out, ck = _dirs(spark, "readings_running_reduce_stream", out_dir)
    lines = read_table_stream(spark, data_dir, "sensor_feed", max_files_per_trigger)
    drain(jobs.start_running_reduce(lines, out, ck, available_now=True))
    return _read_batches(spark, f"{out}/table", "line_id bigint, id string, ts bigint, vc bigint")


def readings_max_fan_out_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Running max, max-by earliest and max-by latest per sensor from one parse and one state."""
    out, ck = _dirs(spark, "readings_max_fan_out_stream", out_dir)
    lines = read_table_stream(spark, data_dir, "sensor_feed", max_files_per_trigger)
    drain(jobs.start_max_fan_out(lines, out, ck, available_now=True))
    return _read_batches(spark, f"{out}/table",
                         "branch string, line_id bigint, id string, src_line_id bigint, ts bigint, vc int")


def _word_counts(spark: SparkSession, data_dir: str, job: str, out_dir: str | None,
                 max_files_per_trigger: int | None, fold=None) -> DataFrame:
    out, ck = _dirs(spark, job, out_dir)
    lines = read_table_stream(spark, data_dir, "word_lines", max_files_per_trigger)
    drain(jobs.start_word_counts(lines, out, ck, available_now=True, fold=fold))
    return _read_batches(spark, f"{out}/table", "line_id bigint, pos int, word string, cnt bigint")


def word_count_bounded_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Text files read once as a stream: each word's running count at every occurrence."""
    return _word_counts(spark, data_dir, "word_count_bounded_stream", out_dir,
                        max_files_per_trigger)


def word_count_unbounded_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """The watched-folder word count, drained once; it resumes from its checkpoint."""
    return _word_counts(spark, data_dir, "word_count_unbounded_stream", out_dir,
                        max_files_per_trigger)


def word_count_keyed_state(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Running word counts from an explicit per-word state function starting at zero."""
    return _word_counts(spark, data_dir, "word_count_keyed_state", out_dir,
                        max_files_per_trigger, fold=CountFold())
