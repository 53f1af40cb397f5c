"""Declared schemas of the input tables and their readers.

Every table is read with its schema spelled out, never inferred, so a job
fails loudly when its input changes shape and Spark can prune columns and push
filters into the Parquet scan.  A table lives at ``<folder>/<name>.parquet``,
which may be one file or a folder of part files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    # Raw reading lines from landing files; line_id is the arrival sequence.
    "sensor_feed": "line_id bigint, file_name string, line_no int, "
                   "received_at timestamp_ntz, value string",
    # Free-text lines from landing text files.
    "word_lines": "line_id bigint, file_name string, line_no int, value string",
    # Records of the message topic, in the message source's column layout.
    "topic_records": "key binary, value binary, topic string, partition int, "
                     "offset bigint, timestamp timestamp_ntz, timestampType int",
    # Current contents of the key-value store of latest readings.
    "kv_snapshot": "key string, value string, written_at timestamp_ntz",
    # Rows of the relational table fed by at-least-once inserts.
    "sensor_rows": "id string, ts bigint, vc int",
    # Lines that should each hold one integer.
    "number_lines": "line_id bigint, value string",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_stream_path(folder: str, name: str) -> str:
    """Path for reading a table with Spark's file stream source.

    The file stream source needs a folder or a glob, not a single file; the
    one-character class matches ``<name>.parquet`` whether it is a file or a
    folder of part files, and nothing else.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_or_empty(spark: SparkSession, path: str, schema: str, kind: str = "parquet") -> DataFrame:
    """The files at the path, or no rows while nothing has been written there."""
    try:
        return spark.read.schema(schema).format(kind).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# Files per micro-batch when a stream job does not say.  A backlog is then
# taken in bounded batches, so the rows of one key in one batch (which
# per-key stream state holds in one task) stay bounded too.
DEFAULT_FILES_PER_TRIGGER = 64

# Files that land late may carry an old time of change (copies keep theirs).
# Spark would skip those more than a week older than the newest file.
ANY_FILE_AGE = "36500d"


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
                      ) -> DataFrame:
    """Read one input table as a stream of its files, with its declared schema.

    At most ``max_files_per_trigger`` files go into one micro-batch (``None``
    for no limit).
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_stream_path(folder, name))
