"""Text-file sources: one record per line, read once or watched as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources.tables import ANY_FILE_AGE


def read_text_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Lines of the text files under ``path`` as ``value string``, plus the file.

    Lines end at ``line_sep`` only, so a carriage return before it stays
    part of the line.  ``file_name`` comes from Spark's file metadata column,
    so a job can tell which landing file a line came from without reading
    anything twice.  Large files are split between tasks at line boundaries.
    """
    return (spark.read.option("lineSep", line_sep).text(path)
            .select("value", F.col("_metadata.file_path").alias("file_name")))


def read_text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     ) -> DataFrame:
    """Watch a folder for new text files and stream their lines.

    Each micro-batch takes newly landed files; with a checkpoint the query
    resumes after a stop without re-reading or skipping files.  Use
    ``trigger(availableNow=True)`` to read what is there once and stop.
    """
    reader = spark.readStream.format("text").option("maxFileAge", ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select("value", F.col("_metadata.file_path").alias("file_name"))


def numbered_lines(files: DataFrame) -> DataFrame:
    """Lines of whole-file rows with their file and 1-based line number.

    ``files`` has one row per file (``value`` the whole text, ``file_name``),
    as read with ``wholetext``.  Lines end at ``\n``; a final line break
    ends the last line rather than starting an empty one, as with Spark's
    line reader.
    """
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    return files.select("file_name", F.posexplode(F.split(body, "\n", -1)).alias("pos", "value")) \
        .select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "value")


def read_numbered_text_stream(spark: SparkSession, path: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch a folder of text files and stream ``file_name, line_no, value``.

    Each file is read whole, so a line keeps its position, which gives raw
    text an order for running counts: files in arrival order, then line
    number.  Landing files must fit in a task's memory; a feed of large files
    should carry a sequence field instead.
    """
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .option("maxFileAge", ANY_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(path).select("value", F.col("_metadata.file_path").alias("file_name"))
    return numbered_lines(files)
