"""Jobs over plain line feeds: integer parsing and filtering, merging feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.numbers import strict_int
from sluice.operators.merge import connect_map, union_all
from sluice.plans.common import output_dir
from sluice.sinks.files import write_labelled_text
from sluice.sources.tables import read_table


def number_lines_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       ) -> DataFrame:
    """Each line with its strict 32-bit integer value, or null; rejects written apart.

    Lines that do not parse are written to ``<out>/rejects``.
    """
    out = output_dir(spark, "number_lines_parse", out_dir)
    parsed = read_table(spark, data_dir, "number_lines").select(
        "line_id", "value", strict_int("value").alias("n"))
    parsed.where(F.col("n").isNull()).select("line_id", "value").write.mode(
        "errorifexists").parquet(f"{out}/rejects")
    return parsed


def even_numbers_filter_print(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              ) -> DataFrame:
    """Lines holding an even strict integer, unchanged, also written as text lines."""
    out = output_dir(spark, "even_numbers_filter_print", out_dir)
    n = strict_int("value")
    kept = read_table(spark, data_dir, "number_lines").where(
        n.isNotNull() & (n % 2 == 0)).select("line_id", "value")
    write_labelled_text(kept, "value", out, label="even")
    return kept


def connect_strings_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines suffixed with ``-`` merged with sensor levels suffixed with ``+``."""
    return connect_map(
        read_table(spark, data_dir, "word_lines"), lambda d: F.concat(d["value"], F.lit("-")),
        read_table(spark, data_dir, "sensor_rows"),
        lambda d: F.concat(d["vc"].cast("string"), F.lit("+")))


def union_three_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines of three feeds in one output, labelled by feed, duplicates kept."""
    feeds = ("sensor_feed", "word_lines", "number_lines")
    return union_all(*[read_table(spark, data_dir, t).select(F.lit(t).alias("feed"), "value")
                       for t in feeds])
