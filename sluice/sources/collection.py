"""Literal collections and generated readings.

:func:`from_values` turns a list of literal values into a typed input that
keeps the list order in a ``seq`` column.  :func:`generated_readings` makes
readings from a seed with built-in expressions over ``spark.range``: rows
are computed on the executors, any partition count gives the same rows, and
a rerun gives the same rows again.  :func:`generated_readings_stream` does
the same over Spark's ``rate-micro-batch`` source for an endless feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def from_values(spark: SparkSession, values: list, type_name: str = "string") -> DataFrame:
    """``seq bigint, value <type>`` with ``seq`` the 0-based position in the list."""
    return spark.createDataFrame(list(enumerate(values)), f"seq bigint, value {type_name}")


def _reading_columns(seq: Column, seed: int, sensors: int, levels: int, start_ms: int,
                     step_ms: int) -> list[Column]:
    return [
        seq.alias("seq"),
        F.concat(F.lit("sensor"), F.pmod(F.xxhash64(F.lit(seed), seq), F.lit(sensors))
                 .cast("string")).alias("id"),
        (F.lit(start_ms) + seq * F.lit(step_ms)).cast("bigint").alias("ts"),
        F.pmod(F.xxhash64(F.lit(seed + 1), seq), F.lit(levels)).cast("int").alias("vc"),
    ]


def generated_readings(spark: SparkSession, n: int, seed: int = 0, sensors: int = 100,
                       levels: int = 1000, start_ms: int = 0, step_ms: int = 1000,
                       partitions: int | None = None) -> DataFrame:
    """``n`` readings: ids ``sensor0`` .. ``sensor<sensors-1>``, levels ``0`` .. ``levels-1``.

    Each value is a seeded hash of the row's sequence number, so it does not
    depend on which task computes it.
    """
    seqs = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
    return seqs.select(*_reading_columns(F.col("id"), seed, sensors, levels, start_ms, step_ms))


def generated_readings_stream(spark: SparkSession, rows_per_batch: int, seed: int = 0,
                              sensors: int = 100, levels: int = 1000, start_ms: int = 0,
                              step_ms: int = 1000) -> DataFrame:
    """An endless stream of generated readings, ``rows_per_batch`` per micro-batch."""
    rate = (spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", str(rows_per_batch)).load())
    return rate.select(*_reading_columns(F.col("value"), seed, sensors, levels, start_ms, step_ms))


def readings_for_lines(lines: DataFrame, seed: int = 0, partitions: int = 2, sensors: int = 100,
                       levels: int = 1000) -> DataFrame:
    """A generated reading for every feed line, made by ``partitions`` parallel tasks.

    Sensor and level are two separate hashes of seed and ``line_id``, so they depend on
    neither the partitions nor the rows' order; ``ts`` is when the line was received.
    """
    def drawn(what: str, choices: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(what), F.lit(seed), F.col("line_id")), F.lit(choices))

    at = F.col("received_at")
    # Fields of the time itself: the session's time zone has no part in it.
    minutes = (F.unix_date(F.to_date(at)).cast("bigint") * 24 + F.hour(at)) * 60 + F.minute(at)
    millis = F.floor(F.extract(F.lit("SECOND"), at) * 1000)
    return lines.select("line_id", "received_at").repartition(partitions, "line_id").select(
        "line_id", F.concat(F.lit("sensor"), drawn("id", sensors).cast("string")).alias("id"),
        (minutes * 60_000 + millis).alias("ts"), drawn("vc", levels).cast("int").alias("vc"))
