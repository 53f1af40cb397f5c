"""Message topic source: records with Kafka's columns, decoded and parsed.

:func:`read_topic` subscribes to a Kafka topic through Spark's Kafka source
(the connector package must be on the classpath).  Every other function here
works on any DataFrame with the same columns (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``), batch or
stream, so records kept in a table are processed exactly like live ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str, group_id_prefix: str,
               starting_offsets: str = "latest",
               max_offsets_per_trigger: int | None = 10_000_000) -> DataFrame:
    """Subscribe to ``topic`` from the given offsets; no event-time watermark is set.

    Offsets are tracked in the query's checkpoint, so a restarted query
    resumes where it stopped; ``group_id_prefix`` names the consumer group.
    A backlog is read in micro-batches of at most ``max_offsets_per_trigger``
    records.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("groupIdPrefix", group_id_prefix))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def decoded_value(value: str | Column = "value") -> Column:
    """Value bytes as UTF-8 text, each invalid byte sequence replaced by U+FFFD; null stays null."""
    c = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(c.cast("string"))
