"""Message topic delivery: records in the message sink's column layout.

A record has a nullable binary ``key`` and a ``value``; here the key is null
and the value is the reading's JSON.  :func:`publish` writes a stream to a
Kafka topic through Spark's Kafka sink (the connector package must be on the
classpath); :func:`topic_records` builds the records, so the same frame can
go to any sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def topic_records(df: DataFrame, value: Column, topic: str, keep: list[str] | None = None,
                  ) -> DataFrame:
    """Rows as unkeyed topic records: the kept columns, ``key`` (null), ``value``, ``topic``."""
    keep = list(keep or [])
    return df.select(*keep, F.lit(None).cast("binary").alias("key"), value.alias("value"),
                     F.lit(topic).alias("topic"))


def publish(records: DataFrame, bootstrap_servers: str, checkpoint: str,
            trigger_available_now: bool = False) -> StreamingQuery:
    """Start a stream writing ``key``/``value``/``topic`` records to Kafka."""
    writer = (records.select("key", "value", "topic").writeStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("checkpointLocation", checkpoint))
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
