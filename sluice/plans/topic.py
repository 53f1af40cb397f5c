"""Jobs over the sensor topic: printing values, ingesting readings, finding retries,
running maxima and the latest reading per sensor.

Records are ordered by offset within a topic partition.  A sensor's keyed
records stay in one partition but unkeyed ones spread over partitions, so
jobs that need one order per sensor use the producer timestamp, then
partition and offset.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.readings import reading_json
from sluice.operators.readings import with_parsed
from sluice.operators.rolling import (
    DEFAULT_BLOCK_ROWS,
    PreviousValue,
    RunningFirst,
    RunningMax,
    running,
)
from sluice.plans.common import output_dir
from sluice.plans.streams import drain
from sluice.sinks.files import task_prefix
from sluice.sinks.kv import KeyValueClient, deliver_set
from sluice.sources.tables import read_or_empty, read_table, read_table_stream
from sluice.sources.topic import decoded_value, read_topic
from sluice.streaming.jobs import batch_outputs, read_store, start_batches, start_latest_store

# Arrival order of a sensor's records across topic partitions.
TOPIC_ORDER = ["timestamp", "partition", "offset"]


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def topic_readings(records: DataFrame) -> DataFrame:
    """Records whose value parses as a reading, with ``id, ts, vc`` and ``reason``.

    Null values are dropped; values that do not parse keep ``reason``.
    """
    r = records.where(F.col("value").isNotNull()).select(
        "partition", "offset", "timestamp", decoded_value().alias("text"))
    return with_parsed(r, "text")


def topic_stream(spark: SparkSession, data_dir: str, bootstrap_servers: str | None = None,
                 topic: str = "sensor", group_id_prefix: str = "sluice") -> DataFrame:
    """The sensor topic as a stream: a Kafka subscription from the latest offsets
    when brokers are given, otherwise the records kept in the ``topic_records`` table."""
    if bootstrap_servers:
        return read_topic(spark, bootstrap_servers, topic, group_id_prefix)
    return read_table_stream(spark, data_dir, "topic_records")


def start_value_print(records: DataFrame, out_dir: str, checkpoint: str, label: str = "topic",
                      available_now: bool = False) -> StreamingQuery:
    """Write each record's value as a labelled line, and with partition and offset to ``<out>/table``.

    Runs until it is stopped, or until the records there are have been read. The checkpoint
    holds the offsets, so a new start goes on after the last record.
    """
    rows = records.select("partition", "offset", decoded_value().alias("value"))
    return start_batches(rows, checkpoint, available_now, batch_outputs({"table": lambda b: b}, out_dir, text={
        "text": lambda b: b.where(F.col("value").isNotNull()).select(
            F.concat(task_prefix(label), F.col("value")).alias("value"))}))


def start_topic_ingest(records: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append each record's reading to ``<out>/readings`` and what does not parse to ``<out>/quarantine``.

    Both are written under the batch's number, so every offset lands exactly once across
    restarts. Runs like :func:`start_value_print`.
    """
    ok = F.col("reason").isNull()
    return start_batches(topic_readings(records), checkpoint, available_now, batch_outputs({
        "readings": lambda b: b.where(ok).select("partition", "offset", "timestamp", "id", "ts", "vc"),
        "quarantine": lambda b: b.where(~ok).select("partition", "offset", "text", "reason")}, out_dir))


def topic_value_print(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      label: str = "topic", bootstrap_servers: str | None = None) -> DataFrame:
    """Each record's value as text, with what has arrived so far read once."""
    out = output_dir(spark, "topic_value_print", out_dir)
    drain(start_value_print(topic_stream(spark, data_dir, bootstrap_servers), out, f"{out}/_checkpoint", label, True))
    return read_or_empty(spark, f"{out}/table", "partition int, offset bigint, value string, batch_id bigint").drop("batch_id")


def topic_readings_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          bootstrap_servers: str | None = None) -> DataFrame:
    """Topic values parsed strictly into readings, with what has arrived so far read once."""
    out = output_dir(spark, "topic_readings_ingest", out_dir)
    drain(start_topic_ingest(topic_stream(spark, data_dir, bootstrap_servers), out, f"{out}/_checkpoint", True))
    at = "timestamp" if bootstrap_servers else "timestamp_ntz"
    return read_or_empty(spark, f"{out}/readings", f"partition int, offset bigint, timestamp {at}, id string, "
                         "ts bigint, vc int, batch_id bigint").drop("batch_id")


def topic_retry_duplicates(spark: SparkSession, data_dir: str,
                           block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Records repeating the key and value of the previous offset in their partition.

    The previous record is found with a blocked scan over offsets, so a
    large topic partition is split over many tasks.
    """
    rec = _records(spark, data_dir).select(
        "partition", "offset", F.struct("offset", "key", "value").alias("rec"))
    r = running(rec, ["partition"], ["offset"], {"prev": PreviousValue("rec")},
                block_rows=block_rows)
    same = (F.col("prev").isNotNull()
            & F.col("rec.key").eqNullSafe(F.col("prev.key"))
            & F.col("rec.value").eqNullSafe(F.col("prev.value")))
    return r.where(same).select("partition", "offset", F.col("prev.offset").alias("prev_offset"))


def topic_readings_running_max(spark: SparkSession, data_dir: str,
                               block_seconds: int = 600) -> DataFrame:
    """Running maximum level per sensor over the topic's readings, in arrival order.

    Like the feed's running maximum, ``ts`` stays that of the sensor's first
    reading.  The order starts with producer time, so blocks are spans of
    ``block_seconds`` of it: the most one task scans is one sensor's
    records within one span.
    """
    r = topic_readings(_records(spark, data_dir)).where(F.col("reason").isNull())
    # From the fields of the time itself: a session's time zone may run backwards in spring or autumn.
    at = F.col("timestamp")
    seconds = F.unix_date(F.to_date(at)) * F.lit(86400) + F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)
    block = F.floor(seconds / F.lit(block_seconds))
    out = running(r, ["id"], TOPIC_ORDER,
                  {"first_ts": RunningFirst("ts"), "max_vc": RunningMax("vc")}, block=block)
    return out.select("partition", "offset", "id", F.col("first_ts").alias("ts"),
                      F.col("max_vc").alias("vc"))


def topic_latest_to_kv(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       client: Callable[[], KeyValueClient] | None = None) -> DataFrame:
    """Stream the topic's readings into a key-value store: each sensor's latest reading as JSON.

    The store is kept below ``out_dir``; ``client`` also sends it to an
    external one. Returns what the store holds at the end.
    """
    out = output_dir(spark, "topic_latest_to_kv", out_dir)
    latest = {"key": "id", "order": "at", "values": ["ts", "vc"]}
    readings = (topic_readings(topic_stream(spark, data_dir)).where(F.col("reason").isNull())
                .select("id", F.struct(*TOPIC_ORDER).alias("at"), "ts", "vc"))

    def render(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("id").alias("key"), reading_json().alias("value"))

    drain(start_latest_store(readings, out, f"{out}/_checkpoint", **latest, available_now=True,
                             deliver=(lambda rows: deliver_set(render(rows), client)) if client else None))
    return render(read_store(spark, out, **latest))


def topic_partition_audit(spark: SparkSession, data_dir: str,
                          block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Audit each topic partition: records, offset span, keyed and null values,
    values that parse as readings, and producer retries.

    Retries are records repeating the key and value of the previous offset
    (see :func:`topic_retry_duplicates`); everything else is one grouped
    aggregate per partition, combined per task before the shuffle.
    """
    rec = _records(spark, data_dir)
    parsed = with_parsed(rec.select("partition", "offset", "key", "value", decoded_value().alias("text")), "text")
    per_partition = parsed.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_if(F.col("key").isNotNull()).alias("n_keyed"),
        F.count_if(F.col("value").isNull()).alias("n_null_values"),
        F.count_if(F.col("value").isNotNull() & F.col("reason").isNull()).alias("n_readings"))
    retries = (topic_retry_duplicates(spark, data_dir, block_rows).groupBy("partition")
               .agg(F.count(F.lit(1)).alias("n_retries")))
    return per_partition.join(retries, "partition", "left").select(
        "partition", "n_records", "first_offset", "last_offset", "n_keyed", "n_null_values",
        "n_readings", F.coalesce(F.col("n_retries"), F.lit(0)).cast("bigint").alias("n_retries"))
