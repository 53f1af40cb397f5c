"""Stream jobs that keep one table per sensor: hourly levels and newest readings.

Both can run until they are stopped, start before anything has arrived, and go on where
they stopped. Their results do not depend on the order of arrival.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.readings import ORDER_TYPE, hour_of, newest_order, ordered_ts, ordered_vc, reading_json
from sluice.operators.readings import valid_readings
from sluice.sinks.index import deliver_documents
from sluice.sinks.kv import deliver_set
from sluice.sources.topic import decoded_value
from sluice.streaming.jobs import start_batches
from sluice.streaming.merged import MergedTable

#: A client factory for one micro-batch, given its number.
ClientOf = Callable[[int], Callable[[], object]]


def hourly_table(out_dir: str) -> MergedTable:
    return MergedTable(f"{out_dir}/hourly", {"id": "string", "hour": "bigint"}, {
        "n_readings": ("bigint", "sum"), "min_vc": ("int", "min"), "max_vc": ("int", "max"),
        "sum_vc": ("bigint", "sum"), "last": (ORDER_TYPE, "max")})


def start_hourly_levels(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the hourly levels of every sensor from a stream of feed lines.

    A reading counts once, however often it is sent and however late it arrives: the stream
    remembers all readings, spread over tasks by the whole reading, so that a busy sensor is
    no hot key.
    """
    readings = valid_readings(lines).dropDuplicates(["id", "ts", "vc"])
    table = hourly_table(out_dir)

    def run(batch: DataFrame, batch_id: int) -> None:
        table.add(batch.select("id", hour_of().alias("hour"), F.lit(1).alias("n_readings"), F.col("vc").alias("min_vc"),
                               F.col("vc").alias("max_vc"), F.col("vc").alias("sum_vc"),
                               newest_order().alias("last")), batch_id)

    return start_batches(readings, checkpoint, available_now, run)


def read_hourly_levels(table: DataFrame) -> DataFrame:
    """The hourly table as its readers see it: with the mean and the last level."""
    return table.select("id", "hour", "n_readings", "min_vc", "max_vc",
                        (F.col("sum_vc").cast("double") / F.col("n_readings")).alias("avg_vc"),
                        ordered_vc("last").alias("last_vc"))


def newest_table(out_dir: str) -> MergedTable:
    return MergedTable(f"{out_dir}/newest", {"id": "string"}, {"newest": (ORDER_TYPE, "max")})


def start_live_state(feed: DataFrame, records: DataFrame, out_dir: str, checkpoint: str,
                     values: ClientOf | None = None, documents: ClientOf | None = None, index: str = "sensor",
                     flush_actions: int = 1000, available_now: bool = False) -> StreamingQuery:
    """Keep every sensor's newest reading from landing files and topic records together.

    One query reads both streams, so one checkpoint holds the progress of both. After each
    micro-batch, the newest readings of the sensors it touched go to the key-value store
    (one entry each) and to the document index (in bulk). They are taken from the table
    kept here, so a reading that arrives late never replaces a newer one in either store.
    """
    lines = feed.select("value").union(records.where("value is not null").select(decoded_value()))
    table = newest_table(out_dir)

    def run(batch: DataFrame, batch_id: int) -> None:
        table.add(batch.select("id", newest_order().alias("newest")), batch_id)
        held = table.read_touched(batch.sparkSession, batch_id).select(
            "id", ordered_ts("newest").alias("ts"), ordered_vc("newest").alias("vc")).select(
            F.col("id").alias("key"), reading_json().alias("value"))
        if values:
            deliver_set(held, values(batch_id))
        if documents:
            deliver_documents(held.select(F.lit(index).alias("index"), F.col("key").alias("doc_id"),
                                          F.col("value").alias("source")), documents(batch_id), flush_actions)

    return start_batches(valid_readings(lines), checkpoint, available_now, run)
