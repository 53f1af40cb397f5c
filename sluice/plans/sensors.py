"""Jobs that describe sensors: hourly levels, newest readings, high water, outliers, full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.levels import ALARM_LEVEL, OUTLIER_FACTOR, high_water_episodes, high_water_timeline, level_outliers
from sluice.operators.readings import valid_readings
from sluice.operators.registry import sensor_register, silence_report
from sluice.plans.common import feed_readings, output_dir
from sluice.plans.streams import drain
from sluice.sinks.requests import FileRequests, stored_documents, stored_values
from sluice.sinks.versions import VersionedTable
from sluice.sources.collection import readings_for_lines
from sluice.sources.tables import DEFAULT_FILES_PER_TRIGGER, read_table, read_table_stream
from sluice.sources.topic import decoded_value
from sluice.streaming.sensors import hourly_table, read_hourly_levels, start_hourly_levels, start_live_state


def sensor_hourly_levels(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Hourly water levels per sensor, kept by a stream; late readings correct their own hour.

    Processes what has landed and returns the table. Called again with the same ``out_dir``,
    it takes up what has landed since.
    """
    out = output_dir(spark, "sensor_hourly_levels", out_dir)
    lines = read_table_stream(spark, data_dir, "sensor_feed", max_files_per_trigger)
    drain(start_hourly_levels(lines, out, f"{out}/_checkpoint", available_now=True))
    return read_hourly_levels(hourly_table(out).read(spark))


def sensor_live_state(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Every sensor's newest reading from landing files and topic, as two stores hold it.

    The stores are files of requests below the output folder; ``start_live_state`` takes
    clients of real ones. Returns store (``kv`` or ``index``), key and value.
    """
    out = output_dir(spark, "sensor_live_state", out_dir)
    stores = f"{out}/stores"
    feed, records = (read_table_stream(spark, data_dir, name, max_files_per_trigger)
                     for name in ("sensor_feed", "topic_records"))

    def client(batch_id: int) -> FileRequests:
        return FileRequests(stores, batch_id)

    drain(start_live_state(feed, records, out, f"{out}/_checkpoint", client, client, available_now=True))
    values = stored_values(spark, stores).selectExpr("'kv' as store", "key", "value")
    return values.union(stored_documents(spark, stores).selectExpr("'index'", "doc_id", "source"))


def sensor_high_water_episodes(spark: SparkSession, data_dir: str, alarm: int = ALARM_LEVEL) -> DataFrame:
    """When each sensor's level reached the alarm mark, how high it rose and when it cleared."""
    return high_water_episodes(feed_readings(spark, data_dir, keep=[]), alarm)


def network_high_water_timeline(spark: SparkSession, data_dir: str, alarm: int = ALARM_LEVEL) -> DataFrame:
    """How many sensors stood at high water at the same time, at every moment."""
    return high_water_timeline(feed_readings(spark, data_dir, keep=[]), alarm)


def sensor_silence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each sensor of the feed or the store last delivered, and its longest silence."""
    return silence_report(read_table(spark, data_dir, "sensor_feed"), feed_readings(spark, data_dir, keep=["received_at"]),
                          read_table(spark, data_dir, "kv_snapshot").select(F.col("key").alias("id")))


def sensor_registry_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One register of the sensors that feed, topic, sensor table and store name.

    Published as the current version of a table below ``out_dir``.
    """
    records = read_table(spark, data_dir, "topic_records").where("value is not null").select(decoded_value().alias("value"))
    register = sensor_register({
        "feed_readings": feed_readings(spark, data_dir, keep=[]), "topic_readings": valid_readings(records),
        "table_rows": read_table(spark, data_dir, "sensor_rows"),
        "kv_keys": read_table(spark, data_dir, "kv_snapshot").select(F.col("key").alias("id"))})
    return VersionedTable(output_dir(spark, "sensor_registry_build", out_dir)).publish(register)


def sensor_level_outliers(spark: SparkSession, data_dir: str, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Readings far outside their sensor's usual range, such as error codes sent as levels."""
    return level_outliers(feed_readings(spark, data_dir, keep=[]), factor)


def readings_history_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct reading of landing files, topic and sensor table, with its copies in each.

    Published as the current version of a table below ``out_dir``; building it again from
    the same sources leaves it as it is.
    """
    records = read_table(spark, data_dir, "topic_records").where("value is not null").select(decoded_value().alias("value"))
    sources = {
        "feed_copies": feed_readings(spark, data_dir, keep=[]), "topic_copies": valid_readings(records),
        "table_copies": read_table(spark, data_dir, "sensor_rows").where("ts is not null and vc is not null")}
    rows = [frame.select("id", "ts", "vc", *[F.lit(int(name == own)).cast("bigint").alias(name) for name in sources])
            for own, frame in sources.items()]
    history = (rows[0].union(rows[1]).union(rows[2]).groupBy("id", "ts", "vc")
               .agg(*[F.sum(name).alias(name) for name in sources]))
    return VersionedTable(output_dir(spark, "readings_history_build", out_dir)).publish(history)


def source_parallel_custom(spark: SparkSession, data_dir: str, seed: int = 0, partitions: int = 2) -> DataFrame:
    """A stand-in sensor feed: one generated reading for every line of the real one."""
    return readings_for_lines(read_table(spark, data_dir, "sensor_feed"), seed, partitions)
