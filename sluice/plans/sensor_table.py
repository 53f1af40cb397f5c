"""Jobs over the relational sensor table, which at-least-once inserts fill with repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans.common import feed_readings, output_dir
from sluice.sinks.versions import VersionedTable
from sluice.sources.tables import read_table


def sensor_table_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows inserted more than once, with their number of copies (nulls match nulls)."""
    return (read_table(spark, data_dir, "sensor_rows").groupBy("id", "ts", "vc")
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))


def sensor_table_distinct(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          ) -> DataFrame:
    """The table without repeated rows, published as its new contents.

    Readers of ``VersionedTable(out_dir)`` see the old contents or the new ones, never a part.
    """
    out = output_dir(spark, "sensor_table_distinct", out_dir)
    return VersionedTable(out).publish(read_table(spark, data_dir, "sensor_rows").distinct())


def sensor_table_missing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feed readings not yet in the table, with how many copies are missing.

    Both sides are counted per ``(id, ts, vc)`` before they meet, so the
    join sees one row per distinct reading on each side; rows of the table
    with a null never match and are dropped before counting.
    """
    fed = feed_readings(spark, data_dir, keep=[]).groupBy("id", "ts", "vc").agg(
        F.count(F.lit(1)).alias("n_fed"))
    stored = (read_table(spark, data_dir, "sensor_rows")
              .where(F.col("id").isNotNull() & F.col("ts").isNotNull() & F.col("vc").isNotNull())
              .groupBy("id", "ts", "vc").agg(F.count(F.lit(1)).alias("n_stored")))
    missing = F.col("n_fed") - F.coalesce(F.col("n_stored"), F.lit(0))
    return (fed.join(stored, ["id", "ts", "vc"], "left").where(missing > 0)
            .select("id", "ts", "vc", missing.cast("bigint").alias("missing")))
