"""Levels of each sensor over time: high-water episodes and outliers.

Both split a busy sensor's history over tasks. They need running counts only, which are
scanned in blocks, and grouped aggregates, which are combined before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.rolling import KeySum, PreviousValue, RunningCount, RunningSum, running

ALARM_LEVEL = 600
OUTLIER_FACTOR = 6.0
#: A block spans so many milliseconds, so it has no more timestamps of one sensor than that.
BLOCK_MS = 1 << 22
#: Likewise for blocks of levels.
BLOCK_LEVELS = 1 << 16


def high_water_episodes(readings: DataFrame, alarm: int = ALARM_LEVEL, block_ms: int = BLOCK_MS) -> DataFrame:
    """Longest runs of each sensor's consecutive timestamps with a level of at least ``alarm``.

    The level at a timestamp is the largest one read then. Every low level closes what came
    before it: rows with equally many low levels before them belong together, at most one
    episode and the reading that cleared it.
    """
    levels = readings.groupBy("id", "ts").agg(F.max("vc").alias("vc")).withColumn(
        "low", (F.col("vc") < alarm).cast("bigint"))
    counted = running(levels, ["id"], ["ts"], {"n_low": RunningSum("low")},
                      block=F.call_function("div", F.col("ts"), F.lit(block_ms).cast("bigint")))
    high = F.col("low") == 0

    def when_high(value: Column) -> Column:
        return F.when(high, value)

    return (counted.groupBy("id", (F.col("n_low") - F.col("low")).alias("part")).agg(
        F.min(when_high(F.col("ts"))).alias("start_ts"), F.max(when_high(F.col("ts"))).alias("end_ts"),
        F.count(when_high(F.lit(1))).alias("n_levels"), F.max(when_high(F.col("vc"))).alias("peak_vc"),
        F.min(F.when(~high, F.col("ts"))).alias("cleared_ts"))
        .where(F.col("n_levels") > 0).select("id", "start_ts", "end_ts", "n_levels", "peak_vc", "cleared_ts"))


def high_water_timeline(readings: DataFrame, alarm: int = ALARM_LEVEL, block_ms: int = BLOCK_MS) -> DataFrame:
    """How many sensors stood at ``alarm`` or above, as the longest stretches (start_ts, end_ts, n_high).

    A sensor's level, the largest one read at a timestamp, holds until its next one. Each
    sensor adds its changes; from the sums per timestamp, the network's count runs in blocks
    of time, so one task sees the changes of one block only.
    """
    def block(ts: str) -> Column:
        return F.call_function("div", F.col(ts), F.lit(block_ms).cast("bigint"))

    levels = readings.groupBy("id", "ts").agg((F.max("vc") >= alarm).cast("bigint").alias("high"))
    # Dealt out once by sensor and block, for the rows and for what their blocks carry. A struct
    # is never null, so it stands for the sensor as it is.
    dealt = levels.select(F.struct("id").alias("sensor"), block("ts").alias("block"), "ts", "high").repartition("sensor", "block")
    changes = running(dealt, ["sensor"], ["ts"], {"before": PreviousValue("high")}, block=F.col("block")).withColumn(
        "change", F.col("high") - F.coalesce("before", F.lit(0)))
    # Most readings change nothing. Each sensor's first one stays, as the earliest of them begins the timeline.
    moments = changes.where((F.col("change") != 0) | F.col("before").isNull()).groupBy("ts").agg(F.sum("change").alias("change"))
    counted = running(moments, [], ["ts"], {"n_high": RunningSum("change"), "place": RunningCount()}, block=block("ts"))
    starts = counted.where((F.col("change") != 0) | (F.col("place") == 1)).select(
        F.bitwise_not("ts").alias("back"), "n_high")
    # Read backwards, the stretch before a row is the next one in time.
    return running(starts, [], ["back"], {"next": PreviousValue("back")}, block=block("back")).select(
        F.bitwise_not("back").alias("start_ts"), F.bitwise_not("next").alias("end_ts"), "n_high")


def middle_sums(counts: DataFrame, value: str) -> DataFrame:
    """Rows (id, both): the sum of each id's middle two values, from rows (id, value, n).

    An odd number of values has its middle one twice. Found where the cumulative count
    passes the middle, so no id's values are gathered anywhere.
    """
    block = F.call_function("div", F.col(value).cast("bigint"), F.lit(BLOCK_LEVELS).cast("bigint"))
    placed = running(counts, ["id"], [value], {"upto": RunningSum("n"), "total": KeySum("n")}, block=block)
    before, total = F.col("upto") - F.col("n"), F.col("total")

    def holds(place: Column) -> Column:
        return ((before < place) & (F.col("upto") >= place)).cast("bigint")

    share = holds(F.floor((total + 1) / 2)) + holds(F.floor(total / 2) + 1)
    return placed.where(share > 0).groupBy("id").agg(F.sum(share * F.col(value)).alias("both"))


def level_outliers(readings: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Distinct readings further from their sensor's median than ``factor`` median deviations."""
    # Readings without a sensor match no range. Left out here, they are not left out again by
    # each join, and all steps share one shuffle of the distinct readings.
    distinct = readings.where("id is not null").select("id", "ts", "vc").distinct()
    levels = distinct.groupBy("id", "vc").agg(F.count("*").alias("n"))
    # Twice the distance to the median is a whole number, so all of this is exact.
    away = levels.join(middle_sums(levels, "vc"), "id").withColumn("away", F.abs(2 * F.col("vc").cast("bigint") - F.col("both")))
    spread = middle_sums(away.groupBy("id", "away").agg(F.sum("n").alias("n")), "away")
    found = (away.join(spread.withColumnRenamed("both", "spread"), "id")
             .select(F.col("id").alias("sensor"), F.col("vc").alias("level"), "away", (F.col("both") / 2).alias("median_vc"), (F.col("spread") / 4).alias("mad_vc"))
             .where(F.col("away") / 2 > F.lit(factor) * F.col("mad_vc")))
    # Joined by sensor and level, which spreads a busy sensor. No level found is null; the
    # null-safe comparison spares the other side a filter that would set it apart.
    same = (F.col("id") == F.col("sensor")) & F.col("vc").eqNullSafe(F.col("level"))
    return distinct.join(found, same).select("id", "ts", "vc", "median_vc", "mad_vc")
