"""Which sensors the sources know, and which of them fell silent."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.rolling import PreviousValue, running
from sluice.operators.word_index import composed_words


def sensor_register(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per sensor that any source names: sensor, spellings and its rows in each source.

    ``sources`` gives, by the name of its count, a frame with the column ``id``; null ids name
    no sensor. Ids that differ only in case, in white space around them or in how accents are
    composed are spellings of one sensor.
    """
    counts = [frame.where("id is not null").groupBy("id").agg(
        *[(F.count("*") if name == own else F.lit(0).cast("bigint")).alias(name) for name in sources])
        for own, frame in sources.items()]
    bare = F.regexp_replace("id", r"^\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z", "")
    spelled = composed_words(reduce(DataFrame.union, counts).withColumn("word", F.lower(bare)))
    return spelled.groupBy(F.col("word").alias("sensor")).agg(
        F.array_sort(F.collect_set("id")).alias("spellings"), *[F.sum(name).alias(name) for name in sources])


def elapsed_ms(start: Column, end: Column) -> Column:
    """Whole milliseconds between two timestamps without time zone, whatever the session's zone."""
    def part(unit: str) -> Column:
        return F.date_part(F.lit(unit), end - start)

    seconds = (part("day").cast("bigint") * 24 + part("hour")) * 3600 + part("minute") * 60
    return seconds * 1000 + F.floor(part("second") * 1000).cast("bigint")


def silence_report(lines: DataFrame, readings: DataFrame, known: DataFrame) -> DataFrame:
    """When each sensor last delivered, its longest silence, and how long it has been silent.

    ``readings`` (id, received_at) are the valid ones among ``lines``; ``known`` (id) names
    sensors that should deliver. Silence lasts until the newest of all lines. A busy sensor's
    history is read in blocks of a day.
    """
    moments = readings.groupBy("id", "received_at").agg(F.count("*").alias("n"))
    since = running(moments.where("received_at is not null"), ["id"], ["received_at"], {"before": PreviousValue("received_at")},
                    block=F.unix_date(F.col("received_at").cast("date")))
    gaps = since.groupBy("id").agg(F.max(elapsed_ms(F.col("before"), F.col("received_at"))).alias("gap"))
    heard = (moments.groupBy("id").agg(F.sum("n").alias("n"), F.max("received_at").alias("last_received"))
             .join(gaps, "id", "left"))
    newest = lines.agg(F.max("received_at")).scalar()
    rows = heard.join(known.where("id is not null").select("id", F.lit(True).alias("known")).distinct(), "id", "full")
    return rows.select(
        "id", F.coalesce("known", F.lit(False)).alias("in_snapshot"), F.coalesce("n", F.lit(0).cast("bigint")).alias("n_readings"),
        "last_received", F.when(F.col("n") > 1, F.coalesce("gap", F.lit(0).cast("bigint"))).alias("longest_gap_ms"),
        elapsed_ms(F.col("last_received"), newest).alias("silent_ms"))
