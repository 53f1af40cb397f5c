"""Topic jobs: decoding, parsing, retries and estimates."""

import json
import os
from datetime import datetime

import pandas as pd

from sluice.plans import feed, topic, words
from sluice.sources.tables import SCHEMAS


def test_value_decoding_matches_python(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    got = topic.topic_value_print(spark, data_dir).toPandas()
    raw = pd.read_parquet(os.path.join(data_dir, "topic_records.parquet"))
    want = {(r.partition, r.offset): (None if r.value is None else r.value.decode("utf-8", "replace"))
            for r in raw.itertuples()}
    assert len(got) == len(raw)
    assert {(r.partition, r.offset): r.value for r in got.itertuples()} == want


def test_topic_ingest_and_latest(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    ingested = topic.topic_readings_ingest(spark, data_dir).toPandas()
    raw = pd.read_parquet(os.path.join(data_dir, "topic_records.parquet"))
    assert len(ingested) <= raw["value"].notna().sum()
    assert not ingested.duplicated(["partition", "offset"]).any()
    latest = topic.topic_latest_to_kv(spark, data_dir).toPandas()
    newest = ingested.sort_values(["timestamp", "partition", "offset"]).groupby("id").last()
    assert set(latest["key"]) == set(newest.index)
    for key, value in zip(latest["key"], latest["value"]):
        stored = json.loads(value)
        assert (stored["id"], stored["ts"], stored["vc"]) == (key, newest.ts[key], newest.vc[key])
    maxes = topic.topic_readings_running_max(spark, data_dir).toPandas()
    assert len(maxes) == len(ingested)
    final = maxes.merge(ingested, on=["partition", "offset", "id"]).groupby("id")["vc_x"].max()
    assert (final == ingested.groupby("id")["vc"].max()).all()


def test_running_max_never_falls_across_a_clock_change(spark, scratch):
    # Records made up for the test, around the hour that New York skips in spring.
    records = [(0, "2024-03-10 01:55:00", b"g,1,4"), (1, "2024-03-10 02:30:00", b"g,2,9"),
               (2, "2024-03-10 03:05:00", b"g,3,3"), (3, "2024-03-10 03:40:00", b"g,4,5")]
    rows = [(b"g", v, "readings", 0, o, datetime.fromisoformat(t), 0) for o, t, v in records]
    spark.createDataFrame(rows, SCHEMAS["topic_records"]).write.parquet(f"{scratch}/topic_records.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = topic.topic_readings_running_max(spark, scratch).orderBy("offset").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(r.offset, r.ts, r.vc) for r in got] == [(0, 1, 4), (1, 1, 9), (2, 1, 9), (3, 1, 9)]


def test_estimates_are_close(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    exact_words = words.word_count_batch(spark, data_dir).count()
    est = words.approx_distinct_words(spark, data_dir).first().n_words
    assert abs(est - exact_words) <= 0.05 * exact_words
    exact_sensors = feed.sensor_vc_total(spark, data_dir).count()
    est = feed.approx_distinct_sensors(spark, data_dir).first().n_sensors
    assert abs(est - exact_sensors) <= 0.05 * exact_sensors


def test_heavy_hitters_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    counts = words.word_count_batch(spark, data_dir).toPandas()
    n = counts["cnt"].sum()
    got = words.approx_top_words(spark, data_dir).toPandas().set_index("word")["est_cnt"]
    must = set(counts.loc[counts["cnt"] >= 0.001 * n, "word"])
    assert must <= set(got.index)
    exact = counts.set_index("word")["cnt"]
    assert all(exact[w] >= 0.0005 * n for w in got.index)
    assert all(abs(got[w] - exact[w]) <= 0.0005 * n for w in got.index)
