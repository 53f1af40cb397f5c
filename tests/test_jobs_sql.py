"""Every job that has a DuckDB statement returns the same rows, on clean and on odd tables."""

import os

import pytest

from sluice.plans import feed, topic, words
from sluice.plans import feed_sql, stores_sql, words_sql

from helpers import assert_matches_sql


def test_running_jobs_with_small_blocks(spark, data_root):
    """The blocked scans give the same rows when every sensor spans many blocks."""
    data_dir = os.path.join(data_root, "sf0.001")
    assert_matches_sql(feed.readings_running_sum(spark, data_dir, block_rows=50),
                       feed_sql.RUNNING_SUM_SQL, data_dir)
    assert_matches_sql(feed.readings_running_max_by_last(spark, data_dir, block_rows=50),
                       feed_sql.RUNNING_MAX_BY_LAST_SQL, data_dir)
    assert_matches_sql(feed.readings_out_of_order(spark, data_dir, block_rows=50),
                       feed_sql.OUT_OF_ORDER_SQL, data_dir)
    assert_matches_sql(topic.topic_retry_duplicates(spark, data_dir, block_rows=50),
                       stores_sql.TOPIC_RETRY_DUPLICATES_SQL, data_dir)
    assert_matches_sql(words.word_count_running_table(spark, data_dir, block_lines=20),
                       words_sql.RUNNING_WORD_COUNT_SQL, data_dir)


def test_ingest_quarantines_every_reject(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    readings = feed.sensor_feed_ingest(spark, data_dir, out_dir=f"{scratch}/ingest")
    rejects = feed.quarantine_of(spark, f"{scratch}/ingest")
    total = spark.read.parquet(os.path.join(data_dir, "sensor_feed.parquet")).count()
    assert readings.count() + rejects.count() == total
    assert_matches_sql(rejects.select("line_id", "value", "reason"), feed_sql.FEED_REJECTS_SQL,
                       data_dir)
