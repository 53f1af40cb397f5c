"""Store writers: idempotent key-value and index delivery, JDBC round trip, user writers."""

import json
import os
import sqlite3
import uuid

import pytest
from pyspark.sql import functions as F

from sluice.functions.readings import reading_json
from sluice.sinks.index import deliver_documents, latest_documents
from sluice.sinks.kv import deliver_hash, deliver_set, latest_per_key

# Readings made up for the test: a tie, a drop, a negative level and a timestamp going back.
TIE_FIXTURE = [(1, "a", 10, 3), (2, "b", 11, 7), (3, "a", 12, 5), (4, "a", 9, 5),
               (5, "a", 14, 2), (6, "b", 15, -1)]


class FileStore:
    """A key-value and index client that appends every call to a file (a stand-in for a store)."""

    def __init__(self, path):
        self.path = path
        self.f = open(path, "a")

    def set_many(self, items):
        for k, v in items:
            self.f.write(json.dumps(["set", k, v]) + "\n")

    def hset_many(self, name, items):
        for k, v in items:
            self.f.write(json.dumps(["hset", name, k, v]) + "\n")

    def bulk_index(self, actions):
        self.f.write(json.dumps(["bulk", len(actions)]) + "\n")
        for i, d, s in actions:
            self.f.write(json.dumps(["index", i, d, s]) + "\n")

    def close(self):
        self.f.close()


def file_store_factory(folder):
    def make():
        return FileStore(os.path.join(folder, f"{uuid.uuid4().hex}.log"))
    return make


def replay_state(folder):
    """Final store contents after applying every logged call, and the bulk sizes."""
    state, bulks = {}, []
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name)) as f:
            for line in f:
                op = json.loads(line)
                if op[0] == "set":
                    state[op[1]] = op[2]
                elif op[0] == "hset":
                    state[(op[1], op[2])] = op[3]
                elif op[0] == "index":
                    state[(op[1], op[2])] = op[3]
                else:
                    bulks.append(op[1])
    return state, bulks


@pytest.fixture()
def readings(spark):
    return spark.createDataFrame(TIE_FIXTURE, "line_id bigint, id string, ts bigint, vc int")


def test_kv_set_keeps_latest_and_replay_is_harmless(spark, readings, scratch):
    latest = latest_per_key(readings, "id", reading_json(), "line_id")
    deliver_set(latest, file_store_factory(scratch), batch_size=1)
    once = replay_state(scratch)[0]
    deliver_set(latest, file_store_factory(scratch))
    assert replay_state(scratch)[0] == once == {
        "a": '{"id":"a","ts":14,"vc":2}', "b": '{"id":"b","ts":15,"vc":-1}'}


def test_kv_hash_one_named_hash(spark, readings, scratch):
    latest = latest_per_key(readings, "id", reading_json(), "line_id").select(
        F.lit("h").alias("hash_name"), F.col("key").alias("field"), "value")
    deliver_hash(latest, file_store_factory(scratch))
    assert replay_state(scratch)[0] == {("h", "a"): '{"id":"a","ts":14,"vc":2}',
                                        ("h", "b"): '{"id":"b","ts":15,"vc":-1}'}


def test_index_constant_id_keeps_last_and_flushes_in_bulk(spark, readings, scratch):
    docs = latest_documents(readings, "sensor", F.lit("1001"), "line_id", ["id", "ts", "vc"],
                            reading_json())
    deliver_documents(docs, file_store_factory(scratch), flush_actions=1)
    state, bulks = replay_state(scratch)
    assert state == {("sensor", "1001"): '{"id":"b","ts":15,"vc":-1}'}
    assert bulks == [1]
    by_id = latest_documents(readings, "sensor", F.col("id"), "line_id", ["id", "ts", "vc"],
                             reading_json())
    folder = os.path.join(scratch, "by_id")
    os.makedirs(folder)
    deliver_documents(by_id.coalesce(1), file_store_factory(folder), flush_actions=10)
    state, bulks = replay_state(folder)
    assert state[("sensor", "a")] == '{"id":"a","ts":14,"vc":2}' and bulks == [2]
