"""Stream forms equal table forms across micro-batch cuts, stops and restarts."""

import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sluice.operators.readings import valid_readings
from sluice.plans import feed, words
from sluice.sources.tables import SCHEMAS, read_table_stream
from sluice.streaming import jobs

from helpers import assert_same_rows


def stage(table: pd.DataFrame, folder: str, parts: list[tuple[int, int]], start: int = 0):
    """Write row ranges of a table as separate files, in order, into a landing folder."""
    os.makedirs(folder, exist_ok=True)
    for i, (lo, hi) in enumerate(parts, start=start):
        pq.write_table(pa.Table.from_pandas(table.iloc[lo:hi], preserve_index=False),
                       os.path.join(folder, f"part-{i:04d}.parquet"))
        # Later files must look newer to the file source.
        t = 1_700_000_000 + i
        os.utime(os.path.join(folder, f"part-{i:04d}.parquet"), (t, t))


def cuts(n: int, k: int) -> list[tuple[int, int]]:
    step = max(1, n // k)
    edges = list(range(0, n, step)) + [n]
    return list(zip(edges[:-1], edges[1:]))


def test_running_sum_stream_survives_restart(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    feed_pd = pd.read_parquet(os.path.join(data_dir, "sensor_feed.parquet")).sort_values("line_id")
    land, out, ck = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ck"
    parts = cuts(len(feed_pd), 6)
    stage(feed_pd, land, parts[:3])
    reader = spark.readStream.schema(SCHEMAS["sensor_feed"]).option("maxFilesPerTrigger", "1")
    q = jobs.start_running_sum(reader.parquet(land), out, ck, available_now=True)
    q.awaitTermination()
    # Stop, land the rest, start again from the same checkpoint.
    stage(feed_pd, land, parts[3:], start=3)
    q = jobs.start_running_sum(reader.parquet(land), out, ck, available_now=True)
    q.awaitTermination()
    got = spark.read.parquet(f"{out}/table").drop("batch_id").toPandas()
    want = feed.readings_running_sum(spark, data_dir).toPandas()
    assert_same_rows(got, want)


def test_word_counts_stream_equals_table_form(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    lines_pd = pd.read_parquet(os.path.join(data_dir, "word_lines.parquet")).sort_values("line_id")
    land, out, ck = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ck"
    stage(lines_pd, land, cuts(len(lines_pd), 4))
    reader = spark.readStream.schema(SCHEMAS["word_lines"]).option("maxFilesPerTrigger", "1")
    q = jobs.start_word_counts(reader.parquet(land), out, ck, available_now=True, buckets=8)
    q.awaitTermination()
    got = spark.read.parquet(f"{out}/table").drop("batch_id").toPandas()
    want = words.word_count_running_table(spark, data_dir).toPandas()
    assert_same_rows(got, want)
    assert len(os.listdir(f"{out}/text")) >= 4


def test_max_fan_out_stream_with_batch_cuts(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    feed_pd = pd.read_parquet(os.path.join(data_dir, "sensor_feed.parquet")).sort_values("line_id")
    land, out, ck = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ck"
    stage(feed_pd, land, cuts(len(feed_pd), 5))
    reader = spark.readStream.schema(SCHEMAS["sensor_feed"]).option("maxFilesPerTrigger", "2")
    jobs.start_max_fan_out(reader.parquet(land), out, ck, available_now=True).awaitTermination()
    got = spark.read.parquet(f"{out}/table").drop("batch_id").toPandas()
    m = feed.readings_running_max(spark, data_dir).toPandas()
    f = feed.readings_running_max_by_first(spark, data_dir).toPandas()
    last = feed.readings_running_max_by_last(spark, data_dir).toPandas()
    want = pd.concat([
        m.assign(branch="max", src_line_id=None),
        f.assign(branch="maxby_first"), last.assign(branch="maxby_last")])[
        ["branch", "line_id", "id", "src_line_id", "ts", "vc"]]
    assert_same_rows(got, want.astype({"src_line_id": "object"}))
    for branch in ("max", "maxby_first", "maxby_last"):
        assert os.path.isdir(f"{out}/{branch}")


def fold_in_two_batches(fold, rows: pd.DataFrame, split: int):
    """Run a fold over two batches, carrying the state between them as the state store would."""
    saved = pd.DataFrame({n: pd.Series([], dtype="int64") for n, _ in fold.state_fields},
                         index=pd.Index([], name="key", dtype=object))
    outs = []
    for part in (rows.iloc[:split], rows.iloc[split:]):
        out, state = fold.apply(part.reset_index(drop=True), saved)
        saved = pd.concat([saved[~saved.index.isin(state.index)], state])
        outs.append(out)
    return pd.concat(outs, ignore_index=True)


def test_text_file_word_counts_stream(spark, scratch):
    # Lines made up for the test, with double spaces, a blank line and a line of spaces.
    texts = ["calm sea\ncalm\n", "\nwind  calm\n", "  \nsea wind calm sea\n"]
    land = os.path.join(scratch, "land")
    os.makedirs(land)
    for i, t in enumerate(texts):
        p = os.path.join(land, f"notes-{i}.txt")
        with open(p, "w") as f:
            f.write(t)
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))
    from sluice.sources.text import read_numbered_text_stream

    lines = read_numbered_text_stream(spark, land, max_files_per_trigger=1)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    jobs.start_word_counts(lines, out, ck, available_now=True, buckets=4,
                           order=[("file_name", "string"), ("line_no", "int")]).awaitTermination()
    got = spark.read.parquet(f"{out}/table").orderBy("file_name", "line_no", "pos").collect()
    assert [(r.word, r.cnt) for r in got] == [
        ("calm", 1), ("sea", 1), ("calm", 2), ("", 1), ("wind", 1), ("", 2), ("calm", 3),
        ("sea", 2), ("wind", 2), ("calm", 4), ("sea", 3)]


@pytest.mark.parametrize("full_every", [50, 2])
def test_latest_store_keeps_newest_whatever_lands_last(spark, scratch, monkeypatch, full_every):
    monkeypatch.setattr(jobs, "FULL_STORE_EVERY", full_every)
    # Readings made up for the test: files land in this order, older lines among the last ones.
    files = [[(5, "a,50,5"), (1, "b,10,1")], [(2, "a,20,2")], [(7, "b,70,7"), (3, "c,30,3")],
             [(6, "b,60,6"), (4, "a,40,4"), (9, "c,bad,9")]]
    rows = pd.DataFrame([{"line_id": i, "file_name": "f", "line_no": 1, "value": v} for f in files for i, v in f])
    rows["line_no"] = rows["line_no"].astype("int32")
    edges = [0, 2, 3, 5, 8]
    land, out, ck = f"{scratch}/sensor_feed.parquet", f"{scratch}/out", f"{scratch}/ck"
    latest = {"key": "id", "order": "line_id", "values": ["ts", "vc"]}
    sent = []

    def run():
        lines = read_table_stream(spark, scratch, "sensor_feed", max_files_per_trigger=1)
        jobs.start_latest_store(valid_readings(lines, keep=["line_id"]), out, ck, **latest, available_now=True,
                                deliver=lambda d: sent.append({r.id: r.ts for r in d.collect()})).awaitTermination()

    parts = list(zip(edges, edges[1:]))
    stage(rows, land, parts[:2])
    run()
    stage(rows, land, parts[2:], start=2)
    # The last file keeps a time of change from long before the others.
    os.utime(f"{land}/part-0003.parquet", (1_500_000_000, 1_500_000_000))
    run()
    got = {(r.id, r.line_id, r.ts, r.vc) for r in jobs.read_store(spark, out, **latest).collect()}
    assert got == {("a", 5, 50, 5), ("b", 7, 70, 7), ("c", 3, 30, 3)}
    held = {}
    for batch in sent:
        assert all(ts >= held.get(k, 0) for k, ts in batch.items())
        held.update(batch)
    assert held == {"a": 50, "b": 70, "c": 30}


def test_ingest_without_valid_or_without_rejected_lines(spark, scratch):
    # Lines made up for the test.
    for name, value, valid in (("bad", "no reading", 0), ("good", "a,1,2", 1)):
        rows = pd.DataFrame({"line_id": [1], "file_name": ["f"], "line_no": [1], "value": [value]})
        stage(rows.astype({"line_no": "int32"}), f"{scratch}/{name}/sensor_feed.parquet", [(0, 1)])
        got = feed.sensor_feed_ingest(spark, f"{scratch}/{name}", out_dir=f"{scratch}/{name}/out")
        assert got.count() == valid
        assert feed.quarantine_of(spark, f"{scratch}/{name}/out").count() == 1 - valid


def test_stream_ingest_restart_is_exactly_once(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    feed_pd = pd.read_parquet(os.path.join(data_dir, "sensor_feed.parquet")).sort_values("line_id")
    land, out, ck = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ck"
    parts = cuts(len(feed_pd), 4)
    reader = spark.readStream.schema(SCHEMAS["sensor_feed"]).option("maxFilesPerTrigger", "1")
    stage(feed_pd, land, parts[:2])
    jobs.start_ingest(reader.parquet(land), out, ck, available_now=True).awaitTermination()
    stage(feed_pd, land, parts[2:], start=2)
    jobs.start_ingest(reader.parquet(land), out, ck, available_now=True).awaitTermination()
    readings = spark.read.parquet(f"{out}/readings").drop("batch_id").toPandas()
    rejects = spark.read.parquet(f"{out}/quarantine").drop("batch_id").toPandas()
    assert not readings["line_id"].duplicated().any()
    assert len(readings) + len(rejects) == len(feed_pd)
    want = feed.sensor_feed_ingest(spark, data_dir, out_dir=f"{scratch}/batch").toPandas()
    assert_same_rows(readings, want)


def test_ingest_from_landing_text_files(spark, scratch):
    from sluice.sources.text import read_numbered_text_stream

    # Landing files made up for the test: a header, a bad level, an empty id and a blank line.
    files = {"feed-000.csv": "id,ts,vc\ns1,1,5\ns2,2,x\n",
             "feed-001.csv": ",3,7\n\ns1,4,+008\n"}
    land = os.path.join(scratch, "land")
    os.makedirs(land)
    for i, (name, text) in enumerate(sorted(files.items())):
        with open(os.path.join(land, name), "w") as f:
            f.write(text)
        os.utime(os.path.join(land, name), (1_700_000_000 + i, 1_700_000_000 + i))
    lines = read_numbered_text_stream(spark, land, max_files_per_trigger=1)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    jobs.start_ingest(lines, out, ck, available_now=True,
                      keep=["file_name", "line_no"]).awaitTermination()
    readings = spark.read.parquet(f"{out}/readings").drop("batch_id").collect()
    got = sorted((os.path.basename(r.file_name), r.line_no, r.id, r.ts, r.vc) for r in readings)
    assert got == [("feed-000.csv", 2, "s1", 1, 5), ("feed-001.csv", 1, "", 3, 7),
                   ("feed-001.csv", 3, "s1", 4, 8)]
    rejects = spark.read.parquet(f"{out}/quarantine").drop("batch_id").collect()
    assert sorted((os.path.basename(r.file_name), r.line_no, r.reason) for r in rejects) == [
        ("feed-000.csv", 1, "bad_ts"), ("feed-000.csv", 3, "bad_vc"),
        ("feed-001.csv", 2, "missing_field")]


def test_branches_of_text_are_whole_and_compressed(spark, scratch):
    # Readings made up for the test.
    lines = pd.DataFrame({"line_id": range(2000), "file_name": "f", "line_no": 1,
                          "received_at": pd.Timestamp("2026-10-01"),
                          "value": [f"st{i % 5},{1790812800000 + i},{i % 700}" for i in range(2000)]})
    stage(lines, f"{scratch}/land", [(0, 2000)])
    reader = spark.readStream.schema(SCHEMAS["sensor_feed"])
    jobs.start_max_fan_out(reader.parquet(f"{scratch}/land"), f"{scratch}/out", f"{scratch}/ck",
                           available_now=True).awaitTermination()
    for branch in ("max", "maxby_first", "maxby_last"):
        folder = f"{scratch}/out/{branch}/batch_id=0"
        written = [r.value for r in spark.read.text(folder).collect()]
        assert len(written) == 2000
        size = sum(os.path.getsize(f"{folder}/{f}") for f in os.listdir(folder) if f.startswith("part-"))
        assert size < sum(map(len, written)) / 3


def test_fan_out_holds_each_reading_once(spark, scratch, monkeypatch):
    # Lines made up for the test: a tie, a repeated line, an empty id and lines that are no readings.
    values = ["a,1,5", "a,2,5", ",3,1", None, "a,x,9", "a,1,5", "b,4,-2", "a,5,7"]
    lines = pd.DataFrame({"line_id": range(8), "file_name": "f", "line_no": 1,
                          "received_at": pd.Timestamp("2026-10-01"), "value": values})
    stage(lines, f"{scratch}/land", [(0, 8)])
    out, held, outputs = f"{scratch}/out", [], jobs.batch_outputs

    def watched(*args):
        def run(rows, batch_id):
            held.append((rows.count(), os.path.isdir(f"{out}/totals/batch_id={batch_id}")))
            outputs(*args)(rows, batch_id)
        return run

    monkeypatch.setattr(jobs, "batch_outputs", watched)
    reader = spark.readStream.schema(SCHEMAS["sensor_feed"])
    jobs.start_max_fan_out(reader.parquet(f"{scratch}/land"), out, f"{scratch}/ck", available_now=True).awaitTermination()
    # One row for all three branches, and the scan for the totals has come first.
    assert held == [(6, True)]
    rows = spark.read.parquet(f"{out}/table").collect()
    assert sorted((r.branch, r.line_id, r.id, r.src_line_id, r.ts, r.vc) for r in rows if r.line_id in (1, 7)) == [
        ("max", 1, "a", None, 1, 5), ("max", 7, "a", None, 1, 7),
        ("maxby_first", 1, "a", 0, 1, 5), ("maxby_first", 7, "a", 7, 5, 7),
        ("maxby_last", 1, "a", 1, 2, 5), ("maxby_last", 7, "a", 7, 5, 7)]
    for branch in jobs.MAX_BRANCHES:
        texts = [r.value.split("> ")[1] for r in spark.read.text(f"{out}/{branch}").collect()]
        assert sorted(texts) == sorted(f"WaterSensor(id={r.id}, ts={r.ts}, vc={r.vc})" for r in rows if r.branch == branch)
