"""The network's high water, silent sensors, the sensor register and misspellings, against plain Python."""

import os
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from sluice.operators.levels import high_water_timeline
from sluice.operators.spelling import spelling_suggestions
from sluice.plans import feed, sensors, words


def reading(line):
    """A line's (id, ts, vc), or None where it is no reading."""
    parts = re.sub(",+$", "", line or "").split(",")
    if len(parts) < 3 or not all(re.fullmatch("[+-]?[0-9]+", p) for p in parts[1:3]):
        return None
    ts, vc = int(parts[1]), int(parts[2])
    return (parts[0], ts, vc) if -2**63 <= ts < 2**63 and -2**31 <= vc < 2**31 else None


def rows_of(data_dir, table, *columns):
    held = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*(held[c].to_pylist() for c in columns)))


def timeline(readings, alarm):
    levels, at = defaultdict(dict), {}
    for sensor, ts, vc in readings:
        levels[ts][sensor] = max(vc, levels[ts].get(sensor, vc))
    out = []
    for ts in sorted(levels):
        at.update(levels[ts])
        n = sum(vc >= alarm for vc in at.values())
        if not out or out[-1][1] != n:
            out.append((ts, n))
    ends = [ts for ts, _ in out[1:]] + [None]
    return [(ts, end, n) for (ts, n), end in zip(out, ends)]


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_timeline(spark, data_dir):
    readings = [r for (line,) in rows_of(data_dir, "sensor_feed", "value") if (r := reading(line))]
    got = sensors.network_high_water_timeline(spark, data_dir).orderBy("start_ts").collect()
    assert list(map(tuple, got)) == timeline(readings, 600)


def test_timeline_over_small_blocks_and_extreme_times(spark):
    # Invented readings: the ends of the range of times, ties and replays.
    readings = [("a", -2**63, 1), ("a", 2**63 - 1, 9), ("b", -3, 9), ("b", 0, 9), ("c", 0, 2), ("c", 0, 9), ("b", 4, 1),
                ("d", 4, 9), ("c", 5, 1), ("d", 5, 1), ("d", 5, 1), ("", 6, 9)]
    frame = spark.createDataFrame(readings, "id string, ts bigint, vc int")
    assert sorted(map(tuple, high_water_timeline(frame, 5, block_ms=2).collect())) == timeline(readings, 5)
    assert high_water_timeline(frame.limit(0)).count() == 0


def test_timeline_deals_out_levels_once_and_only_changes_after(spark):
    # Readings made up for the test. A missing id is a sensor too.
    readings = [("a", 1, 9), (None, 2, 9), ("a", 4, 1), (None, 5, 9), ("b", 6, 1), ("a", 7, 9), ("b", 8, 2)]
    frame = spark.createDataFrame(readings, "id string, ts bigint, vc int")
    found = high_water_timeline(frame, 5, block_ms=2)
    assert sorted(map(tuple, found.collect())) == [(1, 2, 1), (2, 4, 2), (4, 7, 1), (7, None, 2)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # The rows and what their blocks carry share one shuffle of the levels.
    assert re.search(r"ReusedExchange .*hashpartitioning\(sensor#\d+, block#", plan)


def test_running_sum_carries_on_over_files_and_ranges(spark, data_dir):
    sums, want = Counter(), []
    for line_id, file_name, line in sorted(rows_of(data_dir, "sensor_feed", "line_id", "file_name", "value"), key=lambda r: r[0]):
        if r := reading(line):
            sums[r[0]] += r[2]
            want.append((line_id, file_name, r[0], r[2], sums[r[0]]))
    got = feed.readings_running_sum_by_range(spark, data_dir, block_rows=700).orderBy("line_id").collect()
    assert list(map(tuple, got)) == want


def test_silence(spark, data_dir):
    lines = rows_of(data_dir, "sensor_feed", "value", "received_at")
    newest, heard = max(at for _, at in lines), defaultdict(list)
    for line, at in lines:
        if reading(line):
            heard[reading(line)[0]].append(at)
    known = {key for (key,) in rows_of(data_dir, "kv_snapshot", "key")}

    def ms(gap):
        return (gap.days * 86400 + gap.seconds) * 1000 + gap.microseconds // 1000

    want = {}
    for sensor in known | set(heard):
        at = sorted(heard.get(sensor, []))
        want[sensor] = (sensor in known, len(at), at[-1] if at else None,
                        max((ms(b - a) for a, b in zip(at, at[1:])), default=None), ms(newest - at[-1]) if at else None)
    got = sensors.sensor_silence_report(spark, data_dir).collect()
    assert len(got) == len(want) and {r.id: tuple(r)[1:] for r in got} == want


def test_register(spark, data_dir):
    ids = [[r[0] for (line,) in rows_of(data_dir, "sensor_feed", "value") if (r := reading(line))],
           [r[0] for (value,) in rows_of(data_dir, "topic_records", "value")
            if value is not None and (r := reading(value.decode("utf-8", "replace")))],
           [i for (i,) in rows_of(data_dir, "sensor_rows", "id")], [k for (k,) in rows_of(data_dir, "kv_snapshot", "key")]]
    want = defaultdict(lambda: [set(), 0, 0, 0, 0])
    for place, source in enumerate(ids, 1):
        for spelling in source:
            row = want[unicodedata.normalize("NFC", spelling.strip().lower())]
            row[0].add(spelling)
            row[place] += 1
    got = sensors.sensor_registry_build(spark, data_dir).collect()
    assert len(got) == len(want)
    assert {r.sensor: list(r)[1:] for r in got} == {k: [sorted(v[0]), *v[1:]] for k, v in want.items()}


def one_slip(word):
    """All texts that removing a character of the word or swapping two neighbours gives."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1})


def slip_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1 or b in one_slip(a)
    return (b in one_slip(a)) if len(a) > len(b) else (a in one_slip(b))


def suggestions(counts):
    out = []
    for word, cnt in counts.items():
        better = [(-n, other) for other, n in counts.items() if n > cnt and abs(len(word) - len(other)) < 2 and slip_apart(word, other)]
        if better:
            out.append((word, cnt, min(better)[1], -min(better)[0]))
    return sorted(out)


def test_misspellings(spark, data_dir):
    counts = Counter()
    for (line,) in rows_of(data_dir, "word_lines", "value"):
        found = [w.strip(".,!?;:").lower() for w in re.split("[ \t\r]+", line or "")]
        counts.update(unicodedata.normalize("NFC", w) for w in found if w)
    assert sorted(map(tuple, words.word_spelling_suggestions(spark, data_dir).collect())) == suggestions(counts)


def test_every_kind_of_slip(spark):
    # Words made up for the test, also of one letter and beyond the basic plane.
    counts = {"form": 9, "from": 7, "fro": 3, "frm": 2, "farm": 8, "a": 5, "b": 4, "ab": 4, "ba": 1, "aab": 2, "🙂a": 1,
              "🙂b": 3, "aa": 4, "abcd": 1, "badc": 9, "bacd": 2}
    frame = spark.createDataFrame(list(counts.items()), "word string, cnt bigint")
    assert sorted(map(tuple, spelling_suggestions(frame).collect())) == suggestions(counts)
