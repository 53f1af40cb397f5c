import random

from pyspark.sql import functions as F

from sluice.operators.rolling import (
    KeySum,
    PreviousMax,
    PreviousValue,
    RunningCount,
    RunningFirst,
    RunningMax,
    RunningMaxBy,
    RunningSum,
    running,
)

# Readings made up for the test: a tie, a drop, a negative level and a timestamp going back.
TIE_FIXTURE = [(1, "a", 10, 3), (2, "b", 11, 7), (3, "a", 12, 5), (4, "a", 9, 5),
               (5, "a", 14, 2), (6, "b", 15, -1)]
SCHEMA = "seq bigint, id string, ts bigint, vc int"
AGGS = {
    "first_ts": RunningFirst("ts"),
    "max_vc": RunningMax("vc"),
    "sum_vc": RunningSum("vc"),
    "cnt": RunningCount(),
    "bf": RunningMaxBy("vc", "seq", ["seq", "ts"], tie="first"),
    "bl": RunningMaxBy("vc", "seq", ["seq", "ts"], tie="last"),
    "prev_max_ts": PreviousMax("ts"),
    "prev_ts": PreviousValue("ts"),
}


def brute_force(rows):
    """Plain Python fold per key in seq order."""
    out = {}
    state = {}
    for seq, key, ts, vc in sorted(rows):
        s = state.get(key)
        if s is None:
            s = dict(first_ts=ts, max_vc=vc, sum_vc=0, cnt=0, bf=(vc, seq, ts), bl=(vc, seq, ts),
                     prev_max_ts=None, prev_ts=None, last_ts=None)
        prev_max, prev_ts = s["prev_max_ts"], s["last_ts"]
        s["max_vc"] = max(s["max_vc"], vc)
        s["sum_vc"] += vc
        s["cnt"] += 1
        if vc > s["bf"][0]:
            s["bf"] = (vc, seq, ts)
        if vc >= s["bl"][0]:
            s["bl"] = (vc, seq, ts)
        out[seq] = (s["first_ts"], s["max_vc"], s["sum_vc"], s["cnt"], s["bf"][1], s["bf"][2],
                    s["bl"][1], s["bl"][2], prev_max, prev_ts)
        s["prev_max_ts"] = ts if prev_max is None else max(prev_max, ts)
        s["last_ts"] = ts
        state[key] = s
    return out


def run(spark, rows, block_rows):
    df = spark.createDataFrame(rows, SCHEMA)
    r = running(df, ["id"], ["seq"], AGGS, block_rows=block_rows)
    got = {}
    for x in r.collect():
        got[x.seq] = (x.first_ts, x.max_vc, x.sum_vc, x.cnt, x.bf.seq, x.bf.ts, x.bl.seq, x.bl.ts,
                      x.prev_max_ts, x.prev_ts)
    return got


def test_tie_fixture_separates_the_operators(spark):
    got = run(spark, TIE_FIXTURE, 1 << 20)
    # (first ts, max vc) for max; (ts) of max-by first and last; reduce sum
    assert [(got[s][0], got[s][1]) for s in range(1, 7)] == [
        (10, 3), (11, 7), (10, 5), (10, 5), (10, 5), (11, 7)]
    assert [got[s][5] for s in range(1, 7)] == [10, 11, 12, 12, 12, 11]
    assert [got[s][7] for s in range(1, 7)] == [10, 11, 12, 9, 9, 11]
    assert [got[s][2] for s in range(1, 7)] == [3, 7, 8, 13, 15, 6]
    assert got == brute_force(TIE_FIXTURE)


def test_blocked_scan_matches_brute_force_with_hot_key(spark):
    rnd = random.Random(3)
    rows = []
    for seq in range(3000):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randrange(30)}"
        rows.append((seq, key, rnd.randrange(-50, 50), rnd.randrange(-5, 20)))
    want = brute_force(rows)
    for block_rows in (7, 100, 1 << 20):
        assert run(spark, rows, block_rows) == want


def test_nullable_keys_form_one_group(spark):
    df = spark.createDataFrame([(1, None, 5), (2, "x", 1), (3, None, 7), (4, None, 2)],
                               "seq bigint, id string, vc int")
    r = running(df, ["id"], ["seq"], {"s": RunningSum("vc")}, block_rows=2)
    assert {x.seq: x.s for x in r.collect()} == {1: 5, 2: 1, 3: 12, 4: 14}


def test_key_sum_is_the_same_at_every_row(spark):
    df = spark.createDataFrame([(1, None, 5), (2, "x", 1), (3, None, 7), (9, None, 2), (9, "x", None), (4, "y", None)],
                               "seq bigint, id string, vc int")
    for block_rows in (2, 100):
        r = running(df, ["id"], ["seq"], {"s": KeySum("vc")}, block_rows=block_rows)
        assert {(x.id, x.seq): x.s for x in r.collect()} == {
            (None, 1): 14, (None, 3): 14, (None, 9): 14, ("x", 2): 1, ("x", 9): 1, ("y", 4): None}


def test_multi_column_order_and_block_expression(spark):
    df = spark.createDataFrame([(1, 0, "w"), (1, 1, "w"), (2, 0, "w"), (5, 3, "w"), (5, 1, "v")],
                               "line_id bigint, pos int, word string")
    r = running(df, ["word"], ["line_id", "pos"], {"cnt": RunningCount()},
                block=F.floor(F.col("line_id") / 2))
    got = sorted((x.line_id, x.pos, x.word, x.cnt) for x in r.collect())
    assert got == [(1, 0, "w", 1), (1, 1, "w", 2), (2, 0, "w", 3), (5, 1, "v", 1), (5, 3, "w", 4)]


def test_hot_key_is_spread_over_tasks(spark):
    """A key holding 40% of the rows is scanned by several tasks, not one."""
    rnd = random.Random(5)
    rows = [(seq, "hot" if rnd.random() < 0.4 else f"k{rnd.randrange(50)}", 0, 1)
            for seq in range(20000)]
    df = spark.createDataFrame(rows, SCHEMA)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        r = running(df, ["id"], ["seq"], {"cnt": RunningCount()}, block_rows=1000)
        tasks = (r.where(F.col("id") == "hot").select(F.spark_partition_id().alias("p"))
                 .distinct().count())
        counts = {x.seq: x.cnt for x in r.where(F.col("id") == "hot").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert tasks > 1
    hot_seqs = sorted(s for s, k, _, _ in rows if k == "hot")
    assert [counts[s] for s in hot_seqs] == list(range(1, len(hot_seqs) + 1))


def test_packed_max_by_equals_struct_form(spark):
    rnd = random.Random(9)
    # Readings made up for the test, with extreme levels and many ties.
    rows = [(seq, rnd.choice(["a", "b", "c"]), rnd.randrange(-10**12, 10**12),
             rnd.choice([-2**31, 2**31 - 1, 0, 5, 5, -1])) for seq in range(3000)]
    df = spark.createDataFrame(rows, SCHEMA)
    for tie in ("first", "last"):
        plain = running(df, ["id"], ["seq"], {"b": RunningMaxBy("vc", "seq", ["seq", "ts"], tie=tie)},
                        block_rows=97)
        packed = running(df, ["id"], ["seq"],
                         {"b": RunningMaxBy("vc", "seq", ["seq", "ts"], tie=tie, packed=True)},
                         block_rows=97)
        a = sorted((r.seq, tuple(r.b)) for r in plain.collect())
        b = sorted((r.seq, tuple(r.b)) for r in packed.collect())
        assert a == b
