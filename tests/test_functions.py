import json

import pytest

from sluice.functions import parse_reading, reading_json, reading_record_text, strict_int


def java_split_space(line):
    """String.split(" ") semantics, written out for the test."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


TOKEN_CASES = ["a  b", " a", "a  ", "", " ", "a\tb", "a b\r", "  x  y  ", "Ka ka", "é é", "漢 字"]


@pytest.mark.parametrize("text,value", [
    ("2", 2), ("-4", -4), ("0", 0), ("+6", 6), ("008", 8), ("-0", 0),
    ("2147483647", 2147483647), ("-2147483648", -2147483648),
    ("1.0", None), (" 4", None), ("4 ", None), ("", None), ("2147483648", None),
    ("１２", None), ("٣", None), ("0x1f", None), ("1e3", None), ("12\n", None), ("+", None),
])
def test_strict_int(spark, text, value):
    row = spark.createDataFrame([(text,)], "v string").select(strict_int("v").alias("n")).first()
    assert row.n == value


@pytest.mark.parametrize("line,expected", [
    ("s1,1,1,x", ("s1", 1, 1, None)),
    (",1,1", ("", 1, 1, None)),
    ("s1,+1,007", ("s1", 1, 7, None)),
    ("s1,1,2,", ("s1", 1, 2, None)),
    ("s1,1", (None, None, None, "missing_field")),
    ("s1,1,", (None, None, None, "missing_field")),
    ("s1,1,,,", (None, None, None, "missing_field")),
    ("", (None, None, None, "missing_field")),
    (",,,", (None, None, None, "missing_field")),
    ("s1,1,,x", (None, None, None, "bad_vc")),
    ("id,ts,vc", (None, None, None, "bad_ts")),
    ("s1, 1,1", (None, None, None, "bad_ts")),
    ("s1,1,1.0", (None, None, None, "bad_vc")),
    ("s1,1,2147483648", (None, None, None, "bad_vc")),
    ("s1,9223372036854775808,1", (None, None, None, "bad_ts")),
    ('"s,1",1,1', (None, None, None, "bad_ts")),
    ("s1,1,5\r", (None, None, None, "bad_vc")),
    (" S1 ,1,1", (" S1 ", 1, 1, None)),
])
def test_parse_reading(spark, line, expected):
    r = spark.createDataFrame([(line,)], "v string").select(parse_reading("v").alias("r")).first().r
    assert (r.id, r.ts, r.vc, r.reason) == expected


def test_reading_json_and_text(spark):
    # Ids made up for the test, with characters that need escaping.
    ids = ["s1", 'q"uo\\te', "tab\there", "ünï", ""]
    df = spark.createDataFrame([(i, 1, -7) for i in ids], "id string, ts bigint, vc int")
    rows = df.select("id", reading_json().alias("j"), reading_record_text().alias("t")).collect()
    for r in rows:
        assert json.loads(r.j) == {"id": r.id, "ts": 1, "vc": -7}
        assert r.j.startswith('{"id":') and ' ' not in r.j.replace(r.id, "")
        assert r.t == f"WaterSensor(id={r.id}, ts=1, vc=-7)"
    assert rows[0].j == '{"id":"s1","ts":1,"vc":-7}'
