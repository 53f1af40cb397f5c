"""Tokenising and reading parsing agree with plain-Python statements of the rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sluice.functions import parse_reading
from sluice.operators.readings import with_parsed

# Characters that matter to the rules, plus a few that must pass through.
ALPHABET = [" ", ",", "0", "1", "7", "9", "+", "-", "\t", "\r", "a", "S", "é", "٣", "\""]
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=14), min_size=1, max_size=60)


def py_tokens(line: str) -> list[str]:
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def py_int(text: str, bits: int):
    body = text[1:] if text[:1] in "+-" else text
    if not body or any(ch not in "0123456789" for ch in body):
        return None
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def py_parse(line: str):
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 3:
        return (None, None, None, "missing_field")
    ts, vc = py_int(fields[1], 64), py_int(fields[2], 32)
    if ts is None:
        return (None, None, None, "bad_ts")
    if vc is None:
        return (None, None, None, "bad_vc")
    return (fields[0], ts, vc, None)


READING_LINES = st.lists(
    st.builds(lambda a, b, c, d: ",".join([a, b, c] + d),
              st.text(alphabet=ALPHABET, max_size=4),
              st.one_of(st.text(alphabet=ALPHABET, max_size=5),
                        st.integers(-2**63, 2**63 - 1).map(str),
                        st.sampled_from(["9223372036854775808", "+007", "-0"])),
              st.one_of(st.text(alphabet=ALPHABET, max_size=5),
                        st.integers(-2**31 - 2, 2**31 + 1).map(str)),
              st.lists(st.text(alphabet=ALPHABET, max_size=3), max_size=3)),
    min_size=1, max_size=60)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=READING_LINES)
def test_parse_matches_python(spark, lines):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, v string")
    want = {i: py_parse(x) for i, x in enumerate(lines)}
    rows = df.select("i", parse_reading("v").alias("r")).collect()
    assert {r.i: (r.r.id, r.r.ts, r.r.vc, r.r.reason) for r in rows} == want
    staged = with_parsed(df, "v").collect()
    assert {r.i: (r.id, r.ts, r.vc, r.reason) for r in staged} == want
