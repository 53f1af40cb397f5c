"""Per-task lifecycles, task provenance, table functions, merges and text sources."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from sluice.operators.mapping import WordPairs, built_in_pairs, map_with_lifecycle, process_lines, with_task_info
from sluice.operators.merge import connect_map, union_all


def marker_hooks(folder):
    def setup(ctx):
        open(os.path.join(folder, f"setup-{ctx.partitionId()}-{uuid.uuid4().hex}"), "w").close()
        return ctx.partitionId()

    def teardown(resource, ctx):
        open(os.path.join(folder, f"teardown-{resource}-{uuid.uuid4().hex}"), "w").close()

    return setup, teardown


def test_setup_and_teardown_once_per_task(spark, scratch):
    setup, teardown = marker_hooks(scratch)
    df = spark.range(1000).repartition(3)
    tagged = with_task_info(df, setup, teardown)
    rows = tagged.collect()
    assert {r.task for r in rows} == {0, 1, 2} and len(rows) == 1000
    names = os.listdir(scratch)
    assert sorted(n.split("-")[1] for n in names if n.startswith("setup")) == ["0", "1", "2"]
    assert sorted(n.split("-")[1] for n in names if n.startswith("teardown")) == ["0", "1", "2"]


def test_teardown_runs_after_failure(spark, scratch):
    setup, teardown = marker_hooks(scratch)

    def boom(batch, resource, ctx):
        raise RuntimeError("made-up failure")

    with pytest.raises(Exception):
        map_with_lifecycle(spark.range(10).coalesce(1), boom, "id bigint", setup, teardown).collect()
    assert any(n.startswith("teardown") for n in os.listdir(scratch))


def test_table_function_equals_built_in(spark):
    lines = spark.createDataFrame([("a  b",), (" a",), ("",), (" ",), ("x\ty z  ",)], "value string")
    via_udtf = sorted(tuple(r) for r in process_lines(lines, WordPairs).collect())
    built_in = sorted(tuple(r) for r in built_in_pairs(lines).collect())
    assert via_udtf == built_in


def test_connect_and_union_keep_everything(spark):
    s = spark.createDataFrame([("north",), ("south",), ("south",)], "value string")
    n = spark.createDataFrame([(70,), (-2,)], "value int")
    got = connect_map(s, lambda d: F.concat(F.lit("gate "), d["value"]),
                      n, lambda d: F.concat(d["value"].cast("string"), F.lit(" cm")))
    assert sorted(r.value for r in got.collect()) == ["-2 cm", "70 cm", "gate north", "gate south", "gate south"]
    feeds = [spark.createDataFrame([(v,) for v in values], "value string")
             for values in (["q", "q", "r"], ["r"], ["", "naïve"])]
    assert sorted(r.value for r in union_all(*feeds).collect()) == ["", "naïve", "q", "q", "r", "r"]
