"""Literal collections, generated readings, and tables read as streams."""

import os

from sluice.sources.collection import from_values, generated_readings
from sluice.sources.tables import read_table, read_table_stream


def test_values_keep_order_and_type(spark):
    df = from_values(spark, ["a", "b", "c", "d"])
    assert [(r.seq, r.value) for r in df.orderBy("seq").collect()] == [
        (0, "a"), (1, "b"), (2, "c"), (3, "d")]
    ints = from_values(spark, [1, 2, 3, 4], "int")
    assert ints.schema["value"].dataType.simpleString() == "int"


def test_generated_readings_do_not_depend_on_partitions(spark):
    a = sorted(generated_readings(spark, 5000, seed=3, partitions=2).collect())
    b = sorted(generated_readings(spark, 5000, seed=3, partitions=7).collect())
    assert a == b
    assert {r.id for r in a} <= {f"sensor{i}" for i in range(100)}
    assert all(0 <= r.vc < 1000 for r in a)
    assert len({r.id for r in a}) == 100


def test_table_stream_reads_every_row(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    stream = read_table_stream(spark, folder, "number_lines")
    q = (stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/ck")
         .trigger(availableNow=True).start(f"{scratch}/out"))
    q.awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == read_table(spark, folder, "number_lines").count()
