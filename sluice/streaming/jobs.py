"""Stream jobs: ingest, running aggregates and word counts over landing feeds.

Every job reads a stream, transforms it, and writes through a checkpointed
sink, so a stopped query resumes where it left off: the source's offsets and
the per-key state are in the checkpoint, and outputs of a micro-batch are
written under its batch id with overwrite, so a replayed batch rewrites the
same files instead of adding copies.

Each ``start_*`` function returns the running ``StreamingQuery``; pass
``available_now=True`` to process what has landed and stop.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from sluice.functions.readings import reading_record_text
from sluice.operators.readings import valid_readings, with_parsed
from sluice.operators.rolling import (
    DEFAULT_BLOCK_ROWS,
    RunningAgg,
    RunningCount,
    RunningFirst,
    RunningMax,
    RunningMaxBy,
    RunningSum,
    key_totals,
    running,
)
from sluice.operators.words import explode_words
from sluice.sinks.files import task_prefix
from sluice.sinks.kv import latest_row_per_key
from sluice.streaming.folds import Fold
from sluice.streaming.merged import MergedTable
from sluice.streaming.state import IS_STATE, folded

# Up to 200, Spark deals rows to them without holding a task's rows in memory.
DEFAULT_BUCKETS = 200


def _start(df: DataFrame, checkpoint: str, available_now: bool,
           batch_fn: Callable[[DataFrame, int], None] | None = None,
           parquet_path: str | None = None, name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    if batch_fn is not None:
        return writer.foreachBatch(batch_fn).start()
    return writer.format("parquet").outputMode("append").start(parquet_path)


def start_batches(df: DataFrame, checkpoint: str, available_now: bool,
                  run: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Start a stream that hands every micro-batch, with its number, to ``run``."""
    return _start(df, checkpoint, available_now, batch_fn=run)


def _write_text(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").option("compression", "gzip").text(path)


def batch_outputs(outputs: dict[str, Callable[[DataFrame], DataFrame]], out_dir: str,
                  text: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
                  ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing several outputs of one micro-batch.

    ``outputs`` map a name to a projection written as Parquet under
    ``<out>/<name>/batch_id=<id>``; ``text`` map a name to a projection with a
    ``value`` column written as text under ``<out>/<name>/batch_id=<id>``,
    compressed with gzip, as labelled text takes many times the room of the table.
    The batch is persisted while its outputs are written and released after.
    A batch's folder belongs to that batch of this query alone: when Spark
    replays a batch after a failure, its folder is written again in full
    (overwrite), so the output holds each batch exactly once.
    """
    text = text or {}

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, project in outputs.items():
                project(batch).write.mode("overwrite").parquet(f"{out_dir}/{name}/batch_id={batch_id}")
            for name, project in text.items():
                _write_text(project(batch), f"{out_dir}/{name}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return run


def _labelled(label: str, text: Callable[[DataFrame], object]) -> Callable[[DataFrame], DataFrame]:
    return lambda b: b.select(F.concat(task_prefix(label), text(b)).alias("value"))


# ---- readings --------------------------------------------------------------------------

def parsed_stream(lines: DataFrame) -> DataFrame:
    """Parse a stream of feed rows (``line_id``, ``value``, ...) into readings and rejects."""
    return with_parsed(lines)


def start_ingest(lines: DataFrame, out_dir: str, checkpoint: str,
                 available_now: bool = False,
                 keep: list[str] | None = None) -> StreamingQuery:
    """Append valid readings to ``<out>/readings`` and rejected lines to ``<out>/quarantine``.

    ``keep`` names the provenance columns carried to both outputs: by default
    ``line_id, file_name, line_no`` of the feed table; for raw text files read
    with :func:`sluice.sources.text.read_numbered_text_stream`, pass
    ``["file_name", "line_no"]``.
    """
    keep = keep or ["line_id", "file_name", "line_no"]
    parsed = parsed_stream(lines)
    valid = F.col("reason").isNull()
    fn = batch_outputs({
        "readings": lambda b: b.where(valid).select(*keep, "id", "ts", "vc"),
        "quarantine": lambda b: b.where(~valid).select(*keep, "value", "reason"),
    }, out_dir)
    return _start(parsed, checkpoint, available_now, batch_fn=fn)


def start_running(rows: DataFrame, key: str, order: list[str], aggs: dict[str, RunningAgg], out_dir: str,
                  checkpoint: str, project: Callable[[DataFrame], DataFrame], available_now: bool = False,
                  text: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
                  block_rows: int = DEFAULT_BLOCK_ROWS, block: Column | None = None,
                  table: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> StreamingQuery:
    """Running aggregates per key over a stream: one output row per input row.

    Each micro-batch is scanned in blocks of the order, like a table, so a key that holds
    much of a batch is spread over tasks. What the key's rows of earlier batches add up to
    is kept in ``<out>/totals`` and carried into the batch. ``project`` gives the columns
    that the outputs need; ``table`` makes ``<out>/table`` of them, and ``text`` the texts.
    Batches must come in the order of their rows.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        totals = key_totals(batch, [key], order, aggs)
        kept = MergedTable(f"{out_dir}/totals", {key: "string"},
                           {name: (totals.schema[name].dataType.simpleString(), agg.merge) for name, agg in aggs.items()})
        earlier = kept.read(batch.sparkSession, batch_id - 1) if batch_id else None
        batch.persist()
        try:
            # Comes first, as its one scan leaves the whole batch held. The running values need
            # two at the same time, and each would read and parse what is not held yet.
            kept.add(totals, batch_id)
            rows = project(running(batch, [key], order, aggs, block_rows, block, earlier))
            batch_outputs({"table": table}, out_dir, text)(rows, batch_id)
        finally:
            batch.unpersist()

    return start_batches(rows, checkpoint, available_now, run)


def _stream_readings(lines: DataFrame) -> DataFrame:
    return valid_readings(lines, keep=["line_id"])


def start_running_sum(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False,
                      block_rows: int = DEFAULT_BLOCK_ROWS) -> StreamingQuery:
    """Running level sum per sensor, one row per reading, appended to a Parquet table."""
    return start_running(_stream_readings(lines), "id", ["line_id"], {"sum_vc": RunningSum("vc")}, out_dir, checkpoint,
                         lambda rows: rows.select("line_id", "id", "vc", "sum_vc"), available_now, block_rows=block_rows)


def start_running_reduce(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                         label: str = "reduce", block_rows: int = DEFAULT_BLOCK_ROWS) -> StreamingQuery:
    """Fold per sensor keeping the first ``ts`` and summing ``vc``; every step printed."""
    aggs = {"first_ts": RunningFirst("ts"), "sum_vc": RunningSum("vc")}
    return start_running(
        _stream_readings(lines), "id", ["line_id"], aggs, out_dir, checkpoint,
        lambda rows: rows.select("line_id", "id", F.col("first_ts").alias("ts"), F.col("sum_vc").alias("vc")),
        available_now, {"text": _labelled(label, lambda b: reading_record_text())}, block_rows)


# The time and the line that each running-maximum branch shows beside the maximum.
MAX_BRANCHES = {"max": ("first_ts", None), "maxby_first": ("f_ts", "f_line"), "maxby_last": ("l_ts", "l_line")}


def max_branches(rows: DataFrame) -> DataFrame:
    """The three running-maximum outputs, one row per branch."""
    branch = F.explode(F.array(*[
        F.struct(F.lit(name).alias("branch"), (F.col(line) if line else F.lit(None).cast("bigint")).alias("src_line_id"),
                 F.col(ts).alias("ts"), F.col("max_vc").alias("vc"))
        for name, (ts, line) in MAX_BRANCHES.items()]))
    return rows.select("line_id", "id", branch.alias("b")).select(
        "b.branch", "line_id", "id", "b.src_line_id", "b.ts", "b.vc")


def start_max_fan_out(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False,
                      block_rows: int = DEFAULT_BLOCK_ROWS) -> StreamingQuery:
    """Parse once, keep one set of totals per sensor, write the three running-maximum branches.

    Each branch is also written as labelled text under ``<out>/<branch>``.
    """
    def holder(tie: str) -> RunningMaxBy:
        return RunningMaxBy("vc", "line_id", ["ts"], tie, packed=True)

    def project(rows: DataFrame) -> DataFrame:
        return rows.select(
            "line_id", "id", "first_ts", "max_vc", (-F.col("first.o")).alias("f_line"), F.col("first.ts").alias("f_ts"),
            F.col("last.o").alias("l_line"), F.col("last.ts").alias("l_ts"))

    text = {name: _labelled(name, lambda b, ts=ts: reading_record_text("id", ts, "max_vc"))
            for name, (ts, _) in MAX_BRANCHES.items()}
    aggs = {"first_ts": RunningFirst("ts"), "max_vc": RunningMax("vc"), "first": holder("first"), "last": holder("last")}
    return start_running(_stream_readings(lines), "id", ["line_id"], aggs, out_dir, checkpoint, project, available_now,
                         text, block_rows, table=max_branches)


# ---- words -----------------------------------------------------------------------------

def start_word_counts(lines: DataFrame, out_dir: str, checkpoint: str,
                      available_now: bool = False, buckets: int = DEFAULT_BUCKETS,
                      fold: Fold | None = None, label: str = "words",
                      order: list[tuple[str, str]] | None = None,
                      block_rows: int = DEFAULT_BLOCK_ROWS, run: int | None = None) -> StreamingQuery:
    """Running word counts written as text lines ``(word,cnt)`` and as a Parquet table.

    ``order`` names the line-order columns with their types (default ``line_id``);
    tokens follow them, then their position in the line.  ``fold`` is a per-word
    state function of the caller's own, run over ``buckets`` of words; without one,
    counts start at 0.  A common word is spread over tasks by blocks of ``block_rows``
    lines where the first order column is a number.  ``run``, if given, is kept with
    every row as the number of the run that wrote it.
    """
    mark = [] if run is None else [F.lit(run).alias("run")]
    order = order or [("line_id", "bigint")]
    names = [c for c, _ in order] + ["pos"]
    words = explode_words(lines, keep=names[:-1])
    text = {"text": _labelled(label, lambda b: F.concat(
        F.lit("("), F.col("word"), F.lit(","), F.col("cnt").cast("string"), F.lit(")")))}
    if fold is not None:
        columns = order + [("pos", "int"), ("word", "string")]
        states = MergedTable(f"{out_dir}/states", {"word": "string"}, {n: (t, "last") for n, t in fold.state_fields})

        def count(batch: DataFrame, batch_id: int) -> None:
            earlier = states.read(batch.sparkSession, batch_id - 1) if batch_id else None
            rows = folded(batch, "word", names, fold, columns, earlier, buckets).persist()
            try:
                counts = rows.where(~F.col(IS_STATE)).select(*names, "word", "cnt", *mark)
                counts.write.mode("overwrite").parquet(f"{out_dir}/table/batch_id={batch_id}")
                _write_text(text["text"](counts), f"{out_dir}/text/batch_id={batch_id}")
                states.add(rows.where(IS_STATE).select(
                    "word", *[F.col(f"state_{n}").alias(n) for n, _ in fold.state_fields]), batch_id)
            finally:
                rows.unpersist()

        return start_batches(words, checkpoint, available_now, count)
    return start_running(words, "word", names, {"cnt": RunningCount()}, out_dir, checkpoint,
                         lambda rows: rows.select(*names, "word", "cnt", *mark), available_now, text, block_rows,
                         None if order[0][1] in ("int", "bigint") else F.lit(0))


# ---- redistribution --------------------------------------------------------------------

def start_fan_out(lines: DataFrame, out_dir: str, checkpoint: str, m: int = 2, n: int = 4,
                  seed: int = 7, available_now: bool = False) -> StreamingQuery:
    """One line stream through four redistribution branches, each written as labelled text.

    Per micro-batch the lines are dealt to ``m`` upstream tasks, held there
    (persisted), and sent on by key, at random, round robin and by local round
    robin into ``n`` tasks.  All branches are written together as a table under
    ``<out>/table``, and each as labelled text under ``<out>/<branch>`` from
    there.  The batch is read from the source once for all four.
    """
    from sluice.operators.partitioning import (
        deal_upstream,
        partition_by_key,
        partition_random,
        partition_rescale,
        partition_turns,
    )

    def run(batch: DataFrame, batch_id: int) -> None:
        spark, table = batch.sparkSession, f"{out_dir}/table/batch_id={batch_id}"
        upstream = deal_upstream(batch.select("line_id", "value"), m).withColumn(
            "src_task", F.spark_partition_id()).persist()
        try:
            upstream.count()  # held before the branches, which run side by side, ask for it
            branches = {
                "key": partition_by_key(upstream, n, "value"),
                "shuffle": partition_random(upstream, n, seed, "line_id"),
                "rebalance": partition_turns(upstream, n, F.col("turn") + F.col("src_task")),
                "rescale": partition_rescale(upstream, m, n, turn_col="turn"),
            }
            rows = reduce(DataFrame.unionByName, [
                frame.select(F.lit(name).alias("branch"), "line_id", "value", "src_task", "task")
                for name, frame in branches.items()])
            rows.write.mode("overwrite").parquet(table)
        finally:
            upstream.unpersist()
        written = spark.read.schema(rows.schema).parquet(table)
        for name in branches:
            label = F.concat(F.lit(f"{name}:"), (F.col("task") + 1).cast("string"), F.lit("> "))
            (written.where(F.col("branch") == name).select(F.concat(label, F.col("value")).alias("value"))
             .write.mode("overwrite").text(f"{out_dir}/{name}/batch_id={batch_id}"))

    return _start(lines, checkpoint, available_now, batch_fn=run)


# ---- key-value store -------------------------------------------------------------------

# Every so many batches, a store's batch folder holds all keys instead of the changed ones.
FULL_STORE_EVERY = 50


def start_latest_store(rows: DataFrame, out_dir: str, checkpoint: str, key: str, order: str,
                       values: list[str], deliver: Callable[[DataFrame], None] | None = None,
                       available_now: bool = False) -> StreamingQuery:
    """Keep each key's latest row, the one with the largest ``order``, from a stream.

    Every micro-batch appends the latest row of each key it touches as
    ``<out>/store/batch_id=<id>``, with its ``order``; :func:`read_store`
    picks the largest per key.  So rows may arrive in any order and in any
    number of batches, and a replayed batch only rewrites its own folder.
    ``deliver``, if given, receives the latest rows of the touched keys as
    the store holds them then, never an older one that arrived late.
    """
    store = f"{out_dir}/store"

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = latest_row_per_key(batch, key, order, [order, *values])
        if batch_id and batch_id % FULL_STORE_EVERY == 0:
            earlier = _changes(spark, store, latest.schema, batch_id - 1)
            latest = latest_row_per_key(earlier.unionByName(latest), key, order, [order, *values])
        # This folder belongs to this batch of this query alone; a replay rewrites it whole.
        latest.write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}")
        if deliver is not None:
            touched = spark.read.schema(latest.schema).parquet(f"{store}/batch_id={batch_id}").select(key)
            held = _changes(spark, store, latest.schema, batch_id).join(touched, key, "left_semi")
            deliver(latest_row_per_key(held, key, order, [order, *values]))

    return _start(rows, checkpoint, available_now, batch_fn=run)


def _changes(spark: SparkSession, store: str, schema: StructType, last: int) -> DataFrame:
    """The store's rows up to a batch, from the last folder on that holds all keys."""
    since = last // FULL_STORE_EVERY * FULL_STORE_EVERY
    return (spark.read.schema(StructType([*schema, StructField("batch_id", LongType())])).parquet(store)
            .where(F.col("batch_id").between(since, last)).drop("batch_id"))


def read_store(spark: SparkSession, out_dir: str, key: str, order: str, values: list[str]) -> DataFrame:
    """The latest row per key of a store kept by :func:`start_latest_store`."""
    store = spark.read.parquet(f"{out_dir}/store")
    last = store.agg(F.max("batch_id")).first()[0] or 0
    changes = _changes(spark, f"{out_dir}/store", store.drop("batch_id").schema, last)
    return latest_row_per_key(changes, key, order, [order, *values])
