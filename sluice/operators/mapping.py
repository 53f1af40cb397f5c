"""Per-task functions: maps with setup and teardown, and user table functions.

A map with a lifecycle runs ``setup`` once per task before its first batch,
the function on every Arrow batch of the task's rows, and ``teardown`` once
per task after the last batch -- also when the function fails.  Batches are
pandas DataFrames, so the function is vectorised; the task's context (its
partition index, stage and attempt) is handed to every call.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from sluice.functions.text import line_tokens


def map_with_lifecycle(
    df: DataFrame,
    fn: Callable[[pd.DataFrame, Any, TaskContext], pd.DataFrame],
    schema: str,
    setup: Callable[[TaskContext], Any] | None = None,
    teardown: Callable[[Any, TaskContext], None] | None = None,
) -> DataFrame:
    """Apply ``fn(batch, resource, ctx)`` to every batch, with per-task setup and teardown.

    ``setup(ctx)`` returns the task's resource (a connection, a model, a
    counter); ``teardown(resource, ctx)`` releases it.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        resource = setup(ctx) if setup else None
        try:
            for batch in batches:
                yield fn(batch, resource, ctx)
        finally:
            if teardown:
                teardown(resource, ctx)

    return df.mapInPandas(run, schema)


class TaskAudit:
    """Default per-task hooks: open an audit record, count rows, log it at teardown.

    The record names the stage, partition and attempt, and the log line is
    written to the executor's log when the task ends, also when it fails.
    """

    def setup(self, ctx: TaskContext) -> dict:
        return {"stage": ctx.stageId(), "task": ctx.partitionId(),
                "attempt": ctx.attemptNumber(), "rows": 0, "started": time.time()}

    def teardown(self, record: dict, ctx: TaskContext) -> None:
        logging.getLogger("sluice.tasks").info(
            "stage %s task %s attempt %s: %s rows in %.3fs", record["stage"], record["task"],
            record["attempt"], record["rows"], time.time() - record["started"])


def tag_task(batch: pd.DataFrame, resource: Any, ctx: TaskContext) -> pd.DataFrame:
    """Map function that adds the handling task's 0-based index as ``task``."""
    if isinstance(resource, dict) and "rows" in resource:
        resource["rows"] += len(batch)
    return batch.assign(task=pd.Series(ctx.partitionId(), index=batch.index, dtype="int32"))


def with_task_info(df: DataFrame, setup=None, teardown=None) -> DataFrame:
    """The rows with the index of the task that handled them, under a per-task lifecycle.

    Without hooks, :class:`TaskAudit` opens a record per task and logs the
    task's row count when it ends.
    """
    if setup is None and teardown is None:
        audit = TaskAudit()
        setup, teardown = audit.setup, audit.teardown
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    return map_with_lifecycle(df, tag_task, schema + ", task int", setup, teardown)


@udtf(returnType="pos int, word string, one int")
class WordPairs:
    """Table function: a ``(word, 1)`` pair, with its position, for every token of a line."""

    def eval(self, line: str):
        if line is None:
            return
        trimmed = line.rstrip(" ")
        if line == "":
            tokens = [""]
        elif trimmed == "":
            tokens = []
        else:
            tokens = trimmed.split(" ")
        for i, word in enumerate(tokens):
            yield i, word, 1


def process_lines(df: DataFrame, fn=WordPairs, line_col: str = "value",
                  keep: list[str] | None = None) -> DataFrame:
    """Apply a user table function to every line with a lateral join.

    The table function may emit any number of rows per line.  This is the
    hook for user logic that built-in expressions cannot state; for plain
    tokenising, :func:`sluice.operators.words.word_pairs` does the same in
    the JVM.
    """
    keep = list(keep or [])
    return df.lateralJoin(fn(F.col(line_col).outer())).select(*keep, *fn.returnType.fieldNames())


def built_in_pairs(df: DataFrame, line_col: str = "value") -> DataFrame:
    """The JVM-side equivalent of :class:`WordPairs`, for comparison."""
    return df.select(F.posexplode(line_tokens(line_col)).alias("pos", "word")).withColumn(
        "one", F.lit(1))
