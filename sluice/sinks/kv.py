"""Key-value delivery: latest value per key, snapshot merges and store writers.

A key-value store keeps one value per key, so a batch is first reduced to its
latest row per key (a grouped ``max_by`` on the order column, combined per
partition before the shuffle, so a hot key costs one partial row per
partition).  Writing that reduced batch is idempotent: replaying it leaves the
store unchanged, and no two tasks race on one key.

Two kinds of store are supported:

* a snapshot table ``(key, value)`` that Spark merges and rewrites as a new
  version (:func:`merge_snapshot`);
* an external store reached through a client from a factory, one client per
  task, with pipelined ``SET`` or ``HSET`` calls in batches
  (:func:`deliver_set`, :func:`deliver_hash`).  The factory is called on the
  executors, so it must be picklable; :func:`redis_factory` is one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class KeyValueClient(Protocol):
    def set_many(self, items: list[tuple[str, str]]) -> None: ...

    def hset_many(self, name: str, items: list[tuple[str, str]]) -> None: ...

    def close(self) -> None: ...


def latest_per_key(df: DataFrame, key: str | Column, value: str | Column, order: str | Column,
                   key_name: str = "key", value_name: str = "value") -> DataFrame:
    """One row per key holding the value of its latest row in ``order``."""
    k = F.col(key) if isinstance(key, str) else key
    return df.groupBy(k.alias(key_name)).agg(F.max_by(value, order).alias(value_name))


def latest_row_per_key(df: DataFrame, key: str, order: str, cols: list[str]) -> DataFrame:
    """One row per key: ``key`` and ``cols`` taken from its row with the largest ``order``.

    Each column is its own ``max_by`` on the order column, so numeric
    columns keep a fixed-width aggregation buffer and Spark uses hash
    aggregation; render text (such as JSON) after this step, not before.
    """
    return df.groupBy(key).agg(*[F.max_by(c, order).alias(c) for c in cols])


def merge_snapshot(snapshot: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge latest values into a ``(key, value)`` snapshot.

    One row per key of either side: the new value where the key has one,
    otherwise the old value unchanged; ``updated`` tells which.  Both sides
    hold one row per key, so the full outer join shuffles each key once.
    """
    old = snapshot.select("key", F.col("value").alias("old_value"))
    new = latest.select("key", F.col("value").alias("new_value"))
    merged = old.join(new, "key", "full_outer")
    return merged.select(
        "key",
        F.when(F.col("new_value").isNotNull(), F.col("new_value"))
        .otherwise(F.col("old_value")).alias("value"),
        F.col("new_value").isNotNull().alias("updated"))


def changed_keys(snapshot: DataFrame, latest: DataFrame) -> DataFrame:
    """Keys whose stored value changes (or appears) when ``latest`` is merged in."""
    old = snapshot.select("key", F.col("value").alias("old_value"))
    new = latest.select("key", F.col("value").alias("new_value"))
    return (new.join(old, "key", "left")
            .where(F.col("old_value").isNull() | (F.col("old_value") != F.col("new_value")))
            .select("key", "old_value", "new_value"))


def _batched(rows: Iterable[Any], size: int) -> Iterable[list[Any]]:
    batch: list[Any] = []
    for row in rows:
        batch.append(row)
        if len(batch) >= size:
            yield batch
            batch = []
    if batch:
        yield batch


def deliver_set(latest: DataFrame, factory: Callable[[], KeyValueClient],
                batch_size: int = 500) -> None:
    """``SET key value`` for every row of a per-key reduced frame, from the executors."""

    def write(rows):
        client = factory()
        try:
            for batch in _batched(((r["key"], r["value"]) for r in rows), batch_size):
                client.set_many(batch)
        finally:
            client.close()

    latest.select("key", "value").foreachPartition(write)


def deliver_hash(latest: DataFrame, factory: Callable[[], KeyValueClient],
                 batch_size: int = 500) -> None:
    """``HSET hash_name field value`` for every row of a ``(hash_name, field, value)`` frame."""

    def write(rows):
        client = factory()
        try:
            for batch in _batched(((r["hash_name"], r["field"], r["value"]) for r in rows),
                                  batch_size):
                by_name: dict[str, list[tuple[str, str]]] = {}
                for name, fld, val in batch:
                    by_name.setdefault(name, []).append((fld, val))
                for name, items in by_name.items():
                    client.hset_many(name, items)
        finally:
            client.close()

    latest.select("hash_name", "field", "value").foreachPartition(write)


class _RedisClient:
    def __init__(self, host: str, port: int, db: int):
        import redis  # imported on the executor, only when a store is really used

        self._r = redis.Redis(host=host, port=port, db=db)

    def set_many(self, items):
        pipe = self._r.pipeline(transaction=False)
        for k, v in items:
            pipe.set(k, v)
        pipe.execute()

    def hset_many(self, name, items):
        self._r.hset(name, mapping=dict(items))

    def close(self):
        self._r.close()


def redis_factory(host: str, port: int = 6379, db: int = 0) -> Callable[[], KeyValueClient]:
    """A picklable factory of Redis clients (needs the ``redis`` package on executors)."""

    def make() -> KeyValueClient:
        return _RedisClient(host, port, db)

    return make
