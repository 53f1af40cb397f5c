"""A trie of conversations by their turns, with counts for each shared beginning.

Conversations with the same turns are one row first. Rows are sorted by their turn ids
over range shards. Each shard is a padded matrix of turn ids: a column's change mask,
or-ed with those before it, marks the rows where nodes start, and sums between the starts
give the values of every depth. All values are sums (or minima) over rows, and each row is
compared with the one before it and after it, also across shards, so a node that several
shards hold is recombined by adding up its parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.frames import written
from sluice.llm.words import pair_hashes

#: Conversation ids of one span share a text while their digest is made.
ID_SPAN = 1024
#: Turn ids that one matrix holds at most, unless a single conversation has more.
MATRIX_CELLS = 1 << 20
#: Turns that are sorted as columns; what follows is compared as a whole.
SORTED_TURNS = 32
SHARD_ROWS = 1 << 16
_TURN = np.dtype([("id", ">u8"), ("check", ">u8"), ("words", ">u8")])


def _path(turns: Column) -> Column:
    """24 bytes for each turn: two hashes of role and text, and the text's number of words."""
    def number(value: Column) -> Column:
        return F.lpad(F.hex(value.cast("long")), 16, "0")

    def turn(t: Column) -> Column:
        role, text = F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit(""))
        return F.concat(number(F.xxhash64(role, text)), number(F.xxhash64(F.lit(2), role, text)),
                        number(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))))
    return F.unhex(F.array_join(F.transform(turns, turn), ""))


def _digest_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow step: rows sorted by path and span of ids to one row per path, with a digest of all its ids."""
    path, digest, n, least = None, None, 0, 0
    done: list[dict] = []

    def row() -> dict:
        return {"path": path, "n": n, "least": least, "ends": digest.hexdigest()}

    for batch in batches:
        for part in batch.to_pylist():
            if part["path"] != path:
                if digest:
                    done.append(row())
                path, digest, n, least = part["path"], hashlib.sha256(), 0, part["least"]
            digest.update((b"," if n else b"") + part["ids"].encode())
            n, least = n + part["n"], min(least, part["least"])
        yield pa.RecordBatch.from_pylist(done, _CLASS_ARROW)
        done = []
    if digest:
        yield pa.RecordBatch.from_pylist([row()], _CLASS_ARROW)


_CLASS_ARROW = pa.schema([("path", pa.binary()), ("n", pa.int64()), ("least", pa.int64()), ("ends", pa.string())])


def _sorted_order(paths: list[bytes]) -> np.ndarray:
    """The order of the paths' bytes, by their first turns as columns of a padded matrix."""
    wide = SORTED_TURNS * _TURN.itemsize
    turns = max(1, min(SORTED_TURNS, max(map(len, paths)) // _TURN.itemsize))
    padded = np.frombuffer(b"".join(p[:wide].ljust(turns * _TURN.itemsize, b"\0") for p in paths), _TURN)
    padded = padded.reshape(len(paths), turns)
    rest = sorted({p[wide:] for p in paths})
    rank = dict(zip(rest, range(len(rest))))
    columns = [padded[name][:, i].astype(np.uint64) for i in range(turns) for name in ("id", "check")]
    return np.lexsort([np.array([rank[p[wide:]] for p in paths]), *columns[::-1]])


def _matrices(paths: list[bytes]) -> Iterator[tuple[int, int]]:
    """Runs of rows whose padded matrices are of bounded size."""
    start, longest = 0, 1
    for i, path in enumerate(paths):
        longest = max(longest, len(path) // _TURN.itemsize)
        if i > start and (i + 1 - start) * longest > MATRIX_CELLS:
            yield start, i
            start, longest = i, max(1, len(path) // _TURN.itemsize)
    yield start, len(paths)


def trie_parts(before: bytes | None, paths: list[bytes], after: bytes | None, n: np.ndarray, least: np.ndarray,
               ends: list[str]) -> Iterator[pa.RecordBatch]:
    """What some consecutive rows add to every node on their paths, depth by depth.

    before and after are the paths next to them in the order of all rows, if there are any.
    """
    rows = len(paths)
    sizes = np.array([len(p) // _TURN.itemsize for p in paths])
    longest = int(sizes.max())
    # The rows between their neighbours; what they do not share with them is all that matters.
    wide = longest * _TURN.itemsize
    turns = np.frombuffer(b"".join(p[:wide].ljust(wide, b"\0") for p in ((before or b""), *paths, (after or b""))), _TURN)
    turns = turns.reshape(rows + 2, longest)
    ids, checks = turns["id"].astype(np.uint64), turns["check"].astype(np.uint64)
    words = turns["words"][1:-1].astype(np.int64)
    there = np.arange(longest) < sizes[:, None]

    changed = (ids[1:] != ids[:-1]) | (checks[1:] != checks[:-1])
    if before is None:
        changed[0] = True
    if after is None:
        changed[-1] = True
    np.logical_or.accumulate(changed, axis=1, out=changed)
    starts = changed[:-1] & there
    last = np.maximum(sizes - 1, 0)
    followed = ~changed[1:][np.arange(rows), last] if longest else np.zeros(rows, bool)
    empty = np.flatnonzero(sizes == 0)
    followed[empty] = [after is not None if i == rows - 1 else True for i in empty]
    leaf = (~followed).astype(np.int64)
    # Words that need not be stored again, from each depth on.
    saved = np.zeros((rows, longest + 1), np.int64)
    saved[:, :-1] = np.cumsum(((n[:, None] - starts) * words)[:, ::-1], axis=1)[:, ::-1]

    keys = (np.zeros(rows, np.uint64), np.ones(rows, np.uint64))
    parents, own = keys, np.zeros(rows, bool)
    own[0] = True
    for depth in range(longest + 1):
        if depth:
            parents, turn = keys, (ids[1:-1, depth - 1], checks[1:-1, depth - 1])
            keys = tuple(pair_hashes(k, t) for k, t in zip(keys, turn))
            own[1:] |= changed[1:-1, depth - 1]
        at = np.flatnonzero(own)
        kept = sizes[at] >= depth
        children = starts[:, depth].astype(np.int64) if depth < longest else np.zeros(rows, np.int64)
        # A node's own rows come first, and equal paths are one row.
        ended = [ends[i] if sizes[i] == depth else None for i in at[kept]]

        def total(values: np.ndarray) -> pa.Array:
            return pa.array(np.add.reduceat(values, at)[kept])

        hashes = [pa.array(k[at[kept]].view(np.int64)) for k in (*keys, *parents)]
        yield pa.RecordBatch.from_arrays(
            [*hashes, pa.array(np.full(int(kept.sum()), depth, np.int64)), pa.array(np.minimum.reduceat(least, at)[kept]),
             total(n), total(children), total(leaf), total(saved[:, max(depth - 1, 0)]), pa.array(ended, pa.string())],
            ["k1", "k2", "p1", "p2", "depth", "least", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"])


_PART_SCHEMA = ("k1 long, k2 long, p1 long, p2 long, depth long, least long, n_convs long, n_children long, "
                "n_leaves long, saved_tokens long, ends string")


def _shard_parts(table: pa.Table) -> Iterator[pa.RecordBatch]:
    paths = table["path"].to_pylist()
    order = _sorted_order(paths)
    before, after = table["before"][0].as_py(), table["after"][0].as_py()
    paths = [paths[i] for i in order]
    n, least = table["n"].to_numpy()[order], table["least"].to_numpy()[order]
    ends = table["ends"].take(pa.array(order)).to_pylist()
    for a, b in _matrices(paths):
        yield from trie_parts(paths[a - 1] if a else before, paths[a:b], paths[b] if b < len(paths) else after,
                              n[a:b], least[a:b], ends[a:b])


def prefix_trie(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row for every distinct beginning of the conversations, from the one without turns on.

    turns is an array of structs with role and text, in order; nulls count as empty, as
    does a null array. Returns conv_id (smallest member), depth, parent_conv_id (the
    parent's conv_id), n_convs (members: conversations that start so), n_children,
    n_leaves (childless nodes below and including it), saved_tokens (words that
    members share, summed over its subtree: (n_convs - 1) times the words of each node's last text) and
    ends_sha256 (digest of the comma-joined ids of members that end here, ascending). Repeated
    ids are members of their own; rows without an id are left out. No conversations give no rows.
    """
    spark = conversations.sparkSession
    rows = conversations.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.coalesce(_path(F.col(turns)), F.lit(b"")).alias("path"))
    spans = rows.groupBy("path", F.floor(F.col("id") / ID_SPAN).alias("span")).agg(
        F.count("*").alias("n"), F.min("id").alias("least"),
        F.array_join(F.array_sort(F.collect_list("id")).cast("array<string>"), ",").alias("ids"))
    classes = written(spans.repartition("path").sortWithinPartitions("path", "span").select("path", "n", "least", "ids")
                      .mapInArrow(_digest_members, "path binary, n long, least long, ends string"), "turn_paths")

    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-classes.count() // SHARD_ROWS))
    ranged = written(classes.repartitionByRange(shards, "path").withColumn("shard", F.spark_partition_id()), "turn_shards")
    in_order = Window.orderBy("shard")  # one row for each shard
    borders = ranged.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))

    def build(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_shard_parts(table))

    parts = ranged.join(borders, "shard").groupBy("shard").applyInArrow(build, _PART_SCHEMA)
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    nodes = written(parts.groupBy("k1", "k2", "p1", "p2", "depth").agg(
        F.min("least").alias("conv_id"), *[F.sum(c).alias(c) for c in sums], F.max("ends").alias("ends")), "trie_nodes")
    parents = nodes.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), (F.col("depth") + 1).alias("depth"),
                           F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, ["p1", "p2", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", *sums,
        F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
