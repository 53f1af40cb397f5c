"""Removal of passages that stand in more than one place of a corpus.

A window is WINDOW consecutive words. Every word covered by a window that also
starts somewhere else, in the same document or another, is removed.

Documents are dealt into blocks of bounded size. Blocks exchange sorted arrays of
hashes instead of rows: each hash range belongs to one task, which tells every
block which of its hashes occur twice or more. Two exchanges are made. The first
is sparse: it covers only the anchor of each window, the least hash among its
runs of ANCHOR words, so neighbouring windows mostly share one. The second covers
the windows whose anchors occur twice. Equal hashes within a block are sent at
most twice, so a passage that a third of all documents share costs little.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.words import Words, text_chunks

WINDOW = 35
ANCHOR = 18
BLOCK_BYTES = 8 << 20
_BLOB_SCHEMA = "bucket int, block int, hashes binary"


def sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """pick (minimum or maximum) over every run of size values, in log(size) passes."""
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[:len(values) - (size - width)], values[size - width:]) if size > width else values


def anchors(hashes: np.ndarray, runs: int) -> tuple[np.ndarray, np.ndarray]:
    """For one text's run hashes: the anchor of each window of so many runs, and the hashes of all anchor places."""
    if len(hashes) < runs:
        return hashes[:0], hashes[:0]
    least = sliding(hashes, runs, np.minimum)
    # A place is an anchor if it holds the least hash of any window that covers it.
    edge = np.zeros(runs - 1, np.uint64)
    covering = sliding(np.concatenate([edge, least, edge]), runs, np.maximum)
    return least, hashes[hashes == covering]


class _Texts:
    """Hashes of the windows of each text of a column, chunk by chunk."""

    def __init__(self, texts: pa.ChunkedArray, window: int):
        self.texts, self.window, self.anchor = texts.combine_chunks(), window, min(ANCHOR, window)

    def __iter__(self) -> Iterator[tuple[int, Words, np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
        texts = self.texts.chunks[0] if isinstance(self.texts, pa.ChunkedArray) else self.texts
        for row, data, offsets in text_chunks(texts):
            words = Words(data, offsets)
            runs, run_bounds = words.windows(self.anchor)
            windows, bounds = words.windows(self.window)
            found = [anchors(runs[a:b], self.window - self.anchor + 1) for a, b in zip(run_bounds, run_bounds[1:])]
            yield row, words, windows, bounds, found


def _blobs(block: int, hashes: list[np.ndarray], buckets: int) -> pa.Table:
    """Hashes of a block by bucket (range of hashes), those that occur repeatedly twice."""
    values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]), return_counts=True)
    values = np.repeat(values, np.minimum(counts, 2))
    limits = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
    cuts = [0, *np.searchsorted(values, limits).tolist(), len(values)]
    rows = [(b, values[x:y].tobytes()) for b, (x, y) in enumerate(zip(cuts, cuts[1:])) if y > x]
    return pa.table({"bucket": pa.array([b for b, _ in rows], pa.int32()),
                     "block": pa.array([block] * len(rows), pa.int32()),
                     "hashes": pa.array([v for _, v in rows], pa.binary())})


def _joined(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint64)


def _repeated(blobs: DataFrame) -> DataFrame:
    """For every block, those of its hashes that occur twice or more in all blocks."""
    def find(table: pa.Table) -> pa.Table:
        values, counts = np.unique(_joined(table), return_counts=True)
        values = values[counts > 1]
        own = [np.unique(np.frombuffer(v, np.uint64)) for v in table["hashes"].to_pylist()]
        found = [_members(h, values) for h in own]
        return pa.table({"bucket": table["bucket"], "block": table["block"],
                         "hashes": pa.array([h[m].tobytes() for h, m in zip(own, found)], pa.binary())})

    return blobs.groupBy("bucket").applyInArrow(find, _BLOB_SCHEMA)


def _members(hashes: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Which hashes are among the sorted values."""
    if not len(sorted_values):
        return np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(sorted_values, hashes), len(sorted_values) - 1)
    return sorted_values[at] == hashes


def _covered(windows: np.ndarray, n_words: int, size: int) -> np.ndarray:
    """Which words the chosen windows cover."""
    change = np.zeros(n_words + 1, np.int64)
    at = np.flatnonzero(windows)
    change[at] += 1
    np.subtract.at(change, at + size, 1)
    return np.cumsum(change)[:-1] > 0


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW, text: str = "text") -> DataFrame:
    """Add n_words, n_removed and kept (the words left, joined by one space) to every row.

    All other columns are kept; input columns named n_words, n_removed, kept or
    _block are replaced. Null texts have no words. Repeated rows are places of
    their own, so the texts of two equal rows are removed from both.
    """
    spark = documents.sparkSession
    documents = documents.drop("n_words", "n_removed", "kept", "_block")
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // BLOCK_BYTES))
    plain = [c for c, kind in documents.dtypes if "map<" not in kind]
    blocks = documents.withColumn("_block", F.pmod(F.xxhash64(*plain), F.lit(n)).cast("int"))

    def send_anchors(table: pa.Table) -> pa.Table:
        places = [p for *_, found in _Texts(table[text], window) for _, p in found]
        return _blobs(table["_block"][0].as_py(), places, n)

    def send_windows(table: pa.Table, repeated: pa.Table) -> pa.Table:
        if not table.num_rows or not repeated.num_rows:
            return _blobs(0, [], n)
        known, sent = np.sort(_joined(repeated)), []
        for *_, windows, _, found in _Texts(table[text], window):
            values, counts = np.unique(windows[_members(np.concatenate([a for a, _ in found]), known)], return_counts=True)
            sent.append(np.repeat(values, np.minimum(counts, 2)))
        return _blobs(table["_block"][0].as_py(), sent, n)

    def remove(table: pa.Table, repeated: pa.Table) -> pa.Table:
        known = np.sort(_joined(repeated))
        added = []  # small Arrow arrays: Python strings of a whole block would take several times their size
        for row, words, windows, bounds, _ in _Texts(table[text], window):
            hit = _members(windows, known)
            n_removed, kept = np.zeros(len(bounds) - 1, np.int64), []
            for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                value = table[text][row + i].as_py()
                own = value.encode().split() if value else []
                if hit[a:b].any():
                    gone = _covered(hit[a:b], len(own), window)
                    n_removed[i] = gone.sum()
                    own = compress(own, (~gone).tolist())
                kept.append(b" ".join(own).decode())
            added.append(pa.record_batch([pa.array(np.diff(words.bounds)), pa.array(n_removed), pa.array(kept, pa.string())],
                                         ["n_words", "n_removed", "kept"]))
        out = table.drop_columns(["_block"])
        for name, column in zip(added[0].schema.names, pa.Table.from_batches(added).columns):
            out = out.append_column(name, column)
        return out

    def with_repeated(blobs: DataFrame, step: Callable, schema: T.StructType | str) -> DataFrame:
        return blocks.groupBy("_block").cogroup(_repeated(blobs).groupBy("block")).applyInArrow(step, schema)

    schema = T.StructType([*documents.schema, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())])
    windows = with_repeated(blocks.groupBy("_block").applyInArrow(send_anchors, _BLOB_SCHEMA), send_windows, _BLOB_SCHEMA)
    return with_repeated(windows, remove, schema)


def passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages from the documents table: word counts and a digest of what is kept."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
