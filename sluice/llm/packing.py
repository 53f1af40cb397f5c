"""Best-fit-decreasing packing of tokenised documents into sequences of a fixed length.

Only the number of pieces of each length matters to the packing, so lengths are
counted with Spark, the plan is made from at most `capacity` counts, and every
piece then finds its own place in the plan from its rank among equal lengths.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.tokens import read_vocabulary, vocabulary_encoder
from sluice.session import job_dir

SEQUENCE_TOKENS = 4096
END_ID = 1
RANK_BUCKETS = 64
#: Pieces of text whose ids a worker keeps. Workers outlive the job, so this memory is not given back.
KNOWN_PIECES = 300_000


class OpenBins:
    """Open bins by remaining capacity, with a segment tree to find the tightest fit.

    All bins with the same room are interchangeable; they are kept as runs of
    consecutive bin numbers. Leaf r of the tree tells whether bins with room r exist.
    """

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.tree = bytearray(2 * self.size)
        self.runs: dict[int, list[tuple[int, int]]] = {}

    def _set(self, room: int, filled: bool) -> None:
        node = self.size + room
        self.tree[node] = filled
        while node > 1:
            node >>= 1
            self.tree[node] = self.tree[2 * node] | self.tree[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest room of at least length that some bin has."""
        node = self.size + length
        if self.tree[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.tree[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node if self.tree[2 * node] else 2 * node + 1
                return node - self.size
            node >>= 1
        return None

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.runs.setdefault(room, []).append((first, count))
            self._set(room, True)

    def take(self, room: int, most: int) -> tuple[int, int]:
        """Up to most consecutive bins with that room: (first bin, count)."""
        first, count = self.runs[room].pop()
        if count > most:
            self.runs[room].append((first + most, count - most))
            count = most
        if not self.runs[room]:
            self._set(room, False)
        return first, count


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where best-fit decreasing puts the pieces: rows (length, rank, bin, offset, per_bin).

    Pieces of a length from that rank up to the next row's go into consecutive
    bins from bin on, per_bin pieces to each, the first of a bin at offset. Longer
    pieces are placed first, each into the open bin with the least room that
    still fits, or a new one.
    """
    bins, used, plan = OpenBins(capacity), 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = bins.tightest(length)
            per_bin = (room or capacity) // length
            whole, most = (left // per_bin, per_bin) if left >= per_bin else (1, left)
            if room is None:
                first, count, room = used, whole, capacity
                used += whole
            else:
                first, count = bins.take(room, whole)
            plan.append((length, rank, first, capacity - room, most))
            bins.add(room - most * length, first, count)
            rank += count * most
            left -= count * most
    return plan


def token_pieces(documents: DataFrame, vocabulary: bytes, capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID) -> DataFrame:
    """Tokenise whole texts, append end_id, and cut what exceeds capacity.

    Returns doc_id, piece (from 0), start (the document's ids before it), length
    and ids_crc32 (of the ids as little-endian unsigned 32-bit integers). Null
    texts count as empty and give one piece of length 1.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary_encoder(vocabulary, KNOWN_PIECES)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                rows += [(doc_id, at // capacity, at, min(capacity, len(ids) // 4 - at),
                          zlib.crc32(ids[4 * at: 4 * (at + capacity)]))
                         for at in range(0, len(ids) // 4, capacity)]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (batch.schema.field(0).type, pa.int32(), pa.int64(),
                                                          pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, buckets: int = RANK_BUCKETS) -> DataFrame:
    """Add sequence_id and offset to rows with a length between 1 and capacity.

    pieces is read more than once and must give the same rows each time (a
    written table does). Equal lengths are ranked within hash buckets, so that a
    length that a third of all rows share is not sorted in one task.
    """
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets))
    pieces = pieces.withColumn("_bucket", bucket)
    sizes = pieces.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    counted = sizes.collect()  # at most capacity * buckets rows
    counts: dict[int, int] = {}
    earlier = np.zeros((capacity + 1, buckets), np.int64)
    for row in counted:
        counts[row["length"]] = counts.get(row["length"], 0) + row["_n"]
        earlier[row["length"], row["_bucket"]] = row["_before"]
    plan = np.array(plan_best_fit(counts, capacity), np.int64).reshape(-1, 5)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    shared = pieces.sparkSession.sparkContext.broadcast((plan, earlier))
    own = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("_rank", F.row_number().over(own) - 1)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, bucket: pd.Series, rank: pd.Series) -> pd.DataFrame:
        plan, earlier = shared.value
        length = length.to_numpy()
        rank = rank.to_numpy() + earlier[length, bucket.to_numpy()]
        at = np.searchsorted(plan[:, 0] << 44 | plan[:, 1], length << 44 | rank, "right") - 1
        _, since, first, offset, per_bin = plan[at].T
        return pd.DataFrame({"sequence_id": first + (rank - since) // per_bin,
                             "offset": offset + (rank - since) % per_bin * length})

    return (ranked.withColumn("_place", place("length", "_bucket", "_rank"))
            .select("*", "_place.sequence_id", "_place.offset").drop("_place", "_rank", "_bucket"))


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise and pack documents; the pieces are written once, without their ids, and reread."""
    spark = documents.sparkSession
    where = job_dir(spark, "token_pieces")
    token_pieces(documents, read_vocabulary(tokenizer_dir, "word_bpe_49k.json"), capacity).write.parquet(where)
    return pack(spark.read.parquet(where), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents table into sequences of 4096 tokens: one row per piece."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
