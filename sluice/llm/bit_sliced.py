"""Exact top-k inner products over quantised vectors with a bit-sliced index.

Every component of a block of rows is kept as bitmaps, one per binary digit. A
query's scores are added up for all rows at once with bitwise operations, and
the best rows are then found from the most significant slice downward.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from sluice.llm.vectors import search_in_blocks, usable_vectors

TOP = 20
SCALE = 64
QUERY_STEP = 20
BLOCK_ROWS = 16384
PART_QUERIES = 1024


def _bitmap(rows: np.ndarray) -> np.ndarray:
    """Booleans as 64-bit words, row i at bit i % 64 of word i // 64."""
    packed = np.packbits(rows, bitorder="little")
    return np.concatenate([packed, np.zeros(-len(packed) % 8, np.uint8)]).view(np.uint64)


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _add(columns: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """Sum of bitmaps by weight (powers of two): the slices of the total, least significant first."""
    slices, weight = [], 0
    while any(w >= weight and maps for w, maps in columns.items()):
        maps, carried = columns[weight], columns[weight + 1]
        while len(maps) > 2:
            a, b, c = maps.pop(), maps.pop(), maps.pop()
            either = a ^ b
            maps.insert(0, either ^ c)
            carried.append(a & b | either & c)
        if len(maps) == 2:
            a, b = maps
            carried.append(a & b)
            maps[:] = [a ^ b]
        slices.append(maps[0] if maps else None)
        weight += 1
    return slices


class BitSlicedIndex:
    """Bitmaps of the digits of integer rows (n, dimensions), each component counted from its least value."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.all = _bitmap(np.ones(len(values), bool))
        self.slices = []
        for column in values.T:
            raised = (column - column.min()).astype(np.uint64)
            digits = int(raised.max()).bit_length()
            self.slices.append([_bitmap((raised >> np.uint64(d)) & np.uint64(1) != 0) for d in range(digits)])

    def top(self, query: np.ndarray, k: int, without: int | None = None) -> np.ndarray:
        """Rows with the k greatest inner products, the first rows where scores are equal.

        A negative factor counts down from the greatest value: it adds the
        complement of each slice. Constants shift all scores alike and are left out.
        """
        columns: dict[int, list[np.ndarray]] = defaultdict(list)
        for factor, slices in zip(query.tolist(), self.slices):
            if factor < 0:
                slices = [~s for s in slices]
            factor, shift = abs(factor), 0
            while factor:
                if factor & 1:
                    for digit, bitmap in enumerate(slices):
                        columns[digit + shift].append(bitmap)
                factor, shift = factor >> 1, shift + 1
        sure, tied = np.zeros_like(self.all), self.all.copy()
        if without is not None:
            tied[without // 64] &= ~(np.uint64(1) << np.uint64(without % 64))
        for bitmap in reversed(_add(columns)):
            if bitmap is None:
                continue
            upper = tied & bitmap
            count = int(np.bitwise_count(sure | upper).sum())
            if count >= k:
                tied = upper
            else:
                sure |= upper
                tied &= ~bitmap
        sure = _rows(sure)
        return np.concatenate([sure, _rows(tied)[:k - len(sure)]])


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int = TOP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best rows of one block for each query: query ids, row ids, inner products of the integer vectors."""
    rows, asked = vectors.astype(np.int64), queries.astype(np.int64)
    index = BitSlicedIndex(rows)
    own = dict(zip(ids.tolist(), range(len(ids))))
    found = [index.top(query, k, own.get(key)) for key, query in zip(query_ids.tolist(), asked)]
    which = np.repeat(np.arange(len(asked)), [len(f) for f in found])
    at = np.concatenate(found)
    return query_ids[which], ids[at], np.einsum("ij,ij->i", asked[which], rows[at])


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Every component x of (id, vector) as floor(scale * x)."""
    return vectors.selectExpr("id", f"transform(vector, x -> double(floor(x * {scale}))) as vector")


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, the 20 others with the greatest quantised inner product."""
    vectors = quantised(usable_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet")))
    return search_in_blocks(vectors, vectors.where(f"id % {QUERY_STEP} = 0"), search_block, TOP,
                            BLOCK_ROWS, PART_QUERIES, "long", best_first=True)
