"""Searches of a query set against blocks of vectors, with the best of all blocks merged."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: search(ids, vectors, query ids, query vectors) gives arrays of query ids, found ids and scores.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Rows (id, vector array<double>) without empty vectors, nulls, NaN or infinities."""
    rows = table.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.where("id is not null and size(vector) > 0 and "
                      "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a table, in ascending order of the ids."""
    ids = table["id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    values = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids[order], values.reshape(len(ids), -1)[order]


def search_in_blocks(vectors: DataFrame, queries: DataFrame, search: Search, k: int, block_rows: int,
                     part_queries: int, score: str, best_first: bool) -> DataFrame:
    """The k best rows of every query: query_id, rank (from 1), vec_id, score of the given type.

    A query is answered among the vectors of its own length. There, every part of the
    queries meets every block of the vectors in a task of its own; each returns at most k rows for a query. Equal scores go to the smaller
    vec_id. best_first tells that greater scores are better.
    """
    def counted(frame: DataFrame, rows: int, name: str) -> DataFrame:
        return frame.groupBy(F.size("vector").alias("size")).agg(F.ceil(F.count("*") / rows).cast("int").alias(name))

    sizes = F.broadcast(counted(vectors, block_rows, "blocks").join(counted(queries, part_queries, "parts"), "size"))

    def dealt(frame: DataFrame, own: str, n: str, other: str, others: str) -> DataFrame:
        return (frame.withColumn("size", F.size("vector")).join(sizes, "size")
                .withColumn(own, F.pmod(F.xxhash64("id"), F.col(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(others) - 1)))
                # Fresh columns: both sides may come from one table.
                .select(*[F.col(c).alias(c) for c in ("id", "vector", "size", "block", "part")])
                .groupBy("size", "block", "part"))

    def meet(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = [[], [], []]
        if rows.num_rows and asked.num_rows:
            found = search(*_matrix(rows), *_matrix(asked))
        kind = pa.int64() if score == "long" else pa.float64()
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()),
                         "score": pa.array(found[2], kind)})

    found = (dealt(vectors, "block", "blocks", "part", "parts")
             .cogroup(dealt(queries, "part", "parts", "block", "blocks"))
             .applyInArrow(meet, f"query_id long, vec_id long, score {score}"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score") if best_first else F.asc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
