"""All pairs of vectors with a high cosine, found by tiled comparison along principal axes.

Equal vectors are one class from the start. Classes are dealt into blocks of bounded
size, and every pair of blocks is compared in a task of its own. There, both blocks are
turned to their common principal axes, strongest first, and compared tile by tile:
products of the leading dimensions are added up, and what the others can still add is at
most the product of the two suffix norms. Rows and columns of a tile that cannot reach the
threshold leave it; most tiles end after the first dimensions. What is left is decided on
the vectors themselves, in double precision, so no link is missed.

A task returns one row for each class it links: how many vectors, and one class that is
connected with it. Pairs are never listed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.frames import connected_components, written
from sluice.llm.vectors import usable_vectors

MIN_COSINE = 0.9
#: Components of all vectors of one block.
BLOCK_VALUES = 1 << 20
TILE = 1024
#: Shares of the dimensions after which a tile is looked at again.
STEPS = (0.2, 0.35, 0.6, 1.0)
_ROUNDING = 1e-9


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Orthogonal columns, by descending second moment of the vectors along them."""
    return np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1]


def suffix_norms(vectors: np.ndarray, cuts: list[int]) -> np.ndarray:
    """Per cut, the length of what each vector has from there on."""
    return np.array([np.linalg.norm(vectors[:, cut:], axis=1) for cut in cuts])


def tile_candidates(a: np.ndarray, b: np.ndarray, a_rest: np.ndarray, b_rest: np.ndarray, cuts: list[int],
                    least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a and b that may have a product of at least this with a row of the other side."""
    rows, columns = np.arange(len(a)), np.arange(len(b))
    products, since = np.zeros((len(a), len(b))), 0
    for step, cut in enumerate(cuts):
        products += a[rows, since:cut] @ b[columns, since:cut].T
        open_pairs = products + np.outer(a_rest[step, rows], b_rest[step, columns]) >= least - _ROUNDING
        in_row, in_column = open_pairs.any(axis=1), open_pairs.any(axis=0)
        rows, columns, since = rows[in_row], columns[in_column], cut
        if not len(rows):
            break
        products = products[np.ix_(in_row, in_column)]
    return rows, columns


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Pairs (row, column) that connect what a boolean matrix of rows against columns connects."""
    links, rows, columns = [], linked.any(axis=1), linked.any(axis=0)
    while rows.any():
        frontier = [int(np.argmax(rows))]
        rows[frontier] = False
        while len(frontier):
            reached = []
            for row in frontier:
                found = np.flatnonzero(linked[row] & columns)
                columns[found] = False
                links += [(row, int(column)) for column in found]
                reached += found.tolist()
            frontier = []
            for column in reached:
                found = np.flatnonzero(linked[:, column] & rows)
                rows[found] = False
                links += [(int(row), column) for row in found]
                frontier += found.tolist()
                if not rows.any():
                    break
    return links


class _Roots:
    """Disjoint sets of numbers, each known by one of its members."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def of(self, node: int) -> int:
        while self.parent[node] != node:
            self.parent[node] = self.parent[self.parent[node]]
            node = self.parent[node]
        return node

    def join(self, a: int, b: int) -> None:
        a, b = self.of(a), self.of(b)
        self.parent[max(a, b)] = min(a, b)


def _compare_blocks(least: float):
    """Grouped Arrow step: the classes of two blocks (or of one) to their links between the blocks (or within)."""
    def run(table: pa.Table) -> pa.Table:
        own = table["own"].to_numpy()
        same = table["first"][0].as_py() == table["second"][0].as_py()
        vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(own), -1)
        lengths = np.linalg.norm(vectors, axis=1)
        turned = (vectors / lengths[:, None]) @ principal_axes(vectors / lengths[:, None])
        cuts = sorted({max(1, round(share * vectors.shape[1])) for share in STEPS})
        rest = suffix_norms(turned, cuts)
        weight = table["n"].to_numpy()
        # Like vectors stand together, so that the others of a tile can leave it.
        order = np.lexsort((turned[:, 0], own))
        sides = [order] * 2 if same else [order[own[order] == table[c][0].as_py()] for c in ("first", "second")]
        n_links, roots = np.zeros(len(own), np.int64), _Roots(len(own))
        for i in range(0, len(sides[0]), TILE):
            left = sides[0][i:i + TILE]
            for j in range(i if same else 0, len(sides[1]), TILE):
                right = sides[1][j:j + TILE]
                rows, columns = tile_candidates(turned[left], turned[right], rest[:, left], rest[:, right], cuts, least)
                if not len(rows) or not len(columns):
                    continue
                a, b = left[rows], right[columns]
                linked = (vectors[a] @ vectors[b].T) / np.outer(lengths[a], lengths[b]) >= least
                linked &= a[:, None] != b
                n_links[a] += linked @ weight[b]
                if not same or i != j:
                    n_links[b] += weight[a] @ linked
                for row, column in spanning_links(linked):
                    roots.join(int(a[row]), int(b[column]))
        found = np.flatnonzero(n_links)
        node = table["node"].to_numpy()
        root = node[[roots.of(int(i)) for i in found]] if len(found) else node[:0]
        return pa.table({"node": node[found], "n_links": n_links[found], "root": root})
    return run


def similar_vectors(table: DataFrame, least: float = MIN_COSINE, key: str = "vec_id", vector: str = "embedding",
                    ) -> DataFrame:
    """Links and components of vectors with a cosine of at least this: one row per input row.

    Returns vec_id, n_links (other vectors linked directly), component_id (smallest
    vec_id reachable by links, itself included) and kept (vec_id = component_id). Empty
    and zero vectors and those with null or non-finite components link with nothing, nor do
    vectors of different lengths. Repeated rows are vectors of their own; rows without a
    key are left out.
    """
    prints = {"size": F.size("vector"), "f1": F.xxhash64("vector"), "f2": F.xxhash64(F.lit(2), "vector")}
    usable = usable_vectors(table, key, vector).where("exists(vector, x -> x <> 0)").withColumns(prints)
    classes = written(usable.groupBy("size", "f1", "f2").agg(
        F.min("id").alias("least"), F.count("*").alias("n"), F.first("vector").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id()), "vector_classes")

    blocks = classes.groupBy("size").agg(F.ceil(F.count("*") * F.col("size") / BLOCK_VALUES).cast("int").alias("blocks"))
    met = (classes.join(blocks, "size").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("size", "node", "n", "vector", "own", F.least("own", "other").alias("first"),
                   F.greatest("own", "other").alias("second")))
    # A fixed number of tasks: the rows are few, but the work on them is not.
    tasks = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = written(met.repartition(tasks, "size", "first", "second").groupBy("size", "first", "second").applyInArrow(
        _compare_blocks(least), "node long, n_links long, root long"), "vector_links")

    components = connected_components(links.selectExpr("node as a", "root as b"))
    known = (classes.select("f1", "f2", "size", "node", "least", "n")
             .join(links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left")
             .join(components, "node", "left").withColumn("root", F.coalesce("root", "node")))
    smallest = known.groupBy("root").agg(F.min("least").alias("component_id"))
    known = known.join(smallest, "root").select(
        "size", "f1", "f2", (F.coalesce("n_links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id")

    rest = table.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    return (rest.where("id is not null").withColumns(prints).select("id", *prints).join(known, ["size", "f1", "f2"], "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the embeddings table, whatever the vectors' labels."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
