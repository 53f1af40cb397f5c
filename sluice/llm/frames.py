"""Steps that several operators share: written tables, groups in sorted batches, components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import job_dir


def written(frame: DataFrame, name: str) -> DataFrame:
    """The frame's rows, written to a new folder below the checkpoint root and reread.

    Later steps then read the table, also after an executor is lost.
    """
    path = job_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most rows, so that what a step makes of one stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def runs_of_equal_rows(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of consecutive rows with equal integer keys, from batches sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(batch.schema.get_field_index(k)).to_numpy() for k in keys]
        new = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        bounds = [0, *new.tolist(), batch.num_rows]
        if last is not None and last != tuple(c[0] for c in columns):
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(bounds[:-2], bounds[1:-1]):
            yield pa.Table.from_batches([*held, batch.slice(start, end - start)])
            held = []
        held.append(batch.slice(bounds[-2]))
        last = tuple(c[-1] for c in columns)
    if held:
        yield pa.Table.from_batches(held)


def spanning_edges(linked: np.ndarray) -> list[tuple[int, int]]:
    """Edges (node, root) that connect what a symmetric boolean matrix connects, at most one per node."""
    edges, open_nodes = [], np.ones(len(linked), bool)
    for root in range(len(linked)):
        if not open_nodes[root]:
            continue
        open_nodes[root] = False
        frontier = [root]
        while frontier:
            found = np.flatnonzero(linked[frontier.pop()] & open_nodes)
            open_nodes[found] = False
            frontier += found.tolist()
            edges += [(int(node), root) for node in found]
    return edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, root): the smallest node that each node of the edges (a, b) is connected with.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows. Rounds grow
    with the logarithm of the longest path. A node with very many neighbours is
    pre-aggregated and joined, never gathered.
    """
    links = (edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct())
    state = None
    while True:
        links = written(links, "component_links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                links.select("v", "v").distinct())
        state = now
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        links = (larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least).distinct())
