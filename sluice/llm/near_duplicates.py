"""Near-duplicate documents: SetSketch registers, bands, joint likelihood, exact confirmation.

Two documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold; a component is everything that links connect.

1. Each document gets a sketch: REGISTERS minima of exponentially distributed
   hashes of its shingles, truncated to exponentially spaced steps (base BASE).
   Equal registers are about as likely as the sets are similar.
2. Documents with equal sets are one class from here on, whatever their number.
3. Classes that agree in a band of registers meet. In each meeting, pairs whose
   registers are unlikely for the threshold are dropped, by the joint likelihood
   of the similarity given both set sizes. Very large meetings skip this step:
   all their classes are joined to the least one.
4. The rest forms groups. Each group's full sets are compared exactly, in blocks
   of bounded size. First each block is compared within itself and with a few
   representatives of the group, which connects most of a group of near copies.
   Then the classes outside the group's largest component meet all other blocks.
   The confirmed links give the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.frames import connected_components, runs_of_equal_rows, spanning_edges, written
from sluice.llm.words import Words, mix, powers, text_chunks

BASE = 1.065
STEPS = 254
BANDS = 28
BAND_REGISTERS = 6
REGISTERS = BANDS * BAND_REGISTERS
#: A pair is dropped when some similarity below the threshold is e**12 times as likely.
LIKELIHOOD_MARGIN = 12.0
LARGEST_MEETING = 1000
BLOCK_CLASSES = 512
BLOCK_SHINGLES = 1 << 20
REPRESENTATIVES = 16

_MULTIPLIERS = mix(powers(0xD1342543DE82EF95, REGISTERS) + np.uint64(7)) | np.uint64(1)
_SLICE = 1 << 15


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and their bounds.

    Texts with fewer than size words have one shingle, all their words; texts
    without words have none.
    """
    hashes, bounds = words.windows(size)
    counts = np.diff(words.bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    text = np.repeat(np.arange(len(counts)), np.diff(bounds))
    if len(short):
        whole = []
        for i in short:
            h = np.uint64(counts[i])
            for word in words.hashes[words.bounds[i]:words.bounds[i + 1]]:
                h = mix(np.array([h ^ word]))[0]
            whole.append(h)
        hashes, text = np.concatenate([hashes, np.array(whole, np.uint64)]), np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    return hashes, np.searchsorted(text, np.arange(len(counts) + 1))


def sketch(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SetSketch registers (uint8) of each nonempty set; empty sets get zeros."""
    filled = np.flatnonzero(np.diff(bounds))
    out = np.zeros((len(bounds) - 1, REGISTERS), np.uint8)
    if not len(filled):
        return out
    least = np.full((REGISTERS, len(filled)), np.iinfo(np.uint64).max, np.uint64)
    starts = bounds[:-1][filled]
    for since in range(0, len(sets), _SLICE):  # slices stay in the processor's cache
        until = min(since + _SLICE, len(sets))
        first, last = np.searchsorted(starts, [since, until - 1], "right")
        own = slice(max(first - 1, 0), last)
        cuts = np.maximum(starts[own] - since, 0)
        for r, multiplier in enumerate(_MULTIPLIERS):
            values = sets[since:until] * multiplier
            values ^= values >> np.uint64(32)
            least[r, own] = np.minimum(least[r, own], np.minimum.reduceat(values * multiplier, cuts))
    # The minimum of uniform values, turned into that of exponential ones.
    exponential = -np.log1p(-(least.astype(np.float64) + 1) / 2.0**64 * (1 - 1e-16))
    steps = np.floor(1 - np.log(np.maximum(exponential, 1e-300)) / np.log(BASE))
    out[filled] = np.clip(steps, 0, STEPS + 1).T
    return out


def _differs(x: np.ndarray) -> np.ndarray:
    """Chance that one register exceeds the other's, x being its set's share of their union's own part."""
    return -np.log1p(-np.maximum(x, 1e-9) * (BASE - 1) / BASE) / np.log(BASE)


def plausible(registers: np.ndarray, sizes: np.ndarray, threshold: float, rows: int = 128) -> np.ndarray:
    """Which pairs of sets may be as similar as threshold, by the joint likelihood of their registers."""
    return np.concatenate([_plausible_rows(registers, sizes, threshold, slice(i, i + rows))
                           for i in range(0, len(sizes), rows)])


def _plausible_rows(registers: np.ndarray, sizes: np.ndarray, threshold: float, rows: slice) -> np.ndarray:
    """Some rows of the matrix, which bounds what the likelihoods take."""
    more = np.array([(row > registers).sum(1) for row in registers[rows]])
    less = np.array([(row < registers).sum(1) for row in registers[rows]])
    equal = REGISTERS - more - less
    u = sizes[rows, None] / (sizes[rows, None] + sizes)
    most = np.minimum(u / (1 - u), (1 - u) / u)

    def likelihood(similarity: np.ndarray) -> np.ndarray:
        up, down = _differs(u - (1 - u) * similarity), _differs(1 - u - u * similarity)
        return more * np.log(up) + less * np.log(down) + equal * np.log(np.maximum(1 - up - down, 1e-9))

    at = likelihood(np.minimum(threshold, most))
    below = np.full(u.shape, -np.inf)
    for similarity in np.arange(0.05, threshold, 0.05):
        below = np.maximum(below, likelihood(np.minimum(similarity, most)))
    return (most >= threshold * (1 - 1e-9)) & (below - at < LIKELIHOOD_MARGIN)


def exact_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of full sets have a similarity of at least percent / 100."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    width = max(64, (1 << 22) // len(sets))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        since, until = np.searchsorted(column, [first, first + width])
        member = np.zeros((len(sets), width), np.float32)
        member[owner[since:until], column[since:until] - first] = 1
        common += member @ member.T
    return 100 * common >= percent * (sizes[:, None] + sizes - common)


def _set_rows(shingle: int, with_sets: bool):
    """Arrow step: (id, text) to id, set fingerprint, size, and either registers or the full set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1)):
                sets, bounds = shingle_sets(Words(data, offsets, lower=True), shingle)
                n = len(offsets) - 1
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(sets ^ np.uint64(k)))]) for k in (1, 2)]
                prints = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
                if with_sets:
                    values = [sets[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                else:
                    values = [r.tobytes() for r in sketch(sets, bounds)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), pa.array(prints[0]), pa.array(prints[1]),
                     pa.array(np.diff(bounds).astype(np.int64)), pa.array(values, pa.binary())],
                    ["doc_id", "f1", "f2", "n_shingles", "value"])
    return run


_SET_SCHEMA = "doc_id long, f1 long, f2 long, n_shingles long, value binary"


def _candidate_edges(meetings: DataFrame, threshold: float) -> DataFrame:
    """Edges between the classes of each meeting (band value) that may be similar enough.

    A task holds one meeting at a time, so meetings must be small.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs_of_equal_rows(batches, ["band"]):
            ids = group["id"].to_numpy()
            registers = np.frombuffer(b"".join(group["value"].to_pylist()), np.uint8).reshape(-1, REGISTERS)
            edges = spanning_edges(plausible(registers, group["n_shingles"].to_numpy(), threshold))
            if edges:
                a, b = np.array(edges).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return (meetings.repartition("band").sortWithinPartitions("band")
            .mapInArrow(run, "a long, b long"))


def _confirmed_edges(blocks: DataFrame, percent: int) -> DataFrame:
    """Edges that connect what exact comparison links within each block pair."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs_of_equal_rows(batches, ["root", "first", "second"]):
            ids = group["id"].to_numpy()
            sets = [np.frombuffer(v, np.uint64) for v in group["value"].to_pylist()]
            edges = spanning_edges(exact_links(sets, percent))
            if edges:
                a, b = np.array(edges).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    keys = ["root", "first", "second"]
    return blocks.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long")


def _in_parts(classes: DataFrame, *keys: str) -> DataFrame:
    """Deal the classes (id, n_shingles) of each key into parts of bounded size: adds parts and own."""
    parts = classes.groupBy(*keys).agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_CLASSES), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("parts"))
    return classes.join(parts, [*keys]).withColumn("own", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))


def _first_blocks(placed: DataFrame) -> DataFrame:
    """Every part of a group as a block (root, first, second) with the group's representatives."""
    chosen = (placed.where("parts > 1").groupBy("root", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(REPRESENTATIVES)))
              .agg(F.min("id").alias("id")).select("id", F.lit(True).alias("chosen")))
    return (placed.join(chosen, "id", "left")
            .withColumn("first", F.explode(F.expr("if(chosen, sequence(0, parts - 1), array(own))")))
            .select("id", "root", "first", F.col("first").alias("second")))


def _open_blocks(placed: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs of parts that hold all pairs of a group not both in its largest component.

    Groups of one part, and those that are one component, have none.
    """
    known = (placed.where("parts > 1").select("id", "root", "n_shingles")
             .join(components.select(F.col("node").alias("id"), F.col("root").alias("component")), "id", "left")
             .withColumn("component", F.coalesce("component", "id")))
    largest = (known.groupBy("root", "component").agg(F.struct(F.count("*"), "component").alias("size"))
               .groupBy("root").agg(F.max("size").component.alias("largest"), F.count("*").alias("n")).where("n > 1"))
    dealt = _in_parts(known.join(largest.drop("n"), "root").withColumn("rest", F.expr("component <> largest"))
                      .select("id", "root", "n_shingles", "rest"), "root", "rest")
    counts = dealt.groupBy("root").agg(F.max(F.when(F.col("rest"), F.col("parts"))).alias("open"),
                                       F.max(F.when(~F.col("rest"), F.col("parts"))).alias("closed"))
    # The parts of the rest come first; each of them meets every other part.
    return (dealt.join(counts, "root").withColumn("own", F.expr("if(rest, own, open + own)"))
            .withColumn("other", F.explode(F.expr(
                "filter(sequence(0, if(rest, open + closed, open) - 1), x -> x <> own)")))
            .select("id", "root", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second")))


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document under links of similarity >= percent / 100.

    Words are lower-cased in A-Z. Returns, per input row, doc_id, n_shingles,
    component_id (smallest doc_id reachable) and kept (doc_id = component_id).
    Null texts and texts without words have no shingles and link with nothing;
    fewer words than a shingle make one shingle of them all. doc_id must be a
    long without nulls. A link of exactly the threshold is missed with a chance of about
    (1 - s**6)**28: 2e-6 at 0.85, 2e-4 at 0.8.
    """
    texts = documents.select("doc_id", "text")
    sketches = written(texts.mapInArrow(_set_rows(shingle, False), _SET_SCHEMA), "sketches")
    classes = written(sketches.where("n_shingles > 0").groupBy("f1", "f2").agg(
        F.min("doc_id").alias("id")), "set_classes")
    members = (sketches.join(classes.withColumnRenamed("id", "doc_id"), ["f1", "f2", "doc_id"])
               .select(F.col("doc_id").alias("id"), "n_shingles", "value"))
    bands = members.select("id", F.explode(F.array(*[
        F.xxhash64(F.lit(k), F.substring("value", 1 + k * BAND_REGISTERS, BAND_REGISTERS))
        for k in range(BANDS)])).alias("band"))
    met = bands.groupBy("band").agg(F.min("id").alias("least"), F.max("id").alias("most"),
                                   F.count("*").alias("n")).where("least < most").drop("most")
    meetings = written(bands.join(met, "band"), "meetings")
    small = meetings.where(F.col("n") <= LARGEST_MEETING).select("id", "band").join(members, "id")
    large = meetings.where(F.col("n") > LARGEST_MEETING).where("id <> least").selectExpr("id as a", "least as b")
    groups = connected_components(_candidate_edges(small, percent / 100).union(large))

    placed = written(_in_parts(groups.select(F.col("node").alias("id"), "root")
                               .join(members.select("id", "n_shingles"), "id"), "root"), "placed_classes")

    def confirmed(blocks: DataFrame) -> DataFrame:
        sets = texts.join(blocks.select(F.col("id").alias("doc_id")).distinct(), "doc_id").mapInArrow(
            _set_rows(shingle, True), _SET_SCHEMA)
        sets = sets.join(classes.withColumnRenamed("id", "doc_id"), ["f1", "f2", "doc_id"])
        return _confirmed_edges(blocks.join(sets.select(F.col("doc_id").alias("id"), "value"), "id"), percent)

    components = connected_components(confirmed(_first_blocks(placed)))
    still_open = written(_open_blocks(placed, components), "open_blocks")
    if not still_open.isEmpty():
        components = connected_components(confirmed(still_open).union(components.toDF("a", "b")))

    found = classes.join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "f1", "f2", F.coalesce("root", "id").alias("component_id"))
    return (sketches.select("doc_id", "f1", "f2", "n_shingles").join(found, ["f1", "f2"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the documents table: three-word shingles, similarity 0.85."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle=3, percent=85)
