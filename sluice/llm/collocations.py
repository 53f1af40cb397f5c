"""Phrases whose words stand together more often than chance, ranked for each language.

A phrase is 2 to LONGEST words of one piece of text. Its counts come from suffix
subtrees that are built apart from one another:

1. Texts become blocks of word codes, with a vocabulary for each block.
2. Blocks exchange the counts of their word pairs. A pair is the prefix of a
   subtree; each block learns which of its pairs are frequent, and which are too
   frequent for one task.
3. Every place that starts with a frequent pair sends its suffix, cut where pairs
   stop being frequent and after LONGEST words at the latest. Equal suffixes of a
   block are one, with a count. Prefixes are grouped by hash, so that a group fits a
   task; suffixes of a prefix beyond the budget are dealt to the groups by all their
   words.
4. Among a group's sorted suffixes each node of a subtree is a run. Its count is the
   sum of their leaf totals. Nodes of prefixes that were dealt are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.frames import written
from sluice.llm.words import lowered, mix, pair_hashes, span_hashes, text_chunks

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
#: A phrase is dropped when a longer one that holds it is as frequent, in percent of its own count.
CONTAINED_PERCENT = 100
BLOCK_BYTES = 8 << 20
#: Words of the corpus for each task that counts pairs or builds subtrees.
GROUP_PLACES = 1 << 21
#: Places of one prefix that a single task may get.
PREFIX_BUDGET = 1 << 20

_GAP = np.zeros(256, bool)
_GAP[[9, 32]] = True
_PIECE_END = np.zeros(256, bool)
_PIECE_END[np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)] = True


def _packed(values: np.ndarray) -> bytes:
    return values.size.to_bytes(8, "little") + pa.compress(values.tobytes(), "zstd", asbytes=True)


def _unpacked(blob: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(blob[:8], "little") * np.dtype(kind).itemsize
    return np.frombuffer(pa.decompress(blob[8:], size, "zstd", asbytes=True), kind)


class _Block:
    """Words of some texts in one language, gathered chunk by chunk."""

    def __init__(self, lang: str):
        self.lang, self.size = lang, 0
        self.seed = mix(span_hashes(*(np.array(x) for x in (np.frombuffer(lang.encode(), np.uint8), [0],
                                                              [len(lang.encode())]))))
        self.data, self.starts, self.ends, self.hashes, self.breaks = [], [], [], [], []

    def add(self, data: np.ndarray, offsets: np.ndarray) -> None:
        data = lowered(data)
        ends_piece = _PIECE_END[data]
        word = ~(ends_piece | _GAP[data])
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1] | edge[1:-1]
        last[:-1] &= ~word[1:] | edge[1:-1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        pieces = np.cumsum(ends_piece | edge[:-1])[starts]
        self.breaks.append(np.diff(pieces, prepend=-1) > 0)
        self.hashes.append(mix(span_hashes(data, starts, ends) ^ self.seed))
        self.starts.append(starts + self.size)
        self.ends.append(ends + self.size)
        self.data.append(data)
        self.size += len(data)

    def row(self) -> pa.RecordBatch:
        data, starts, ends, hashes, breaks = map(
            np.concatenate, (self.data, self.starts, self.ends, self.hashes, self.breaks))
        known, at, codes, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        placed = np.zeros(len(codes) + int(breaks.sum()), np.int32)
        placed[np.arange(len(codes)) + np.cumsum(breaks)] = codes + 1
        words = [data[a:b].tobytes() for a, b in zip(starts[at].tolist(), ends[at].tolist())]
        return pa.RecordBatch.from_arrays(
            [pa.array([self.lang]), pa.array([len(codes)], pa.int64()), pa.array([_packed(placed)], pa.binary()),
             pa.array([_packed(known)], pa.binary()),
             pa.array([known.view(np.int64)], pa.list_(pa.int64())),
             pa.array([pa.array(words, pa.binary()).cast(pa.string())], pa.list_(pa.string())),
             pa.array([counts], pa.list_(pa.int64()))],
            ["lang", "n_words", "codes", "known", "hashes", "words", "counts"])


_BLOCK_SCHEMA = ("lang string, n_words long, codes binary, known binary, "
                 "hashes array<long>, words array<string>, counts array<long>")


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow step: (lang, text) to blocks of bounded size."""
    open_blocks: dict[str, _Block] = {}
    for batch in batches:
        langs = batch.column(0)
        for lang in langs.unique().to_pylist():
            texts = batch.column(1).filter(pa.compute.equal(langs, lang))
            for _, data, offsets in text_chunks(texts):
                open_blocks.setdefault(lang, _Block(lang)).add(data, offsets)
                if sum(b.size for b in open_blocks.values()) >= BLOCK_BYTES:
                    yield open_blocks.pop(max(open_blocks, key=lambda k: open_blocks[k].size)).row()
    yield from (block.row() for block in open_blocks.values())


def _pairs(codes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places where two words follow each other, the distinct pairs' hashes and counts, and each place's pair."""
    at = np.flatnonzero((codes[:-1] > 0) & (codes[1:] > 0))
    first, second = codes[at].astype(np.int64) - 1, codes[at + 1].astype(np.int64) - 1
    pairs, own, counts = np.unique(first * len(known) + second, return_inverse=True, return_counts=True)
    return at, pair_hashes(known[pairs // max(len(known), 1)], known[pairs % max(len(known), 1)]), counts, own


def _send_pairs(buckets: int):
    """Arrow step: blocks to their distinct pairs with counts, by bucket (range of hashes)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
        for batch in batches:
            for row in batch.to_pylist():
                _, hashes, counts, _ = _pairs(_unpacked(row["codes"], np.int32), _unpacked(row["known"], np.uint64))
                order = np.argsort(hashes)
                hashes, counts = hashes[order], counts[order].astype(np.uint32)
                cuts = [0, *np.searchsorted(hashes, limits).tolist(), len(hashes)]
                for bucket, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if b > a:
                        yield pa.RecordBatch.from_pylist([{
                            "bucket": bucket, "block": row["block"], "hashes": hashes[a:b].tobytes(),
                            "counts": _packed(counts[a:b])}], _PAIR_ARROW)
    return run


_PAIR_SCHEMA = "bucket int, block long, hashes binary, counts binary"
_PAIR_ARROW = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("hashes", pa.binary()),
                         ("counts", pa.binary())])


def _frequent_pairs(min_count: int):
    """Grouped Arrow step: tell every block which of its pairs of one bucket are frequent, with their counts."""
    def run(table: pa.Table) -> pa.Table:
        own = [np.frombuffer(h, np.uint64) for h in table["hashes"].to_pylist()]
        hashes = np.concatenate(own)
        order = np.argsort(hashes, kind="stable")
        ranked = hashes[order]
        counts = np.concatenate([_unpacked(c, np.uint32) for c in table["counts"].to_pylist()])[order]
        starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        totals = np.add.reduceat(counts.astype(np.int64), starts)
        frequent, totals = ranked[starts][totals >= min_count], totals[totals >= min_count]
        rows = []
        for block, values in zip(table["block"].to_pylist(), own):
            at = np.searchsorted(values, frequent)
            held = at < len(values)
            held[held] = values[at[held]] == frequent[held]
            rows.append({"bucket": 0, "block": block, "hashes": frequent[held].tobytes(),
                         "counts": _packed(totals[held])})
        return pa.Table.from_pylist(rows, _PAIR_ARROW)
    return run


def _send_suffixes(longest: int, budget: int, groups: int):
    """Grouped Arrow step: a block and its frequent pairs to its distinct suffixes with counts, by group of prefixes."""
    def run(blocks: pa.Table, replies: pa.Table) -> pa.Table:
        rows: list[dict] = []
        if blocks.num_rows and replies.num_rows:
            row = blocks.to_pylist()[0]
            codes, known = _unpacked(row["codes"], np.int32), _unpacked(row["known"], np.uint64)
            at, hashes, _, own = _pairs(codes, known)
            told = np.concatenate([np.frombuffer(h, np.uint64) for h in replies["hashes"].to_pylist()])
            counts = np.concatenate([_unpacked(c, np.int64) for c in replies["counts"].to_pylist()])
            order = np.argsort(told)
            count = np.zeros(len(hashes), np.int64)
            count[np.argsort(hashes)[np.searchsorted(np.sort(hashes), told[order])]] = counts[order]
            places = np.zeros(len(codes) + longest, np.int64)  # count of the frequent pair that starts here
            places[at] = count[own]
            starts = np.flatnonzero(places)
            padded = np.concatenate([codes, np.zeros(longest, np.int32)])
            paths = np.zeros((longest, len(starts)), np.int32)
            paths[0], going = padded[starts], np.ones(len(starts), bool)
            for i in range(1, longest):
                going &= places[starts + i - 1] > 0
                paths[i] = np.where(going, padded[starts + i], 0)
            order = np.lexsort(paths[::-1])
            paths = paths[:, order]
            first = np.flatnonzero(np.concatenate([[True], (paths[:, 1:] != paths[:, :-1]).any(axis=0)])[:len(order)])
            total = np.diff(first, append=len(order)).astype(np.uint32)
            split = places[starts[order[first]]] > budget
            paths = np.concatenate([np.zeros(1, np.uint64), known])[paths[:, first]]
            part = pair_hashes(paths[0], paths[1])
            for path in paths[2:]:
                part = np.where(split, pair_hashes(part, path), part)
            group = (part % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            cuts = np.searchsorted(group[order], np.arange(groups + 1))
            rows = [{"part": part, "paths": _packed(paths[:, order[a:b]]), "counts": _packed(total[order[a:b]]),
                     "split": _packed(split[order[a:b]])} for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return pa.Table.from_pylist(rows, _SUFFIX_ARROW)
    return run


_SUFFIX_SCHEMA = "part int, paths binary, counts binary, split binary"
_SUFFIX_ARROW = pa.schema([("part", pa.int32()), ("paths", pa.binary()), ("counts", pa.binary()), ("split", pa.binary())])


def _count_nodes(longest: int, min_count: int):
    """Grouped Arrow step: suffixes to the nodes of their subtrees, depth 2 and deeper, with counts.

    Infrequent nodes are left out unless other tasks may hold more of them.
    """
    names = [f"w{i}" for i in range(longest)]

    def run(table: pa.Table) -> pa.Table:
        paths = np.concatenate([_unpacked(p, np.uint64).reshape(longest, -1) for p in table["paths"].to_pylist()], axis=1)
        n = np.concatenate([_unpacked(c, np.uint32) for c in table["counts"].to_pylist()]).astype(np.int64)
        split = np.concatenate([_unpacked(c, np.bool_) for c in table["split"].to_pylist()])
        order = np.lexsort(paths[::-1])
        paths, n, split = paths[:, order], n[order], split[order]
        new = np.concatenate([[True], paths[0, 1:] != paths[0, :-1]])
        found = []
        for depth in range(2, longest + 1):
            new[1:] |= paths[depth - 1, 1:] != paths[depth - 1, :-1]
            starts = np.flatnonzero(new)
            totals = np.add.reduceat(n, starts)
            kept = (paths[depth - 1, starts] != 0) & (split[starts] | (totals >= min_count))
            nodes = paths[:, starts[kept]]
            nodes[depth:] = 0
            found.append(np.concatenate([nodes.view(np.int64), totals[None, kept]]))
        return pa.table([pa.array(c) for c in np.concatenate(found, axis=1)], [*names, "n"])
    return run


def phrase_counts(documents: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT,
                  lang: str = "lang", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Counts of frequent phrases and of all words: (lang, words, n) and (lang, n).

    The first holds every phrase of 1 to longest words with at least min_count places.
    A-Z are lower-cased; pieces end at . , ; : ! ? and line breaks, words at spaces and
    tabs. Null texts are empty, a null language is "und".
    """
    spark = documents.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = written(documents.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
                     .where("text <> ''").mapInArrow(_encode, _BLOCK_SCHEMA)
                     .withColumn("block", F.monotonically_increasing_id()), "word_blocks")
    sizes = blocks.groupBy("lang").agg(F.sum("n_words").alias("n"))
    words = written(
        blocks.select("lang", F.explode(F.arrays_zip("hashes", "words", "counts")).alias("w"))
        .groupBy("lang", F.col("w.words").alias("word"), F.col("w.hashes").alias("hash"))
        .agg(F.sum("w.counts").alias("n")).where(F.col("n") >= min_count), "frequent_words")

    coded = blocks.select("block", "codes", "known")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    groups = max(partitions, -(-total // GROUP_PLACES))
    replies = (coded.mapInArrow(_send_pairs(groups), _PAIR_SCHEMA)
               .groupBy("bucket").applyInArrow(_frequent_pairs(min_count), _PAIR_SCHEMA))
    names = [f"w{i}" for i in range(longest)]
    nodes = (coded.groupBy("block").cogroup(replies.groupBy("block"))
             .applyInArrow(_send_suffixes(longest, PREFIX_BUDGET, groups), _SUFFIX_SCHEMA)
             .groupBy("part").applyInArrow(_count_nodes(longest, min_count), ", ".join(f"{n} long" for n in [*names, "n"]))
             .groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
    nodes = written(nodes.withColumn("node", F.monotonically_increasing_id()), "phrase_nodes")
    named = (nodes.select("node", "n", F.posexplode(F.array(*names)).alias("at", "hash")).where("hash <> 0")
             .join(words.select("lang", "word", "hash"), "hash").groupBy("node", "n", "lang")
             .agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]).alias("words")))
    return named.select("lang", "words", "n").union(words.select("lang", F.array("word"), "n")), sizes


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(documents: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, top: int = TOP,
                 contained_percent: int = CONTAINED_PERCENT, lang: str = "lang", text: str = "text") -> DataFrame:
    """The top phrases of every language: lang, rank, phrase, a, l, r, n, score.

    a is the phrase's count and n that of all words. The phrase is cut in two parts, with
    counts l and r, where its score floor(1000 * a * n / (l * r)) is least (the first such
    cut). A phrase is left out if a longer frequent one holds it and has at least
    contained_percent of its count. Order: score and a descending, then the phrase's bytes.
    Repeated rows count each; other columns are ignored; without texts there are no rows.
    """
    counts, sizes = phrase_counts(documents, longest, min_count, lang, text)
    counts = written(counts.select("lang", _joined(F.col("words")).alias("phrase"), "words", "n"), "phrase_counts")
    phrases = counts.where(F.size("words") > 1).withColumnRenamed("n", "a")

    # A longer phrase's parts are at least as frequent, so phrases with one word more tell of all longer ones.
    longer = (phrases.where(F.size("words") > 2)
              .select("lang", "a", F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"),
                                                     F.expr("slice(words, 2, size(words) - 1)"))).alias("part"))
              .groupBy("lang", _joined(F.col("part")).alias("phrase")).agg(F.max("a").alias("longer")))
    phrases = phrases.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < contained_percent * F.col("a")))

    def counted(name: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))

    wide = "decimal(38,0)"
    score = F.expr(f"cast(1000 as {wide}) * cast(a as {wide}) * cast(n as {wide}) "
                   f"div (cast(l as {wide}) * cast(r as {wide}))")
    cuts = (phrases.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
            .select("lang", "phrase", "a", "k", _joined(F.expr("slice(words, 1, k)")).alias("l_part"),
                    _joined(F.expr("slice(words, k + 1, size(words) - k)")).alias("r_part"))
            .join(counted("l"), ["lang", "l_part"]).join(counted("r"), ["lang", "r_part"])
            .join(sizes, "lang").withColumn("score", score))
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most telling phrases of each language in the documents table."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
