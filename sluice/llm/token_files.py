"""Token-id files compressed by a Re-Pair grammar per shard, with random access to documents.

A shard holds whole documents in ascending doc_id order, about SHARD_TOKENS ids.
Frequent pairs of neighbouring symbols are replaced by new symbols, again and
again; no pair crosses a document's end, so each document is a run of symbols.

File format: Parquet, one row per shard, arrays as little-endian integers.

* part, shard: the shard's place in the order of documents.
* before: ids in earlier shards of the same part.
* doc_ids, symbol_ends, id_ends: per document, its id, and where it ends among
  the shard's symbols and ids.
* symbols: the compressed sequence, in integers of `width` bytes.
* rules: pairs of symbols (uint32); rule i defines symbol first_rule + i from
  ids and earlier rules.
* rule_lengths: how many ids each rule expands to (uint32).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.tokens import read_vocabulary, vocabulary_encoder
from sluice.session import job_dir

SHARD_TOKENS = 1 << 20
END_ID = 2
ROUNDS = 3
LEAST_COUNT = 64
_SLOTS_BITS = 17


def frequent_pairs(symbols: np.ndarray, ends: np.ndarray, most: int) -> np.ndarray:
    """Pairs of neighbours within documents that occur LEAST_COUNT times or more, the commonest first."""
    inside = np.ones(len(symbols) - 1, bool)
    inside[ends[(ends > 0) & (ends < len(symbols))] - 1] = False
    # Short symbols pack into 32 bits, which sort in half the time.
    bits, kind = (16, np.uint32) if symbols.max() < 1 << 16 else (32, np.uint64)
    pairs = np.sort((symbols[:-1].astype(kind) << kind(bits) | symbols[1:])[inside])
    starts = np.flatnonzero(np.concatenate([np.ones(min(len(pairs), 1), bool), pairs[1:] != pairs[:-1]]))
    counts = np.diff(starts, append=len(pairs))
    enough = counts >= LEAST_COUNT
    pairs, counts = pairs[starts[enough]], counts[enough]
    pairs = pairs[np.argsort(-counts, kind="stable")[:most]]
    return np.stack([pairs >> kind(bits), pairs & kind((1 << bits) - 1)], 1).astype(np.uint32)


def _slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * np.uint32(0x9E3779B1) ^ right * np.uint32(0x85EBCA77)) >> np.uint32(32 - _SLOTS_BITS)


def compress(ids: np.ndarray, ends: np.ndarray, first_rule: int,
             rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair coding of ids (uint32) cut into documents at ends: (symbols, symbol ends, rules).

    Each round replaces all frequent pairs at once; where chosen pairs overlap,
    the leftmost wins. The alphabet stays within 16 bits where the ids do.
    """
    symbols, rules = ids, np.zeros((0, 2), np.uint32)
    room = (1 << 16) - first_rule if first_rule < 1 << 16 else 1 << 16
    for _ in range(rounds):
        if len(symbols) < 2 or len(rules) >= room:
            break
        chosen = frequent_pairs(symbols, ends, room - len(rules))
        table = np.full(1 << _SLOTS_BITS, -1, np.int32)
        table[_slots(*chosen[::-1].T)] = np.arange(len(chosen), dtype=np.int32)[::-1]
        chosen, rank = chosen[table[table >= 0]], None
        if not len(chosen):
            break
        table[table >= 0] = np.arange(len(chosen), dtype=np.int32)
        rank = table[_slots(symbols[:-1], symbols[1:])]
        hit = (rank >= 0) & (chosen[rank, 0] == symbols[:-1]) & (chosen[rank, 1] == symbols[1:])
        inner = ends[(ends > 0) & (ends < len(symbols))]
        hit[inner - 1] = False
        at = np.flatnonzero(hit)
        new_run = np.diff(at, prepend=-2) > 1
        run_start = at[np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))]
        at = at[(at - run_start) % 2 == 0]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols.copy()
        symbols[at] = first_rule + len(rules) + rank[at]
        symbols = symbols[keep]
        ends = ends - np.searchsorted(at + 1, ends)
        rules = np.concatenate([rules, chosen])
    return symbols, ends, rules


def _ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """values[start:start + length] for each pair, joined."""
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


def expand(symbols: np.ndarray, rules: np.ndarray, rule_lengths: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids behind any symbols of a shard."""
    is_rule = symbols >= first_rule
    while is_rule.any():
        step = np.stack([symbols, symbols], 1)
        step[is_rule] = rules[symbols[is_rule] - first_rule]
        symbols = _ragged(step.ravel(), 2 * np.arange(len(symbols)), 1 + is_rule)
        is_rule = symbols >= first_rule
    return symbols


def shard_row(doc_ids: list, parts: list[bytes], first_rule: int) -> dict:
    """The columns of one shard, from its documents' id bytes."""
    ids = np.frombuffer(b"".join(parts), "<u4")
    id_ends = np.cumsum([len(p) // 4 for p in parts])
    symbols, symbol_ends, rules = compress(ids, id_ends, first_rule)
    lengths = np.ones(first_rule + len(rules), np.uint32)
    for i, (left, right) in enumerate(rules.tolist()):
        lengths[first_rule + i] = lengths[left] + lengths[right]
    width = 2 if first_rule + len(rules) <= 1 << 16 else 4
    return {"doc_ids": doc_ids, "symbol_ends": symbol_ends, "id_ends": id_ends, "width": width,
            "first_rule": first_rule, "symbols": symbols.astype(f"<u{width}").tobytes(),
            "rules": rules.astype("<u4").tobytes(), "rule_lengths": lengths[first_rule:].tobytes()}


def document_ids(shard: dict, document: int) -> np.ndarray:
    """The ids of one document of a shard, expanding nothing else."""
    since = shard["symbol_ends"][document - 1] if document else 0
    symbols = np.frombuffer(shard["symbols"], f"<u{shard['width']}")[since:shard["symbol_ends"][document]]
    return expand(symbols.astype(np.uint32), np.frombuffer(shard["rules"], "<u4").reshape(-1, 2),
                  np.frombuffer(shard["rule_lengths"], "<u4"), shard["first_rule"])


def shard_ids(shard: dict) -> np.ndarray:
    """All ids of a shard: every rule is expanded once, and copied by its length wherever it stands."""
    symbols = np.frombuffer(shard["symbols"], f"<u{shard['width']}")
    rules, first_rule = np.frombuffer(shard["rules"], "<u4").reshape(-1, 2), shard["first_rule"]
    rule_lengths = np.frombuffer(shard["rule_lengths"], "<u4")
    of_rules = expand(first_rule + np.arange(len(rules), dtype=np.uint32), rules, rule_lengths, first_rule)
    values = np.concatenate([np.arange(first_rule, dtype=np.uint32), of_rules])
    lengths = np.concatenate([np.ones(first_rule, np.int64), rule_lengths])
    return _ragged(values, (np.cumsum(lengths) - lengths)[symbols], lengths[symbols])


def write_token_files(documents: DataFrame, vocabulary: bytes, path: str, end_id: int = END_ID,
                      shard_tokens: int = SHARD_TOKENS) -> None:
    """Tokenise whole texts, end each with end_id, and write the shards to a new folder.

    Null texts count as empty. Rows with a null doc_id come first; rows that
    share a doc_id are ordered by text.
    """
    import json
    model = json.loads(vocabulary)
    first_rule = 1 + max(end_id, *model["model"]["vocab"].values(), *(t["id"] for t in model["added_tokens"]))
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = (f"part int, shard int, before long, doc_ids array<{kind}>, symbol_ends array<long>, "
              "id_ends array<long>, width int, first_rule int, symbols binary, rules binary, rule_lengths binary")
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = vocabulary_encoder(vocabulary), TaskContext.get().partitionId()
        names = ["part", "shard", "before", "doc_ids", "symbol_ends", "id_ends", "width", "first_rule",
                 "symbols", "rules", "rule_lengths"]
        types = [pa.int32(), pa.int32(), pa.int64(), None, pa.list_(pa.int64()), pa.list_(pa.int64()),
                 pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        shard = before = held = 0
        doc_ids: list = []
        parts: list[bytes] = []

        def row() -> pa.RecordBatch:
            columns = {"part": part, "shard": shard, "before": before} | shard_row(doc_ids, parts, first_rule)
            return pa.RecordBatch.from_arrays([pa.array([columns[n]], t) for n, t in zip(names, types)], names)

        for batch in batches:
            types[3] = pa.list_(batch.schema.field(0).type)
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                parts.append(encoder(text.as_py() or "") + end)
                held += len(parts[-1]) // 4
                if held >= shard_tokens:
                    yield row()
                    shard, before, held, doc_ids, parts = shard + 1, before + held, 0, [], []
        if parts:
            yield row()

    (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, schema).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents of a folder back: doc_id, start (ids of all documents before it), ids (binary)."""
    shards = spark.read.parquet(path)
    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                ids = shard_ids(shard)
                starts = [0, *shard["id_ends"][:-1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard["part"]] * len(starts), pa.int32()),
                     pa.array(shard["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                     pa.array(np.array(starts, np.int64) + shard["before"]),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, shard["id_ends"])], pa.binary())],
                    ["part", "doc_id", "start", "ids"])

    # One row per part: its number of ids is known from its last shard.
    totals = shards.groupBy("part").agg(F.max(F.col("before") + F.element_at("id_ends", -1)).alias("total"))
    earlier = totals.select("part", F.coalesce(F.sum("total").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    documents = shards.mapInArrow(decode, f"part int, doc_id {kind}, start long, ids binary")
    # One row for each task that wrote, so the ids stay where they are.
    return documents.join(F.broadcast(earlier), "part").select("doc_id", (F.col("start") + F.col("earlier")).alias("start"), "ids")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents table as token files and list what they hold: place, length and checksum of each."""
    path = job_dir(spark, "token_files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"),
                      read_vocabulary(None, "byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
