"""Byte-level BPE encoding and decoding from a table of merge ranks.

Each match of the split pattern is encoded by itself: a segment tree over its
byte positions holds the rank of the pair that starts at each live position, so
the leftmost pair of least rank is at the root, and a merge updates only the
live neighbours, in logarithmic time. Short matches, such as words, are merged many
at a time: their trees are rows of one array, and each pass makes one merge in every row.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.frames import small_batches
from sluice.llm.tokens import LONGEST_CACHED, cut_before_words, read_vocabulary, shared_encoder

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
KNOWN_PIECES = 600_000
GROUP_CHARACTERS = 1 << 20
#: Matches of at most so many bytes are merged together, so many bytes at a time.
SHORT_MATCH = 64
TOGETHER_BYTES = 1 << 15
_NO_PAIR = 1 << 60


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks by token bytes, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


def merge_bytes(text: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one match of the split pattern, by merging the leftmost pair of least rank until none is left."""
    n = len(text)
    if text in ranks:
        return [ranks[text]]
    size = 1 << (n - 1).bit_length()
    end = list(range(1, n + 1))       # of the token that starts at a live position
    previous = list(range(-1, n - 1))
    # A node holds rank * size + position, so equal ranks go to the left.
    tree = [_NO_PAIR] * (2 * size)
    for i in range(n - 1):
        rank = ranks.get(text[i:i + 2])
        if rank is not None:
            tree[size + i] = rank * size + i
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def put(i: int, value: int) -> None:
        node = size + i
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            if other < value:
                value = other
            node >>= 1
            if tree[node] == value:
                return
            tree[node] = value

    def pair(i: int) -> int:
        """The tree's value for the pair that starts at live position i."""
        middle = end[i]
        rank = ranks.get(text[i:end[middle]]) if middle < n else None
        return _NO_PAIR if rank is None else rank * size + i

    while tree[1] != _NO_PAIR:
        i = tree[1] % size
        gone = end[i]
        end[i] = end[gone]
        if end[i] < n:
            previous[end[i]] = i
        if tree[size + gone] != _NO_PAIR:
            put(gone, _NO_PAIR)
        put(i, pair(i))
        before = previous[i]
        if before >= 0:
            value = pair(before)
            if tree[size + before] != value:
                put(before, value)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[text[i:end[i]]])
        i = end[i]
    return ids


class PairRanks:
    """Ranks of merged tokens by the ids of the two that they join, for whole arrays of pairs."""

    def __init__(self, ranks: dict[bytes, int]):
        found = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left << 32 | right] = rank
        self.keys = np.array([*sorted(found), _NO_PAIR << 2], np.int64)
        self.ranks = np.array([found.get(key, 0) for key in self.keys.tolist()], np.int64)
        self.bytes = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int64)
        self.byte_pairs = np.array([ranks.get(bytes([a, b]), -1) for a in range(256) for b in range(256)], np.int64)

    def values(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
        """Tree values rank * size + at of the pairs; none where they do not merge or a side is missing (-1)."""
        keys = left << 32 | right
        place = np.searchsorted(self.keys, keys)
        merges = (self.keys[place] == keys) & (left >= 0) & (right >= 0)
        return np.where(merges, self.ranks[place] * size + at, _NO_PAIR)


def merge_together(texts: list[bytes], size: int, pairs: PairRanks) -> list[bytes]:
    """What merge_bytes gives for each of many texts of 1 to size bytes (a power of two), as unsigned 32-bit ids."""
    n = len(texts)
    lengths = np.fromiter(map(len, texts), np.int64, n)
    place = np.arange(size)
    # Column size stands for what lies beyond either end of a text.
    data = np.frombuffer(b"".join(text.ljust(size, b"\0") for text in texts), np.uint8).reshape(n, size)
    token = np.full((n, size + 1), -1, np.int64)
    token[:, :size] = np.where(place < lengths[:, None], pairs.bytes[data], -1)
    following = np.minimum(np.tile(np.arange(1, size + 2), (n, 1)), size)
    following[np.arange(n), lengths - 1] = size
    previous = np.tile(np.concatenate([[size], np.arange(size)]), (n, 1))
    tree = np.full((n, 2 * size), _NO_PAIR, np.int64)
    ranks = pairs.byte_pairs[data[:, :-1].astype(np.int64) << 8 | data[:, 1:]]
    tree[:, size:-1] = np.where((ranks >= 0) & (place[1:] < lengths[:, None]), ranks * size + place[:-1], _NO_PAIR)
    level = size
    while level > 1:
        tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
        level //= 2
    rows = np.arange(n)
    while True:
        least = tree[rows, 1]
        rows, least = rows[least < _NO_PAIR], least[least < _NO_PAIR]
        if not len(rows):
            break
        at = least % size
        gone = following[rows, at]
        after = following[rows, gone]
        token[rows, at], token[rows, gone] = least // size, -1
        following[rows, at], previous[rows, after] = after, at
        before = previous[rows, at]
        first = before == size
        own = pairs.values(token[rows, at], token[rows, after], at, size)
        left = pairs.values(token[rows, before], token[rows, at], before, size)
        nodes = np.stack([gone, np.where(first, at, before), at]) + size
        tree[rows, nodes[0]] = _NO_PAIR
        tree[rows, nodes[1]] = left
        tree[rows, nodes[2]] = own
        while nodes[0, 0] > 1:
            nodes >>= 1
            tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
    live = token >= 0
    ids = token[live].astype("<u4").tobytes()
    ends = (4 * np.cumsum(live.sum(1))).tolist()
    return [ids[a:b] for a, b in zip([0, *ends], ends)]


class MatchEncoder:
    """Id bytes of whole texts, where each distinct match of the split pattern is merged about once.

    Known pieces of text are forgotten when there are KNOWN_PIECES of them, and long
    ones at once, so memory stays bounded whatever the texts hold.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        import regex

        self.ranks, self.pairs, self.matches = ranks, PairRanks(ranks), regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        cut = [cut_before_words(text) for text in texts]
        if len(self.known) >= KNOWN_PIECES:
            self.known.clear()
        new: set[str] = set()
        for pieces in cut:
            new.update(filterfalse(self.known.__contains__, pieces))
        found = {piece: self.matches(piece) for piece in new}
        merged = {match for matches in found.values() for match in matches if match not in self.known}
        self._merge(merged)
        for piece, matches in found.items():
            if len(matches) != 1:  # such as a word and what follows it
                self.known[piece] = b"".join(map(self.known.__getitem__, matches))
        ids = [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]
        for piece in merged | new:
            if len(piece) > LONGEST_CACHED:
                del self.known[piece]
        return ids

    def _merge(self, matches: set[str]) -> None:
        """Make the ids of new matches known."""
        short: dict[int, list[tuple[str, bytes]]] = {}
        for match in matches:
            text = match.encode()
            if text in self.ranks or len(text) > SHORT_MATCH:
                self.known[match] = array("I", merge_bytes(text, self.ranks)).tobytes()
            else:
                short.setdefault(1 << (len(text) - 1).bit_length(), []).append((match, text))
        for size, rows in short.items():
            step = TOGETHER_BYTES // size
            for start in range(0, len(rows), step):
                names, texts = zip(*rows[start:start + step])
                self.known.update(zip(names, merge_together(texts, size, self.pairs)))


def _groups(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts of about GROUP_CHARACTERS together."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= GROUP_CHARACTERS:
            yield group
            group, size = [], 0
    yield group


def encode_texts(texts: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN,
                 text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the text column by its token ids (array<int>); null texts count as empty.

    The other columns are kept, but for one that has the name of the ids. The pattern must start a new match at a space or
    line feed before a word, as byte-level patterns do.
    """
    kept = [c for c in texts.columns if c not in (text, ids)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder((hash(ranks), pattern), lambda: MatchEncoder(parse_ranks(ranks), pattern))
        for batch in small_batches(batches):
            texts = [t or "" for t in batch.column(len(kept)).to_pylist()]
            found = [ids for group in _groups(texts) for ids in encoder(group)]
            offsets = np.concatenate([[0], np.cumsum([len(f) // 4 for f in found])]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(found), "<i4"))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.ListArray.from_arrays(offsets, values)], [*kept, ids])

    schema = T.StructType([*texts.select(*kept).schema, T.StructField(ids, T.ArrayType(T.IntegerType()))])
    return texts.select(*kept, text).mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, ranks: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for; null ids give null."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = {rank: word for word, rank in parse_ranks(ranks).items()}
        tokens = pa.array([words.get(rank) for rank in range(max(words, default=-1) + 1)], pa.binary())
        for batch in small_batches(batches):
            lists = batch.column(batch.schema.get_field_index(ids))
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            out = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens.take(lists.flatten())), b"")
            out = pc.if_else(lists.is_valid(), out, pa.scalar(None, pa.binary()))
            yield pa.RecordBatch.from_arrays([*batch.columns, out], [*batch.schema.names, decoded])

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema, T.StructField(decoded, T.BinaryType())]))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document: token count, digest of the ids and of the decoded bytes."""
    ranks = read_vocabulary(None, "byte_bpe_50k.tiktoken")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return decode_ids(encode_texts(documents, ranks), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
