"""Words of whole texts as arrays of 64-bit hashes, computed for many texts at once.

A word is a maximal run of bytes other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return). Since UTF-8 never uses those
bytes inside a longer character, working on bytes gives the same words as
working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1), modulo 2**64, by doubling."""
    out = np.ones(1, np.uint64)
    while len(out) < count:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    return out[:count]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes data[start:end] of disjoint spans, in ascending order.

    Every pair of a byte and its place in the span has a random value of its own, and
    a span's values are added. So different spans agree by chance alone (1 in 2**64),
    whatever pattern their bytes follow.
    """
    sizes = ends - starts
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    place = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)
    at = place + np.repeat(starts, sizes)
    sums = np.zeros(len(at) + 1, np.uint64)
    np.cumsum(mix((place.astype(np.uint64) << np.uint64(8) | data[at]) + _GOLDEN), out=sums[1:])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]])


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash two hashes in their order."""
    return mix(first * _GOLDEN + second)


def run_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of size consecutive values, in log(size) passes.

    Hashes of two neighbouring runs are mixed into that of both together.
    """
    runs, width, out, done = values, 1, None, 0
    while width <= size:
        if size & width:
            rest = runs[done:]
            out = rest if out is None else pair_hashes(out[:len(rest)], rest)
            done += width
        runs = pair_hashes(runs[:-width], runs[width:])
        width *= 2
    return out


class Words:
    """The words of some consecutive texts.

    hashes, starts, ends: per word, the last two as byte offsets in data.
    bounds: the words of text i are bounds[i]:bounds[i + 1].
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        space = _SPACE[data]
        word = ~space
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        first, last = word.copy(), word.copy()
        first[1:] &= space[:-1] | edge[1:-1]
        last[:-1] &= space[1:] | edge[1:-1]
        self.data = data
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        shown = lowered(data) if lower else data
        self.hashes = span_hashes(shown, self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of size words within one text, and the bounds of each text's runs."""
        counts = np.maximum(np.diff(self.bounds) - size + 1, 0)
        bounds = np.concatenate([[0], np.cumsum(counts)])
        starts = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1] - bounds[:-1], counts)
        return run_hashes(self.hashes, size)[starts], bounds


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of texts of about limit bytes: (first row, bytes, offsets).

    Null texts count as empty. A text longer than the limit is a run of its own.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
