"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one on toxic text.
A window (one word) that the toxic dictionary compresses better than the ordinary one
speaks for toxicity; a document's score comes from its strongest windows and from how
many it has, since long texts hold more by chance. It is calibrated on labelled documents
that trained no dictionary.

Most of a toxic text is ordinary. The toxic dictionary is therefore trained on those of
its words that hardly occur in ordinary texts, and what follows is the ordinary dictionary,
byte for byte; so only words that tell the two apart make a difference in length.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.frames import small_batches

#: Labelled documents that a model is fitted on, at most, of each kind.
SAMPLE_DOCUMENTS = 1500
THRESHOLD = 0.7
SAMPLE_WORDS = 8
#: A word is measured so many times in a row: alone, the overhead of a match would hide what it saves.
REPEATS = 4
DICTIONARY_BYTES = 16384
TELLING_BYTES = 8192
LEVEL = 12
STRONGEST = 8
CACHED_WORDS = 100_000
PART_BYTES = 6
LEAST_SHARE = 0.05
LEAST_RATIO = 20
#: What toxic texts weigh in the calibration; ordinary ones get the rest, since a wrong alarm loses a good text.
TOXIC_WEIGHT = 0.4


def _words(text: str) -> list[bytes]:
    return text.lower().encode().split()


def _samples(words: list[bytes]) -> list[bytes]:
    """All words, in runs of SAMPLE_WORDS to train on."""
    return [b" %b " % b" ".join(words[i:i + SAMPLE_WORDS]) for i in range(0, len(words), SAMPLE_WORDS)]


def _parts(word: bytes) -> set[bytes]:
    word = b" %b " % word
    return {word[i:i + PART_BYTES] for i in range(max(1, len(word) - PART_BYTES + 1))}


def telling_words(toxic: list[list[bytes]], ordinary: list[list[bytes]]) -> list[bytes]:
    """All words of toxic texts that hold a part which ordinary texts seldom have.

    A part counts for each distinct word of a text, since toxic texts may vary one stem
    that ordinary texts hold once by chance. It must also stand in several toxic texts.
    """
    counts = [Counter(p for text in texts for word in set(text) for p in _parts(word)) for texts in (toxic, ordinary)]
    spread = Counter(p for text in toxic for p in set().union(*map(_parts, set(text))))
    telling = {part for part, n in counts[0].items() if spread[part] >= max(2, LEAST_SHARE * len(toxic))
               and n * len(ordinary) >= LEAST_RATIO * counts[1][part] * len(toxic)}
    return [word for text in toxic for word in text if not telling.isdisjoint(_parts(word))]


def _trained(samples: list[bytes], size: int, segment: int) -> bytes:
    """A dictionary of segments that many samples share; samples too few to train on are its content themselves."""
    try:
        return zstandard.train_dictionary(size, samples, k=segment, d=6, level=3).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    """Compression under a dictionary's content, with the same settings for every dictionary."""
    settings = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, source_size=256, dict_size=DICTIONARY_BYTES + TELLING_BYTES, window_log=17,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False, write_checksum=False)
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=settings).compress


@dataclass
class ToxicityModel:
    """Dictionaries of both kinds and the calibration of the strongest windows' advantages."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray

    def __getstate__(self):
        return {"toxic": self.toxic, "ordinary": self.ordinary, "weights": self.weights}

    def _saved(self, word: bytes) -> int:
        """Bytes that the toxic dictionary saves on a word, against the ordinary one."""
        saved = self._known.get(word)
        if saved is None:
            window = b" " + (word + b" ") * REPEATS
            saved = len(self._ordinary(window)) - len(self._toxic(window))
            if len(self._known) >= CACHED_WORDS:
                self._known.clear()
            self._known[word] = saved
        return saved

    def features(self, texts: list[str]) -> np.ndarray:
        """Per text, the bytes saved on the words where the toxic dictionary saves most, and the text's length."""
        if not hasattr(self, "_known"):
            self._known: dict[bytes, int] = {}
            self._ordinary, self._toxic = _compressor(self.ordinary), _compressor(self.toxic)
        out = np.zeros((len(texts), STRONGEST + 1))
        for row, text in zip(out, texts):
            words = _words(text)
            saved = heapq.nlargest(STRONGEST, map(self._saved, words))
            row[:len(saved)] = np.maximum(saved, 0)
            row[-1] = np.log1p(len(words)) / 4
        return out

    def scores(self, texts: list[str]) -> np.ndarray:
        """From 0 to 1, higher for texts more likely toxic."""
        return 1 / (1 + np.exp(-np.clip(_with_one(self.features(texts)) @ self.weights, -30, 30)))


def _with_one(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def _calibrate(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression with fixed total weights of both kinds, by damped Newton steps."""
    x, weights = _with_one(features), np.zeros(features.shape[1] + 1)
    importance = np.where(labels == 1, TOXIC_WEIGHT / max(labels.sum(), 1),
                          (1 - TOXIC_WEIGHT) / max((1 - labels).sum(), 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (importance * (labels - p)) - 1e-3 * weights
        curve = (x * (importance * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return weights


def fit(texts: list[str], labels: np.ndarray) -> ToxicityModel:
    """Train on labelled texts (1 toxic, 0 ordinary).

    Without texts of both kinds every score is the share of toxic ones.
    """
    labels = np.asarray(labels)
    if len(set(labels.tolist())) < 2:
        share = labels.mean() if len(labels) else 0.0
        return ToxicityModel(b"", b"", np.array([0.0] * (STRONGEST + 1) + [30.0 * (2 * share - 1)]))
    training = np.arange(len(texts)) % 3 > 0
    toxic = [_words(t) for t, y, own in zip(texts, labels, training) if own and y]
    ordinary = [_words(t) for t, y, own in zip(texts, labels, training) if own and not y]
    shared = _trained([w for words in ordinary for w in _samples(words)], DICTIONARY_BYTES, 32)
    own = _trained([b" %b " % word for word in telling_words(toxic, ordinary)], TELLING_BYTES, 16)
    model = ToxicityModel(own + shared, shared, np.zeros(STRONGEST + 2))
    held = np.flatnonzero(~training)
    model.weights = _calibrate(model.features([texts[i] for i in held]), labels[held])
    return model


def fit_on_tables(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Fit on at most sample labelled documents of each kind, chosen by a hash of doc_id."""
    labelled = documents.select("doc_id").join(labels.select("doc_id", "toxic"), "doc_id")
    order = [F.xxhash64("doc_id"), "doc_id"]
    # Ids are chosen first, so that only the chosen texts move.
    kinds = [labelled.where(F.col("toxic") == kind).orderBy(*order).limit(sample).collect() for kind in (1, 0)]
    ids = documents.sparkSession.createDataFrame([row for kind in kinds for row in kind], labelled.schema)
    chosen = documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id").orderBy(*order).collect()
    return fit([row["text"] or "" for row in chosen], np.array([row["toxic"] for row in chosen], int))


def with_score(documents: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add each whole text's toxicity to all rows; null texts score as empty ones. A column of that name is replaced."""
    documents = documents.drop(score)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column(batch.schema.get_field_index(text)).to_pylist()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.scores([t or "" for t in texts]))],
                                             [*batch.schema.names, score])

    return documents.mapInArrow(run, T.StructType([*documents.schema, T.StructField(score, T.DoubleType())]))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the documents table, with a third of all ids held out of the labels it learns from."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = with_score(documents, fit_on_tables(documents, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
