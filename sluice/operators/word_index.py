"""An inverted index: for every word, the lines that hold it, however it is written there."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHARDS = 256
_ENDS = ".,!?;:"
_SCHEMA = "word string, line_id bigint, file_name string, n_hits bigint, first_pos int, shard int"


def _composed(rows: DataFrame, column: str) -> DataFrame:
    """The rows with a text column composed (NFC).

    This is a step of its own, not a function in an expression: Spark copies expressions
    into the filters it adds, and would start a second Python worker per task for the copy.
    """
    at = rows.columns.index(column)

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t is None else unicodedata.normalize("NFC", t) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return rows.mapInArrow(compose, rows.schema)


def indexed_form(word: str) -> str:
    """The form under which the index holds a word."""
    return unicodedata.normalize("NFC", word.strip(" \t\r").strip(_ENDS).lower())


def composed_words(rows: DataFrame) -> DataFrame:
    """The rows with their column word composed (NFC); only words beyond ASCII pass through Python."""
    wide = F.coalesce(F.col("word").rlike(r"[^\x00-\x7F]"), F.lit(False))
    return rows.where(~wide).union(_composed(rows.where(wide), "word"))


def index_words(line: Column) -> Column:
    """Words of a line between white space, in lower case, without punctuation at their ends."""
    bare = F.transform(F.split(F.lower(line), "[ \t\r]+"), lambda w: F.trim(w, F.lit(_ENDS)))
    return F.filter(bare, lambda w: w != "")


def word_lines_index(lines: DataFrame) -> DataFrame:
    """Rows (word, line_id, file_name, n_hits, first_pos), one for each word and line that holds it.

    Only lines with characters beyond ASCII need composing (NFC), which Spark cannot do by
    itself, so only they pass through Python.
    """
    split = lines.select("line_id", "file_name", F.col("value").rlike(r"[^\x00-\x7F]").alias("wide"),
                         index_words(F.col("value")).alias("words")).where(F.size("words") > 0)
    # No word holds a space, and a space composes with nothing.
    joined = split.where("wide").select("line_id", "file_name", F.array_join("words", " ").alias("words"))
    rows = split.where(~F.col("wide")).drop("wide").union(
        _composed(joined, "words").withColumn("words", F.split("words", " ")))
    return (rows.select("line_id", "file_name", F.posexplode("words").alias("pos", "word"))
            .groupBy("word", "line_id", "file_name").agg(F.count("*").alias("n_hits"), F.min("pos").alias("first_pos")))


def _shard(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(SHARDS)).cast("int")


def write_index(index: DataFrame, path: str) -> None:
    """Write the index by shards of words, each sorted by word.

    Tasks get ranges of (shard, word, line), so a very common word is written by several.
    """
    order = ["shard", "word", "line_id"]
    (index.withColumn("shard", _shard(F.col("word"))).repartitionByRange(*order).sortWithinPartitions(*order)
     .write.partitionBy("shard").parquet(path))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(path).drop("shard")


def find_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The lines that hold a word, reading its shard only, and there only what may hold the word."""
    held = F.lit(indexed_form(word))
    return spark.read.schema(_SCHEMA).parquet(path).where((F.col("shard") == _shard(held)) & (F.col("word") == held)).drop("shard")
