"""Prepare a training corpus: drop toxic documents, near duplicates and repeated passages, then pack.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written
and reread as the next stage's docs. All but the last return the columns of
docs; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.frames import written
from sluice.llm.near_duplicates import near_duplicates
from sluice.llm.packing import pack_documents
from sluice.llm.repeated_passages import remove_repeated_passages
from sluice.llm.toxicity import THRESHOLD, fit_on_tables, with_score


def _as_rows(docs: DataFrame) -> DataFrame:
    """The documents as their text and one column row with the rest, so that no column of theirs meets one of a stage."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "text")


def _as_documents(docs: DataFrame, **changed: Column) -> list[Column]:
    """The columns of docs again, with some of them changed."""
    held = {c: F.col("row").getField(c) for c in docs.columns} | {"text": F.col("text")} | changed
    return [held[c].alias(c) for c in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose toxicity, learned from the labels table, stays below the threshold."""
    model = fit_on_tables(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return with_score(_as_rows(docs), model, score="score").where(F.col("score") < THRESHOLD).select(
        *_as_documents(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group with similar five-word shingles.

    It is a row of the smallest doc_id; null ids come last. Rows are told apart by a
    number of their own, so a repeated or null doc_id neither keeps nor loses a row.
    """
    rows = written(_as_rows(docs).select("row", "text", F.monotonically_increasing_id().alias("number")), "numbered_documents")
    groups = near_duplicates(rows.select(F.col("number").alias("doc_id"), "text"), shingle=5, percent=80)
    kept = (rows.select("number", "row.doc_id").join(groups.select(F.col("doc_id").alias("number"), "component_id"), "number")
            .groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "number")).alias("least"))
            .select("least.number"))
    return rows.join(kept, "number", "left_semi").select(*_as_documents(docs))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that stand in several places; texts without any stay exactly as they are."""
    cut = F.col("n_removed") > 0
    changed = {"text": F.when(cut, F.col("kept")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(cut, F.length("kept").cast(docs.schema["n_chars"].dataType)).otherwise(
            F.col("row.n_chars"))
    return remove_repeated_passages(_as_rows(docs)).select(*_as_documents(docs, **changed))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into as few sequences of 4096 tokens as best fit finds."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
