"""A key-value store and document index kept as files of requests, readable with Spark.

A client writes every request as one file of JSON lines into a folder that all executors
reach. Reading back applies the requests: of several for one key or document, the one with
the highest version counts. So a task that is run again, or a batch that is sent again
under its own number, changes nothing.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sinks.shared import write_whole
from sluice.sources.tables import read_or_empty

_SCHEMA = "collection string, key string, value string, version bigint"


@dataclass(frozen=True)
class FileRequests:
    """A picklable client factory: key-value and index requests become files below ``folder``."""

    folder: str
    version: int = 0

    def __call__(self) -> FileRequests:
        return self

    def _send(self, kind: str, items: list[tuple[str, str, str]]) -> None:
        lines = [json.dumps({"collection": c, "key": k, "value": v, "version": self.version}) for c, k, v in items]
        write_whole(f"{self.folder}/{kind}", f"{uuid.uuid4().hex}.json", "".join(line + "\n" for line in lines))

    def set_many(self, items: list[tuple[str, str]]) -> None:
        self._send("values", [("", key, value) for key, value in items])

    def hset_many(self, name: str, items: list[tuple[str, str]]) -> None:
        self._send("values", [(name, key, value) for key, value in items])

    def bulk_index(self, actions: list[tuple[str, str, str]]) -> None:
        self._send("documents", actions)

    def close(self) -> None:
        """Nothing stays open between requests."""


def _applied(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    requests = read_or_empty(spark, f"{folder}/{kind}", _SCHEMA, "json")
    return requests.groupBy("collection", "key").agg(F.max_by("value", "version").alias("value"))


def stored_values(spark: SparkSession, folder: str) -> DataFrame:
    """What the key-value store holds: collection (empty, or a hash's name), key, value."""
    return _applied(spark, folder, "values")


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the document index holds: index, doc_id, source."""
    return _applied(spark, folder, "documents").toDF("index", "doc_id", "source")
