"""Document index delivery: latest document per id, sent as bulk index requests.

Documents are reduced to the latest one per ``(index, doc_id)`` before they
are sent, so replaying a batch leaves the index unchanged and tasks never race
on one document.  A constant ``doc_id`` collapses everything to one document
per index, the last one in order.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class IndexClient(Protocol):
    def bulk_index(self, actions: list[tuple[str, str, str]]) -> None: ...

    def close(self) -> None: ...


def latest_documents(df: DataFrame, index: str, doc_id: Column, order: str, cols: list[str],
                     source: Column) -> DataFrame:
    """One ``(index, doc_id, source)`` row per document, from its latest row in ``order``.

    ``cols`` are picked from the latest row with one ``max_by`` each (hash
    aggregation for numeric columns) and ``source`` is rendered from them
    once per document.
    """
    keyed = df.select(doc_id.cast("string").alias("doc_id"), order, *[c for c in cols])
    latest = keyed.groupBy("doc_id").agg(*[F.max_by(c, order).alias(c) for c in cols])
    return latest.select(F.lit(index).alias("index"), "doc_id", source.alias("source"))


def deliver_documents(docs: DataFrame, factory: Callable[[], IndexClient],
                      flush_actions: int = 1000) -> None:
    """Send ``(index, doc_id, source)`` rows as bulk requests of ``flush_actions`` actions."""

    def write(rows):
        client = factory()
        try:
            actions: list[tuple[str, str, str]] = []
            for r in rows:
                actions.append((r["index"], r["doc_id"], r["source"]))
                if len(actions) >= flush_actions:
                    client.bulk_index(actions)
                    actions = []
            if actions:
                client.bulk_index(actions)
        finally:
            client.close()

    docs.select("index", "doc_id", "source").foreachPartition(write)


class _ElasticsearchClient:
    def __init__(self, hosts: list[str]):
        from elasticsearch import Elasticsearch, helpers  # imported on the executor

        self._es = Elasticsearch(hosts)
        self._helpers = helpers

    def bulk_index(self, actions):
        self._helpers.bulk(self._es, ({"_op_type": "index", "_index": i, "_id": d, "_source": s}
                                      for i, d, s in actions))

    def close(self):
        self._es.close()


def elasticsearch_factory(hosts: list[str]) -> Callable[[], IndexClient]:
    """A picklable factory of index clients (needs ``elasticsearch`` on executors)."""

    def make() -> IndexClient:
        return _ElasticsearchClient(hosts)

    return make
