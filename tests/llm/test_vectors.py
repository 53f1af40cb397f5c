import numpy as np
import pytest

from sluice.llm import bit_sliced, small_world, vectors


@pytest.fixture()
def folder(spark, scratch):
    """Made-up embeddings: clusters, a third equal, ties, and rows that take no part."""
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(900, 16)) + rng.normal(size=(9, 16)).repeat(100, 0) * 2
    rows[300:600] = rows[300]
    rows = [r.tolist() for r in rows]
    rows += [None, [], [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] + [0.0] * 15, [1.0, 2.0], [0.0] * 16,
             [1.0] * 17]
    spark.createDataFrame([(i, r, 0) for i, r in enumerate(rows)], "vec_id long, embedding array<double>, block int"
                          ).write.parquet(f"{scratch}/embeddings.parquet")
    return scratch


def usable(spark, folder):
    rows = vectors.usable_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")).where("size(vector) = 16").collect()
    return np.array([r.id for r in rows]), np.array([r.vector for r in rows])


def test_top_products_equal_brute_force(spark, folder, monkeypatch):
    monkeypatch.setattr(bit_sliced, "BLOCK_ROWS", 200)
    monkeypatch.setattr(bit_sliced, "PART_QUERIES", 20)
    ids, rows = usable(spark, folder)
    rows = np.floor(64 * rows).astype(int)
    want = set()
    for i, q in zip(ids, rows):
        if i % 20 == 0:
            best = sorted((-int(r @ q), int(j)) for j, r in zip(ids, rows) if j != i)[:20]
            want |= {(int(i), n + 1, j, -s) for n, (s, j) in enumerate(best)}
    assert {tuple(r) for r in bit_sliced.top_products(spark, folder).collect()} == want


def test_nearest_embeddings_recall(spark, folder, monkeypatch):
    monkeypatch.setattr(small_world, "SHARD_ROWS", 300)
    ids, rows = usable(spark, folder)
    ids, rows = ids[rows.any(1)], rows[rows.any(1)]
    got = small_world.nearest_embeddings(spark, folder).toPandas()
    hits = total = 0
    for i, q in zip(ids, rows):
        if i % 100 == 0:
            away = np.sqrt(((rows - q) ** 2).sum(1))
            best = [int(ids[j]) for j in np.lexsort((ids, away)) if ids[j] != i][:10]
            own = got[got.query_id == i].sort_values("rank")
            assert own["rank"].tolist() == list(range(1, 11))
            assert np.allclose(own.score, [away[ids == v][0] for v in own.vec_id])
            hits, total = hits + len(set(best) & set(own.vec_id)), total + 10
    assert hits >= 0.95 * total


def test_each_length_is_searched_for_itself(spark, scratch):
    """Made-up embeddings of three lengths, one of them with a single row."""
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (100, [1.0] * 3), (101, [2.0] * 3), (200, [1.0] * 4)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{scratch}/embeddings.parquet")
    assert {tuple(r) for r in bit_sliced.top_products(spark, scratch).collect()} == {
        (0, 1, 1, 64 * 128), (100, 1, 101, 3 * 64 * 128)}
    assert {tuple(r)[:3] for r in small_world.nearest_embeddings(spark, scratch).collect()} == {(0, 1, 1), (100, 1, 101)}


def test_no_embeddings(spark, scratch):
    spark.createDataFrame([(0, None)], "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    assert bit_sliced.top_products(spark, scratch).count() == 0
    assert small_world.nearest_embeddings(spark, scratch).count() == 0
