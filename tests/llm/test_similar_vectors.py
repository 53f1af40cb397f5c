import math
import random

from sluice.llm import similar_vectors


def brute_force(rows, least):
    """Links and smallest reachable id of every vector, comparing all pairs."""
    def fine(v):
        return v and all(x is not None and math.isfinite(x) for x in v) and any(v)

    def linked(v, w):
        if not (fine(v) and fine(w) and len(v) == len(w)):
            return False
        return sum(x * y for x, y in zip(v, w)) / math.sqrt(sum(x * x for x in v) * sum(y * y for y in w)) >= least

    links = [[j for j, (_, w) in enumerate(rows) if j != i and linked(v, w)] for i, (_, v) in enumerate(rows)]
    least_id = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, near in enumerate(links):
            best = min([least_id[i], *(least_id[j] for j in near)])
            changed |= best < least_id[i]
            least_id[i] = best
    return sorted((i, len(n), c, i == c) for (i, _), n, c in zip(rows, links, least_id))


def made_up_vectors(rng):
    """Invented vectors: near copies of a few, a chain, exact copies, and malformed ones."""
    rows = []
    for centre in ([rng.gauss(0, 1) for _ in range(12)] for _ in range(15)):
        noise = rng.choice([0.05, 0.3, 0.5])
        rows += [[x + noise * rng.gauss(0, 1) for x in centre] for _ in range(rng.randrange(1, 25))]
    rows += [[math.cos(i / 4), math.sin(i / 4)] + [0.0] * 10 for i in range(9)]
    rows += [rows[3]] * 20 + [[2 * x for x in rows[3]]]
    rows += [None, [], [0.0] * 12, [math.nan] * 12, [math.inf] + [1.0] * 11, [None] + [1.0] * 11, [1.0], [2.0], [1.0] * 5]
    ids = list(range(len(rows)))
    rng.shuffle(ids)
    return list(zip(ids, rows)) + [(3, rows[5]), (3, rows[-1])]


def test_links_equal_brute_force(spark, monkeypatch):
    rows = made_up_vectors(random.Random(2))
    frame = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<double>, n_links int")
    for block_values, tile in ((1 << 20, 1024), (400, 7)):
        monkeypatch.setattr(similar_vectors, "BLOCK_VALUES", block_values)
        monkeypatch.setattr(similar_vectors, "TILE", tile)
        for least in (0.9, 0.6):
            got = similar_vectors.similar_vectors(frame, least).collect()
            assert sorted(map(tuple, got)) == brute_force(rows, least)


def test_no_vectors(spark):
    for rows in ([], [(1, None)]):
        frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
        assert [tuple(r) for r in similar_vectors.similar_vectors(frame).collect()] == [(1, 0, 1, True)] * len(rows)
