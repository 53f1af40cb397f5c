import random
import re

from sluice.llm import near_duplicates
from sluice.llm.frames import connected_components


def brute_force(texts, shingle, percent):
    """Sizes and smallest linked ids, comparing all pairs."""
    sets = {}
    for key, text in texts.items():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[key] = {tuple(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set()
    root = {k: k for k in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return {k: (len(sets[k]), root[k]) for k in texts}


def made_up_texts():
    """Invented texts: a group of edited copies with similarities on both sides of the threshold, and odd ones."""
    rng = random.Random(4)
    base = [rng.choice("abcdefghij") + str(rng.randrange(40)) for _ in range(150)]
    texts = {100: None, 101: "", 102: " \n", 103: "One two", 104: "one TWO", 105: "É one", 106: "é one", 107: "solo"}
    for key in range(60):
        copy = list(base)
        for _ in range(rng.randrange(7)):
            copy[rng.randrange(len(copy))] = "x" + str(rng.randrange(1000))
        texts[key] = " ".join(copy)
    texts |= {200 + i: " ".join(rng.choice("abcdefgh") * 3 + str(rng.randrange(99)) for _ in range(60)) for i in range(20)}
    return texts


def test_components_equal_brute_force(spark, monkeypatch):
    texts = made_up_texts()
    frame = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, root string")
    for shingle, percent in ((3, 85), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in
               near_duplicates.near_duplicates(frame, shingle, percent).collect()}
        assert got == brute_force(texts, shingle, percent)


def test_blocks_of_a_large_group_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", 7)
    texts = made_up_texts()
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(frame, 3, 85).collect()}
    assert got == brute_force(texts, 3, 85)


def test_a_large_group_is_neither_gathered_nor_compared_in_all_pairs(spark, monkeypatch):
    """Made-up copies of one text, each with a word of its own, and a chain that leads away from them."""
    base = [f"w{i}" for i in range(200)]
    texts = {i: " ".join([*base[:i], f"x{i}", *base[i + 1:]]) for i in range(120)}
    texts |= {200 + i: " ".join([f"y{j}" for j in range(6 * i)] + base[6 * i:]) for i in range(1, 12)}
    want = brute_force(texts, 3, 85)
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", 10)
    monkeypatch.setattr(near_duplicates, "REPRESENTATIVES", 2)
    monkeypatch.setattr(near_duplicates, "LARGEST_MEETING", 20)
    gathered, compared = [], []
    candidates, confirmed = near_duplicates._candidate_edges, near_duplicates._confirmed_edges
    monkeypatch.setattr(near_duplicates, "_candidate_edges", lambda meetings, threshold: gathered.append(
        meetings.groupBy("band").count().agg({"count": "max"}).first()[0]) or candidates(meetings, threshold))
    monkeypatch.setattr(near_duplicates, "_confirmed_edges", lambda blocks, percent: compared.append(
        blocks.count()) or confirmed(blocks, percent))
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(frame, 3, 85).collect()}
    assert got == want
    assert (gathered[0] or 0) <= 20
    assert sum(compared) < 5 * len(texts)  # all pairs of blocks would take about 12 copies of each


def test_components_of_a_long_path_and_no_edges(spark):
    path = spark.range(0, 300).selectExpr("id as a", "id + 1 as b")
    assert {tuple(r) for r in connected_components(path).collect()} == {(i, 0) for i in range(301)}
    assert connected_components(path.where("a < 0")).count() == 0
