import hashlib
import random
import re

from sluice.llm import prefix_trie


def brute_force(rows):
    """Every node from the list of all conversations, by definition."""
    rows = [(i, [(t[0] or "", t[1] or "") for t in turns or []]) for i, turns in rows]
    nodes = {}
    for i, turns in rows:
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(i)
    out = []
    for node, members in nodes.items():
        below = [p for p in nodes if p[:len(node)] == node]
        parents = {p[:-1] for p in nodes if p}
        ends = sorted(i for i, turns in rows if tuple(turns) == node)
        out.append((min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members),
                    sum(p[:-1] == node for p in nodes if p), sum(p not in parents for p in below),
                    sum((len(nodes[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p),
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=repr)


def made_up_conversations(rng):
    """Invented chats: hot first turns, repeats, turnless ones, nulls, a very long one and its beginning."""
    says = [("user", "hi there"), ("user", ""), (None, "hi"), ("assistant", None), ("user", "a  b\n c"), ("", "é 日本")]
    rows = [(i, [rng.choice(says[:1 + rng.randrange(6)]) for _ in range(rng.randrange(6))]) for i in range(300)]
    long = [("user", f"turn {i}") for i in range(90)]
    return rows + [(5000 + i, [says[0]] * 3) for i in range(0, 3000, 40)] + [
        (-7, None), (7, []), (7, [says[0]]), (400, long), (401, long[:60]), (402, long[:60] + says)]


def test_nodes_equal_brute_force(spark, monkeypatch):
    rows = made_up_conversations(random.Random(5))
    frame = spark.createDataFrame([(*r, 1) for r in rows],
                                  "conv_id long, turns array<struct<role string, text string>>, depth int")
    want = brute_force(rows)
    assert sorted(map(tuple, prefix_trie.prefix_trie(frame).collect()), key=repr) == want
    monkeypatch.setattr(prefix_trie, "MATRIX_CELLS", 20)
    monkeypatch.setattr(prefix_trie, "SHARD_ROWS", 9)
    assert sorted(map(tuple, prefix_trie.prefix_trie(frame).collect()), key=repr) == want


def test_few_conversations(spark):
    kind = "conv_id long, turns array<struct<role string, text string>>"
    for rows in ([], [(3, None)], [(3, None), (2, [])], [(3, None), (4, [("user", "a b")])]):
        got = prefix_trie.prefix_trie(spark.createDataFrame(rows, kind)).collect()
        assert sorted(map(tuple, got), key=repr) == brute_force(rows)
