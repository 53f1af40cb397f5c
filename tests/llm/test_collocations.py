import random
import re
from collections import Counter, defaultdict

from sluice.llm import collocations


def brute_force(rows, longest, min_count, top, percent=100):
    """Ranked phrases of each language, counting every phrase at every place."""
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        held = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        found = []
        for p, a in held.items():
            inside = any(len(q) > len(p) and 100 * b >= percent * a and
                         any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in held.items())
            if not inside:
                score, _, left, right = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                            for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, n[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def made_up_rows(rng):
    """Invented texts: a hot pair, hot passages, odd white space, capitals, other scripts, nulls and repeats."""
    rows = [(None, None), ("en", None), ("en", ""), ("en", " \t .,;"), (None, "so it is. So it is!\r\nso it is"),
            ("fr", "é à é à " * 40), ("en", "a " * 500), ("en", "of the " * 300 + "日本 語")]
    for i in range(250):
        words = []
        while len(words) < rng.randrange(5, 80):
            words += rng.choice([["of", "the", rng.choice("ABCDEFG")], ["Hot", "pair", rng.choice("xyz"), rng.choice("uvw")],
                                 [rng.choice("abcdefghij")], "once upon a time there was".split()])
        rows.append((rng.choice(["en", "en", "de", None]), rng.choice([" ", "\t", "  "]).join(words) + rng.choice(".\n ")))
    return rows + rows[20:40]


def test_phrases_equal_brute_force(spark, monkeypatch):
    rows = made_up_rows(random.Random(3))
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, words string")
    for longest, min_count, top, percent in ((5, 8, 2000, 100), (3, 5, 7, 60)):
        got = collocations.collocations(frame, longest, min_count, top, percent).collect()
        assert sorted(map(tuple, got)) == brute_force(rows, longest, min_count, top, percent)
    # Small blocks, and prefixes too frequent for one task.
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(collocations, "PREFIX_BUDGET", 20)
    got = collocations.collocations(frame, 5, 8, 2000).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 5, 8, 2000)


def test_no_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert collocations.collocations(spark.createDataFrame([("en", None)], "lang string, text string")).count() == 0


def test_products_beyond_64_bits(spark, monkeypatch):
    """Made-up counts of a very large corpus."""
    a, left, right, n = 3 * 10**11, 7 * 10**11, 9 * 10**11 + 1, 10**13 + 7
    counts = spark.createDataFrame([("en", ["x", "y"], a), ("en", ["x"], left), ("en", ["y"], right)],
                                   "lang string, words array<string>, n long")
    sizes = spark.createDataFrame([("en", n)], "lang string, n long")
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: (counts, sizes))
    assert collocations.collocations(None).first().score == 1000 * a * n // (left * right)
