import random
import re
from collections import Counter

from sluice.llm import near_duplicates, repeated_passages


def brute_force(rows, window):
    """(words, removed, kept) of each text, from the counts of all windows."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in rows]
    counts = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if counts[tuple(w[i:i + window])] > 1:
                gone |= set(range(i, i + window))
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def made_up_texts(rng):
    """Invented texts that share passages around the window length, within and across texts."""
    passages = [[rng.choice("abcdé日") * rng.randrange(1, 4) for _ in range(n)] for n in (34, 35, 36, 60, 200)]
    texts = [None, "", " \t\n", "short text", "same " * 36, "x\xa0y " * 35, "a b " * 400]
    for i in range(60):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            parts += [f"u{i}{rng.randrange(10**6)}" for _ in range(rng.randrange(30))]
            parts += rng.choice(passages)
        texts.append(rng.choice([" ", "\n", "  \r\n"]).join(parts))
    return texts + texts[20:24]


def test_words_removed_equal_brute_force(spark):
    texts = made_up_texts(random.Random(1))
    frame = spark.createDataFrame([(i % 50, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    for window in (35, 3):
        rows = repeated_passages.remove_repeated_passages(frame, window).collect()
        want = [(i % 50, *x) for i, x in enumerate(brute_force(texts, window))]
        assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept) for r in rows) == sorted(want)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_words_that_defeat_polynomial_hashes_stay_apart(spark):
    """Thue-Morse words collide under any polynomial hash modulo a power of two."""
    a, b = "a", "b"
    for _ in range(10):
        a, b = a + b, b + a
    frame = spark.createDataFrame([(1, " ".join([a] * 35)), (2, " ".join([b] * 35))], "doc_id long, text string")
    assert [r.n_removed for r in repeated_passages.remove_repeated_passages(frame).collect()] == [0, 0]
    groups = near_duplicates.near_duplicates(frame, 3, 85).collect()
    assert all(r.kept for r in groups)
