import tempfile

import numpy as np
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from sluice.llm import token_files, tokens


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 3), min_size=1, max_size=400), min_size=1, max_size=6), st.sampled_from([4, 70000]))
def test_grammar_round_trip_and_random_access(documents, first_rule):
    parts = [np.array(d * 5, "<u4").tobytes() for d in documents]
    shard = token_files.shard_row(list(range(len(parts))), parts, first_rule)
    for i, part in enumerate(parts):
        assert token_files.document_ids(shard, i).astype("<u4").tobytes() == part
    rules = np.frombuffer(shard["rules"], "<u4").reshape(-1, 2)
    for i, n in enumerate(np.frombuffer(shard["rule_lengths"], "<u4")):
        symbol = np.array([first_rule + i], np.uint32)
        assert len(token_files.expand(symbol, rules, None, first_rule)) == n


def test_frequent_pairs_shrink_a_shard():
    ids = np.tile(np.arange(50, dtype=np.uint32), 2000)
    symbols, ends, rules = token_files.compress(ids, np.array([len(ids)]), 50257)
    assert len(symbols) < len(ids) / 3 and len(rules) and ends.tolist() == [len(symbols)]


def test_pairs_are_counted_at_every_place_within_documents():
    # Made up: (1, 2) stands 64 times, always at an odd place; (3, 4) 63 times; (5, 6) only across documents' ends.
    ids = np.array([9, 1, 2, 7] * 64 + [3, 4] * 63 + [6, 8, 8, 5] * 100, np.uint32)
    ends = np.append(64 * 4 + 63 * 2 + 4 * np.arange(101), len(ids))
    for wide in (0, 1 << 20):
        pairs = (token_files.frequent_pairs(ids + np.uint32(wide), ends, 100) - wide).tolist()
        assert [1, 2] in pairs and [3, 4] not in pairs and [5, 6] not in pairs
        assert pairs[:3] == [[6, 8], [8, 5], [8, 8]]


def test_files_hold_every_document_in_order(spark, odd_documents, scratch):
    vocabulary = tokens.read_vocabulary(None, "byte_bpe_50k.json")
    whole = Tokenizer.from_str(vocabulary.decode())
    whole.encode_special_tokens = True
    path = tempfile.mkdtemp(dir=scratch) + "/files"
    token_files.write_token_files(odd_documents, vocabulary, path, shard_tokens=1000)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    want = sorted(((r.doc_id, r.text or "") for r in odd_documents.collect()))
    assert [r.doc_id for r in rows] == [d for d, _ in want]
    start = 0
    for r, (_, text) in zip(rows, want):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == [*whole.encode(text, add_special_tokens=False).ids, 2] and r.start == start
        start += len(ids)


def test_no_documents_make_no_rows(spark, scratch):
    empty = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(empty, tokens.read_vocabulary(None, "byte_bpe_50k.json"), scratch + "/none")
    assert token_files.read_token_files(spark, scratch + "/none").count() == 0
