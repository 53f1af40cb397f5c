import functools
import os
import random
import zlib

import numpy as np
import tiktoken
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from sluice.llm import byte_bpe, packing, tokens

ALPHABET = st.text(st.sampled_from(list("abTh 'st\n\t.,!19é́ΣİŒ\xa0\x1c\x00日🙂")), max_size=40)


@functools.cache
def library(name):
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    t.encode_special_tokens = True
    return lambda text: t.encode(text, add_special_tokens=False).ids


@functools.cache
def own(name):
    return tokens.vocabulary_encoder(tokens.read_vocabulary(None, name))


@functools.cache
def encoding():
    ranks = byte_bpe.parse_ranks(tokens.read_vocabulary(None, "byte_bpe_50k.tiktoken"))
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=400, deadline=None)
@given(ALPHABET)
def test_piecewise_ids_are_the_library_ids(text):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encode = own(name)
        assert np.frombuffer(encode(text), "<u4").tolist() == library(name)(text)


@settings(max_examples=200, deadline=None)
@given(st.binary(min_size=1, max_size=30))
def test_segment_tree_merges_like_tiktoken(raw):
    assert byte_bpe.merge_bytes(raw, encoding()._mergeable_ranks) == encoding()._core_bpe.encode_single_piece(raw)


def test_matches_merged_together_give_the_ids_of_each_alone():
    ranks = encoding()._mergeable_ranks
    pairs = byte_bpe.PairRanks(ranks)
    chosen = random.Random(3)
    texts = [bytes(chosen.choices(b" aehinorst\xc3\xa9", k=chosen.randint(1, 16))) for _ in range(2000)]
    # A text that is a token as a whole never reaches the merges.
    texts = [t for t in texts if t not in ranks]
    found = byte_bpe.merge_together(texts, 16, pairs)
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [byte_bpe.merge_bytes(t, ranks) for t in texts]


def test_encode_decode_round_trip(odd_documents):
    lines = tokens.read_vocabulary(None, "byte_bpe_50k.tiktoken")
    texts = {r._rank: r.text or "" for r in odd_documents.collect()}
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(odd_documents, lines), lines).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == encoding().encode_ordinary(texts[r._rank])
        assert bytes(r.decoded).decode() == texts[r._rank]


def naive_best_fit(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [(room, i) for i, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits)[1]] -= length
        else:
            rooms.append(capacity - length)
    return sorted(rooms)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 40), max_size=120))
def test_plan_is_best_fit_decreasing(lengths):
    counts = {n: lengths.count(n) for n in set(lengths)}
    plan = sorted(packing.plan_best_fit(counts, 40))
    used = {}
    for at, (length, since, first, offset, per_bin) in enumerate(plan):
        until = plan[at + 1][1] if at + 1 < len(plan) and plan[at + 1][0] == length else counts[length]
        for k in range(until - since):
            used.setdefault(first + k // per_bin, []).append((offset + k % per_bin * length, length))
    for parts in used.values():
        assert [o for o, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:i]) for i in range(len(parts))]
    assert sorted(40 - sum(n for _, n in p) for p in used.values()) == naive_best_fit(lengths, 40)


def test_packed_pieces_are_whole_and_gapless(odd_documents):
    rows = packing.pack_documents(odd_documents, capacity=64).toPandas()
    encode = library("word_bpe_49k.json")
    want = []
    for r in odd_documents.collect():
        ids = np.array(encode(r.text or "") + [1], "<u4")
        want += [(r.doc_id, at, zlib.crc32(ids[at:at + 64].tobytes())) for at in range(0, len(ids), 64)]
    assert sorted(want) == sorted(zip(rows.doc_id, rows.start, rows.ids_crc32))
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 64


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(empty).count() == 0
    lines = tokens.read_vocabulary(None, "byte_bpe_50k.tiktoken")
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(empty, lines), lines).count() == 0
