"""The word index against plain Python, and a lookup that reads one shard."""

import os
import re
import unicodedata

import pyarrow.parquet as pq
import pytest

from sluice.operators.word_index import find_word, word_lines_index, write_index
from sluice.plans import words


def brute_force(rows):
    out = {}
    for line_id, file_name, value in rows:
        found = [w.strip(".,!?;:").lower() for w in re.split("[ \t\r]+", value or "")]
        for pos, word in enumerate(unicodedata.normalize("NFC", w) for w in found if w):
            seen = out.setdefault((word, line_id), [file_name, 0, pos])
            seen[1] += 1
    return sorted((*key, *value) for key, value in out.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_index_equals_plain_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    table = pq.read_table(f"{data_dir}/word_lines.parquet")
    rows = zip(*(table[c].to_pylist() for c in ("line_id", "file_name", "value")))
    assert sorted(map(tuple, words.word_search_index(spark, data_dir).collect())) == brute_force(rows)


def test_lookup_finds_every_spelling_and_reads_one_shard(spark, scratch):
    # Lines made up for the test: one word precomposed, decomposed, in capitals and between punctuation.
    lines = ["Café cafe", "café, café!", "?CAFÉ", "", " \t.,", "ΟΣ Οδός", "İstanbul;"]
    rows = [(i, "f", line) for i, line in enumerate(lines)]
    index = word_lines_index(spark.createDataFrame(rows, "line_id long, file_name string, value string"))
    assert sorted(map(tuple, index.collect())) == brute_force(rows)
    write_index(index, f"{scratch}/index")
    found = find_word(spark, f"{scratch}/index", "CAFÉ.")
    assert sorted((r.line_id, r.n_hits) for r in found.collect()) == [(0, 1), (1, 2), (2, 1)]
    read = [line for line in found._jdf.queryExecution().toString().splitlines() if "PartitionFilters" in line]
    assert any("shard" in line for line in read)
    assert find_word(spark, f"{scratch}/index", "absent").count() == 0


def test_words_are_composed_once(spark):
    rows = [(0, "f", "Café cafe")]
    index = word_lines_index(spark.createDataFrame(rows, "line_id long, file_name string, value string"))
    plan = index._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall("ArrowEvalPython|MapInArrow", plan)) == 1
