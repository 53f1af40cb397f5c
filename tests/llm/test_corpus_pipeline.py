import corpus_pipeline


def test_one_row_of_each_group_stays(spark):
    """Made-up texts: repeated rows, one id for two texts, and null ids."""
    def text(name):
        return " ".join(f"{name}{i}" for i in range(60))

    rows = [(1, text("a")), (1, text("a")), (2, text("a") + " end"), (3, text("b")), (3, text("c")),
            (None, text("d")), (None, text("d")), (None, text("b")), (None, text("e")), (None, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = [(1, text("a")), (3, text("b")), (3, text("c")), (None, text("d")), (None, text("e")), (None, None), (4, "")]
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_repeated_passages):
        docs = stage(spark, docs, "")
        assert sorted(map(tuple, docs.collect()), key=str) == sorted(want, key=str)
    packed = corpus_pipeline.pack_sequences(spark, docs, "")
    assert packed.count() == 7 and packed.where("doc_id is null").count() == 3


def test_all_stages_keep_columns_of_their_own_names(spark, scratch):
    """Made-up documents and labels; the documents have columns named like those that stages add."""
    rude = ["filthy vermin scum", "you worthless filth", "vermin and scum all"]
    rows = [(i, f"{rude[i % 3]} number{i} {rude[(i + 1) % 3]}" if i % 4 == 0 else f"calm sea and harbour{i} with light wind{i}",
             i, f"k{i}", i / 2, i, i) for i in range(120)]
    kind = "doc_id long, text string, _row long, kept string, score double, n_removed long, n_chars int"
    spark.createDataFrame(rows, kind).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i % 4 == 0)) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == [c.split()[0] for c in kind.split(", ")]
    left = docs.collect()
    assert {tuple(r) for r in left} <= set(rows)
    assert sum(r.doc_id % 4 > 0 for r in left) >= 85
    assert corpus_pipeline.run(spark, scratch).count() == len(left)
