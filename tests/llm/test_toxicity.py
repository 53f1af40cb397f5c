import numpy as np
from pyspark.sql import functions as F

from sluice.llm import toxicity


def test_texts_held_out_are_told_apart():
    # Made-up words: toxic texts hold a few insults of an invented language among ordinary words.
    rng = np.random.default_rng(3)
    ordinary = ["".join(rng.choice(list("abdegilmnorstu"), rng.integers(3, 9))) for _ in range(400)]
    insults = ["krazzuk", "vothwug", "pfixxol", "qwurghat", "zhukkriv"]
    labels = np.arange(600) % 4 == 0
    texts = [" ".join(rng.permutation([*rng.choice(ordinary, 60), *(rng.choice(insults, 4) if toxic else [])]))
             for toxic in labels]
    order = rng.permutation(600)
    learned, held = order[:400], order[400:]
    model = toxicity.fit([texts[i] for i in learned], labels[learned].astype(int))
    found = model.scores([texts[i] for i in held]) >= toxicity.THRESHOLD
    assert (found == labels[held]).mean() > 0.95


def test_odd_documents_and_missing_labels(spark, odd_documents):
    documents = odd_documents.withColumn("score", F.lit("replaced"))
    none = spark.createDataFrame([], "doc_id long, toxic int")
    one_kind = spark.createDataFrame([(0, 1), (7, 1)], "doc_id long, toxic int")
    both = spark.createDataFrame([(i, i % 2) for i in range(15)], "doc_id long, toxic int")
    for labels in (none, one_kind, both):
        scored = toxicity.with_score(documents, toxicity.fit_on_tables(documents, labels)).toPandas()
        assert len(scored) == odd_documents.count() and scored["score"].between(0, 1).all()
        # A null text scores as an empty one.
        assert np.ptp(scored["score"][scored["text"].isna() | (scored["text"] == "")]) == 0
    assert toxicity.with_score(documents.limit(0), toxicity.fit([], np.array([]))).count() == 0
