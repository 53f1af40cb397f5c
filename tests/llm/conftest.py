import pytest
from pyspark.sql import Row


@pytest.fixture()
def odd_documents(spark):
    """Made-up documents: null, empty and blank texts, repeats, runs of white space, odd characters."""
    texts = [None, "", " ", "one", "one", "a  b\n\n c\t d  ", "it's 12 o'clock, isn't it?!", "naïve Σς İstanbul é",
             "日本語 と 한국어 🙂🙂", "\x00 nul \x1c sep", "<|endoftext|> in text", "word " * 9000, "x" * 5000, None]
    return spark.createDataFrame([Row(doc_id=i * 7 % 15, text=t, _rank=i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, _rank int")
