"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames. Vectorised steps run
with numpy over Arrow batches inside Spark tasks.
"""
