"""Word jobs over text lines: counts, per-file counts, rankings, estimates and running counts.

Lines come from the ``word_lines`` table (``line_id`` is the arrival order,
``file_name`` the landing file) or from text files read with
:func:`sluice.sources.text.read_text_lines`; every job only needs a
``value`` column plus whatever it keys on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.rolling import RunningCount, running
from sluice.operators.words import (
    approx_distinct_words as _approx_distinct_words,
)
from sluice.operators.spelling import spelling_suggestions, word_frequencies
from sluice.operators.word_index import read_index, word_lines_index, write_index
from sluice.operators.words import (
    explode_words,
    heavy_hitters,
    rank_words,
    word_counts,
    word_pairs,
)
from sluice.plans.common import output_dir
from sluice.sinks.files import write_labelled_text
from sluice.sources.tables import read_table
from sluice.sources.text import read_text_lines

# Lines per block when running counts are split by arrival order: the hottest
# word's occurrences within this many lines are the most one task sorts.
WORD_BLOCK_LINES = 1 << 18


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_lines")


def word_count_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     ) -> DataFrame:
    """Total occurrences of every word over all lines, written as a counts table."""
    out = output_dir(spark, "word_count_batch", out_dir)
    counts = word_counts(_lines(spark, data_dir))
    counts.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def word_count_text_files(spark: SparkSession, path: str, out_dir: str | None = None,
                          ) -> DataFrame:
    """Total occurrences of every word in the text files under ``path``, written as a table.

    The files are read line by line (lines end at ``\n``) and split between
    tasks; the counts are combined per task before the shuffle.
    """
    out = output_dir(spark, "word_count_text_files", out_dir)
    word_counts(read_text_lines(spark, path)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word within each landing file."""
    return word_counts(_lines(spark, data_dir), by=["file_name"])


def words_flat_map_print(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         label: str = "words") -> DataFrame:
    """One row per token occurrence, also written as one text line per word."""
    out = output_dir(spark, "words_flat_map_print", out_dir)
    rows = explode_words(_lines(spark, data_dir), keep=["line_id"])
    write_labelled_text(rows, "word", out, label=label)
    return rows


def word_pairs_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """A ``(word, 1)`` pair for every token of every line."""
    return word_pairs(_lines(spark, data_dir), keep=["line_id"])


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with their counts, ranked (ties by word)."""
    return rank_words(word_counts(_lines(spark, data_dir)), k)


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++, fixed memory per task)."""
    return _approx_distinct_words(_lines(spark, data_dir), rsd=rsd)


def approx_top_words(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Heavy-hitter words (at least ``share`` of all tokens) with sketch-estimated counts."""
    return heavy_hitters(_lines(spark, data_dir), share)


def running_word_counts(lines: DataFrame, block_lines: int = WORD_BLOCK_LINES) -> DataFrame:
    """Each token occurrence with the count of that word so far (in line, then position order).

    A word seen n times yields 1..n.  The table form of the streaming word
    count; it splits each word's history into blocks of lines so a very
    frequent word is counted by many tasks.
    """
    toks = explode_words(lines, keep=["line_id"])
    r = running(toks, ["word"], ["line_id", "pos"], {"cnt": RunningCount()},
                block=F.floor(F.col("line_id") / F.lit(block_lines)))
    return r.select("line_id", F.col("pos").cast("int").alias("pos"), "word",
                    F.col("cnt").cast("bigint"))


def word_count_running_table(spark: SparkSession, data_dir: str,
                             block_lines: int = WORD_BLOCK_LINES) -> DataFrame:
    """Running word counts over the whole ``word_lines`` table, computed as a batch job."""
    return running_word_counts(_lines(spark, data_dir), block_lines)


def word_search_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the search index of the text lines; ``find_word`` looks one word up in its folder."""
    out = output_dir(spark, "word_search_index", out_dir)
    write_index(word_lines_index(read_table(spark, data_dir, "word_lines")), out)
    return read_index(spark, out)


def word_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely misspellings in the text lines, each with the most frequent word one typing slip away."""
    return spelling_suggestions(word_frequencies(read_table(spark, data_dir, "word_lines")))
