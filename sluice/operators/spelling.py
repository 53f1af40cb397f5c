"""Likely misspellings: words that are one typing slip away from a more frequent one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.word_index import composed_words, index_words


def word_frequencies(lines: DataFrame) -> DataFrame:
    """Rows (word, cnt): occurrences of each word, in the form that the search index gives it.

    Counted before composing, so that only distinct words beyond ASCII pass through Python.
    """
    written = lines.select(F.explode(index_words(F.col("value"))).alias("word")).groupBy("word").agg(F.count("*").alias("cnt"))
    return composed_words(written).groupBy("word").agg(F.sum("cnt").alias("cnt"))


def _slips() -> Column:
    """What the word shares with others one slip away, as (key, gives, takes).

    Two different words are one slip apart exactly if one gives and the other takes the
    same key: the text around a replaced character and its place, the text with two
    neighbouring characters put in order, or the shorter word itself.
    """
    word = F.col("word")

    def shared(kind: str, *text: Column, gives: bool = True, takes: bool = True) -> Column:
        return F.struct(F.concat(F.lit(kind), *text).alias("key"), F.lit(gives).alias("gives"), F.lit(takes).alias("takes"))

    def at(i: Column) -> Column:
        before, here, after = F.substring(word, F.lit(1), i - 1), F.substring(word, i, F.lit(1)), F.substring(word, i + 1, F.length(word))
        other, rest = F.substring(word, i + 1, F.lit(1)), F.substring(word, i + 2, F.length(word))
        place = F.concat(i.cast("string"), F.lit(" "))
        return F.array(
            shared("replaced ", place, before, after),
            shared("swapped ", place, before, F.least(here, other), F.greatest(here, other), rest),
            shared("longer ", before, after, takes=False), shared("shorter ", before, after, gives=False))

    return F.concat(F.flatten(F.transform(F.sequence(F.lit(1), F.length(word)), at)),
                    F.array(shared("longer ", word, gives=False), shared("shorter ", word, takes=False)))


def spelling_suggestions(words: DataFrame) -> DataFrame:
    """For each word of (word, cnt), the most frequent word one slip away, if it is more frequent.

    A slip inserts, removes or replaces a character or swaps two neighbours. Words with a
    common key are never paired: each key keeps its most frequent word, and that is what the
    others are compared with. A word of n characters has about 4 n keys of its own length.
    """
    slips = words.select("word", "cnt", F.explode(_slips()).alias("slip")).select("word", "cnt", "slip.*")
    best = F.min(F.struct((-F.col("cnt")).alias("less"), F.col("word").alias("suggestion")))
    given = slips.where("gives").groupBy("key").agg(best.alias("best"))
    found = (slips.where("takes").join(given, "key").where(-F.col("best.less") > F.col("cnt"))
             .groupBy("word", "cnt").agg(F.min("best").alias("best")))
    return found.select("word", "cnt", "best.suggestion", (-F.col("best.less")).alias("suggestion_cnt"))
