"""Licence notices in documents, by the sequence of known sentences that they consist of.

Texts are cut into sentences, which are normalised (lower case, letters and digits
only), so neither line breaks nor comment signs within a sentence matter. Known sentences become identifiers; a rule is an ordered list of
identifiers, and a document matches where its known sentences follow one another
in that order. Everything is a DataFrame operation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.frames import written

#: Licences by SPDX identifier, each with notices that grant it, as consecutive sentences.
RULES: dict[str, list[list[str]]] = {
    "Apache-2.0": [
        ["Licensed under the Apache License, Version 2.0."],
        ["Licensed under the Apache License, Version 2.0 (the \"License\");",
         "you may not use this file except in compliance with the License."],
    ],
    "MIT": [
        ["Released under the MIT License."],
        ["Licensed under the MIT License."],
        ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
         "associated documentation files (the \"Software\"), to deal in the Software without restriction.",
         "The above copyright notice and this permission notice shall be included in all copies or substantial "
         "portions of the Software."],
        ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
         "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
         "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
         "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
         "following conditions:",
         "The above copyright notice and this permission notice shall be included in all copies or substantial "
         "portions of the Software."],
    ],
    "GPL-3.0": [
        ["This work is licensed under the GNU General Public License, version 3."],
        ["This program is free software:",
         "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
         "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    ],
    "CC-BY-NC-4.0": [
        ["Licensed under CC BY-NC 4.0."],
        ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
        ["This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License."],
    ],
    "CC-BY-4.0": [
        ["Licensed under CC BY 4.0."],
        ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
        ["This work is licensed under the Creative Commons Attribution 4.0 International License."],
    ],
    "CC-BY-SA-4.0": [
        ["Licensed under CC BY-SA 4.0."],
        ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
        ["This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License."],
    ],
    "BSD": [
        ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
         "that the following conditions are met:"],
    ],
}


def normalised(sentence: Column) -> Column:
    """Lower case; every run of other characters than letters and digits is one space."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def _words(sentence: str) -> list[str]:
    return re.findall(r"[^\W_]+", sentence.lower())


def sentences(text: Column, known: list[str]) -> Column:
    """Sentences of a text: they end at . ; : ! ? before white space, or at a line without letters and digits.

    A single line feed ends none, unless a known sentence starts or ends there:
    lines before and after a notice often lack a full stop.
    """
    patterns = [r"[^\p{L}\p{N}]+".join(words) for words in sorted(map(_words, known), key=len, reverse=True) if words]
    if patterns:
        edge = r"[^\p{L}\p{N}\n]*"
        # Bounded and never given back: a long row of dots would take the square of its length.
        before = r"[^\p{L}\p{N}\n]{0,200}+"
        text = F.regexp_replace(text, rf"(?dimu)(?:^|(?<=[.;:!?]\s)){before}(?:{'|'.join(patterns)}){edge}"
                                      r"(?:$|(?<=[.;:!?])(?=\s))", "\n\n$0\n\n")
    text = F.regexp_replace(text, r"^[^\p{L}\p{N}]+", "")
    return F.split(text, r"(?:(?<=[.;:!?])\s|\n[^\p{L}\p{N}\n]*\n)[^\p{L}\p{N}]*")


def rule_tables(spark: SparkSession, rules: dict[str, list[list[str]]]) -> tuple[DataFrame, DataFrame]:
    """Known sentences (sentence, sentence_id) and rules (license, rule, ids), of the rules' own fixed size."""
    rows = [(name, n, at, s) for name, notices in rules.items() for n, notice in enumerate(notices)
            for at, s in enumerate(notice)]
    parts = spark.createDataFrame(rows, "license string, rule int, at int, sentence string").withColumn(
        "sentence", normalised(F.col("sentence")))
    known = parts.groupBy("sentence").agg(F.xxhash64(F.first("sentence")).alias("sentence_id"))
    ordered = parts.join(known, "sentence").groupBy("license", "rule").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("at", "sentence_id"))), lambda x: x.sentence_id).alias("ids"))
    return known, ordered


def license_notices(documents: DataFrame, rules: dict[str, list[list[str]]] = RULES) -> DataFrame:
    """Each licence notice found: doc_id, license, first_sentence, last_sentence (from 0), n_sentences.

    A notice's sentences must be consecutive. Where a longer notice starts with a
    shorter one of the same licence, the longest counts. Texts without a
    notice, null and empty texts give no rows; repeated documents repeat theirs.
    """
    known, ordered = rule_tables(documents.sparkSession, rules)
    every = [s for notices in rules.values() for notice in notices for s in notice]
    cut = documents.select("doc_id", F.posexplode(sentences(F.col("text"), every)).alias("at", "sentence"))
    # Only sentences with the longest word of a known one are normalised and looked up.
    telling = "|".join(sorted({max(_words(s), key=len, default="") for s in every}))
    # Written, as it is used twice: texts are read once.
    found = written(cut.where(F.lower("sentence").rlike(telling)).withColumn("sentence", normalised(F.col("sentence")))
                    .join(F.broadcast(known), "sentence").select("doc_id", "at", "sentence_id"), "known_sentences")
    starts = F.broadcast(ordered.withColumn("sentence_id", F.element_at("ids", 1)))
    single = found.join(starts, "sentence_id").select("doc_id", "license", "at", "ids")
    # Every sentence of a rule is looked for at its own distance from the first.
    wanted = single.select("doc_id", "license", F.col("at").alias("first_sentence"), F.size("ids").alias("n_sentences"),
                           F.posexplode("ids").alias("step", "sentence_id"))
    here = wanted.withColumn("at", F.col("first_sentence") + F.col("step"))
    matched = (here.join(found.distinct(), ["doc_id", "at", "sentence_id"])
               .groupBy("doc_id", "license", "first_sentence", "n_sentences")
               .agg(F.count_distinct("step").alias("steps")).where("steps = n_sentences"))
    return (matched.groupBy("doc_id", "license", "first_sentence").agg(F.max("n_sentences").alias("n_sentences"))
            .select("doc_id", "license", "first_sentence",
                    (F.col("first_sentence") + F.col("n_sentences") - 1).alias("last_sentence"), "n_sentences"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the documents table."""
    return license_notices(spark.read.parquet(f"{data_dir}/documents.parquet"))
