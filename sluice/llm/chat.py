"""Chat transcripts as one marked-up text per conversation, with typed content parts.

A turn's content is a list of parts (type, text, ref, tokens). Text parts are
escaped, so that no text can pose as a control string; image, audio and document
parts become placeholders, in order, and their references and expanded token
counts are recorded. Everything is a DataFrame operation.

The template of a turn is START role LINE_FEED content END LINE_FEED. Control
strings open with "<|". In texts and roles, every "<" that is followed by any number
of "/" and then "|" gets one more "/", which reading back takes away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
PART = "struct<type:string,text:string,ref:string,tokens:bigint>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(/*)\|", "<$1/|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(/*)/\|", "<$1|")


def visit(part: Column) -> Column:
    """What a part leaves in the flattened content."""
    shown = F.when(part["type"] == "text", escaped(F.coalesce(part["text"], F.lit(""))))
    for kind, placeholder in PLACEHOLDERS.items():
        shown = shown.when(part["type"] == kind, F.lit(placeholder))
    return shown.otherwise(F.lit(""))


def joined_texts(parts: Column) -> Column:
    """The parts of known type, with text parts that follow one another joined to one.

    A control string could otherwise be split between two texts and pass unescaped.
    """
    known = F.filter(parts, lambda p: p["type"].isin("text", *PLACEHOLDERS))

    def add(done: Column, part: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        both = F.concat(F.coalesce(last["text"], F.lit("")), F.coalesce(part["text"], F.lit("")))
        joined = F.array(part.withField("text", both))
        return F.when((last["type"] == "text") & (part["type"] == "text"),
                      F.concat(F.slice(done, 1, F.size(done) - 1), joined)).otherwise(F.concat(done, F.array(part)))

    return F.when(F.size(parts) < 2, parts).otherwise(F.aggregate(known, F.array().cast(f"array<{PART}>"), add))


def text_parts(text: Column) -> Column:
    """Plain text as a list of one part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("bigint").alias("tokens"))).cast(f"array<{PART}>")


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows conv_id, turn, role and parts.

    * formatted: the whole transcript.
    * loss_spans: (start, length) of every assistant turn's content, in characters.
    * attachments: (kind, ref, tokens) in the order of their placeholders.
    * expanded_tokens: what the attachments take once expanded; null counts as 0.

    Roles must not hold line feeds. Turns are ordered by turn, equal ones by role and content, nulls first. Null
    roles, parts and texts count as empty; parts of unknown type leave nothing.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    head = F.concat(F.lit(START), escaped(F.coalesce("role", F.lit(""))), F.lit("\n"))
    flat = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), head.alias("head"),
        F.array_join(F.transform(joined_texts(parts), visit), "").alias("content"),
        F.transform(F.filter(parts, lambda p: p["type"].isin(*PLACEHOLDERS)),
                    lambda p: F.struct(p["type"].alias("kind"), p["ref"].alias("ref"), p["tokens"].alias("tokens")))
        .alias("attachments"))
    ordered = flat.groupBy("conv_id").agg(F.array_sort(F.collect_list(
        F.struct("turn", "role", "head", "content", "attachments"))).alias("turns"))
    tail = F.lit(END + "\n")
    length = lambda t: F.length(t["head"]) + F.length(t["content"]) + F.lit(len(END) + 1)
    # Walks the turns with the place reached so far, and notes the content of learned ones.
    walk = F.aggregate(
        "turns", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda seen, t: F.struct(
            (seen["at"] + length(t)).alias("at"),
            F.when(t["role"] == LEARNED_ROLE, F.concat(seen["spans"], F.array(F.struct(
                (seen["at"] + F.length(t["head"])).alias("start"), F.length(t["content"]).alias("length")))))
            .otherwise(seen["spans"]).alias("spans")),
        lambda seen: seen["spans"])
    attachments = F.flatten(F.transform("turns", lambda t: t["attachments"]))
    return ordered.select(
        "conv_id", F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["content"], tail)), "")
        .alias("formatted"), walk.alias("loss_spans"), attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("bigint"), lambda n, a: n + F.coalesce(a["tokens"], F.lit(0)))
        .alias("expanded_tokens"))


def read_turns(formatted: Column) -> Column:
    """Turns of a transcript as (role, text), texts unescaped; placeholders stay as they are."""
    bodies = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30)
    body = lambda t: F.substring_index(t, END, 1)
    return F.transform(bodies, lambda t: F.struct(
        unescaped(F.substring_index(body(t), "\n", 1)).alias("role"),
        unescaped(F.regexp_replace(body(t), r"\A[^\n]*\n", "")).alias("text")))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text turns (conv_id, turn, role, text) and describe what the output reads back as."""
    chats = format_chats(conversations.withColumn("parts", text_parts(F.col("text"))))
    learned = F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    read = chats.select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                        F.array_join(learned, "").alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        digest(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""))
        .alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), digest(F.col("loss")).alias("loss_sha256"), "formatted_chars")
