"""Reading lines to typed readings, with rejects kept apart.

Parsing is a few projections of built-in Spark SQL expressions, so it runs
inside whole-stage code generation next to the scan, and the filter on
validity is evaluated before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.numbers import strict_int, strict_long
from sluice.functions.readings import (
    BAD_TS,
    BAD_VC,
    MISSING_FIELD,
    READING_REASONS,
)

READING_COLUMNS = ["id", "ts", "vc"]


def with_parsed(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """The input with ``id``, ``ts``, ``vc`` and ``reason`` added (reason null when valid).

    The same rules as :func:`sluice.functions.parse_reading`, computed in
    stages: the split, then the field checks, then the result.  Spark does
    not share subexpressions that sit in conditional branches, so the single
    expression would split each line once per output field.
    """
    keep = [F.col(c) for c in lines.columns]
    staged = lines.select(*keep, F.split(F.col(value_col), ",", 4).alias("__p"))
    staged = staged.select(
        *keep,
        F.get("__p", 0).alias("__id"),
        strict_long(F.get("__p", 1)).alias("__ts"),
        strict_int(F.get("__p", 2)).alias("__vc"),
        (F.col(value_col).isNotNull() & (F.size("__p") >= 3)
         & ((F.get("__p", 2) != "") | ((F.size("__p") == 4) & F.get("__p", 3).rlike("[^,]"))))
        .alias("__three"))
    reason = (F.when(~F.coalesce(F.col("__three"), F.lit(False)), F.lit(MISSING_FIELD))
              .when(F.col("__ts").isNull(), F.lit(BAD_TS))
              .when(F.col("__vc").isNull(), F.lit(BAD_VC)))
    staged = staged.select(*keep, "__id", "__ts", "__vc", reason.alias("reason"))
    ok = F.col("reason").isNull()
    return staged.select(
        *keep,
        F.when(ok, F.col("__id")).alias("id"), F.when(ok, F.col("__ts")).alias("ts"),
        F.when(ok, F.col("__vc")).alias("vc"), "reason")


def valid_readings(lines: DataFrame, value_col: str = "value", keep: list[str] | None = None,
                   ) -> DataFrame:
    """One row per valid line: the kept columns then ``id, ts, vc``.

    Each line gives an array of one reading or none.  Spark would move a filter
    on the parsed columns in front of the parse and split every line again for
    each column the filter looks at.
    """
    reading = F.when(F.col("reason").isNull(), F.array(F.struct(*READING_COLUMNS)))
    return with_parsed(lines, value_col).select(*(keep or []), F.inline(reading).alias(*READING_COLUMNS))


def rejected_lines(lines: DataFrame, value_col: str = "value", keep: list[str] | None = None,
                   ) -> DataFrame:
    """One row per invalid line: the kept columns, the raw line and the first failing check."""
    keep = list(keep or [])
    cols = [*keep, value_col] if value_col not in keep else keep
    return (with_parsed(lines, value_col).where(F.col("reason").isNotNull())
            .select(*cols, "reason"))


def validation_counts(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines per status (``valid`` or a reject reason); every status gets a row.

    One global aggregate counts all four statuses at once (each partition
    counts its own lines first), and ``stack`` turns the single result row
    into four rows, so statuses with no lines still appear with 0.
    """
    parsed = with_parsed(lines, value_col)
    statuses = ("valid",) + READING_REASONS
    counts = parsed.agg(
        F.count_if(F.col("reason").isNull()).alias("valid"),
        *[F.count_if(F.col("reason") == F.lit(r)).alias(r) for r in READING_REASONS])
    pairs = ", ".join(f"'{s}', `{s}`" for s in statuses)
    return counts.select(F.expr(f"stack({len(statuses)}, {pairs}) AS (status, n_lines)")).select(
        "status", F.col("n_lines").cast("bigint").alias("n_lines"))
