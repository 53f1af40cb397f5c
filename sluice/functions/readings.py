"""Reading lines: parsing ``id,ts,vc`` and rendering readings.

A reading is a sensor id (text), a timestamp in epoch milliseconds (64-bit)
and a water level (32-bit).  Lines are split at every comma with no quoting
or trimming; trailing empty fields are dropped, as ``String.split(",")``
does; at least three fields must remain; extra fields are ignored; the id is
kept verbatim and may be empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.numbers import strict_int, strict_long
from sluice.functions.util import as_col

# Reasons a line is rejected, in the order they are checked.
MISSING_FIELD = "missing_field"
BAD_TS = "bad_ts"
BAD_VC = "bad_vc"
READING_REASONS = (MISSING_FIELD, BAD_TS, BAD_VC)


def parse_reading(line: Column | str) -> Column:
    """Parse a reading line into ``struct<id, ts, vc, reason>``.

    ``reason`` is null for a valid line; otherwise it is the first failing
    check (``missing_field``, ``bad_ts`` or ``bad_vc``) and id, ts and vc are
    null.  The split is capped at four parts so that a line with many extra
    fields does not build a large array; the fourth part, if any, only tells
    whether a non-empty field follows an empty third field.
    """
    c = as_col(line)
    parts = F.split(c, ",", 4)
    n = F.size(parts)
    f_id = F.get(parts, 0)
    f_ts = F.get(parts, 1)
    f_vc = F.get(parts, 2)
    rest = F.get(parts, 3)
    # Three fields remain after dropping trailing empty ones when the third
    # field is non-empty, or when anything other than commas follows it.
    has_three = (n >= 3) & ((f_vc != "") | ((n == 4) & rest.rlike("[^,]")))
    ts = strict_long(f_ts)
    vc = strict_int(f_vc)
    reason = (
        F.when(c.isNull() | ~has_three, F.lit(MISSING_FIELD))
        .when(ts.isNull(), F.lit(BAD_TS))
        .when(vc.isNull(), F.lit(BAD_VC))
    )
    ok = reason.isNull()
    return F.struct(
        F.when(ok, f_id).alias("id"),
        F.when(ok, ts).alias("ts"),
        F.when(ok, vc).alias("vc"),
        reason.alias("reason"),
    )


def reading_json(id_col: Column | str = "id", ts_col: Column | str = "ts",
                 vc_col: Column | str = "vc") -> Column:
    """Compact JSON object ``{"id":..,"ts":..,"vc":..}`` of a reading.

    Keys come in that order with no spaces; the id is a JSON string with
    quotes, backslashes and control characters escaped; numbers are plain.
    """
    return F.to_json(F.struct(as_col(id_col).alias("id"), as_col(ts_col).alias("ts"),
                              as_col(vc_col).alias("vc")))


def reading_record_text(id_col: Column | str = "id", ts_col: Column | str = "ts",
                        vc_col: Column | str = "vc") -> Column:
    """A reading rendered as ``WaterSensor(id=s1, ts=1, vc=1)``."""
    return F.concat(
        F.lit("WaterSensor(id="), as_col(id_col),
        F.lit(", ts="), as_col(ts_col).cast("string"),
        F.lit(", vc="), as_col(vc_col).cast("string"),
        F.lit(")"),
    )


def newest_order(ts: Column | str = "ts", vc: Column | str = "vc") -> Column:
    """One exact number that orders readings by ``ts``, then by ``vc``.

    Being fixed in width, it lets Spark find the newest reading per key by hash aggregation.
    """
    return (as_col(ts).cast("decimal(20,0)") * F.lit(2**32).cast("decimal(10,0)")
            + (as_col(vc).cast("bigint") + F.lit(2**31)).cast("decimal(10,0)")).cast(ORDER_TYPE)


ORDER_TYPE = "decimal(32,0)"


def ordered_vc(order: Column | str) -> Column:
    """The level in a number made by :func:`newest_order`."""
    return (F.pmod(as_col(order), F.lit(2**32).cast("decimal(10,0)")).cast("bigint") - F.lit(2**31)).cast("int")


def ordered_ts(order: Column | str) -> Column:
    """The timestamp in a number made by :func:`newest_order`."""
    c, step = as_col(order), F.lit(2**32).cast("decimal(10,0)")
    return ((c - F.pmod(c, step)) / step).cast("decimal(20,0)").cast("bigint")


def hour_of(ts: Column | str = "ts") -> Column:
    """Whole hours since 1970-01-01 00:00 UTC, rounded down, for every 64-bit ``ts``."""
    c, hour = as_col(ts), F.lit(3_600_000).cast("bigint")
    return F.call_function("div", c, hour) - F.when(c % hour < 0, 1).otherwise(0)
