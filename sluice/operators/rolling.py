"""Keyed running aggregates that emit one row for every input row.

For each key, in a given order, every row gets the aggregate of the key's rows
up to and including itself (or strictly before it, for the exclusive forms).
A key's first row passes through unchanged.

A plain window ``partitionBy(key).orderBy(order)`` sends all rows of a key to
one task, so a key holding a third of the data would make one task read a
third of the data.  Every aggregate here is associative, so the scan is split:

1. rows are cut into blocks of the order column (``block_rows`` consecutive
   order values) and the running value is computed within ``(key, block)``;
2. each ``(key, block)`` is reduced to one total, and a window over those
   totals, ordered by block, gives what all earlier blocks of the key carry;
3. the carried value is joined back on ``(key, block)`` and combined with the
   block-local value.

The largest group any task sorts is one key's rows within one block, which is
bounded by ``block_rows`` whatever the size of the input or the skew of the
keys.  Step 2 sees one row per ``(key, block)``: the block totals are
aggregated within each partition before their (small) shuffle, and the join
keeps the big side where the window left it, partitioned by key and block.
Adaptive execution broadcasts the carried totals only when their measured
size is small.  The input is read once for the rows and once for the
totals.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Order values per block.  A block of a hot key is sorted by one task, so this
# bounds the work of the largest task; it is large enough that the table of
# block totals stays small next to the input.
DEFAULT_BLOCK_ROWS = 1 << 20

# The block of totals that come before every row.
_BEFORE_ALL = -(2**63)

_BLK = "__blk"
_ORD = "__ord"


class RunningAgg:
    """An associative running aggregate, split into block-local and carried parts."""

    #: How totals of consecutive parts of the order become one: sum, min, max or first.
    merge = "max"

    def local(self, w: WindowSpec) -> Column:
        raise NotImplementedError

    def total(self) -> Column:
        raise NotImplementedError

    def carry(self, total: Column, w_prev: WindowSpec) -> Column:
        raise NotImplementedError

    def combine(self, carried: Column, local: Column) -> Column:
        raise NotImplementedError

    def inclusive(self) -> bool:
        return True


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass
class RunningSum(RunningAgg):
    """Sum of ``value`` so far; nulls are skipped, integers widen to 64 bits."""

    value: Column | str

    merge = "sum"

    def _v(self) -> Column:
        return _as_col(self.value)

    def local(self, w):
        return F.sum(self._v()).over(w)

    def total(self):
        return F.sum(self._v())

    def carry(self, total, w_prev):
        return F.sum(total).over(w_prev)

    def combine(self, carried, local):
        return (F.when(carried.isNull(), local)
                .when(local.isNull(), carried)
                .otherwise(carried + local))


@dataclass
class RunningCount(RunningSum):
    """Number of rows so far."""

    value: Column | str | None = None

    def _v(self) -> Column:
        return F.lit(1).cast("bigint")


@dataclass
class KeySum(RunningSum):
    """Sum of ``value`` over all rows of the key, the same at every row.

    It comes with what the blocks carry, so the rows are not shuffled again for it.
    """

    def local(self, w):
        return F.lit(None)

    def carry(self, total, w_prev):
        return F.sum(total).over(w_prev.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))

    def combine(self, carried, local):
        return carried


@dataclass
class RunningMax(RunningAgg):
    """Largest ``value`` so far (any orderable type, structs included)."""

    value: Column | str

    def _v(self) -> Column:
        return _as_col(self.value)

    def local(self, w):
        return F.max(self._v()).over(w)

    def total(self):
        return F.max(self._v())

    def carry(self, total, w_prev):
        return F.max(total).over(w_prev)

    def combine(self, carried, local):
        return F.greatest(carried, local)


@dataclass
class PreviousMax(RunningMax):
    """Largest ``value`` among the rows strictly before this one."""

    def inclusive(self) -> bool:
        return False


@dataclass
class RunningFirst(RunningAgg):
    """``value`` of the key's first row in the order (nulls kept as values)."""

    value: Column | str

    merge = "first"

    def _s(self) -> Column:
        return F.struct(_as_col(self.value).alias("v"))

    def local(self, w):
        return F.first(self._s()).over(w)

    def total(self):
        # The bare value keeps a fixed-width buffer (hash aggregation) when the
        # value and the order are numeric; it is wrapped after aggregating.
        return F.min_by(_as_col(self.value), F.col(_ORD))

    def carry(self, total, w_prev):
        return F.first(F.struct(total.alias("v"))).over(w_prev)

    def combine(self, carried, local):
        return F.coalesce(carried, local)["v"]


@dataclass
class RunningMaxBy(RunningAgg):
    """The row holding the largest ``value`` so far, as a struct of ``fields``.

    ``tie="first"`` keeps the earliest such row, ``tie="last"`` the latest.
    The struct compared is ``(value, ±order)``; with a unique numeric order
    column the comparison never reaches the carried fields.  The result has
    fields ``v`` (the value), ``o`` (the signed order) and the carried fields.
    """

    value: Column | str
    order: str
    fields: list[str]
    tie: str = "first"
    #: The value is a 32-bit (or narrower) integer and the order a 64-bit one:
    #: block totals then compare one exact number instead of a struct.
    packed: bool = False

    def __post_init__(self):
        if self.tie not in ("first", "last"):
            raise ValueError("tie must be 'first' or 'last'")

    def _signed(self) -> Column:
        o = F.col(self.order)
        return -o if self.tie == "first" else o

    def _s(self) -> Column:
        return F.struct(_as_col(self.value).alias("v"), self._signed().alias("o"),
                        *[F.col(f) for f in self.fields])

    def _packed_key(self) -> Column:
        # (value, signed order) as one exact number: value + 2^31 in the high
        # bits, signed order + 2^63 in the low 64 bits; below 2^96 < 10^38.
        dec = "decimal(38,0)"
        v = _as_col(self.value).cast(dec) + F.lit(str(2 ** 31)).cast(dec)
        o = self._signed().cast(dec) + F.lit(str(2 ** 63)).cast(dec)
        return (v * F.lit(str(2 ** 64)).cast(dec) + o).cast(dec)

    def local(self, w):
        return F.max(self._s()).over(w)

    def total(self):
        if self.packed:
            # One max_by per field on a fixed-width key keeps hash aggregation.
            key = self._packed_key()
            parts = [F.max_by(_as_col(self.value), key).alias("v"),
                     F.max_by(self._signed(), key).alias("o")]
            parts += [F.max_by(F.col(f), key).alias(f) for f in self.fields]
            return F.struct(*parts)
        return F.max(self._s())

    def carry(self, total, w_prev):
        return F.max(total).over(w_prev)

    def combine(self, carried, local):
        return F.greatest(carried, local)


_ZERO = {
    T.StringType: "",
    T.LongType: 0,
    T.IntegerType: 0,
    T.ShortType: 0,
    T.ByteType: 0,
    T.BooleanType: False,
    T.DoubleType: 0.0,
    T.FloatType: 0.0,
}


def _partition_keys(df: DataFrame, keys: list[str]) -> tuple[list[Column], list[str]]:
    """Key columns to partition and join on, with nulls made joinable.

    A window treats null keys as one group, but an equi-join never matches
    nulls.  A nullable key is replaced by a non-null stand-in plus a null flag
    so that both sides stay ordinary equi-joins on the same columns and the
    big side keeps the window's partitioning.
    """
    out: list[str] = []
    cols: list[Column] = []
    for i, k in enumerate(keys):
        fld = df.schema[k]
        if not fld.nullable:
            name = f"__k{i}"
            cols.append(F.col(k).alias(name))
            out.append(name)
            continue
        zero = _ZERO.get(type(fld.dataType))
        if zero is None:
            raise TypeError(f"unsupported nullable key type {fld.dataType} for {k}")
        cols.append(F.coalesce(F.col(k), F.lit(zero).cast(fld.dataType)).alias(f"__k{i}"))
        cols.append(F.col(k).isNull().alias(f"__n{i}"))
        out += [f"__k{i}", f"__n{i}"]
    return cols, out


def _order_value(order: list[str]) -> Column:
    """The order as one value: the column itself when there is one, so that
    min_by/max_by on a numeric order keep fixed-width buffers."""
    return F.col(order[0]) if len(order) == 1 else F.struct(*[F.col(o) for o in order])


def key_totals(df: DataFrame, keys: list[str], order: list[str], aggs: dict[str, RunningAgg]) -> DataFrame:
    """The keys with one column per entry of ``aggs``: its total over all rows of the key."""
    return df.withColumn(_ORD, _order_value(order)).groupBy(*keys).agg(*[a.total().alias(n) for n, a in aggs.items()])


def running(df: DataFrame, keys: list[str], order: list[str], aggs: dict[str, RunningAgg],
            block_rows: int = DEFAULT_BLOCK_ROWS, block: Column | None = None,
            earlier: DataFrame | None = None) -> DataFrame:
    """Add one column per entry of ``aggs``: its running value per key in ``order``.

    ``order`` must be unique within a key.  Blocks are ``floor(order[0] /
    block_rows)`` unless a ``block`` expression is given; a block expression
    must not decrease along the order.  Works for any number of keys and
    for nullable keys.  ``earlier`` holds the totals (as :func:`key_totals`
    gives them) of rows that come before all of ``df``; values go on from there.
    """
    if not aggs:
        return df
    base_cols = df.columns
    blk = block if block is not None else F.floor(F.col(order[0]) / F.lit(block_rows))
    key_cols, pkeys = _partition_keys(df, keys)
    d = df.select("*", *key_cols).withColumn(_BLK, blk.cast("bigint")).withColumn(_ORD, _order_value(order))

    ordered = Window.partitionBy(*pkeys, _BLK).orderBy(*[F.col(o) for o in order])
    w_incl = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_excl = ordered.rowsBetween(Window.unboundedPreceding, -1)
    d = d.select("*", *[a.local(w_incl if a.inclusive() else w_excl).alias(f"__l_{n}")
                        for n, a in aggs.items()])

    totals = d.groupBy(*pkeys, _BLK).agg(*[a.total().alias(f"__t_{n}") for n, a in aggs.items()])
    if earlier is not None:
        totals = totals.unionByName(earlier.select(
            *key_cols, F.lit(_BEFORE_ALL).alias(_BLK), *[F.col(n).alias(f"__t_{n}") for n in aggs]))
    w_prev = (Window.partitionBy(*pkeys).orderBy(_BLK)
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = totals.select(*pkeys, _BLK, *[a.carry(F.col(f"__t_{n}"), w_prev).alias(f"__c_{n}")
                                             for n, a in aggs.items()])
    # Only blocks after a key's first block carry anything.
    carries_any = reduce(lambda a, b: a | b, [F.col(f"__c_{n}").isNotNull() for n in aggs])
    carried = carried.where(carries_any)

    joined = d.join(carried, on=[*pkeys, _BLK], how="left")
    return joined.select(*[F.col(c) for c in base_cols],
                         *[a.combine(F.col(f"__c_{n}"), F.col(f"__l_{n}")).alias(n)
                           for n, a in aggs.items()])


@dataclass
class PreviousValue(RunningAgg):
    """``value`` of the row just before this one in the order (null for the first)."""

    value: Column | str

    def _s(self) -> Column:
        return F.struct(_as_col(self.value).alias("v"))

    def inclusive(self) -> bool:
        return False

    def local(self, w):
        return F.last(self._s()).over(w)

    def total(self):
        # Bare, as in RunningFirst: numbers keep hash aggregation.
        return F.max_by(_as_col(self.value), F.col(_ORD))

    def carry(self, total, w_prev):
        return F.last(F.struct(total.alias("v"))).over(w_prev)

    def combine(self, carried, local):
        return F.coalesce(local, carried)["v"]
