"""Values at given positions of an order, found from counts instead of a sort.

Rows are counted per value once.  Counts over wide ranges of values then tell
which range holds a wanted position; only that range is counted again, more
finely, until one value is left.  So a group with any number of distinct values
is worked on by many tasks, and no step sees more than a few thousand ranges of
it at once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.ordering import Key
from ledgerlens.session import ensure_checkpoint_dir

#: Each step splits a range into 2 ** STEP_BITS.
STEP_BITS = 12
#: A range of so few rows is looked at row by row.
FEW_ROWS = 2_000
#: Stands for NULL among whole numbers; lies before all of them, or after.
NULL_FIRST, NULL_LAST = -(1 << 63), (1 << 63) - 1


def values_at(rows: DataFrame, by: Sequence[str], value: str, wanted: Callable[[Column], Column],
              bits: int = 36) -> DataFrame:
    """Columns ``by``, ``position``, ``value`` and ``before``, the number of smaller values, for each wanted position.

    ``value`` is a whole number.  Rows where it or a column of ``by`` is NULL
    don't count.  ``wanted`` maps the size of a group to an array of positions
    from 1; those outside the group are left out.  ``bits`` is the usual width
    of values; wider ones are found as well, but make the first step longer.

    Joins are null-safe, as others would filter ``rows`` differently for each
    step, and Spark would count them again each time.
    """
    counted_rows = F.call_function("count", *[F.col(c) for c in (*by, value)])
    per_value = rows.groupBy(*by, F.col(value).cast("long").alias(value)).agg(counted_rows.alias("_n")).where("_n > 0")
    shifts = [*range(max(0, bits - STEP_BITS), 0, -STEP_BITS), 0]
    groups, found = [*by], None
    for before, shift in zip([None, *shifts], shifts):
        part = F.shiftright(value, shift)
        if found is None:
            counted = per_value.groupBy(*by, part.alias("_part")).agg(F.sum("_n").alias("_n"))
            counted = counted.withColumn("_size", F.sum("_n").over(Window.partitionBy(*by))).withColumn("before", F.lit(0))
        else:
            ranges = found.select(*[F.col(c).alias(f"_of_{c}") for c in by], "position", "before", F.col("_part").alias("_in"))
            same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in by]
            inside = per_value.join(ranges, [*same, F.shiftright(value, before).eqNullSafe(F.col("_in"))])
            counted = inside.groupBy(*groups, "before", part.alias("_part")).agg(F.sum("_n").alias("_n"))
        upto = F.col("before") + F.sum("_n").over(Window.partitionBy(*groups).orderBy("_part"))
        counted = counted.withColumn("_upto", upto)
        if found is None:
            counted = counted.select("*", F.explode(wanted(F.col("_size"))).alias("position"))
            groups.append("position")
        found = counted.where((F.col("position") <= F.col("_upto")) & (F.col("position") > F.col("_upto") - F.col("_n"))) \
                       .select(*groups, "_part", (F.col("_upto") - F.col("_n")).alias("before"))
    return found.select(*groups, F.col("_part").alias(value), "before")


def whole_number(df: DataFrame, key: Key) -> Column:
    """``key`` as a long that rises in its order."""
    kind, c = df.schema[key.name].dataType, F.col(key.name)
    if isinstance(kind, T.DecimalType):
        c = c * F.lit(10 ** kind.scale)
    elif isinstance(kind, T.DateType):
        c = F.unix_date(c)
    elif not isinstance(kind, T.IntegralType):
        raise TypeError(f"{key.name} must be a whole number, a decimal or a date, not {kind.simpleString()}")
    c = c.cast("long")
    nulls_first = key.ascending if key.nulls_first is None else key.nulls_first
    return F.coalesce(c if key.ascending else F.bitwise_not(c), F.lit(NULL_FIRST if nulls_first else NULL_LAST))


@dataclass(frozen=True)
class Span:
    """Rows of an order that equal ``known`` in its first keys and lie in one range of the next."""

    order: str
    known: tuple[int, ...] = ()
    shift: int = 64
    part: int = 0

    def holds(self, keys: list[str]) -> str:
        equal = [f"`{k}` = {_long(v)}" for k, v in zip(keys, self.known)]
        part = [f"shiftright(`{keys[len(self.known)]}`, {self.shift}) = {_long(self.part)}"] if self.shift < 64 else []
        return " and ".join([*equal, *part, "true"])


def _long(value: int) -> str:
    return f"cast('{value}' as bigint)"


def cut_rows(df: DataFrame, orders: dict[str, list[str]], positions: dict[str, list[int]],
             only: dict[str, str] | None = None) -> dict[str, list[tuple[tuple[int, ...], int]]]:
    """Key values of the rows at some ``positions`` of each order, and their place among rows with equal keys.

    ``orders`` names each order's key columns, rising longs; ``only`` is a condition
    in SQL on its rows, if it hasn't all.  Meant for a few positions: each step sends counts of a
    few thousand ranges for each to Spark's driver, until a range has few rows.
    """
    only = only or {}
    used = [*dict.fromkeys(k for keys in orders.values() for k in keys)]
    size = "max(abs(nullif(nullif(`{}`, {}), {})))".format
    widths = df.selectExpr("0", *[size(k, _long(NULL_FIRST), _long(NULL_LAST)) for k in used]).first()[1:]
    bits = {k: (x or 0).bit_length() + 1 for k, x in zip(used, widths)}

    def rows_of(spans: list[Span], fields: list[str]) -> DataFrame:
        """One row for each span that holds a row of ``df``, with the span's number and its fields."""
        found = [f"if({s.holds(orders[s.order])} and {only.get(s.order, 'true')}, named_struct('span', {i}, {f}), null)"
                 for i, (s, f) in enumerate(zip(spans, fields))]
        return df.selectExpr(f"inline(array_compact(array({', '.join(found)})))")

    coarse, few = {Span(name): list(positions[name]) for name in orders if positions[name]}, {}
    found: dict[str, list[tuple[tuple[int, ...], int]]] = {name: [] for name in orders}
    while coarse:
        spans = [*coarse]
        keys = [orders[s.order][len(s.known)] for s in spans]
        steps = [max(0, min(s.shift, bits[k]) - STEP_BITS) for s, k in zip(spans, keys)]
        counted = rows_of(spans, [f"'part', shiftright(`{k}`, {step})" for k, step in zip(keys, steps)]) \
            .groupBy("span", "part").count().collect()
        left, coarse = coarse, {}
        before = [0] * len(spans)
        for i, part, count in sorted(counted):
            span, step = spans[i], steps[i]
            inside = [p - before[i] for p in left[span] if before[i] < p <= before[i] + count]
            before[i] += count
            if not inside:
                continue
            finer = replace(span, shift=step, part=part) if step else Span(span.order, (*span.known, part))
            if len(finer.known) == len(orders[span.order]):
                found[span.order] += [(finer.known, p) for p in inside]
            else:
                (few if count <= FEW_ROWS else coarse)[finer] = inside
    if few:
        rows: dict[int, list[tuple[int, ...]]] = {i: [] for i in range(len(few))}
        wide = [f"'keys', array({', '.join(f'`{k}`' for k in orders[s.order])})" for s in few]
        for i, keys in rows_of([*few], wide).collect():
            rows[i].append(tuple(keys))
        for (span, wanted), values in zip(few.items(), rows.values()):
            values.sort()
            found[span.order] += [(values[p - 1], p - bisect_left(values, values[p - 1])) for p in wanted]
    return found


def with_ntiles(df: DataFrame, specs: dict[str, list[Key]], tiles: int) -> DataFrame:
    """Add one NTILE column per entry of ``specs`` (output name -> total order).

    The last row of each tile decides the tile of all rows, so rows are neither
    sorted nor moved.  The first ``n mod tiles`` tiles get one extra row.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    size, more = divmod(df.count(), tiles)
    ends = sorted({size * i + min(i, more) for i in range(1, tiles)} - {0})
    keys = {name: [f"_{name}_{i}" for i in range(len(order))] for name, order in specs.items()}
    keyed = df.select("*", *[whole_number(df, k).alias(f"_{name}_{i}") for name, order in specs.items() for i, k in enumerate(order)])
    cuts = cut_rows(keyed, keys, dict.fromkeys(keys, ends))
    return keyed.selectExpr(*[f"`{c}`" for c in df.columns], *[
        " + ".join(["1", *(f"int({_after(keys[name], values)})" for values, _ in cuts[name])]) + f" as `{name}`"
        for name in specs])


def _after(keys: list[str], values: Sequence[int]) -> str:
    """Whether a row comes after the row with these key values."""
    out = "false"
    for key, value in reversed([*zip(keys, values)]):
        out = f"(`{key}` > {_long(value)} or (`{key}` = {_long(value)} and {out}))"
    return out
