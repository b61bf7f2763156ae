"""Running aggregates over an ordered key space, safe for hot keys.

A plain ``Window.partitionBy(key).orderBy(...)`` running sum puts every row of
a key in one task, so one connection, file set or window holding a third of
all rows would run on one core.  Here rows are cut into ordered ranges of the
``(key, order)`` space instead, which splits a hot key across many ranges:

1. range bounds come from a small random sample of the sort keys (a bounded
   ``limit`` after a random order, merged from per-task top lists), and each
   row's range index is a binary search over the bounds - a pure function of
   the row, so every branch and every recomputation after a lost executor
   agree on it;
2. per (range, key): the range's total, one small row;
3. per key, the combined total of all earlier ranges (a window over at most
   one row per range);
4. per (range, key): the running value inside the range;
5. the two are combined with a join on (range, key), whose small side adaptive
   execution may broadcast after measuring it.

The order expressions must be ascending and order rows within a key totally
(negate a number to sort it descending), so results do not depend on ties.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}
SAMPLE_PER_RANGE = 32


def _sort_key(names: Sequence[str]) -> Column:
    return F.struct(*[F.col(n) for n in names])


def range_index(df: DataFrame, names: Sequence[str], ranges: int, seed: int = 17) -> Column:
    """Expression giving each row's range (0 .. ranges-1) in the order of ``names``.

    The bounds are quantiles of a sample of at most ``SAMPLE_PER_RANGE`` rows
    per range.  ``df`` is only sampled: the expression fits any table with the
    same columns.  Rows with a null in ``names`` are not sampled and sort first.
    """
    sample = (
        df.select(*names).na.drop().orderBy(F.rand(seed)).limit(ranges * SAMPLE_PER_RANGE).collect()
    )
    keys = sorted(tuple(r) for r in sample)
    bounds: list[tuple] = []
    for i in range(1, ranges):
        b = keys[len(keys) * i // ranges] if keys else None
        if b is not None and (not bounds or b > bounds[-1]):
            bounds.append(b)
    if not bounds:
        return F.lit(0)
    types = {f.name: f.dataType for f in df.select(*names).schema.fields}

    def literal(b: tuple) -> Column:
        return F.struct(*[F.lit(v).cast(types[n]).alias(n) for n, v in zip(names, b)])

    return _search(_sort_key(names), F.array(*[literal(b) for b in bounds]), len(bounds))


def _search(row: Column, bounds: Column, n: int) -> Column:
    """Binary search over an array of ``n`` ordered bounds, as a fold of
    ceil(log2(n + 1)) halving steps: the expression's size does not grow with
    ``n``, however many ranges the cluster uses."""
    steps = math.ceil(math.log2(n + 1))

    def halve(acc: Column, _step: Column) -> Column:
        lo, hi = acc["lo"], acc["hi"]
        mid = F.floor((lo + hi + 1) / 2).cast("int")
        up = (lo < hi) & (row >= F.element_at(bounds, F.greatest(mid, F.lit(1))))
        return (
            F.when(up, F.struct(mid.alias("lo"), hi.alias("hi")))
            .when(lo < hi, F.struct(lo.alias("lo"), (mid - 1).alias("hi")))
            .otherwise(acc)
        )

    start = F.struct(F.lit(0).alias("lo"), F.lit(n).alias("hi"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, halve, lambda acc: acc["lo"])


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: Column | str,
    how: str = "sum",
    inclusive: bool = True,
    out: str = "running",
    ranges: int | None = None,
) -> DataFrame:
    """Add column ``out``: the ``how`` of ``value`` over rows of the same key
    that come earlier in ``order`` (and the row itself when ``inclusive``).

    The first row of a key gets null when ``inclusive`` is false.
    """
    agg = _AGGS[how]
    keys = list(keys)
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    order_names = [f"_scan_o{i}" for i in range(len(order_cols))]
    value_col = F.col(value) if isinstance(value, str) else value

    keyed = df.select(
        "*", value_col.alias("_scan_v"), *[c.alias(nm) for c, nm in zip(order_cols, order_names)]
    )
    ranged = keyed.withColumn("_scan_rng", range_index(keyed, keys + order_names, n))

    totals = ranged.groupBy("_scan_rng", *keys).agg(agg("_scan_v").alias("_scan_tot"))
    before = Window.partitionBy(*keys).orderBy("_scan_rng") if keys else Window.orderBy("_scan_rng")
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_scan_rng", *keys, agg("_scan_tot").over(before).alias("_scan_off"))

    upto = 0 if inclusive else -1
    local = Window.partitionBy("_scan_rng", *keys).orderBy(*order_names).rowsBetween(
        Window.unboundedPreceding, upto
    )
    with_local = ranged.withColumn("_scan_loc", agg("_scan_v").over(local))
    joined = with_local.join(offsets, ["_scan_rng", *keys], "left")
    if how == "sum":
        combined = F.when(
            F.col("_scan_loc").isNull() & F.col("_scan_off").isNull(), F.lit(None)
        ).otherwise(F.coalesce("_scan_loc", F.lit(0)) + F.coalesce("_scan_off", F.lit(0)))
    elif how == "max":
        combined = F.greatest("_scan_loc", "_scan_off")
    else:
        combined = F.least("_scan_loc", "_scan_off")
    helpers = ["_scan_v", "_scan_rng", "_scan_loc", "_scan_off", *order_names]
    return joined.withColumn(out, combined).drop(*helpers)


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str = "previous") -> DataFrame:
    """Add struct ``out``: the ``order`` columns of the row before, null for the first of its key.

    Rows of a key stand in the order of ``order``, ascending.  The row before is the greatest of
    all earlier ones, so it is carried across range borders like any running maximum, and the rows
    of one very active key are spread over many tasks.
    """
    return running_aggregate(df, keys, order, F.struct(*order), "max", inclusive=False, out=out)
