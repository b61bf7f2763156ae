"""Ranking within groups: top-N, full ranks, sorted lists.

Ties are broken by a key column ascending, so ranks are deterministic and run
1, 2, 3, ... without gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendwindows.operators.scan import range_index


def top_n(
    df: DataFrame,
    groups: Sequence[str],
    score: str,
    tie: str,
    n: int,
    rank: str = "rnk",
) -> DataFrame:
    """The ``n`` rows with the highest ``score`` per group, ranked from 1.

    Equal scores are ordered by ``tie`` ascending.  ``row_number`` followed by a
    ``<= n`` filter is planned as a partial group limit before the shuffle and
    a final one after it, so each task sends at most ``n`` rows per group,
    however large the group.
    """
    w = Window.partitionBy(*groups).orderBy(F.col(score).desc(), F.col(tie).asc())
    ranked = df.withColumn(rank, F.row_number().over(w))
    return ranked.where(F.col(rank) <= n)


def tie_range(df: DataFrame, tie: str, buckets: int | None = None) -> Column:
    """Number of the range that holds a row's ``tie``, for :func:`rank_all`.

    The values are cut into ``buckets`` ordered ranges (default: the shuffle partition count)
    at quantiles of a sample of ``df``, so dense and sparse ids alike fill them evenly.
    """
    return range_index(df, [tie], buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def rank_all(df: DataFrame, groups: Sequence[str], score: str, tie: str, rank: str = "rnk",
             buckets: int | None = None, within: str | None = None) -> DataFrame:
    """Every row ranked within its group by ``score`` descending, ``tie`` ascending.

    No task holds a whole group: a rank is the sum of two bounded pieces, for ordered
    ranges of tie values (buckets).

    * the offset of the row's (score, bucket) cell: the sizes of all cells of
      the group with a higher score, or the same score and a lower bucket - a
      running sum over one small row per cell (counted with a partial
      aggregate, so a hot cell is one row per task before the shuffle);
    * the position inside the cell - a ``row_number`` over the rows of one
      score whose tie values fall into one range.

    ``within`` names a column of ``df`` with each row's :func:`tie_range`, for callers that
    find it with less work, as before rows are copied to several windows; it is left out of the
    result.  The cell partitioning of the ``row_number`` also serves the join with the offsets,
    so the large side is shuffled once.
    """
    cell = [*groups, score, "_rk_b"]
    keyed = df.withColumnRenamed(within, "_rk_b") if within else df.withColumn("_rk_b", tie_range(df, tie, buckets))
    sizes = keyed.groupBy(*cell).agg(F.count(F.lit(1)).alias("_rk_n"))
    earlier = Window.partitionBy(*groups).orderBy(F.col(score).desc(), F.col("_rk_b")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.select(*cell, F.sum("_rk_n").over(earlier).alias("_rk_off"))
    local = keyed.withColumn(
        "_rk_loc", F.row_number().over(Window.partitionBy(*cell).orderBy(tie))
    )
    # A null-safe match infers no not-null filters, so both branches keep the
    # same plan below their last shuffle and the input is computed once.
    right = offsets.select(*[F.col(c).alias(f"_rk_r{i}") for i, c in enumerate(cell)], "_rk_off")
    match = [F.col(c).eqNullSafe(F.col(f"_rk_r{i}")) for i, c in enumerate(cell)]
    joined = local.join(right, match).drop(*[f"_rk_r{i}" for i in range(len(cell))])
    value = (F.coalesce("_rk_off", F.lit(0)) + F.col("_rk_loc")).cast("int")
    return joined.withColumn(rank, value).drop("_rk_b", "_rk_off", "_rk_loc")


def sorted_entries(
    df: DataFrame, groups: Sequence[str], score: str, tie: str, fields: Sequence[str], out: str
) -> DataFrame:
    """One row per group holding all its rows as an array of ``fields`` structs,
    ordered by ``score`` descending then ``tie`` ascending."""
    key = F.struct((-F.col(score)).alias("_neg"), F.col(tie).alias("_tie"),
                   *[F.col(f) for f in fields])
    collected = df.groupBy(*groups).agg(F.sort_array(F.collect_list(key)).alias("_sorted"))

    def entry(e):
        return F.struct(*[e[f].alias(f) for f in fields])

    return collected.select(*groups, F.transform("_sorted", entry).alias(out))
