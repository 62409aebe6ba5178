"""Aggregation building blocks: tagged counts, mergeable means, unpivot and top-k."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tagged_counts(frames: Mapping[str, DataFrame]) -> DataFrame:
    """One row holding the row count of each named frame.

    The frames are projected to a tag, unioned and counted in one aggregate, so
    the result needs neither a cross join nor one action per frame; identical
    sub-plans shared by the frames reuse one exchange.
    """
    tagged = [df.select(F.lit(name).alias("_frame")) for name, df in frames.items()]
    union = reduce(DataFrame.unionAll, tagged)
    return union.agg(*[F.count_if(F.col("_frame") == F.lit(name)).alias(name) for name in frames])


def partial_sums(df: DataFrame, keys: Sequence[str | Column], measures: Sequence[str], count_name: str = "n") -> DataFrame:
    """Per key: row count, and sum and non-NULL count of each measure.

    These partial results merge exactly, so a later rollup can combine them by
    coarser keys. Grouping a large table this way before a dimension join
    shrinks it to one row per key and collapses hot keys on the map side.
    """
    aggs = [F.count(F.lit(1)).alias(count_name)]
    for m in measures:
        aggs += [F.sum(F.col(m)).alias(f"_sum_{m}"), F.count(F.col(m)).alias(f"_cnt_{m}")]
    return df.groupBy(*keys).agg(*aggs)


def rollup_means(
    partial: DataFrame,
    keys: Sequence[str | Column],
    count_name: str,
    means: Mapping[str, str],
    source_count: str = "n",
) -> DataFrame:
    """Combines ``partial_sums`` rows by ``keys``: total count and unrounded means.

    ``means`` maps an output name to the measure it averages.
    """
    aggs = [F.sum(F.col(source_count)).cast("long").alias(count_name)]
    for out, m in means.items():
        aggs.append(F.try_divide(F.sum(F.col(f"_sum_{m}")), F.sum(F.col(f"_cnt_{m}"))).alias(out))
    return partial.groupBy(*keys).agg(*aggs)


def unpivot_row(df: DataFrame, label: str, value: str) -> DataFrame:
    """Turns a one-row frame into (label, value) rows, one per column, in column order."""
    return df.unpivot([], df.columns, label, value)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a distributed take-ordered: each task keeps
    its own best ``k`` and only those reach the final merge, so the window that
    numbers them sees at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
