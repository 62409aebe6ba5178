"""Referential-integrity operators: orphans of a fact against its dimensions."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.metrics import unpivot_row

# Keys of a dimension that are few enough to be sent to every task.
FEW_KEYS = 100_000


def find_orphans(fact: DataFrame, dim: DataFrame, key: str, few: int = FEW_KEYS) -> DataFrame:
    """Fact rows, columns in the fact's order, whose ``key`` equals no dimension key; NULL keys never match.

    The dimension's keys are read first. Up to ``few`` of them go to every task,
    so that the fact stays where it is: a fact dealt by a key with few values
    would end up in few tasks. More keys than that are joined by a shuffle.
    """
    keys = dim.select(key).where(F.col(key).isNotNull()).distinct()
    found = keys.limit(few + 1).collect()
    if len(found) <= few:
        keys = F.broadcast(fact.sparkSession.createDataFrame(found, keys.schema))
    return fact.join(keys, on=key, how="left_anti").select(*fact.columns)


def count_orphans(fact: DataFrame, dims: Mapping[str, DataFrame], nulls: bool = True) -> DataFrame:
    """(key, invalid_records): for each key column, the fact rows whose value is not in that key's dimension.

    ``nulls`` tells whether rows without a value count. The fact is read once
    and counted by each key (grouping sets), so the one anti join sees a row
    for each distinct value instead of every fact row, and a hot value costs one row.
    """
    keys = list(dims)
    named = lambda parts: F.coalesce(*[F.when(F.grouping(k) == 0, part) for k, part in zip(keys, parts)])
    counted = fact.groupingSets([[F.col(k)] for k in keys], *keys).agg(
        F.count(F.lit(1)).alias("_n"), named([F.lit(k) for k in keys]).alias("key"), named([F.col(k).cast("string") for k in keys]).alias("value")
    )
    known = reduce(DataFrame.unionAll, [dim.select(F.lit(k).alias("key"), F.col(k).cast("string").alias("value")) for k, dim in dims.items()])
    orphans = counted.select("key", "value", "_n").join(known, ["key", "value"], "left_anti")
    if not nulls:
        orphans = orphans.where("value IS NOT NULL")
    total = lambda k: F.coalesce(F.sum(F.when(F.col("key") == k, F.col("_n"))), F.lit(0)).cast("long")
    return unpivot_row(orphans.agg(*[total(k).alias(k) for k in keys]), "key", "invalid_records")
