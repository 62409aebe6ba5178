"""Code-to-label expressions built from plain mappings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode(key: Column, mapping: Mapping, default: str) -> Column:
    """Label for ``key`` from ``mapping``; unmatched keys and NULL get ``default``."""
    expr = None
    for code, label in mapping.items():
        expr = F.when(key == F.lit(code), F.lit(label)) if expr is None else expr.when(key == F.lit(code), F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def collapse(label: Column, members: Iterable[str], into: str) -> Column:
    """Folds the listed labels into one and leaves the others as they are."""
    return F.when(label.isin(list(members)), F.lit(into)).otherwise(label)
