"""Bounded samples of labelled texts for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# The share of rows drawn above the wanted number, so that a hash draw seldom falls short of it.
SURPLUS = 1.2


def sample_by_label(rows: DataFrame, label: str, key: str, per_label: int) -> tuple[DataFrame, dict]:
    """About ``per_label`` rows of each label, and the number of rows that each label has in all.

    Rows are drawn by a hash of ``key``, so the same table gives the same
    sample. Rows without a label or key are left out. The labels themselves
    must be few (languages, classes): one count for each reaches the driver.
    """
    rows = rows.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0), counts
    draw = F.xxhash64(F.col(key).cast("string"), F.lit("sample")) / F.lit(2.0**64) + 0.5
    shares = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, SURPLUS * per_label / n))])
    return rows.where(draw <= shares[F.col(label)]).limit(int(2 * SURPLUS * per_label * len(counts))), counts
