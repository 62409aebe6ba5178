"""Typing, rule filters and deduplication as DataFrame-to-DataFrame operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.parsing import parse_number, parse_timestamp


def type_columns(df: DataFrame, numeric: Sequence[str], times: Sequence[str], default: float = 0.0) -> DataFrame:
    """Numbers to double (``default`` when not plain) and times to timestamp (NULL when unreadable).

    One projection: column order and all other columns are kept.
    """
    changes = {c: parse_number(F.col(c), default) for c in numeric}
    changes.update({c: parse_timestamp(F.col(c)) for c in times})
    return df.withColumns(changes)


def _range_ok(c: Column, low: float, low_inclusive: bool, high: float, high_inclusive: bool) -> Column:
    lower = c >= F.lit(low) if low_inclusive else c > F.lit(low)
    upper = c <= F.lit(high) if high_inclusive else c < F.lit(high)
    return lower & upper


def rule_checks(time_rules, range_rules, resolve: Callable[[str], Column] = F.col) -> list[tuple[str, Column]]:
    """(reason, passes) for each rule in order; ``passes`` is never NULL.

    ``resolve`` maps a column name to the typed value the rule tests, so rules
    can run on raw text without replacing the original columns.
    """
    checks = [(reason, resolve(c).isNotNull()) for reason, c in time_rules]
    for reason, c, lo, lo_inc, hi, hi_inc in range_rules:
        checks.append((reason, F.coalesce(_range_ok(resolve(c), lo, lo_inc, hi, hi_inc), F.lit(False))))
    return checks


def passes_rules(time_rules, range_rules, resolve: Callable[[str], Column] = F.col) -> Column:
    """True when a row passes every rule."""
    cond = None
    for _, ok in rule_checks(time_rules, range_rules, resolve):
        cond = ok if cond is None else cond & ok
    return cond


def first_failed_rule(time_rules, range_rules, resolve: Callable[[str], Column] = F.col) -> Column:
    """Reason of the first rule a row breaks, or NULL when it passes them all."""
    expr = None
    for reason, ok in rule_checks(time_rules, range_rules, resolve):
        expr = F.when(~ok, F.lit(reason)) if expr is None else expr.when(~ok, F.lit(reason))
    return expr


def filter_rules(df: DataFrame, time_rules, range_rules) -> DataFrame:
    """Keeps rows passing every rule; one conjunctive filter Catalyst can push and combine."""
    return df.filter(passes_rules(time_rules, range_rules))


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keeps one copy of rows equal in every column.

    Rows are dealt out by all columns first, so that copies meet. Few rows are
    copies, and a task that looked for them while it reads would have to hold
    every row of its input. Now a task holds the different rows of one shuffle
    partition, and a large group of copies passes through it as one row.
    """
    return df.repartition(*df.columns).dropDuplicates()
