"""Reshaping operators: wide to long, long to wide, and shares of a total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insight_engine.functions.expressions import percent, round_half_away


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    """One row per id and value column: (ids..., name, value).  A projection, no shuffle."""
    return df.unpivot(list(ids), list(values), name_col, value_col)


def spread(df: DataFrame, row_key: str, column_key: str, value_col: str,
           column_values: Sequence | None = None) -> DataFrame:
    """One row per ``row_key``, one column per ``column_key`` value holding ``value_col``.

    Input must be unique per (row, column) cell.  Passing ``column_values``
    fixes the schema and saves the job that would discover them.
    """
    grouped = df.groupBy(row_key)
    pivoted = grouped.pivot(column_key, list(column_values)) if column_values is not None \
        else grouped.pivot(column_key)
    return pivoted.agg(F.first(value_col))


def whole_table(df: DataFrame, aggregate: Column) -> Column:
    """``aggregate`` over all rows of ``df``, usable as a value in another query's rows.

    It plans as a scalar subquery: Spark computes the one value once (partial
    aggregates per partition, then a single merge) and substitutes it into the
    consuming expression, so no join and no per-row exchange is needed.  An
    exchange shared with the outer query is reused.  Several values can be
    carried at once in a ``F.struct``.
    """
    return df.agg(aggregate).scalar()


def share_of_total(df: DataFrame, key: str, measure: str, digits: int = 2) -> DataFrame:
    """Each group's ``measure`` summed and its share of the grand total, in %."""
    per_key = df.groupBy(key).agg(F.sum(measure).alias(measure))
    total = whole_table(per_key, F.sum(measure))
    return per_key.select(key, measure, round_half_away(percent(measure, total), digits).alias("share_pct"))
