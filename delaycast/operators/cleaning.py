"""Row and column narrowing: filters and projections.

All are lazy projections or filters, so Catalyst pushes them into the scan:
the cancellation filter becomes a Parquet/CSV pushed filter and the
selected columns become the read schema.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows for which ``predicate`` is true; null counts as false."""
    return df.where(predicate)


def not_cancelled(cancelled: str = "Cancelled") -> Column:
    """True exactly where the flag equals 0; a null flag is not 0."""
    return F.col(cancelled) == F.lit(0)


def drop_cancelled(df: DataFrame) -> DataFrame:
    """Flights that were not cancelled. ``Diverted`` is not tested."""
    return filter_rows(df, not_cancelled())


def missing(col: str | Column) -> Column:
    """Null, or NaN for a floating column."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | F.isnan(c)


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN) in any of ``subset`` (all columns by default)."""
    return df.na.drop("any", subset=subset)


def sql_projection(df: DataFrame, select_list: str, view: str = "flights_view") -> DataFrame:
    """Evaluate an aliased SQL select list over ``df``.

    The frame is passed to ``spark.sql`` as a named argument, so no session
    state is created or replaced.
    """
    return df.sparkSession.sql(f"SELECT {select_list} FROM {{{view}}}", **{view: df})


def select_features(df: DataFrame, exclude: str = "label") -> list[str]:
    """Columns of ``df``, in table order, whose whole name does not match ``exclude``."""
    pattern = re.compile(exclude)
    return [c for c in df.columns if not pattern.fullmatch(c)]
