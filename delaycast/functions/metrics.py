"""Regression metrics as aggregate column expressions.

All are plain SQL aggregates, so a metrics table is one partial + final
aggregation whatever the data size. ``label`` is the observation and
``pred`` the prediction. The ``*_swapped`` forms give the numbers obtained
when the two arguments are passed the wrong way round to a metrics class
that expects (prediction, observation), so that they can be compared with
reports made that way. A zero denominator gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _sse(label: Column, pred: Column) -> Column:
    return F.sum(F.pow(label - pred, 2))


def rmse(label: str | Column, pred: str | Column) -> Column:
    """sqrt(mean (y - p)^2); symmetric in its arguments."""
    y, p = _c(label), _c(pred)
    return F.sqrt(F.avg(F.pow(y - p, 2)))


def r_squared(label: str | Column, pred: str | Column) -> Column:
    """1 - SSE / sum (y - mean y)^2."""
    y, p = _c(label), _c(pred)
    return 1 - F.try_divide(_sse(y, p), F.var_pop(y) * F.count(y))


def explained_variance(label: str | Column, pred: str | Column) -> Column:
    """mean (p - mean y)^2, in squared label units (not a ratio)."""
    y, p = _c(label), _c(pred)
    return F.var_pop(p) + F.pow(F.avg(p) - F.avg(y), 2)


def r_squared_swapped(label: str | Column, pred: str | Column) -> Column:
    """1 - SSE / sum (p - mean p)^2: R² with observation and prediction exchanged."""
    return r_squared(pred, label)


def explained_variance_swapped(label: str | Column, pred: str | Column) -> Column:
    """mean (y - mean p)^2: explained variance with the arguments exchanged."""
    return explained_variance(pred, label)


def metric_columns(label: str | Column = "label", pred: str | Column = "prediction") -> list[Column]:
    """n, rmse, r2, explained_variance and their swapped forms, aliased."""
    y, p = _c(label), _c(pred)
    return [
        F.count(F.lit(1)).alias("n"),
        rmse(y, p).alias("rmse"),
        r_squared(y, p).alias("r2"),
        explained_variance(y, p).alias("explained_variance"),
        r_squared_swapped(y, p).alias("r2_swapped"),
        explained_variance_swapped(y, p).alias("explained_variance_swapped"),
    ]
