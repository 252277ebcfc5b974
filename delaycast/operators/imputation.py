"""Mean imputation: fit column means in one pass, then fill as literals.

Fitting is a single global aggregate (partial per task, one final merge),
so its cost is one scan whatever the data size; only one number per column
reaches the driver. Applying the fills is a projection with literals, which
stays inside whole-stage code generation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The numeric flight columns the delay jobs fill with their mean.
IMPUTED_COLUMNS = [
    "Year",
    "Month",
    "DayofMonth",
    "DepTime",
    "CRSDepTime",
    "CRSArrTime",
    "CRSElapsedTime",
    "ArrDelay",
    "DepDelay",
    "Distance",
    "TaxiOut",
]

SUFFIX = "_imputed"


class NoUsableValue(ValueError):
    """A column to impute has no non-null, non-NaN value."""


@dataclass(frozen=True)
class MeanFills:
    """Fitted state of mean imputation.

    ``means`` holds the mean of each column's non-null, non-NaN values;
    ``fills`` the value written into gaps: the mean truncated toward zero for
    an integer column (1.67 gives 1, -1.67 gives -1), the mean itself for a
    floating one. ``types`` records each column's type, which the output keeps.
    """

    columns: tuple[str, ...]
    means: dict[str, float]
    fills: dict[str, float]
    types: dict[str, str]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """One row per column: ``column_name, mean_value, fill_value``."""
        rows = [(c, float(self.means[c]), float(self.fills[c])) for c in self.columns]
        return spark.createDataFrame(
            rows, "column_name string, mean_value double, fill_value double"
        )


def _is_integral(dt: T.DataType) -> bool:
    return isinstance(dt, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))


def _usable(c: Column, dt: T.DataType) -> Column:
    # NaN only exists in floating columns; there it counts as missing.
    return c if _is_integral(dt) else F.nanvl(c, F.lit(None).cast(dt))


def mean_sums(df: DataFrame, columns: list[str] = IMPUTED_COLUMNS) -> list[Column]:
    """Aggregates ``<c>__sum`` and ``<c>__n`` over the usable values of each column.

    Integer sums are exact 64-bit sums, so means merged across groups or
    tasks carry a single rounding. The aggregates can share a pass with
    other grouped work, such as counting categories.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs: list[Column] = []
    for c in columns:
        v = _usable(F.col(c), types[c])
        total = F.sum(v.cast("bigint")) if _is_integral(types[c]) else F.sum(v.cast("double"))
        aggs += [total.alias(f"{c}__sum"), F.count(v).alias(f"{c}__n")]
    return aggs


def fills_from_sums(
    rows: list, types: dict[str, T.DataType], columns: list[str] = IMPUTED_COLUMNS
) -> MeanFills:
    """Merge per-group sums and counts of ``mean_sums`` into fitted fills."""
    means: dict[str, float] = {}
    fills: dict[str, float] = {}
    for c in columns:
        total = sum(r[f"{c}__sum"] or 0 for r in rows)
        n = sum(r[f"{c}__n"] or 0 for r in rows)
        if n == 0:
            raise NoUsableValue(f"column {c!r} has no usable value to fit a mean on")
        mean = total / n
        if isinstance(mean, float) and math.isnan(mean):
            raise NoUsableValue(f"column {c!r} has no usable value to fit a mean on")
        means[c] = float(mean)
        fills[c] = float(math.trunc(mean)) if _is_integral(types[c]) else float(mean)
    return MeanFills(
        columns=tuple(columns),
        means=means,
        fills=fills,
        types={c: types[c].simpleString() for c in columns},
    )


def fit_mean_fills(df: DataFrame, columns: list[str] = IMPUTED_COLUMNS) -> MeanFills:
    """Fit the mean of each column over all rows of ``df``, repeats counted."""
    types = {f.name: f.dataType for f in df.schema.fields}
    row = df.agg(*mean_sums(df, columns)).first()
    return fills_from_sums([row], types, columns)


def filled(col: str, fills: MeanFills) -> Column:
    """``col`` with nulls (and NaN in a floating column) replaced by its fill, type kept."""
    dt = fills.types[col]
    c = F.col(col)
    fill = F.lit(fills.fills[col]).cast(dt)
    if dt in ("int", "bigint", "smallint", "tinyint"):
        return F.coalesce(c, fill)
    return F.when(c.isNull() | F.isnan(c), fill).otherwise(c)


def apply_fills(
    df: DataFrame,
    fills: MeanFills,
    columns: list[str] | None = None,
    suffix: str = SUFFIX,
    keep: list[str] | None = None,
) -> DataFrame:
    """Select ``keep`` columns plus ``<name><suffix>`` for each filled column."""
    columns = list(fills.columns) if columns is None else columns
    keep = keep or []
    return df.select(*keep, *[filled(c, fills).alias(c + suffix) for c in columns])
