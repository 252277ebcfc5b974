"""The fixed on-time flight record and a check that binds a table to it.

The record has 29 columns bound by position in CSV files and by name in
typed tables. Every field is nullable; the types never come from inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 29 record columns, in file order, with their declared types.
FLIGHT_FIELDS: list[tuple[str, T.DataType]] = [
    ("Year", T.IntegerType()),
    ("Month", T.IntegerType()),
    ("DayofMonth", T.IntegerType()),
    ("DayOfWeek", T.IntegerType()),
    ("DepTime", T.IntegerType()),
    ("CRSDepTime", T.IntegerType()),
    ("ArrTime", T.IntegerType()),
    ("CRSArrTime", T.IntegerType()),
    ("UniqueCarrier", T.StringType()),
    ("FlightNum", T.IntegerType()),
    ("TailNum", T.StringType()),
    ("ActualElapsedTime", T.IntegerType()),
    ("CRSElapsedTime", T.IntegerType()),
    ("AirTime", T.StringType()),
    ("ArrDelay", T.DoubleType()),
    ("DepDelay", T.IntegerType()),
    ("Origin", T.StringType()),
    ("Dest", T.StringType()),
    ("Distance", T.IntegerType()),
    ("TaxiIn", T.IntegerType()),
    ("TaxiOut", T.IntegerType()),
    ("Cancelled", T.IntegerType()),
    ("CancellationCode", T.IntegerType()),
    ("Diverted", T.IntegerType()),
    ("CarrierDelay", T.IntegerType()),
    ("WeatherDelay", T.IntegerType()),
    ("NASDelay", T.IntegerType()),
    ("SecurityDelay", T.IntegerType()),
    ("LateAircraftDelay", T.IntegerType()),
]

FLIGHT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLIGHT_FIELDS])
FLIGHT_COLUMNS = [n for n, _ in FLIGHT_FIELDS]

# Types that widen to a declared type without loss.
_LOSSLESS_WIDENING: dict[type, tuple[type, ...]] = {
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType),
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.DoubleType: (T.DoubleType, T.FloatType, T.IntegerType, T.ShortType, T.ByteType),
    T.StringType: (T.StringType,),
}


class SchemaMismatch(ValueError):
    """A declared column is missing from a table or has an incompatible type."""


def _widens_to(source: T.DataType, target: T.DataType) -> bool:
    allowed = _LOSSLESS_WIDENING.get(type(target), (type(target),))
    return isinstance(source, allowed)


def conform_schema(df: DataFrame, schema: T.StructType = FLIGHT_SCHEMA) -> DataFrame:
    """Bind ``df`` to ``schema`` by exact column name, in declared order.

    Every declared field must exist with its type or one that widens to it
    without loss; otherwise a ``SchemaMismatch`` names the column. Columns
    that are not declared are left out. This is a projection only: the check
    runs on the analysed schema, so no data is read for it.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        if field.name not in present:
            raise SchemaMismatch(f"column {field.name!r} is missing")
        if not _widens_to(present[field.name], field.dataType):
            raise SchemaMismatch(
                f"column {field.name!r} has type {present[field.name].simpleString()}, "
                f"which does not widen to {field.dataType.simpleString()}"
            )
    return df.select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )
