"""Keyed flight inputs for the delay jobs.

A job needs the typed 29-column record plus a row key that fixes each
row's split and fold. Typed tables carry ``flight_id``; raw CSV lines are
keyed by ``(file_name, line_no)``. The key's text is what the split and
fold hashes read, so the same row lands in the same split on any cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.functions.hashing import id_key, line_key
from delaycast.plans.preparation import Preparation, prepare, prepare_train_fitted
from delaycast.sources.csv import parse_flight_lines, read_flight_csv
from delaycast.sources.record import conform_schema


@dataclass(frozen=True)
class FlightSource:
    """Typed flight rows, the names of their key columns and the key's text.

    ``carry`` names further columns that stay beside every row and are never
    features. ``split`` says 'train' or 'test' from keys and carried columns;
    without it the key's hash decides.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    carry: tuple[str, ...] = ()
    split: Column | None = None

    @property
    def kept(self) -> list[str]:
        return [*self.keys, *self.carry]

    def key_text(self) -> Column:
        if self.keys == ("flight_id",):
            return id_key("flight_id")
        if self.keys == ("file_name", "line_no"):
            return line_key("file_name", "line_no")
        return F.concat_ws(":", *[F.col(k).cast("string") for k in self.keys])


def prepare_source(source: FlightSource, train_fitted: bool = False) -> tuple[DataFrame, Preparation]:
    """Prepared rows of ``source`` and the fitted state, learned from all rows or from training rows only."""
    if not train_fitted:
        return prepare(source.rows, source.kept)
    prepared, state = prepare_train_fitted(source.rows, source.kept, source.key_text(), source.split)
    return prepared.drop("split"), state


def keyed_table(df: DataFrame, keys: tuple[str, ...] = ("flight_id",)) -> FlightSource:
    """Bind a typed table (record columns plus key columns) to the record schema.

    Fails, naming the column, when a record column is missing or has an
    incompatible type; other columns than the keys are left out.
    """
    record = conform_schema(df)
    casts = [F.col(f.name).cast(f.dataType).alias(f.name) for f in record.schema.fields]
    return FlightSource(df.select(*[F.col(k) for k in keys], *casts), keys)


def flight_table(spark: SparkSession, path: str) -> FlightSource:
    """A Parquet table of typed flights keyed by ``flight_id``."""
    return keyed_table(spark.read.parquet(path), ("flight_id",))


def flight_lines(spark: SparkSession, path: str) -> FlightSource:
    """A Parquet table of raw CSV lines ``(file_name, line_no, line)``, parsed."""
    return FlightSource(parse_flight_lines(spark.read.parquet(path)), ("file_name", "line_no"))


def flight_csv(spark: SparkSession, path: str | list[str], keys: tuple[str, ...]) -> FlightSource:
    """Headered CSV files with the fixed record; ``keys`` must name record columns
    (or ``file_name``) that identify a row."""
    return FlightSource(read_flight_csv(spark, path), keys)


# Fields that together identify one flight in a CSV file that has no row id.
CSV_IDENTITY = ["Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin", "CRSDepTime"]


def flight_csv_by_identity(spark: SparkSession, path: str | list[str]) -> FlightSource:
    """Headered flight CSV files keyed by ``row_key``, the flight's identity.

    Copies of a record share a key wherever their files lie, so they always
    land in the same split and fold.
    """
    rows = read_flight_csv(spark, path)
    key = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in CSV_IDENTITY])
    return FlightSource(rows.select(key.alias("row_key"), *[c for c in rows.columns if c != "file_name"]), ("row_key",))
