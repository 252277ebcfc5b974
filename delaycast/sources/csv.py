"""Flight CSV sources: raw text lines or CSV files in, the typed record out.

Fields are bound by position. Header names are ignored. A field that does
not parse as its declared type becomes null and never costs the row:

* integer fields take an optional minus sign and digits within 32-bit range;
  ``NA``, ``7.5``, ``12.0`` or letters give null;
* ``ArrDelay`` takes a decimal number, ``NaN`` gives NaN, other text null;
* string fields keep their text exactly, including ``NA``, case and spaces;
* an empty field is null, missing trailing fields are null, extra fields are
  ignored, and a double-quoted field may contain commas.

Splitting uses Spark's CSV tokenizer (``from_csv`` / ``spark.read.csv``) with
every field read as text; typing is a projection of guarded casts, so the
whole parse stays inside generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaycast.sources.record import FLIGHT_FIELDS, FLIGHT_SCHEMA

# Every record field as text: the tokenizer only splits and unquotes.
TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n, _ in FLIGHT_FIELDS])

_INTEGER_TEXT = r"^-?[0-9]+$"
_DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

CSV_OPTIONS = {"sep": ",", "quote": '"', "mode": "PERMISSIVE"}


def typed_field(text: Column, data_type: T.DataType) -> Column:
    """Type one text field strictly; anything unparsable becomes null."""
    if isinstance(data_type, T.IntegerType):
        return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))
    if isinstance(data_type, T.DoubleType):
        return F.when(text == F.lit("NaN"), F.lit(float("nan"))).when(
            text.rlike(_DECIMAL_TEXT), text.try_cast("double")
        )
    return text


def type_record(text_df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Turn the 29 text fields of ``text_df`` into the typed flight record.

    ``keep`` names leading columns (such as a row key) passed through as they are.
    """
    keep = keep or []
    return text_df.select(
        *[F.col(c) for c in keep],
        *[typed_field(F.col(f.name), f.dataType).alias(f.name) for f in FLIGHT_SCHEMA.fields],
    )


def split_flight_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 29 fields of each record in ``(file_name, line_no, line)`` as text, with the ``keep`` columns.

    Line 1 of each file is its header and gives no row, as does an empty
    line. The fields come from a generator, which later filters cannot pass,
    so each line is split once.
    """
    body = lines.where((F.col("line_no") > 1) & (F.col("line") != F.lit("")))
    fields = F.from_csv(F.col("line"), TEXT_SCHEMA.simpleString(), CSV_OPTIONS)
    return body.select("file_name", "line_no", *(keep or []), F.inline(F.array(fields)))


def parse_flight_lines(lines: DataFrame) -> DataFrame:
    """Typed records of raw CSV lines, one per record line, keyed by ``(file_name, line_no)``."""
    return type_record(split_flight_lines(lines), keep=["file_name", "line_no"])


def read_flight_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read headered flight CSV files with the fixed record schema.

    Each file's first line is skipped as its header; blank lines give no
    row. The source file of each row is kept as ``file_name``.
    """
    text = (
        spark.read.schema(TEXT_SCHEMA)
        .options(header="true", enforceSchema="true", **CSV_OPTIONS)
        .csv(path)
        .withColumn("file_name", F.col("_metadata.file_path"))
    )
    return type_record(text, keep=["file_name"])
