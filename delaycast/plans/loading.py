"""Loading raw flight CSV lines once: malformed lines aside, repeated records dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaycast.plans.outputs import write_and_reload
from delaycast.sources.csv import parse_flight_lines, split_flight_lines, typed_field
from delaycast.sources.record import FLIGHT_SCHEMA

# The source writes letters in this number column.
LETTERED = "CancellationCode"


def field_count(line: Column) -> Column:
    """Number of comma-separated fields; a quoted field counts once."""
    unquoted = F.regexp_replace(line, r'(^|,)"[^"\\]*+(?:\\.[^"\\]*+)*+"', "$1")
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1


def malformed_reason() -> Column:
    """Why a split line cannot be loaded, or null when it can."""
    fields = field_count(F.col("line"))
    reasons = [F.when(fields != len(FLIGHT_SCHEMA), F.concat(fields.cast("string"), F.lit(" fields")))]
    for f in FLIGHT_SCHEMA.fields:
        if isinstance(f.dataType, T.StringType) or f.name == LETTERED:
            continue
        text = F.col(f.name)
        bad = ~text.isin("", "NA") & typed_field(text, f.dataType).isNull()
        reasons.append(F.when(bad, F.lit(f"{f.name} is not a number")))
    return F.coalesce(*reasons)


def load_flight_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Write the typed records of ``lines`` to ``folder/flights`` and return them.

    Of well-formed lines with the same text, only the first by file and line
    number is loaded. Malformed lines go to ``folder/quarantined`` with their
    reason, and the numbers of loaded, repeated and quarantined lines to
    ``folder/counts``.
    """
    checked = split_flight_lines(lines, keep=["line"]).select(
        "file_name", "line_no", "line", malformed_reason().alias("reason")
    )
    counted, aside = Observation(), Observation()
    # Copies are combined in each task before the shuffle, so a line repeated very often costs little.
    distinct = (
        checked.where(F.col("reason").isNull())
        .groupBy("line")
        .agg(F.min(F.struct("file_name", "line_no")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .observe(counted, F.count(F.lit(1)).alias("loaded"), F.sum(F.col("copies") - 1).alias("repeated"))
    )
    flights = write_and_reload(parse_flight_lines(distinct.select("first.*", "line")), f"{folder}/flights")
    quarantined = checked.where(F.col("reason").isNotNull()).observe(aside, F.count(F.lit(1)).alias("quarantined"))
    write_and_reload(quarantined, f"{folder}/quarantined")
    counts = (counted.get["loaded"], counted.get["repeated"] or 0, aside.get["quarantined"])
    report = lines.sparkSession.createDataFrame([counts], "loaded bigint, repeated bigint, quarantined bigint")
    write_and_reload(report.coalesce(1), f"{folder}/counts")
    return flights
