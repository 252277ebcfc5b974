"""CSV parsing by position and binding of typed tables to the flight record."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from delaycast.sources.csv import parse_flight_lines
from delaycast.sources.record import FLIGHT_COLUMNS, SchemaMismatch, conform_schema

HEADER = ",".join(FLIGHT_COLUMNS)
# Made-up flight lines for the test, with the odd fields a real file can hold.
GOOD = "2006,1,3,2,1649,1635,1853,1821,6I,1362,N5152MJ,244,226,208,32,14,UKL,KZT,1505,6,30,0,,0,0,0,6,0,26"
ODD_NUMBERS = "2006,NA,7.5,12.0,-5,0930,x,1821,NA,99999999999,N1,1,2,NA,NaN,-3,A,B,1,2,3,1,,0,,,,,"
QUOTED = '2007,2,4,5,1,2,3,4," A,B ",5,T,6,7,8,-1.5,9,O,D,10,11,12,0,,0,0,0,0,0,0'
SHORT = "2008,3"
DECIMAL_DELAY = "2008,3,1,1,1,1,1,1,C,1,T,1,1,1,.5,1,O,D,1,1,1,0,,0,0,0,0,0,0,extra,fields"


@pytest.fixture(scope="module")
def parsed(spark):
    lines = [("a.csv", 1, HEADER), ("a.csv", 2, GOOD), ("a.csv", 3, ODD_NUMBERS), ("a.csv", 4, ""),
             ("b.csv", 1, HEADER), ("b.csv", 2, QUOTED), ("b.csv", 3, SHORT),
             ("b.csv", 4, DECIMAL_DELAY), ("b.csv", 5, GOOD)]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    return {(r["file_name"], r["line_no"]): r for r in parse_flight_lines(df).collect()}


def test_headers_and_blank_lines_give_no_row(parsed):
    assert sorted(parsed) == [("a.csv", 2), ("a.csv", 3), ("b.csv", 2), ("b.csv", 3), ("b.csv", 4), ("b.csv", 5)]


def test_repeated_records_stay_separate_rows(parsed):
    a, b = parsed[("a.csv", 2)], parsed[("b.csv", 5)]
    assert [a[c] for c in FLIGHT_COLUMNS] == [b[c] for c in FLIGHT_COLUMNS]


def test_fields_bind_by_position_with_their_types(parsed):
    r = parsed[("a.csv", 2)]
    assert (r["Year"], r["DepTime"], r["UniqueCarrier"], r["TailNum"]) == (2006, 1649, "6I", "N5152MJ")
    assert r["AirTime"] == "208" and r["ArrDelay"] == 32.0 and r["CancellationCode"] is None
    assert r["LateAircraftDelay"] == 26


def test_unparsable_fields_become_null(parsed):
    r = parsed[("a.csv", 3)]
    assert r["Month"] is None and r["DayofMonth"] is None and r["DayOfWeek"] is None
    assert r["DepTime"] == -5 and r["CRSDepTime"] == 930 and r["ArrTime"] is None
    assert r["FlightNum"] is None  # beyond 32 bits
    assert r["UniqueCarrier"] == "NA" and r["AirTime"] == "NA"  # text is kept as it is
    assert math.isnan(r["ArrDelay"])
    assert r["CarrierDelay"] is None and r["LateAircraftDelay"] is None


def test_quotes_short_lines_and_extra_fields(parsed):
    q = parsed[("b.csv", 2)]
    assert q["UniqueCarrier"] == " A,B " and q["ArrDelay"] == -1.5 and q["LateAircraftDelay"] == 0
    s = parsed[("b.csv", 3)]
    assert s["Year"] == 2008 and s["Month"] == 3 and s["DayofMonth"] is None and s["LateAircraftDelay"] is None
    d = parsed[("b.csv", 4)]
    assert d["ArrDelay"] == 0.5 and d["LateAircraftDelay"] == 0


def test_conform_schema_orders_and_widens(spark, small):
    flights = spark.read.parquet(f"{small}/flights.parquet")
    shuffled = flights.select(*reversed(flights.columns)).withColumn("Year", F.col("Year").cast("short"))
    out = conform_schema(shuffled)
    assert out.columns == FLIGHT_COLUMNS
    assert dict(out.dtypes)["Year"] == "int"
    assert out.count() == flights.count()


def test_conform_schema_names_a_missing_or_narrowing_column(spark, small):
    flights = spark.read.parquet(f"{small}/flights.parquet")
    with pytest.raises(SchemaMismatch, match="TaxiOut"):
        conform_schema(flights.drop("TaxiOut"))
    with pytest.raises(SchemaMismatch, match="Distance"):
        conform_schema(flights.withColumn("Distance", F.col("Distance").cast("double")))
