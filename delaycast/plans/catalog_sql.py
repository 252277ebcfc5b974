"""SQL statements of what the exact catalog queries return.

Each constant states one query's result in plain SQL over the tables
``flights`` and ``departures``, so it can be run by an independent SQL
engine (the tests use DuckDB) and compared with the Spark query. Integer
fills use ``trunc`` because a cast would round; a NaN arrival delay counts
as missing.
"""

from __future__ import annotations

from delaycast.operators.imputation import IMPUTED_COLUMNS
from delaycast.sources.record import FLIGHT_COLUMNS

_INTEGER_FILLED = [c for c in IMPUTED_COLUMNS if c != "ArrDelay"]


def _minutes(col: str) -> str:
    padded = f"lpad(CAST({col} AS VARCHAR), 4, '0')"
    return (
        f"try_cast(substr({padded}, 1, 2) AS INTEGER) * 60"
        f" + try_cast(substr({padded}, 3, 2) AS INTEGER)"
    )


def _bucket(salt: str, key: str, modulus: int) -> str:
    digest = f"substr(md5('{salt}' || CAST({key} AS VARCHAR)), 1, 8)"
    return f"CAST(CAST('0x' || {digest} AS UBIGINT) % {modulus} AS INTEGER)"


# Fill values over the rows of a relation ``src``: truncated means of the
# integer columns, the plain mean of ArrDelay with NaN left out.
def _fills(src: str) -> str:
    parts = [f"trunc(avg({c})) AS {c}" for c in _INTEGER_FILLED]
    parts.append("avg(CASE WHEN isnan(ArrDelay) THEN NULL ELSE ArrDelay END) AS ArrDelay")
    return f"SELECT {', '.join(parts)} FROM {src}"


def _filled(row: str, fills: str, columns: list[str]) -> str:
    out = []
    for c in columns:
        if c == "ArrDelay":
            out.append(
                f"CASE WHEN {row}.ArrDelay IS NULL OR isnan({row}.ArrDelay) "
                f"THEN {fills}.ArrDelay ELSE {row}.ArrDelay END AS ArrDelay_imputed"
            )
        else:
            out.append(f"coalesce({row}.{c}, CAST({fills}.{c} AS INTEGER)) AS {c}_imputed")
    return ", ".join(out)


_COMPLETE = "UniqueCarrier IS NOT NULL AND ArrDelay IS NOT NULL AND NOT isnan(ArrDelay)"

CLOCK_MINUTES_SQL = f"""
SELECT flight_id,
       {_minutes('DepTime')} AS DepTime_conv,
       {_minutes('CRSDepTime')} AS CRSDepTime_conv,
       {_minutes('CRSArrTime')} AS CRSArrTime_conv
FROM flights
"""

DEPARTURE_CLOCK_MEAN_SQL = """
SELECT flight_id, (CAST(DepTime AS DOUBLE) + CAST(CRSDepTime AS DOUBLE)) / 2 AS AVGDepTime
FROM flights
"""

DROP_CANCELLED_SQL = "SELECT * FROM flights WHERE Cancelled = 0"

CONFORM_SCHEMA_SQL = f"SELECT {', '.join(FLIGHT_COLUMNS)} FROM flights"

KEYED_SPLIT_SQL = f"""
SELECT flight_id, bucket, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split
FROM (SELECT flight_id, {_bucket('split:42:', 'flight_id', 100)} AS bucket FROM flights)
"""

FOLD_ASSIGNMENT_SQL = f"""
SELECT flight_id, {_bucket('fold:42:', 'flight_id', 2)} AS fold
FROM flights
WHERE {_bucket('split:42:', 'flight_id', 100)} < 80
"""

PREP_ROW_COUNTS_SQL = f"""
SELECT count(*) AS all_rows,
       count(*) FILTER (WHERE Cancelled = 0) AS not_cancelled,
       count(*) FILTER (WHERE Cancelled = 0 AND (ArrDelay IS NULL OR isnan(ArrDelay))) AS missing_arr_delay,
       count(*) FILTER (WHERE Cancelled = 0 AND UniqueCarrier IS NULL) AS missing_carrier,
       count(*) FILTER (WHERE Cancelled = 0 AND {_COMPLETE}) AS prepared
FROM flights
"""

IMPUTATION_MEANS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    + (
        "avg(CASE WHEN isnan(ArrDelay) THEN NULL ELSE ArrDelay END) AS mean_value, "
        "avg(CASE WHEN isnan(ArrDelay) THEN NULL ELSE ArrDelay END) AS fill_value"
        if c == "ArrDelay"
        else f"avg({c}) AS mean_value, CAST(trunc(avg({c})) AS DOUBLE) AS fill_value"
    )
    + " FROM flights WHERE Cancelled = 0"
    for c in IMPUTED_COLUMNS
)

IMPUTE_MEAN_SQL = f"""
WITH kept AS (SELECT * FROM flights WHERE Cancelled = 0),
     fills AS ({_fills('kept')})
SELECT kept.flight_id, kept.UniqueCarrier, {_filled('kept', 'fills', IMPUTED_COLUMNS)}
FROM kept, fills
"""

CLEAN_FLIGHTS_SQL = f"""
WITH kept AS (SELECT * FROM flights WHERE Cancelled = 0),
     fills AS ({_fills('kept')})
SELECT kept.flight_id, kept.UniqueCarrier, kept.ArrDelay, {_filled('kept', 'fills', IMPUTED_COLUMNS)}
FROM kept, fills
WHERE kept.UniqueCarrier IS NOT NULL AND kept.ArrDelay IS NOT NULL AND NOT isnan(kept.ArrDelay)
"""

# Vocabulary over the complete non-cancelled rows of a relation ``src``.
def _vocabulary(src: str) -> str:
    return f"""
SELECT UniqueCarrier, n_rows,
       CAST(row_number() OVER (ORDER BY n_rows DESC, UniqueCarrier) - 1 AS INTEGER) AS carrier_index,
       row_number() OVER (ORDER BY n_rows DESC, UniqueCarrier) = count(*) OVER () AS is_dropped_slot
FROM (SELECT UniqueCarrier, count(*) AS n_rows FROM {src}
      WHERE Cancelled = 0 AND {_COMPLETE} GROUP BY UniqueCarrier)
"""


CARRIER_VOCABULARY_SQL = _vocabulary("flights")

METRICS_REPORT_SQL = f"""
WITH clean AS ({CLEAN_FLIGHTS_SQL}),
     scored AS (
       SELECT CASE WHEN {_bucket('split:42:', 'flight_id', 100)} < 80 THEN 'train' ELSE 'test' END AS split,
              ArrDelay AS y, CAST(DepDelay_imputed AS DOUBLE) AS p
       FROM clean)
SELECT split, count(*) AS n,
       sqrt(avg((y - p) * (y - p))) AS rmse,
       1 - sum((y - p) * (y - p)) / nullif(var_pop(y) * count(*), 0) AS r2,
       var_pop(p) + (avg(p) - avg(y)) * (avg(p) - avg(y)) AS explained_variance,
       1 - sum((y - p) * (y - p)) / nullif(var_pop(p) * count(*), 0) AS r2_swapped,
       var_pop(y) + (avg(y) - avg(p)) * (avg(y) - avg(p)) AS explained_variance_swapped
FROM scored GROUP BY split
"""

PREPARE_DEPARTURES_SQL = f"""
WITH kept AS (SELECT * FROM flights WHERE Cancelled = 0),
     fills AS ({_fills('kept')}),
     vocab AS ({_vocabulary('flights')})
SELECT d.flight_id, d.UniqueCarrier, {_filled('d', 'fills', _INTEGER_FILLED)},
       CAST(v.carrier_index AS DOUBLE) AS carrier_index,
       v.carrier_index IS NOT NULL AS known_carrier
FROM departures d CROSS JOIN fills LEFT JOIN vocab v ON d.UniqueCarrier = v.UniqueCarrier
"""

PREPARE_TRAIN_FITTED_SQL = f"""
WITH kept AS (
       SELECT *, CASE WHEN {_bucket('split:42:', 'flight_id', 100)} < 80 THEN 'train' ELSE 'test' END AS split
       FROM flights WHERE Cancelled = 0),
     fills AS ({_fills("(SELECT * FROM kept WHERE split = 'train')")}),
     vocab AS ({_vocabulary("(SELECT * FROM kept WHERE split = 'train')")})
SELECT kept.flight_id, kept.split, kept.UniqueCarrier, kept.ArrDelay,
       {_filled('kept', 'fills', IMPUTED_COLUMNS)},
       CAST(v.carrier_index AS DOUBLE) AS carrier_index
FROM kept CROSS JOIN fills LEFT JOIN vocab v ON kept.UniqueCarrier = v.UniqueCarrier
WHERE kept.UniqueCarrier IS NOT NULL AND kept.ArrDelay IS NOT NULL AND NOT isnan(kept.ArrDelay)
"""
