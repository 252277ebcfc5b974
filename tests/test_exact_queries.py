"""Exact queries against their SQL statement run in DuckDB.

Each query is compared row for row (order-free, floats to six places) with
an independent SQL engine, on the ordinary tables and on the odd tables
that hold nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from delaycast.plans import catalog, catalog_sql
from tests.helpers import duckdb_rows, sorted_rows

EXACT = {
    "clock_minutes": (catalog.clock_minutes, catalog_sql.CLOCK_MINUTES_SQL),
    "departure_clock_mean": (catalog.departure_clock_mean, catalog_sql.DEPARTURE_CLOCK_MEAN_SQL),
    "drop_cancelled": (catalog.drop_cancelled, catalog_sql.DROP_CANCELLED_SQL),
    "conform_schema": (catalog.conform_schema, catalog_sql.CONFORM_SCHEMA_SQL),
    "keyed_split": (catalog.keyed_split, catalog_sql.KEYED_SPLIT_SQL),
    "fold_assignment": (catalog.fold_assignment, catalog_sql.FOLD_ASSIGNMENT_SQL),
    "prep_row_counts": (catalog.prep_row_counts, catalog_sql.PREP_ROW_COUNTS_SQL),
    "imputation_means": (catalog.imputation_means, catalog_sql.IMPUTATION_MEANS_SQL),
    "impute_mean": (catalog.impute_mean, catalog_sql.IMPUTE_MEAN_SQL),
    "clean_flights": (catalog.clean_flights, catalog_sql.CLEAN_FLIGHTS_SQL),
    "carrier_vocabulary": (catalog.carrier_vocabulary, catalog_sql.CARRIER_VOCABULARY_SQL),
    "metrics_report": (catalog.metrics_report, catalog_sql.METRICS_REPORT_SQL),
    "prepare_departures": (catalog.prepare_departures, catalog_sql.PREPARE_DEPARTURES_SQL),
    "prepare_train_fitted": (catalog.prepare_train_fitted, catalog_sql.PREPARE_TRAIN_FITTED_SQL),
}


@pytest.mark.parametrize("table_set", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(EXACT))
def test_matches_sql(spark, request, table_set, name):
    folder = request.getfixturevalue(table_set)
    query, sql = EXACT[name]
    expected, columns = duckdb_rows(folder, sql)
    got = query(spark, folder)
    assert set(columns) <= set(got.columns), f"{name}: missing columns {set(columns) - set(got.columns)}"
    assert sorted_rows(got.collect(), columns) == sorted_rows(expected, columns)
