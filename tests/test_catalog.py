"""Feature tables, vectors, splits and jobs of the catalog against values computed from their rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaycast.operators.features import INDEX, INDICATORS, LINEAR_DENSE, TREE_DENSE
from delaycast.plans import catalog
from tests.helpers import sorted_rows

IMPUTED = ["Year", "Month", "DayofMonth", "CRSElapsedTime", "DepDelay", "Distance"]


def _minutes(clock: int) -> int | None:
    """Minutes after midnight of an HHMM number padded to four characters."""
    text = str(clock).rjust(4, "0")[:4]
    try:
        return int(text[:2]) * 60 + int(text[2:])
    except ValueError:
        return None


def _expected_tables(spark, folder):
    """Linear and tree model rows, built row by row from the prepared flights."""
    carriers = {r.UniqueCarrier: r.carrier_index for r in catalog.carrier_vocabulary(spark, folder).collect()}
    linear, tree = [], []
    for r in catalog.clean_flights(spark, folder).collect():
        k = carriers[r.UniqueCarrier]
        shared = {f"{c}_imputed": r[f"{c}_imputed"] for c in IMPUTED}
        shared |= {"flight_id": r.flight_id, "label": r.ArrDelay_imputed, INDEX: float(k)}
        shared["CRSArrTime_conv"] = _minutes(r.CRSArrTime_imputed)
        shared[INDICATORS] = [float(j == k) for j in range(len(carriers) - 1)]
        clocks = {f"{c}_conv": _minutes(r[f"{c}_imputed"]) for c in ("DepTime", "CRSDepTime")}
        linear.append(shared | clocks)
        tree.append(shared | {"AVGDepTime": (r.DepTime_imputed + r.CRSDepTime_imputed) / 2})
    return linear, tree


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_model_tables_and_vectors(spark, request, tables):
    folder = request.getfixturevalue(tables)
    linear, tree = _expected_tables(spark, folder)
    split = {r.flight_id: r.split for r in catalog.keyed_split(spark, folder).collect()}
    for rows, dense, table, assembled in (
        (linear, LINEAR_DENSE, catalog.linear_feature_table, catalog.assemble_linear_features),
        (tree, TREE_DENSE, catalog.tree_feature_table, catalog.assemble_tree_features),
    ):
        columns = ["flight_id", "label", *dense, INDEX, INDICATORS]
        assert sorted_rows(table(spark, folder).collect(), columns) == sorted_rows(rows, columns)
        vectors = [
            {**r, "split": split[r["flight_id"]], "features": [*[float(r[c]) for c in [*dense, INDEX]], *r[INDICATORS]]}
            for r in rows
            if all(r[c] is not None for c in dense)
        ]
        columns = ["flight_id", "split", "label", "features"]
        assert sorted_rows(assembled(spark, folder).collect(), columns) == sorted_rows(vectors, columns)
    encoded = [{**r, "carrier_index": r[INDEX], "carrier_vector": r[INDICATORS]} for r in linear]
    columns = ["flight_id", "carrier_index", "carrier_vector"]
    assert sorted_rows(catalog.carrier_one_hot(spark, folder).collect(), columns) == sorted_rows(encoded, columns)


def test_deviations_scaling_and_coefficients(spark, small):
    rows = catalog.assemble_linear_features(spark, small).toPandas()
    X = np.stack(rows["features"])
    train = (rows["split"] == "train").to_numpy()
    std = np.array([r.std for r in catalog.feature_deviations(spark, small).orderBy("slot").collect()])
    np.testing.assert_allclose(std, X[train].std(axis=0, ddof=1), rtol=1e-6, atol=1e-9)

    scaled = catalog.scale_features(spark, small).collect()
    columns = ["flight_id", "split", "label"]
    assert sorted_rows(scaled, columns) == sorted_rows(rows.to_dict("records"), columns)
    by_id = {r.flight_id: r.scaledFeatures for r in scaled}
    np.testing.assert_allclose(np.stack([by_id[i] for i in rows["flight_id"]]), X / std, rtol=1e-6, atol=1e-9)

    refit = catalog.linear_refit_coefficients(spark, small).orderBy("slot").toPandas()["coefficient"].to_numpy()
    predicted = dict(zip(rows["flight_id"][~train], refit[0] + X[~train] @ refit[1:]))
    job = catalog.delay_linear(spark, small).collect()
    assert len(job) == (~train).sum()
    np.testing.assert_allclose([r.prediction for r in job], [predicted[r.flight_id] for r in job], rtol=1e-6, atol=1e-6)

    net = catalog.fit_elastic_net(spark, small).orderBy("slot").toPandas()["coefficient"].to_numpy()
    error = rows["label"][train] - net[0] - X[train] @ net[1:]
    # At the optimum no slot's pull on the error exceeds its share of the penalty.
    sigma, sigma_y = X[train].std(axis=0), np.std(rows["label"][train].to_numpy())
    pull = (X[train] * error.to_numpy()[:, None]).mean(axis=0) - 0.05 * sigma**2 * net[1:] / sigma_y
    assert np.all(np.abs(pull) <= 0.05 * sigma + 1e-5 * np.maximum(sigma, 1))


def test_random_split_covers_the_prepared_flights(spark, medium):
    counts = {r.split: r["count"] for r in catalog.random_split(spark, medium).groupBy("split").count().collect()}
    total = sum(counts.values())
    assert total == catalog.clean_flights(spark, medium).count()
    assert counts["train"] / total == pytest.approx(0.8, abs=0.02)


@pytest.mark.parametrize("job", ["linear", "tree", "forest", "boosted"])
def test_csv_jobs_predict_the_test_lines(spark, small, job):
    predictions = getattr(catalog, f"delay_{job}_csv")(spark, small)
    assert predictions.columns == ["file_name", "line_no", "label", "prediction"]
    lines = catalog.csv_scan(spark, small).where((F.col("Cancelled") == 0) & F.col("UniqueCarrier").isNotNull())
    keyed = F.md5(F.concat(F.lit("split:42:"), F.concat_ws(":", "file_name", F.col("line_no").cast("string"))))
    test = lines.where((F.conv(F.substring(keyed, 1, 8), 16, 10).cast("bigint") % 100) >= 80)
    known = {(r.file_name, r.line_no): r.ArrDelay for r in test.collect()}
    rows = predictions.collect()
    assert len(rows) == len({(r.file_name, r.line_no) for r in rows}) > 0
    assert all(known[(r.file_name, r.line_no)] == r.label and np.isfinite(r.prediction) for r in rows)


@pytest.mark.parametrize("kind", ["tree", "forest", "boosted"])
def test_tree_jobs_report_the_errors_of_their_predictions(spark, small, kind):
    rows = getattr(catalog, f"delay_{kind}")(spark, small).toPandas()
    metrics = {r.split: r for r in getattr(catalog, f"delay_{kind}_metrics")(spark, small).collect()}
    assert metrics["test"].n == len(rows)
    assert metrics["test"].rmse == pytest.approx(np.sqrt(np.mean((rows["label"] - rows["prediction"]) ** 2)))


@pytest.mark.parametrize("kind", ["forest", "boosted"])
def test_ensemble_scoring_keeps_every_departure(spark, odd, kind):
    scored = getattr(catalog, f"score_departures_{kind}")(spark, odd)
    assert scored.count() == spark.read.parquet(f"{odd}/departures.parquet").count()
    assert scored.where(F.col("prediction").isNotNull()).count() > 0
