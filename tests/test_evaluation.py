"""Comparison, backtest, error slices, selected features, loading and streaming."""

from __future__ import annotations

import csv
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaycast.operators.features import INDEX, INDICATORS, LINEAR_DENSE
from delaycast.plans import catalog, preparation, tree_job
from delaycast.plans.loading import load_flight_lines
from delaycast.sources.record import FLIGHT_FIELDS
from tests.helpers import sorted_rows


def _pairs(df):
    return np.array(sorted((r.flight_id, r.label, r.prediction) for r in df.collect()))


def test_selected_features_decide_the_model(spark, small, tmp_path):
    plain = _pairs(catalog.delay_linear(spark, small))
    listed = ", ".join(["label", INDICATORS, INDEX, *reversed(LINEAR_DENSE)])
    same = _pairs(catalog.delay_linear_select(spark, small, listed, f"{tmp_path}/same"))
    np.testing.assert_allclose(same, plain, rtol=1e-5, atol=1e-5)
    more = _pairs(catalog.delay_linear_select(spark, small, output=f"{tmp_path}/more"))
    assert np.array_equal(more[:, :2], plain[:, :2])
    assert np.mean((more[:, 2] - more[:, 1]) ** 2) < np.mean((plain[:, 2] - plain[:, 1]) ** 2)
    assert {r.split for r in spark.read.parquet(f"{tmp_path}/more/metrics").collect()} == {"train", "test"}


def test_a_text_feature_is_refused(spark, small, tmp_path):
    with pytest.raises(TypeError, match="UniqueCarrier"):
        catalog.delay_linear_select(spark, small, "label, UniqueCarrier", f"{tmp_path}/text")


def test_error_slices_add_up_to_the_job(spark, small):
    slices = catalog.delay_error_slices(spark, small).toPandas()
    test = {r.split: r for r in catalog.delay_linear_metrics(spark, small).collect()}["test"]
    for _, part in slices.groupby("dimension"):
        assert part["n"].sum() == test.n
        assert np.average(part["rmse"] ** 2, weights=part["n"]) == pytest.approx(test.rmse**2)
    assert set(slices["dimension"]) == {"UniqueCarrier", "Origin", "Dest", "Month"}


def test_learners_are_compared_on_the_same_flights(spark, small, tmp_path):
    ranking = {r.learner: r for r in catalog.compare_learners(spark, small, str(tmp_path)).collect()}
    assert set(ranking) == {"linear", "tree", "forest", "boosted"}
    assert [r.learner for r in ranking.values() if r.chosen] == [min(ranking, key=lambda k: ranking[k].rmse)]
    predictions = spark.read.parquet(f"{tmp_path}/predictions").toPandas()
    for learner, part in predictions.groupby("learner"):
        assert ranking[learner].n == len(part)
        error = part["label"] - part["prediction"]
        assert ranking[learner].rmse == pytest.approx(np.sqrt(np.mean(error**2)))
    linear = _pairs(catalog.delay_linear_no_leak(spark, small).where(F.col("prediction").isNotNull()))
    assert ranking["linear"].rmse == pytest.approx(np.sqrt(np.mean((linear[:, 1] - linear[:, 2]) ** 2)))


def test_learners_share_one_preparation(spark, small, tmp_path, monkeypatch):
    calls = []

    def counted(module, name):
        inner = getattr(module, name)
        monkeypatch.setattr(module, name, lambda *args: calls.append(name) or inner(*args))

    counted(preparation, "fit_preparation")
    counted(tree_job, "place_by_key")
    assert catalog.compare_learners(spark, small, str(tmp_path)).count() == 4
    assert sorted(calls) == ["fit_preparation", "place_by_key"]


def _loadable(line: str) -> bool:
    fields = next(csv.reader([line]))
    if len(fields) != 29:
        return False
    for (name, data_type), text in zip(FLIGHT_FIELDS, fields):
        if data_type.simpleString() == "string" or name == "CancellationCode" or text in ("", "NA"):
            continue
        if data_type.simpleString() == "int" and not text.lstrip("-").isdigit():
            return False
        if data_type.simpleString() == "double" and text != "NaN" and not text.lstrip("-").replace(".", "").isdigit():
            return False
    return True


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_loading_keeps_the_first_of_equal_lines_and_sets_malformed_ones_aside(spark, request, tables, tmp_path):
    lines = spark.read.parquet(f"{request.getfixturevalue(tables)}/flight_lines.parquet")
    loaded = load_flight_lines(lines, str(tmp_path))
    records = sorted((r.file_name, r.line_no, r.line) for r in lines.collect() if r.line_no > 1 and r.line)
    first: dict[str, tuple] = {}
    for file_name, line_no, line in records:
        if _loadable(line):
            first.setdefault(line, (file_name, line_no))
    assert sorted((r.file_name, r.line_no) for r in loaded.collect()) == sorted(first.values())
    counts = spark.read.parquet(f"{tmp_path}/counts").first()
    aside = spark.read.parquet(f"{tmp_path}/quarantined")
    assert counts.quarantined == aside.count() == sum(not _loadable(line) for *_, line in records)
    assert aside.where(F.col("reason").isNull()).count() == 0
    assert counts.loaded + counts.repeated + counts.quarantined == len(records)


def test_streamed_departures_are_scored_once(spark, odd, tmp_path):
    columns = ["flight_id", "UniqueCarrier", "prediction"]
    batch = sorted_rows(catalog.score_departures(spark, odd).collect(), columns)
    for _ in range(2):  # the second run finds no new file
        streamed = catalog.score_departures_stream(spark, odd, str(tmp_path))
        assert sorted_rows(streamed.collect(), columns) == batch
