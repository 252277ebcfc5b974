"""Whole delay jobs: invariants of the fitted models, predictions and metrics."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from delaycast.plans import catalog
from delaycast.plans import tree_job as tj
from delaycast.plans.sources import FlightSource, flight_table


@pytest.fixture(scope="module")
def tree(spark, small):
    return tj.fit_tree_job(flight_table(spark, f"{small}/flights.parquet"), "tree")


def test_tree_leaves_predict_their_mean_label(spark, small):
    rows = catalog.fit_regression_tree(spark, small).toPandas()
    by_leaf = rows.groupby("leaf")
    assert by_leaf.ngroups <= 16
    assert by_leaf.size().min() >= 2
    np.testing.assert_allclose(by_leaf["prediction"].max(), by_leaf["prediction"].min())
    np.testing.assert_allclose(by_leaf["prediction"].first(), by_leaf["label"].mean(), rtol=1e-9)


def test_forest_and_boosted_tree_shapes(spark, small):
    forest = catalog.fit_random_forest(spark, small).orderBy("tree").collect()
    assert [r.weight for r in forest] == [1.0, 1.0, 1.0]
    assert all(r.depth <= 4 for r in forest)
    boosted = catalog.fit_boosted_trees(spark, small).orderBy("tree").collect()
    assert len(boosted) == 10
    np.testing.assert_allclose([r.weight for r in boosted], [1.0] + [0.1] * 9)
    assert all(r.depth <= 4 for r in boosted)


def test_tree_metrics_equal_numpy_over_predictions(tree):
    scored = tree.scored().select("split", "label", "prediction").toPandas()
    metrics = {r.split: r for r in tree.metrics().collect()}
    assert set(metrics) == {"train", "test"}
    for split, part in scored.groupby("split"):
        y, p = part["label"].to_numpy(), part["prediction"].to_numpy()
        m = metrics[split]
        assert m.n == len(y)
        np.testing.assert_allclose(m.rmse, np.sqrt(np.mean((y - p) ** 2)), rtol=1e-9)
        np.testing.assert_allclose(m.r2, 1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2), rtol=1e-9)
        np.testing.assert_allclose(m.explained_variance, np.mean((p - y.mean()) ** 2), rtol=1e-9)
        np.testing.assert_allclose(m.r2_swapped, 1 - np.sum((y - p) ** 2) / np.sum((p - p.mean()) ** 2), rtol=1e-9)
        np.testing.assert_allclose(m.explained_variance_swapped, np.mean((y - p.mean()) ** 2), rtol=1e-9)


def test_tree_predictions_cover_every_test_row_once(tree):
    test_rows = tree.assembled.where(F.col("split") == "test").count()
    predictions = tree.predictions()
    assert predictions.count() == test_rows
    assert predictions.where(F.col("prediction").isNull()).count() == 0


def test_large_tables_are_fitted_one_after_another(spark, medium, monkeypatch):
    running, seen, pipeline = [], [], tj.fit_pipeline

    class Watched:
        def __init__(self, learner):
            self.inner = pipeline(learner)

        def fit(self, rows):
            running.append(self)
            seen.append(len(running))
            try:
                return self.inner.fit(rows)
            finally:
                running.remove(self)

    monkeypatch.setattr(tj, "fit_pipeline", Watched)
    monkeypatch.setattr(tj, "SIDE_BY_SIDE", 100, raising=False)
    job = tj.fit_tree_job(flight_table(spark, f"{medium}/flights.parquet"), "tree")
    job.release()
    assert seen == [1, 1, 1] and len(job.fold_rmse) == 2


@pytest.mark.parametrize("rows", [2_400_000, 24_000_000, 144_000_000])
def test_partitions_of_large_tables_outweigh_the_start_of_a_task(rows):
    assert 100_000 <= rows / tj.partitions_for(rows) <= 1_000_000


@pytest.mark.parametrize("kind", ["tree", "forest", "boosted"])
def test_models_do_not_depend_on_shuffle_partitions(spark, medium, kind):
    before, models = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in (8, 200):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            job = tj.fit_tree_job(flight_table(spark, f"{medium}/flights.parquet"), kind, validate=False)
            models.append(job.learner_model.toDebugString.split("\n", 1)[1])
            job.release()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert models[0] == models[1]


def test_tree_scoring_keeps_every_departure(spark, odd):
    departures = spark.read.parquet(f"{odd}/departures.parquet")
    scored = catalog.score_departures_tree(spark, odd)
    assert scored.count() == departures.count()
    no_carrier = scored.where(F.col("UniqueCarrier").isNull())
    assert no_carrier.where(F.col("prediction").isNotNull()).count() == 0


def test_linear_grid_marks_the_lowest_score(spark, small):
    scores = catalog.linear_grid_scores(spark, small).toPandas()
    assert len(scores) == 12
    chosen = scores[scores["chosen"]]
    assert len(chosen) == 1
    assert chosen["avg_rmse"].iloc[0] == scores["avg_rmse"].min()


def test_linear_scoring_keeps_every_departure(spark, odd):
    departures = spark.read.parquet(f"{odd}/departures.parquet")
    scored = catalog.score_departures(spark, odd)
    assert scored.columns == ["flight_id", "UniqueCarrier", "prediction"]
    assert scored.count() == departures.count()
    assert scored.where(F.col("UniqueCarrier").isNull() & F.col("prediction").isNotNull()).count() == 0


def _mean_baseline_rmse(scored) -> float:
    """Test RMSE of predicting every test row with the mean training label."""
    train_mean = scored.where(F.col("split") == "train").agg(F.avg("label")).first()[0]
    test = scored.where(F.col("split") == "test")
    return test.select(F.sqrt(F.avg(F.pow(F.col("label") - F.lit(train_mean), 2)))).first()[0]


@pytest.mark.parametrize("kind", ["tree", "forest", "boosted"])
def test_tree_learners_beat_the_training_mean(spark, medium, kind):
    # On the smallest tables one test flight can share a two-row leaf with an extreme delay,
    # so the comparison is made where leaves hold more rows.
    job = tj.fit_tree_job(flight_table(spark, f"{medium}/flights.parquet"), kind)
    test_rmse = {r.split: r.rmse for r in job.metrics().collect()}["test"]
    assert test_rmse < _mean_baseline_rmse(job.scored())


@pytest.mark.parametrize("kind", ["tree", "forest", "boosted"])
def test_the_model_depends_on_the_rows_alone(spark, small, kind):
    source = flight_table(spark, f"{small}/flights.parquet")
    shuffled = FlightSource(source.rows.repartition(3, "Dest").sortWithinPartitions("Distance"), source.keys)
    first = tj.fit_tree_job(source, kind, validate=False).predictions().collect()
    second = tj.fit_tree_job(shuffled, kind, validate=False).predictions().collect()
    np.testing.assert_allclose(np.array(sorted(map(tuple, first))), np.array(sorted(map(tuple, second))), rtol=1e-9)


def test_a_job_writes_its_predictions_metrics_and_fold_scores(spark, small, tmp_path):
    predictions = catalog.delay_tree(spark, small, f"{tmp_path}/tree")
    assert spark.read.parquet(f"{tmp_path}/tree/predictions").count() == predictions.count() > 0
    assert spark.read.parquet(f"{tmp_path}/tree/metrics").count() == 2
    folds = spark.read.parquet(f"{tmp_path}/tree/validation").collect()
    assert sorted(r.fold for r in folds) == [0, 1] and all(r.rmse > 0 for r in folds)
