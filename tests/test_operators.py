"""DataFrame-level operators against MLlib's own stages and explicit numpy fits."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from delaycast.operators.encoding import (
    encode_categories,
    fit_vocabularies,
    fit_vocabulary,
    index_category,
    one_hot,
)
from delaycast.operators.features import assemble_features
from delaycast.operators.sampling import train_test_split
from delaycast.operators.trees import fit_boosted, fit_forest
from delaycast.plans.outputs import write_predictions

# Made-up carrier codes for the test, with ties, case and space variants and a null.
CODES = ["WN", "AA", "AA", "WN", "DL", "aa", " AA", "DL", "WN", None, "UA", "UA"]


def _codes(spark):
    return spark.createDataFrame([(i, c) for i, c in enumerate(CODES)], "id int, code string")


def test_index_and_indicators_match_mllib(spark):
    df = _codes(spark)
    ours, vocab = index_category(df, "code", "ix")
    ours = one_hot(ours, "ix", vocab, "vec").orderBy("id").collect()
    known = df.where(F.col("code").isNotNull())
    indexer = StringIndexer(inputCol="code", outputCol="ix", stringOrderType="frequencyDesc").fit(known)
    theirs = OneHotEncoder(inputCol="ix", outputCol="vec", dropLast=True).fit(indexer.transform(known))
    theirs = {r.id: r for r in theirs.transform(indexer.transform(known)).collect()}
    assert list(vocab.labels) == list(indexer.labels)
    for r in ours:
        if r.code is None:
            assert r.ix is None and r.vec is None
        else:
            assert r.ix == theirs[r.id].ix
            assert r.vec == theirs[r.id].vec


def test_encode_categories_is_index_then_indicators(spark):
    df = _codes(spark)
    encoded, vocabs = encode_categories(df, ["code"])
    indexed, vocab = index_category(df, "code")
    expected = one_hot(indexed, "codeIndex", vocab, "code_vector")
    cols = ["id", "codeIndex", "code_vector"]
    assert vocabs["code"] == vocab
    assert sorted(map(tuple, encoded.select(cols).collect()), key=repr) == sorted(
        map(tuple, expected.select(cols).collect()), key=repr
    )


def test_assemble_features_matches_vector_assembler(spark):
    rows = [(1, 2.0, 3, "x"), (2, None, 4, "y"), (3, -1.5, 0, "z"), (4, 7.0, 1, None), (5, 0.0, 0, "x")]
    encoded, _ = encode_categories(spark.createDataFrame(rows, "id int, a double, b int, c string"), ["c"])
    ours = {r.id: r.features for r in assemble_features(encoded, ["a", "b", "c_vector"]).collect()}
    complete = encoded.where(F.col("a").isNotNull() & F.col("c").isNotNull())
    theirs = VectorAssembler(inputCols=["a", "b", "c_vector"], outputCol="features").transform(complete)
    for r in theirs.collect():
        assert ours[r.id] == r.features
    assert np.isnan(ours[2].toArray()).tolist() == [True, False, False, False]
    assert np.isnan(ours[4].toArray()).tolist() == [False, False, True, True]


def _table(spark, n=600):
    rng = np.random.default_rng(3)
    x1 = rng.normal(10, 3, n)
    x2 = rng.normal(-5, 1, n)
    k = rng.integers(0, 3, n)
    y = 1.0 + 0.5 * x1 - 2.0 * x2 + np.array([0.0, 4.0, -3.0])[k] + rng.normal(0, 0.3, n)
    fold = rng.integers(0, 2, n)
    rows = [(float(a), float(b), float(c), float(d), int(f)) for a, b, c, d, f in zip(x1, x2, k, y, fold)]
    df = spark.createDataFrame(rows, "x1 double, x2 double, k double, label double, fold int")
    X = np.column_stack([x1, x2, k, (k == 0).astype(float), (k == 1).astype(float)])
    return df, X, y, fold


def test_write_predictions_round_trip(spark):
    df = spark.createDataFrame([(1, 2.0, 2.5), (1, 2.0, 2.5), (2, None, 1.0)], "id int, label double, prediction double")
    path = os.path.join(tempfile.mkdtemp(prefix="delaycast-out-"), "predictions")
    write_predictions(df, path, ["id"])
    back = spark.read.parquet(path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)



def _objective(X, y, intercept, beta, reg, mix):
    """The standardized elastic-net objective that MLlib's LinearRegression minimises."""
    sx, sy = X.std(axis=0), y.std()
    r = y - intercept - X @ beta
    penalty = mix * np.sum(sx * np.abs(beta)) + (1 - mix) / (2 * sy) * np.sum(sx**2 * beta**2)
    return (r @ r) / (2 * len(y)) + reg * penalty


def test_ensembles_predict_the_weighted_sum_of_their_trees(spark):
    df, X, y, _ = _table(spark, n=300)
    data = assemble_features(df, ["x1", "x2", "k"]).select("features", "label")
    for learner in (fit_forest(), fit_boosted()):
        learner.setFeaturesCol("features")
        model = learner.fit(data)
        rows = model.transform(data).collect()
        weights = list(model.treeWeights)
        if learner.__class__.__name__.startswith("RandomForest"):
            weights = [w / len(weights) for w in weights]
        for r in rows[:50]:
            total = sum(w * t.predict(r.features) for w, t in zip(weights, model.trees))
            np.testing.assert_allclose(r.prediction, total, rtol=1e-9, atol=1e-9)


def test_vocabularies_of_several_columns_in_one_pass(spark):
    df = spark.createDataFrame(
        [(c, o) for c, o in zip(CODES, ["A", "B", "A", None, "C", "C", "C", "B", "A", "A", "B", "D"])],
        "code string, origin string",
    )
    together = fit_vocabularies(df, ["code", "origin"])
    assert together == {"code": fit_vocabulary(df, "code"), "origin": fit_vocabulary(df, "origin")}


def test_thousands_of_categories_are_encoded(spark):
    wide = spark.range(20_000).select("id", (F.col("id") % 10_000).cast("string").alias("c"))
    encoded, vocabularies = encode_categories(wide, ["c"])
    labels = vocabularies["c"].labels
    assert len(labels) == 10_000
    vectors = assemble_features(encoded, ["id", "c_vector"])
    rows = vectors.where(F.col("id").isin(7, 10_007, 9_999)).collect()
    assert len(rows) == 3 and all(labels[int(r.cIndex)] == r.c for r in rows)
    # a row holds its own slots only
    assert all(r.features.size == 10_000 and len(r.features.values) <= 2 for r in rows)
    assert encoded.where(F.col("cIndex").isNull()).count() == 0


def test_train_test_split_is_disjoint_and_complete(spark):
    df = spark.range(20_000).withColumn("note", F.lit("x"))
    for key_text in (None, F.col("id").cast("string")):
        train, test = (
            {r.id for r in part.collect()} for part in train_test_split(df, (3, 1), seed=5, key_text=key_text))
        assert not train & test and len(train | test) == 20_000
        assert abs(len(train) / 20_000 - 0.75) < 0.015
    again, _ = train_test_split(df.repartition(7), (3, 1), seed=5, key_text=F.col("id").cast("string"))
    assert {r.id for r in again.collect()} == train
