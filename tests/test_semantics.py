"""Pinned semantics of the preparation, encoding, scaling, metrics and splits on tiny tables."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from delaycast.functions.clock import clock_to_minutes, pair_mean
from delaycast.functions.metrics import metric_columns
from delaycast.operators.cleaning import drop_cancelled, drop_incomplete
from delaycast.operators.encoding import TooFewCategories, fit_vocabulary, index_category, one_hot
from delaycast.operators.features import scale_features
from delaycast.operators.imputation import NoUsableValue, apply_fills, fit_mean_fills
from delaycast.operators.sampling import keyed_split


def _column(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def _minutes(spark, values):
    df = _column(spark, values, "int").withColumn("i", F.monotonically_increasing_id())
    return [r.m for r in df.select("i", clock_to_minutes(F.col("x")).alias("m")).orderBy("i").collect()]


def test_clock_in_range(spark):
    assert _minutes(spark, [0, 5, 59, 930, 2359]) == [0, 5, 59, 570, 1439]


def test_clock_out_of_range_is_converted_unchecked(spark):
    assert _minutes(spark, [1375, 2400, 2530, 12345]) == [855, 1440, 1530, 754]


def test_clock_negative_or_null_never_raises(spark):
    assert _minutes(spark, [-5, -130, -45, None]) == [-5, -30, None, None]


def test_pair_mean_of_raw_clocks(spark):
    df = spark.createDataFrame([(1005, 950)], "a int, b int")
    assert df.select(pair_mean(F.col("a"), F.col("b"))).first()[0] == 977.5


@pytest.mark.parametrize(
    "values, dtype, fill",
    [([1, 2, 2, None], "int", 1), ([-1, -2, -2, None], "int", -1), ([1.0, 2.0, float("nan"), None], "double", 1.5)],
)
def test_mean_fill_truncates_integers_and_fills_nan(spark, values, dtype, fill):
    df = _column(spark, values, dtype)
    fills = fit_mean_fills(df, ["x"])
    assert fills.fills["x"] == fill
    out = [r.x_imputed for r in apply_fills(df, fills, suffix="_imputed").collect()]
    assert sorted(out) == sorted(v if v is not None and v == v else fill for v in values)
    assert dict(apply_fills(df, fills, suffix="_imputed").dtypes)["x_imputed"] == dtype


def test_mean_fill_of_an_all_null_column_is_an_error(spark):
    with pytest.raises(NoUsableValue):
        fit_mean_fills(_column(spark, [None, None], "int"), ["x"])


def test_drop_incomplete_removes_null_and_nan(spark):
    df = _column(spark, [1.0, float("nan"), None], "double")
    assert [r.x for r in drop_incomplete(df).collect()] == [1.0]


def test_cancelled_filter_drops_a_null_flag(spark):
    df = spark.createDataFrame([(1, 0), (2, 1), (3, None)], "id int, Cancelled int")
    assert [r.id for r in drop_cancelled(df).collect()] == [1]


def test_index_by_frequency_then_code_and_dropped_last_indicators(spark):
    df = spark.createDataFrame([(c,) for c in ["WN", "WN", "UA", "AA", "ZZ"]], "code string")
    vocab = fit_vocabulary(df.where(F.col("code") != "ZZ"), "code")
    assert vocab.labels == ("WN", "AA", "UA")
    indexed, _ = index_category(df, "code", "ix", vocabulary=vocab)
    rows = {r.code: (r.ix, r.vec and r.vec.toArray().tolist()) for r in one_hot(indexed, "ix", vocab, "vec").collect()}
    assert rows["WN"] == (0.0, [1.0, 0.0])
    assert rows["AA"] == (1.0, [0.0, 1.0])
    assert rows["UA"] == (2.0, [0.0, 0.0])
    # A value outside the vocabulary gets no index, so its row is scored as null.
    assert rows["ZZ"] == (None, None)


def test_one_category_cannot_be_encoded(spark):
    with pytest.raises(TooFewCategories):
        fit_vocabulary(spark.createDataFrame([("WN",), ("WN",)], "code string"), "code")


def test_scaling_divides_by_sample_deviation_and_zeroes_constants(spark):
    df = spark.createDataFrame([([2.0, 2008.0],), ([4.0, 2008.0],), ([6.0, 2008.0],)], "f array<double>")
    std = [float(s) for s in df.select(F.stddev_samp(F.col("f")[0]), F.stddev_samp(F.col("f")[1])).first()]
    assert std == [2.0, 0.0]
    vectors = df.select(array_to_vector("f").alias("f"))
    scaled = sorted(tuple(r.s.toArray()) for r in scale_features(vectors, std, "f", "s").collect())
    assert scaled == [(1.0, 0.0), (2.0, 0.0), (3.0, 0.0)]


def test_metrics_standard_and_swapped(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 4.0), (6.0, 5.0)], "label double, prediction double")
    m = df.agg(*metric_columns()).first()
    assert m.n == 4
    assert m.rmse == pytest.approx(0.866025, abs=1e-6)
    assert m.r2 == pytest.approx(0.785714, abs=1e-6)
    assert m.explained_variance == pytest.approx(1.75)
    assert m.r2_swapped == pytest.approx(0.555556, abs=1e-6)
    assert m.explained_variance_swapped == pytest.approx(3.5625)


def test_keyed_split_ignores_partitioning(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    one = {r.k: r.split for r in keyed_split(df.coalesce(1), F.col("k")).collect()}
    many = {r.k: r.split for r in keyed_split(df.repartition(7), F.col("k")).collect()}
    assert one == many
    share = sum(s == "train" for s in one.values()) / len(one)
    assert 0.75 < share < 0.85
