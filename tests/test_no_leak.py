"""Train-fitted preparation: nothing in the test rows can move the fitted state."""

from __future__ import annotations

from pyspark.sql import functions as F

from delaycast.functions.hashing import id_key
from delaycast.operators.sampling import split_bucket, split_label
from delaycast.plans.preparation import prepare, prepare_train_fitted


def test_changing_test_rows_leaves_the_train_fitted_state_alone(spark, odd):
    flights = spark.read.parquet(f"{odd}/flights.parquet")
    is_test = split_label(split_bucket(id_key("flight_id"))) == "test"
    # Test rows get wild delays, another carrier and gaps; training rows are untouched.
    def changed_column(c: str, dt: str):
        if c == "DepDelay":
            return F.when(is_test, F.col(c) + 1000).otherwise(F.col(c))
        if c == "UniqueCarrier":
            return F.when(is_test, F.lit("ZZTOP")).otherwise(F.col(c))
        if c in ("Distance", "TaxiOut"):
            return F.when(is_test, F.lit(None).cast(dt)).otherwise(F.col(c))
        return F.col(c)

    changed = flights.select(*[changed_column(c, dt).alias(c) for c, dt in flights.dtypes])
    _, before = prepare_train_fitted(flights, ["flight_id"], id_key("flight_id"))
    prepared, after = prepare_train_fitted(changed, ["flight_id"], id_key("flight_id"))
    assert before == after
    # The same change does move the state fitted on all rows.
    assert prepare(flights, ["flight_id"])[1] != prepare(changed, ["flight_id"])[1]
    # A test carrier outside the training vocabulary is kept, with no index.
    unknown = prepared.where((F.col("split") == "test") & (F.col("UniqueCarrier") == "ZZTOP"))
    assert unknown.count() > 0
    assert unknown.where(F.col("carrier_index").isNotNull()).count() == 0
