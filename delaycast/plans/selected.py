"""The linear job on features that the caller selects with SQL.

The select list is evaluated over the prepared flights: the filled columns
(``<name>_imputed``), the clocks in minutes (``DepTime_conv``,
``CRSDepTime_conv``, ``CRSArrTime_conv``), ``UniqueCarrierIndex``,
``UniqueCarrier_vector`` and the arrival delay as ``label``. Every column it
yields is a feature, except ``label``; an array or vector gives one feature per slot.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaycast.functions.clock import clock_to_minutes
from delaycast.operators.cleaning import select_features, sql_projection
from delaycast.operators.features import INDEX, INDICATORS, LINEAR_DENSE, with_split
from delaycast.operators.linear import cross_validate, feature_moments, pool
from delaycast.plans.linear_job import set_metrics
from delaycast.plans.outputs import METRIC_SCHEMA, write_and_reload
from delaycast.plans.sources import FlightSource, prepare_source

# The linear job's own features and the taxi-out time.
WITH_TAXI_OUT = ", ".join([*LINEAR_DENSE, "label", INDEX, INDICATORS, "TaxiOut_imputed"])

CLOCKS = ("DepTime", "CRSDepTime", "CRSArrTime")
TEST = -1


def selectable(source: FlightSource) -> DataFrame:
    """The prepared flights that a select list reads, with split and fold."""
    prepared, _ = prepare_source(source)
    table = prepared.withColumns({f"{c}_conv": clock_to_minutes(F.col(f"{c}_imputed")) for c in CLOCKS})
    table = table.withColumnsRenamed(
        {"ArrDelay_imputed": "label", "carrier_index": INDEX, "carrier_vector": INDICATORS}
    )
    return with_split(table, source.key_text(), source.split)


def feature_slots(name: str, data_type: T.DataType) -> Column:
    """A selected column as an array of doubles."""
    if isinstance(data_type, VectorUDT):
        return vector_to_array(F.col(name))
    if isinstance(data_type, T.ArrayType):
        return F.col(name).cast("array<double>")
    if isinstance(data_type, (T.NumericType, T.BooleanType)):
        return F.array(F.col(name).cast("double"))
    raise TypeError(f"feature {name!r} is {data_type.simpleString()}, not a number or a vector")


def run(source: FlightSource, select_list: str, folder: str) -> DataFrame:
    """Fit on the selected features, write predictions and metrics under ``folder``; return the predictions."""
    beside = {c: f"row_{c}" for c in (*source.keys, "split", "fold")}
    kept = ", ".join(f"`{c}` AS `{name}`" for c, name in beside.items())
    table = sql_projection(selectable(source), f"{kept}, {select_list}")
    types = {f.name: f.dataType for f in table.schema.fields}
    names = select_features(table, "|".join(["label", *beside, *beside.values()]))
    slots = F.concat(*[feature_slots(c, types[c]) for c in names])
    part = F.when(F.col("row_split") == "test", TEST).otherwise(F.col("row_fold"))
    keys = [F.col(beside[k]).alias(k) for k in source.keys]
    rows = table.select(*keys, F.col("label").cast("double"), slots.alias("features"), part.alias("part"))
    rows = rows.where(F.col("features").isNotNull() & ~F.exists("features", lambda x: x.isNull()))

    sets = feature_moments(rows, "features", "part")
    folds = {part: m for part, m in sets.items() if part != TEST}
    model = cross_validate(folds).refit
    test = rows.where(F.col("part") == TEST)
    predictions = test.select(*source.keys, "label", model.predict("features").alias("prediction"))
    splits = {"train": pool(folds.values()), "test": sets.get(TEST)}
    metrics = [(split, *set_metrics(m, model)) for split, m in splits.items() if m]
    write_and_reload(rows.sparkSession.createDataFrame(metrics, METRIC_SCHEMA).coalesce(1), f"{folder}/metrics")
    return write_and_reload(predictions, f"{folder}/predictions")
