"""Model tables and feature vectors for the delay learners.

A model table holds the row key, the label and the feature columns in
vector order: dense scalars, the carrier index, then the carrier's
dropped-last indicator slots. Feature vectors are sparse where that is shorter,
so a row never costs a slot for every carrier. Scaling divides each slot by its training sample standard
deviation without centring, so indicator zeros stay zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import ElementwiseProduct, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from delaycast.functions.clock import clock_to_minutes, pair_mean
from delaycast.operators.sampling import fold_of, split_bucket, split_label

INDEX = "UniqueCarrierIndex"
INDICATORS = "UniqueCarrier_vector"

# Dense scalar features of each model table, in vector order; the carrier
# index and its indicator slots follow them.
LINEAR_DENSE = [
    "Year_imputed",
    "Month_imputed",
    "DayofMonth_imputed",
    "DepTime_conv",
    "CRSDepTime_conv",
    "CRSArrTime_conv",
    "CRSElapsedTime_imputed",
    "DepDelay_imputed",
    "Distance_imputed",
]
TREE_DENSE = [
    "Year_imputed",
    "Month_imputed",
    "DayofMonth_imputed",
    "AVGDepTime",
    "CRSArrTime_conv",
    "CRSElapsedTime_imputed",
    "DepDelay_imputed",
    "Distance_imputed",
]
LINEAR_SCALARS = [*LINEAR_DENSE, INDEX]
TREE_SCALARS = [*TREE_DENSE, INDEX]


def linear_features(prepared: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The linear model table: clocks in minutes, carrier encoded, target as ``label``.

    ``prepared`` carries the imputed columns plus ``carrier_index`` and
    ``carrier_vector``. ``TaxiOut`` is imputed upstream but is not a feature.
    """
    return prepared.select(
        *keys,
        "Year_imputed",
        "Month_imputed",
        "DayofMonth_imputed",
        clock_to_minutes(F.col("DepTime_imputed")).alias("DepTime_conv"),
        clock_to_minutes(F.col("CRSDepTime_imputed")).alias("CRSDepTime_conv"),
        clock_to_minutes(F.col("CRSArrTime_imputed")).alias("CRSArrTime_conv"),
        "CRSElapsedTime_imputed",
        F.col("ArrDelay_imputed").alias("label"),
        "DepDelay_imputed",
        "Distance_imputed",
        F.col("carrier_index").alias(INDEX),
        F.col("carrier_vector").alias(INDICATORS),
    )


def tree_features(prepared: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The tree model table: mean departure clock (HHMM), arrival clock in minutes."""
    return prepared.select(
        *keys,
        "Year_imputed",
        "Month_imputed",
        "DayofMonth_imputed",
        pair_mean(F.col("DepTime_imputed"), F.col("CRSDepTime_imputed")).alias("AVGDepTime"),
        clock_to_minutes(F.col("CRSArrTime_imputed")).alias("CRSArrTime_conv"),
        "CRSElapsedTime_imputed",
        F.col("ArrDelay_imputed").alias("label"),
        "DepDelay_imputed",
        "Distance_imputed",
        F.col("carrier_index").alias(INDEX),
        F.col("carrier_vector").alias(INDICATORS),
    )


def with_split(table: DataFrame, key_text: Column, split: Column | None = None) -> DataFrame:
    """Add ``split`` (keyed unless given) and, for training rows, the keyed ``fold``."""
    split = split_label(split_bucket(key_text)) if split is None else split
    return table.withColumn("split", split).withColumn(
        "fold", F.when(F.col("split") == "train", fold_of(key_text))
    )


def null_feature(dense: Sequence[str]) -> Column:
    """True when a dense feature is null (an unconvertible clock): the row cannot be assembled.

    An unknown carrier is not a null feature: such rows are kept and get a
    null prediction.
    """
    flag = F.lit(False)
    for c in dense:
        flag = flag | F.col(c).isNull()
    return flag


def assemble_features(df: DataFrame, columns: Sequence[str], output_col: str = "features") -> DataFrame:
    """Join number and vector columns, in this order, into one MLlib vector, sparse where that is shorter.

    Vector columns carry their size, as those of ``one_hot`` do. A null gives
    NaN in its slots, so the caller leaves such rows out or ignores what a
    model makes of them.
    """
    return VectorAssembler(inputCols=list(columns), outputCol=output_col, handleInvalid="keep").transform(df)


def assemble(
    table: DataFrame, dense: Sequence[str], carry: Sequence[str], left_out: Observation | None = None
) -> DataFrame:
    """``carry`` columns, ``label`` and ``features`` of the rows without a null feature.

    The features are the dense scalars, the carrier index and its indicators.
    Once the rows were computed, ``left_out`` holds the number of other rows as ``rows``.
    """
    bad = null_feature(dense)
    if left_out:
        table = table.observe(left_out, F.count(F.when(bad, 1)).alias("rows"))
    return assemble_features(table.where(~bad), [*dense, INDEX, INDICATORS]).select(*carry, "label", "features")


def feature_names(dense: Sequence[str], labels: Sequence[str], prefix: str = "carrier=") -> list[str]:
    """Name of each vector slot: scalar columns, then one per indicator category."""
    return [*dense, INDEX] + [prefix + label for label in list(labels)[:-1]]


def scale_features(df: DataFrame, std: Sequence[float], input_col: str, output_col: str) -> DataFrame:
    """Add the vector ``input_col`` with slot j divided by ``std[j]``, or 0.0 where ``std[j]`` is 0; no centring."""
    inverse = Vectors.dense([1.0 / s if s > 0 else 0.0 for s in std])
    return ElementwiseProduct(scalingVec=inverse, inputCol=input_col, outputCol=output_col).transform(df)
