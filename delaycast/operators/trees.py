"""Tree learners for the delay jobs: MLlib estimators with the jobs' settings.

MLlib grows trees level by level: each task bins its rows against sampled
split candidates and builds label histograms per node, a shuffle merges the
histograms, and only the chosen splits return to the driver. The work per
level is one pass over the data whatever its size, and the model is at most
2^depth leaves per tree.

All three learners read ``scaledFeatures``: the features divided by their
training sample deviations, so the carrier index is a plain number and the
trees never split on it as a category.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)

FEATURES = "features"
SCALED = "scaledFeatures"
SEED = 42


def scaler(input_col: str = FEATURES, output_col: str = SCALED) -> StandardScaler:
    """Divide each slot by its sample standard deviation; no centring; a constant slot gives 0."""
    return StandardScaler(inputCol=input_col, outputCol=output_col, withMean=False, withStd=True)


def fit_tree(
    max_depth: int = 4, max_bins: int = 32, min_instances: int = 2, seed: int = SEED
) -> DecisionTreeRegressor:
    """One regression tree: variance impurity, positive gain only; a leaf predicts its mean label."""
    return DecisionTreeRegressor(
        featuresCol=SCALED,
        labelCol="label",
        maxDepth=max_depth,
        maxBins=max_bins,
        minInstancesPerNode=min_instances,
        minInfoGain=0.0,
        impurity="variance",
        seed=seed,
    )


def fit_forest(
    num_trees: int = 3, max_depth: int = 4, max_bins: int = 32, seed: int = SEED
) -> RandomForestRegressor:
    """Mean of ``num_trees`` trees, each on a bootstrap sample at rate 1.0.

    Each node tries a random third of the features; one row per leaf is allowed.
    """
    return RandomForestRegressor(
        featuresCol=SCALED,
        labelCol="label",
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        minInstancesPerNode=1,
        bootstrap=True,
        subsamplingRate=1.0,
        featureSubsetStrategy="onethird",
        impurity="variance",
        seed=seed,
    )


def fit_boosted(
    max_iter: int = 10, max_depth: int = 4, max_bins: int = 32, min_instances: int = 2, seed: int = SEED
) -> GBTRegressor:
    """``max_iter`` trees in sequence on squared loss with step 0.1; all rows and features; no early stop."""
    return GBTRegressor(
        featuresCol=SCALED,
        labelCol="label",
        maxIter=max_iter,
        maxDepth=max_depth,
        maxBins=max_bins,
        minInstancesPerNode=min_instances,
        lossType="squared",
        stepSize=0.1,
        subsamplingRate=1.0,
        featureSubsetStrategy="all",
        seed=seed,
    )


LEARNERS = {"tree": fit_tree, "forest": fit_forest, "boosted": fit_boosted}


def fit_pipeline(learner) -> Pipeline:
    """Scaler then learner, so each fit learns its scaling from its own training rows."""
    return Pipeline(stages=[scaler(), learner])
