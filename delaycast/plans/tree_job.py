"""The tree delay jobs: prepare, validate one learner on two folds, refit, score.

    keyed flights -> preparation (one grouped scan) -> tree model table
    -> split and folds -> feature vectors, placed and ordered by row key
    -> [scaler, learner] fitted on all training rows and, to validate the
       settings, on each fold's complement
    -> predictions of every assembled row (one projection) -> metrics per split

MLlib samples rows by their place, so rows are placed by a hash of their key
over partitions whose number follows from the number of rows, and ordered there:
the same rows give the same model on any cluster and with any session settings. The assembled rows are
persisted while the fits and the scoring pass over them.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.operators.features import (
    INDEX,
    INDICATORS,
    TREE_DENSE,
    assemble,
    assemble_features,
    null_feature,
    tree_features,
    with_split,
)
from delaycast.operators.trees import LEARNERS, fit_pipeline
from delaycast.plans.outputs import split_metrics, write_and_reload
from delaycast.plans.preparation import Preparation, prepare_new
from delaycast.plans.sources import FlightSource, prepare_source

FOLDS = (0, 1)
#: Up to how many rows the fits run side by side.
SIDE_BY_SIDE = 4_000_000


@dataclass
class TreeJob:
    """Fitted state and outputs of one run of a tree job.

    The assembled rows stay persisted until ``write`` or ``release``; later
    reads compute them again.
    """

    kind: str
    source: FlightSource
    preparation: Preparation
    assembled: DataFrame  # keys, label, features (vector), split, fold
    model: PipelineModel  # scaler, then the learner's model
    fold_rmse: list[float] = field(default_factory=list)  # empty when not validated

    @property
    def learner_model(self):
        return self.model.stages[-1]

    def scored(self) -> DataFrame:
        """Every assembled row of known carrier with its prediction."""
        return self.model.transform(self.assembled)

    def predictions(self) -> DataFrame:
        """Test rows: keys, label and prediction."""
        test = self.scored().where(F.col("split") == "test")
        return test.select(*self.source.keys, "label", "prediction")

    def metrics(self) -> DataFrame:
        """Train and test metrics of the refitted model: one grouped aggregate."""
        return split_metrics(self.scored())

    def fold_scores(self) -> DataFrame:
        """Held-out ``rmse`` of the job's settings on each ``fold`` of the training rows."""
        rows = [(fold, rmse) for fold, rmse in zip(FOLDS, self.fold_rmse)]
        return self.assembled.sparkSession.createDataFrame(rows, "fold int, rmse double")

    def write(self, folder: str) -> tuple[DataFrame, DataFrame]:
        """Write test predictions, metrics and fold scores under ``folder``; return the first two read back."""
        try:
            predictions = write_and_reload(self.predictions(), f"{folder}/predictions")
            metrics = write_and_reload(self.metrics().coalesce(1), f"{folder}/metrics")
            write_and_reload(self.fold_scores().coalesce(1), f"{folder}/validation")
        finally:
            self.release()
        return predictions, metrics

    def release(self) -> None:
        self.assembled.unpersist()


@dataclass(frozen=True)
class TreeRows:
    """Assembled rows that any of the tree learners can be fitted on; persisted until ``release``."""

    source: FlightSource
    preparation: Preparation
    assembled: DataFrame  # keys, label, features (vector), split, fold
    at_once: int  # how many fits run side by side

    def release(self) -> None:
        self.assembled.unpersist()


def tree_table(source: FlightSource, prepared: DataFrame) -> DataFrame:
    """The keyed tree model table of the ``prepared`` rows of ``source``, with split and fold."""
    return with_split(tree_features(prepared, source.kept), source.key_text(), source.split)


def partitions_for(rows: int) -> int:
    """How many partitions ``rows`` feature rows are placed in.

    Boosting starts a task per partition some hundred times a fit, which costs as much as
    passing over some 40,000 rows. So tables of more than half a million rows get larger
    partitions, of at most a million rows, which fit an executor's memory.
    """
    return max(1, min(math.ceil(rows / 20_000), 24), math.ceil(rows / 1_000_000))


def place_by_key(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """The model table ``df`` hashed by ``keys`` over partitions for ``rows`` rows and ordered within them."""
    return df.repartition(partitions_for(rows), *keys).sortWithinPartitions(*keys, "label", *TREE_DENSE, INDEX)


def fitting_plan(rows: int) -> tuple[int, StorageLevel]:
    """How many fits over ``rows`` rows run at once, and where the assembled rows are kept.

    Each fit holds its binned training rows in memory and passes over them some fifty
    times when boosting. One fit on a large table keeps all cores busy, so large tables are
    fitted one after another and leave the memory to the binned rows.
    """
    if rows <= SIDE_BY_SIDE:
        return len(FOLDS) + 1, StorageLevel.MEMORY_AND_DISK
    return 1, StorageLevel.DISK_ONLY


def tree_rows(source: FlightSource, prepared: DataFrame, state: Preparation) -> TreeRows:
    """Place and assemble the ``prepared`` rows of known carrier, which ``state`` belongs to."""
    known = tree_table(source, prepared).where(F.col(INDEX).isNotNull())
    rows = sum(state.vocabulary.counts)
    at_once, level = fitting_plan(rows)
    placed = place_by_key(known, list(source.keys), rows)
    assembled = assemble(placed, TREE_DENSE, [*source.kept, "split", "fold"]).persist(level)
    return TreeRows(source, state, assembled, at_once)


def fit_tree_job(
    source: FlightSource, kind: str = "tree", train_fitted: bool = False, validate: bool = True
) -> TreeJob:
    """Prepare the flights and fit the learner ``kind`` ('tree', 'forest' or 'boosted') on the training rows.

    ``validate`` also scores its settings on two folds. ``train_fitted``
    learns fills and vocabulary from training rows only; test rows of a
    carrier outside that vocabulary are left out.
    """
    return fit_learner(tree_rows(source, *prepare_source(source, train_fitted)), kind, validate)


def fit_learner(rows: TreeRows, kind: str, validate: bool = True) -> TreeJob:
    """Fit the learner ``kind`` on the training rows of ``rows``; ``validate`` as in ``fit_tree_job``."""
    train = rows.assembled.where(F.col("split") == "train")

    def fit(part: DataFrame) -> PipelineModel:
        return fit_pipeline(LEARNERS[kind]()).fit(part)

    def held_out_rmse(fold: int) -> float:
        model = fit(train.where(F.col("fold") != fold))
        return RegressionEvaluator(metricName="rmse").evaluate(model.transform(train.where(F.col("fold") == fold)))

    with ThreadPoolExecutor(rows.at_once) as pool:
        target = inheritable_thread_target(rows.assembled.sparkSession)
        scores = [pool.submit(target(held_out_rmse), fold) for fold in FOLDS if validate]
        model = pool.submit(target(fit), train).result()
        return TreeJob(kind, rows.source, rows.preparation, rows.assembled, model, [s.result() for s in scores])


def score_new(job: TreeJob, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Predict new rows with the job's fills, vocabulary, scaler and model; nothing is refitted.

    Output: ``keys``, ``UniqueCarrier`` as stored and ``prediction``, null
    when the carrier is null or unknown or a feature cannot be built.
    Scoring is one projection: no join and no shuffle.
    """
    prepared = prepare_new(rows, job.preparation, keys)
    prepared = prepared.withColumn("ArrDelay_imputed", F.lit(None).cast("double"))
    table = tree_features(prepared, [*keys, "UniqueCarrier"])
    ok = ~null_feature(TREE_DENSE) & F.col(INDEX).isNotNull()
    vectors = assemble_features(table, [*TREE_DENSE, INDEX, INDICATORS])
    scored = job.model.transform(vectors.select(*keys, "UniqueCarrier", ok.alias("_ok"), "features"))
    return scored.select(
        *keys, "UniqueCarrier", F.when(F.col("_ok"), F.col("prediction")).alias("prediction")
    )


def tree_summary(job: TreeJob, spark: SparkSession) -> DataFrame:
    """One row per tree of the refitted model: weight, depth and node count."""
    m = job.learner_model
    if job.kind == "tree":
        trees, weights = [m], [1.0]
    else:
        trees, weights = list(m.trees), list(m.treeWeights)
    rows = [(i, float(w), int(t.depth), int(t.numNodes)) for i, (t, w) in enumerate(zip(trees, weights))]
    return spark.createDataFrame(rows, "tree int, weight double, depth int, num_nodes int")
