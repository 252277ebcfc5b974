"""Named queries over a folder of flight tables.

Each query takes a ``SparkSession`` and the folder holding ``flights``,
``departures`` and ``flight_lines`` as Parquet, and returns a DataFrame.
Preparation steps, feature tables, splits, learners, whole delay jobs and
scoring of flights still in the air are all available by name, so a data
team can run or inspect any stage of the jobs on its own.

Whole jobs write their test predictions and metrics to the folder
``output``, or else to a fresh one where the session keeps shared files
(``spark.delaycast.outputDir``, else the checkpoint folder), and return the
written tables.
"""

from __future__ import annotations

import logging

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from delaycast.functions.clock import clock_to_minutes, pair_mean
from delaycast.functions.hashing import id_key
from delaycast.operators.cleaning import drop_cancelled as drop_cancelled_rows
from delaycast.operators.cleaning import missing, not_cancelled
from delaycast.operators.features import (
    INDICATORS,
    LINEAR_DENSE,
    TREE_DENSE,
    assemble,
    linear_features,
    scale_features as scale_vectors,
    tree_features,
    with_split,
)
from delaycast.operators.imputation import IMPUTED_COLUMNS, apply_fills, fit_mean_fills
from delaycast.operators.linear import solve_elastic_net
from delaycast.operators.sampling import fold_of, keyed_split as keyed_split_rows, train_test_split
from delaycast.plans import evaluation, selected
from delaycast.plans import linear_job as lj
from delaycast.plans import tree_job as tj
from delaycast.plans.loading import load_flight_lines
from delaycast.plans.outputs import output_folder, split_metrics, write_and_reload
from delaycast.plans.preparation import narrow, prepare, prepare_new
from delaycast.plans.preparation import prepare_train_fitted as prepare_train_fitted_rows
from delaycast.plans.sources import FlightSource, flight_lines, flight_table
from delaycast.plans.selected import WITH_TAXI_OUT
from delaycast.sources.csv import parse_flight_lines
from delaycast.sources.record import conform_schema as conform_record
from delaycast.streaming import departures_stream, start_scoring

log = logging.getLogger(__name__)

KEY = ["flight_id"]
PREPARED_COLUMNS = ["flight_id", "UniqueCarrier", "ArrDelay", *[c + "_imputed" for c in IMPUTED_COLUMNS]]
INTEGER_IMPUTED = [c for c in IMPUTED_COLUMNS if c != "ArrDelay"]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _flights(spark: SparkSession, folder: str) -> FlightSource:
    return flight_table(spark, f"{folder.rstrip('/')}/flights.parquet")


def _lines(spark: SparkSession, folder: str) -> FlightSource:
    return flight_lines(spark, f"{folder.rstrip('/')}/flight_lines.parquet")


def _prepared(spark: SparkSession, folder: str):
    src = _flights(spark, folder)
    return prepare(src.rows, KEY)


def _listed(df: DataFrame, vectors: str) -> DataFrame:
    """``df`` with the vector column as an array, which any reader of a table understands."""
    return df.withColumn(vectors, vector_to_array(vectors))


# Sources -------------------------------------------------------------------


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV lines parsed into the typed 29-column record, keyed by file and line."""
    return parse_flight_lines(_table(spark, folder, "flight_lines"))


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The flights table bound to the record by name and type, in record order."""
    return conform_record(_table(spark, folder, "flights"))


# Preparation ---------------------------------------------------------------


def drop_cancelled(spark: SparkSession, folder: str) -> DataFrame:
    """Flights whose Cancelled flag is 0, all columns unchanged."""
    return drop_cancelled_rows(_table(spark, folder, "flights"))


def imputation_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and fill value of each of the eleven imputed columns over non-cancelled flights."""
    src = _flights(spark, folder)
    return fit_mean_fills(narrow(src.rows, KEY)).to_frame(spark)


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Non-cancelled flights with the eleven numeric columns mean-filled."""
    narrowed = narrow(_flights(spark, folder).rows, KEY)
    fills = fit_mean_fills(narrowed)
    return apply_fills(narrowed, fills, keep=["flight_id", "UniqueCarrier"])


def clean_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared rows: not cancelled, mean-filled, with a carrier and an arrival delay."""
    prepared, _ = _prepared(spark, folder)
    return prepared.select(*PREPARED_COLUMNS)


def prep_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at each preparation stage, in one aggregate."""
    flights = _table(spark, folder, "flights")
    kept = F.coalesce(not_cancelled(), F.lit(False))
    no_target = kept & missing("ArrDelay")
    no_carrier = kept & F.col("UniqueCarrier").isNull()
    return flights.agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count(F.when(kept, 1)).alias("not_cancelled"),
        F.count(F.when(no_target, 1)).alias("missing_arr_delay"),
        F.count(F.when(no_carrier, 1)).alias("missing_carrier"),
        F.count(F.when(kept & ~no_target & ~no_carrier, 1)).alias("prepared"),
    )


def carrier_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Each carrier of the prepared rows with its count and index, most frequent first."""
    _, state = _prepared(spark, folder)
    return state.vocabulary.to_frame(spark)


def carrier_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier index and dropped-last indicators of each prepared flight."""
    prepared, _ = _prepared(spark, folder)
    return _listed(prepared.select("flight_id", "UniqueCarrier", "carrier_index", "carrier_vector"), "carrier_vector")


def prepare_train_fitted(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared rows whose fills and vocabulary come from training flights only."""
    src = _flights(spark, folder)
    prepared, _ = prepare_train_fitted_rows(src.rows, KEY, src.key_text())
    return prepared.select(
        "flight_id", "split", "UniqueCarrier", "ArrDelay",
        *[c + "_imputed" for c in IMPUTED_COLUMNS], "carrier_index",
    )


def prepare_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Departed flights filled and encoded with the state fitted on the flight history."""
    _, state = _prepared(spark, folder)
    rows = prepare_new(_table(spark, folder, "departures"), state, KEY)
    return rows.select(
        "flight_id", "UniqueCarrier", *[c + "_imputed" for c in INTEGER_IMPUTED],
        "carrier_index", "known_carrier",
    )


# Scalar features -----------------------------------------------------------


def clock_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Departure and arrival clocks of every flight as minutes after midnight."""
    return _table(spark, folder, "flights").select(
        "flight_id",
        *[clock_to_minutes(F.col(c)).alias(c + "_conv") for c in ("DepTime", "CRSDepTime", "CRSArrTime")],
    )


def departure_clock_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of actual and scheduled departure clocks as plain HHMM numbers."""
    return _table(spark, folder, "flights").select(
        "flight_id", pair_mean(F.col("DepTime"), F.col("CRSDepTime")).alias("AVGDepTime")
    )


def linear_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The linear model table of the prepared flights."""
    prepared, _ = _prepared(spark, folder)
    return _listed(linear_features(prepared, KEY), INDICATORS)


def tree_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The tree model table of the prepared flights."""
    prepared, _ = _prepared(spark, folder)
    return _listed(tree_features(prepared, KEY), INDICATORS)


def _assembled(spark: SparkSession, folder: str, dense: list[str], builder, output: str) -> DataFrame:
    """Write the vectors under ``output``, with the number of rows left out from the same scan; return them."""
    src = _flights(spark, folder)
    prepared, _ = prepare(src.rows, KEY)
    table = with_split(builder(prepared, KEY), src.key_text())
    left_out = Observation()
    vectors = _listed(assemble(table, dense, ["flight_id", "split"], left_out), "features")
    written = write_and_reload(vectors, f"{output}/features")
    rows = left_out.get["rows"]
    if rows:
        log.warning("%d prepared rows left out for a null feature", rows)
    write_and_reload(spark.createDataFrame([(rows,)], "rows bigint").coalesce(1), f"{output}/left_out")
    return written


def assemble_linear_features(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """K+9 feature doubles, label and split per prepared flight; rows with a null feature left out."""
    output = output or output_folder(spark, "assemble_linear_features")
    return _assembled(spark, folder, LINEAR_DENSE, linear_features, output)


def assemble_tree_features(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """K+8 feature doubles, label and split per prepared flight; rows with a null feature left out."""
    output = output or output_folder(spark, "assemble_tree_features")
    return _assembled(spark, folder, TREE_DENSE, tree_features, output)


def feature_deviations(spark: SparkSession, folder: str) -> DataFrame:
    """Sample standard deviation of each linear feature slot over training flights."""
    deviations = lj.training_deviations(*lj.linear_table(_flights(spark, folder)))
    rows = [(j, float(s)) for j, s in enumerate(deviations)]
    return spark.createDataFrame(rows, "slot int, std double")


def scale_features(spark: SparkSession, folder: str) -> DataFrame:
    """Linear feature vectors divided slot by slot by their training deviations."""
    table, state = lj.linear_table(_flights(spark, folder))
    assembled = assemble(table, LINEAR_DENSE, ["flight_id", "split"])
    scaled = scale_vectors(assembled, lj.training_deviations(table, state), "features", "scaledFeatures")
    return _listed(scaled.drop("features"), "scaledFeatures")


# Splits --------------------------------------------------------------------


def keyed_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train/test assignment of every flight by a hash of its id."""
    flights = _table(spark, folder, "flights").select("flight_id")
    return keyed_split_rows(flights, id_key("flight_id")).select(
        "flight_id", "bucket", "split"
    )


def fold_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Two-fold assignment of training flights by a hash of their id."""
    split = keyed_split(spark, folder).where(F.col("split") == "train")
    return split.select("flight_id", fold_of(id_key("flight_id")).alias("fold"))


def random_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Seeded random 80/20 split of the prepared flights, without a key."""
    prepared, _ = _prepared(spark, folder)
    train, test = train_test_split(prepared.select("flight_id"), seed=seed)
    return train.withColumn("split", F.lit("train")).union(test.withColumn("split", F.lit("test")))


# Metrics -------------------------------------------------------------------


def metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics per split of departure delay taken as the prediction of arrival delay."""
    src = _flights(spark, folder)
    prepared, _ = prepare(src.rows, KEY)
    scored = keyed_split_rows(prepared, src.key_text()).select(
        "split", F.col("ArrDelay").alias("label"), F.col("DepDelay_imputed").cast("double").alias("prediction")
    )
    return split_metrics(scored)


# Linear job ----------------------------------------------------------------


def delay_linear(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Test predictions of the cross-validated, refitted elastic net on flights."""
    job = lj.fit_linear_job(_flights(spark, folder))
    return job.write(output or output_folder(spark, "delay_linear"))[0]


def delay_linear_metrics(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Train and test metrics of the linear job."""
    job = lj.fit_linear_job(_flights(spark, folder))
    return job.write(output or output_folder(spark, "delay_linear"))[1]


def delay_linear_no_leak(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The linear job with every fitted value learned from training flights only."""
    job = lj.fit_linear_job(_flights(spark, folder), train_fitted=True)
    return job.write(output or output_folder(spark, "delay_linear_no_leak"))[0]


def delay_linear_csv(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The linear job on raw CSV lines, keyed by file and line."""
    job = lj.fit_linear_job(_lines(spark, folder))
    return job.write(output or output_folder(spark, "delay_linear_csv"))[0]


def fit_elastic_net(
    spark: SparkSession, folder: str, reg_param: float = 0.1, elastic_net_param: float = 0.5,
    fit_intercept: bool = True,
) -> DataFrame:
    """Coefficients of one elastic net fitted on all training flights; slot -1 is the intercept."""
    job = lj.fit_linear_job(_flights(spark, folder), grid=[(reg_param, fit_intercept, elastic_net_param)])
    fit = solve_elastic_net(job.train, reg_param, elastic_net_param, fit_intercept)
    rows = [(-1, float(fit.intercept))] + [(j, float(b)) for j, b in enumerate(fit.coefficients)]
    return spark.createDataFrame(rows, "slot int, coefficient double")


def linear_grid_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Two-fold RMSE of the twelve linear candidates, with the chosen one marked."""
    return lj.fit_linear_job(_flights(spark, folder)).grid_scores(spark)


def linear_refit_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the chosen linear candidate refitted on all training flights."""
    return lj.fit_linear_job(_flights(spark, folder)).coefficients(spark)


def score_departures(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Arrival-delay predictions for departed flights from the linear job's model."""
    job = lj.fit_linear_job(_flights(spark, folder))
    scored = lj.score_new(job, _table(spark, folder, "departures"), KEY)
    return write_and_reload(scored, output or output_folder(spark, "score_departures"))


def score_departures_stream(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Arrival-delay predictions for departures read as a stream of files, by the linear job's model.

    The model is fitted before the stream starts. Given the same ``output``
    again, the stream goes on with the files that are new since.
    """
    output = output or output_folder(spark, "score_departures_stream")
    job = lj.fit_linear_job(_flights(spark, folder))
    arriving = departures_stream(spark, f"{folder.rstrip('/')}/departures*.parquet")
    predictions = f"{output}/predictions"
    start_scoring(job, arriving, predictions, f"{output}/progress", available_now=True).awaitTermination()
    return spark.read.parquet(predictions)


def delay_linear_select(
    spark: SparkSession, folder: str, select_list: str = WITH_TAXI_OUT, output: str | None = None
) -> DataFrame:
    """Test predictions of the linear job on the features that an SQL select list yields."""
    return selected.run(_flights(spark, folder), select_list, output or output_folder(spark, "delay_linear_select"))


# Evaluation and loading ----------------------------------------------------


def compare_learners(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The four learners ranked on the same held-out flights."""
    return evaluation.compare_learners(_flights(spark, folder), output or output_folder(spark, "compare_learners"))


def backtest_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the linear job on each year, trained on the years before it."""
    return evaluation.backtest_by_year(_flights(spark, folder))


def delay_error_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Test error of the linear job by carrier, origin, destination and month."""
    return evaluation.error_slices(_flights(spark, folder))


def load_flight_files(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Raw CSV lines as a typed table without repeated records; malformed lines are set aside."""
    lines = _table(spark, folder, "flight_lines")
    return load_flight_lines(lines, output or output_folder(spark, "load_flight_files"))


# Tree jobs -----------------------------------------------------------------


def _tree_outputs(
    source: FlightSource, kind: str, name: str, output: str | None
) -> tuple[DataFrame, DataFrame]:
    folder = output or output_folder(source.rows.sparkSession, name)
    return tj.fit_tree_job(source, kind).write(folder)


def delay_tree(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Test predictions of one depth-4 regression tree."""
    return _tree_outputs(_flights(spark, folder), "tree", "delay_tree", output)[0]


def delay_forest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Test predictions of a three-tree random forest."""
    return _tree_outputs(_flights(spark, folder), "forest", "delay_forest", output)[0]


def delay_boosted(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Test predictions of ten gradient-boosted trees."""
    return _tree_outputs(_flights(spark, folder), "boosted", "delay_boosted", output)[0]


def delay_tree_metrics(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Train and test metrics of one depth-4 regression tree."""
    return _tree_outputs(_flights(spark, folder), "tree", "delay_tree", output)[1]


def delay_forest_metrics(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Train and test metrics of a three-tree random forest."""
    return _tree_outputs(_flights(spark, folder), "forest", "delay_forest", output)[1]


def delay_boosted_metrics(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Train and test metrics of ten gradient-boosted trees."""
    return _tree_outputs(_flights(spark, folder), "boosted", "delay_boosted", output)[1]


def delay_tree_csv(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The tree job on raw CSV lines, keyed by file and line."""
    return _tree_outputs(_lines(spark, folder), "tree", "delay_tree_csv", output)[0]


def delay_forest_csv(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The forest job on raw CSV lines, keyed by file and line."""
    return _tree_outputs(_lines(spark, folder), "forest", "delay_forest_csv", output)[0]


def delay_boosted_csv(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The boosted job on raw CSV lines, keyed by file and line."""
    return _tree_outputs(_lines(spark, folder), "boosted", "delay_boosted_csv", output)[0]


def _fitted_trees(spark: SparkSession, folder: str, kind: str) -> tj.TreeJob:
    """The learner fitted once, without validation; its rows are no longer persisted."""
    job = tj.fit_tree_job(_flights(spark, folder), kind, validate=False)
    job.release()
    return job


def _score_departures_with(spark: SparkSession, folder: str, kind: str, output: str | None) -> DataFrame:
    scored = tj.score_new(_fitted_trees(spark, folder, kind), _table(spark, folder, "departures"), KEY)
    return write_and_reload(scored, output or output_folder(spark, f"score_departures_{kind}"))


def score_departures_tree(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Arrival-delay predictions for departed flights from the tree job's model."""
    return _score_departures_with(spark, folder, "tree", output)


def score_departures_forest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Arrival-delay predictions for departed flights from the forest job's model."""
    return _score_departures_with(spark, folder, "forest", output)


def score_departures_boosted(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Arrival-delay predictions for departed flights from the boosted job's model."""
    return _score_departures_with(spark, folder, "boosted", output)


def fit_regression_tree(spark: SparkSession, folder: str) -> DataFrame:
    """One tree fitted on all training flights; each training row with its leaf and prediction."""
    job = _fitted_trees(spark, folder, "tree")
    job.learner_model.setLeafCol("leaf")
    train = job.scored().where(F.col("split") == "train")
    return train.select("flight_id", "label", F.col("leaf").cast("int").alias("leaf"), "prediction")


def fit_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """The trees of a three-tree forest fitted on training flights: weight, depth, nodes."""
    return tj.tree_summary(_fitted_trees(spark, folder, "forest"), spark)


def fit_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """The ten boosted trees fitted on training flights: weight, depth, nodes."""
    return tj.tree_summary(_fitted_trees(spark, folder, "boosted"), spark)
