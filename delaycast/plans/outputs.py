"""Where jobs write their results, and shared output helpers.

Jobs write test predictions and metrics as Parquet. The folder is the
caller's, or else a fresh one under the session setting
``spark.delaycast.outputDir`` or under the shared checkpoint folder. A
written table is read back, so the returned frame no longer carries the
job's lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.functions.metrics import metric_columns

OUTPUT_DIR_SETTING = "spark.delaycast.outputDir"


def output_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; fails when the session names no shared folder."""
    base = (
        spark.conf.get(OUTPUT_DIR_SETTING, None)
        or spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base:
        raise ValueError(f"nowhere to write {job}: give an output folder or set {OUTPUT_DIR_SETTING}")
    return f"{base.rstrip('/')}/delaycast/{job}-{uuid.uuid4().hex}"


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder ``path`` and return the written table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def split_metrics(scored: DataFrame, label: str = "label", pred: str = "prediction") -> DataFrame:
    """Metrics per ``split`` of scored rows: one grouped aggregate, partial then final."""
    return scored.groupBy("split").agg(*metric_columns(label, pred)).orderBy(F.col("split").desc())


METRIC_SCHEMA = (
    "split string, n bigint, rmse double, r2 double, explained_variance double, "
    "r2_swapped double, explained_variance_swapped double"
)


def write_predictions(df: DataFrame, path: str, keys: list[str], fmt: str = "parquet") -> None:
    """Write every scored row's keys, label and prediction to a new folder ``path``."""
    df.select(*keys, "label", "prediction").write.format(fmt).mode("errorifexists").save(path)
