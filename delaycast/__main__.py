"""Run one delay job from the command line.

    spark-submit delaycast/__main__.py JOB INPUT OUTPUT
    python -m delaycast JOB INPUT OUTPUT

JOB is ``linear``, ``tree``, ``forest`` or ``boosted``. INPUT is one or more
headered flight CSV files or folders (or, with ``--parquet``, a typed
flight table keyed by ``flight_id``). The job writes its test predictions
to ``OUTPUT/predictions`` and its train and test metrics to
``OUTPUT/metrics`` as Parquet, then prints the metrics.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from delaycast.plans import linear_job as lj
from delaycast.plans import tree_job as tj
from delaycast.plans.sources import flight_csv_by_identity, keyed_table

JOBS = ("linear", "tree", "forest", "boosted")


def run(spark: SparkSession, job: str, inputs: list[str], output: str, parquet: bool = False, no_leak: bool = False):
    """Fit ``job`` on the flights in ``inputs`` and write its outputs under ``output``.

    Returns the written predictions and metrics.
    """
    if parquet:
        source = keyed_table(spark.read.parquet(*inputs))
    else:
        source = flight_csv_by_identity(spark, inputs)
    if job == "linear":
        fitted = lj.fit_linear_job(source, train_fitted=no_leak)
    else:
        fitted = tj.fit_tree_job(source, job, train_fitted=no_leak)
    return fitted.write(output.rstrip("/"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="delaycast", description="Fit an arrival-delay model on flight records.")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("inputs", nargs="+", help="flight CSV files or folders, then the output folder")
    parser.add_argument("--parquet", action="store_true", help="inputs are a typed flight table keyed by flight_id")
    parser.add_argument(
        "--no-leak", action="store_true", help="learn fills and vocabulary from training rows only"
    )
    args = parser.parse_args(argv)
    if len(args.inputs) < 2:
        parser.error("give at least one input and the output folder")
    *inputs, output = args.inputs
    spark = SparkSession.builder.appName(f"delaycast-{args.job}").getOrCreate()
    _, metrics = run(spark, args.job, inputs, output, args.parquet, args.no_leak)
    metrics.orderBy("split").show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
