"""Scoring flights in the air as their records arrive.

A fitted delay job scores new rows with one projection: the fills and the
carrier vocabulary are literals and the model is a vectorised transform.
The same scoring therefore applies unchanged to a streaming DataFrame.
Every micro-batch is scored on its own, with no state, no shuffle and no
watermark, and each arriving row yields exactly one output row. The
checkpoint location records which files are done, so a restarted query
neither loses nor repeats a file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from delaycast.plans import linear_job as lj
from delaycast.plans import tree_job as tj


def departures_stream(
    spark: SparkSession, folder: str, schema=None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files of flights in the air landing in ``folder``, as a stream.

    A file stream needs its schema up front; without ``schema`` it is taken
    from the files already in the folder.
    """
    if schema is None:
        schema = spark.read.parquet(folder).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def score_stream(job, rows: DataFrame, keys: Sequence[str] = ("flight_id",)) -> DataFrame:
    """Predictions of a fitted linear or tree job for ``rows``, batch or streaming."""
    if isinstance(job, lj.LinearJob):
        return lj.score_new(job, rows, list(keys))
    return tj.score_new(job, rows, list(keys))


def start_scoring(
    job,
    rows: DataFrame,
    output: str,
    checkpoint: str,
    keys: Sequence[str] = ("flight_id",),
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Start appending the predictions of ``rows`` as Parquet under ``output``.

    ``available_now`` scores every file present at start and then stops;
    otherwise the query runs on, every ``interval`` when one is given.
    """
    writer = (
        score_stream(job, rows, keys)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval is not None:
        writer = writer.trigger(processingTime=interval)
    return writer.start()
