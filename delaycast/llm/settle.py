"""Cut a plan's lineage at a result that every executor can read again."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame


def settle(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the cluster's checkpoint folder.

    The folder is the one that the session names in ``spark.checkpoint.dir``.
    Only a single-machine session may leave it unset; it then gets a temporary
    folder. Elsewhere a missing setting is an error, as a machine-local folder
    would be lost with its executor.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not context.master.startswith("local") or context.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return df.checkpoint()
