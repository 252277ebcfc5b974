"""Train/test splits and cross-validation folds.

Keyed assignment hashes a row key, so it is reproducible across runs,
partitionings and cluster sizes, and needs neither a sort nor a shuffle.
The seeded random split is for callers that have no key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.functions.hashing import FOLD_SALT, SPLIT_SALT, hash_bucket

TRAIN_PERCENT = 80


def split_bucket(key_text: Column, salt: str = SPLIT_SALT) -> Column:
    return hash_bucket(key_text, salt, 100)


def split_label(bucket: Column, train_percent: int = TRAIN_PERCENT) -> Column:
    return F.when(bucket < train_percent, F.lit("train")).otherwise(F.lit("test"))


def keyed_split(
    df: DataFrame, key_text: Column, train_percent: int = TRAIN_PERCENT, salt: str = SPLIT_SALT
) -> DataFrame:
    """Add ``bucket`` (0-99) and ``split`` ('train' below ``train_percent``, else 'test')."""
    return df.withColumn("bucket", split_bucket(key_text, salt)).withColumn(
        "split", split_label(F.col("bucket"), train_percent)
    )


def fold_of(key_text: Column, folds: int = 2, salt: str = FOLD_SALT) -> Column:
    """Fold number 0..folds-1 of a row key, salted apart from the split hash."""
    return hash_bucket(key_text, salt, folds)


def train_test_split(
    df: DataFrame,
    weights: tuple[float, float] = (0.8, 0.2),
    *,
    seed: int,
    key_text: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Disjoint, exhaustive split into (train, test).

    With ``key_text`` the split is keyed (hash bucket); without, rows are
    assigned independently at random with the given seed.
    """
    if key_text is None:
        train, test = df.randomSplit([float(w) for w in weights], seed)
        return train, test
    share = weights[0] / (weights[0] + weights[1])
    is_train = hash_bucket(key_text, SPLIT_SALT, 1_000_000) < F.lit(share * 1_000_000)
    return df.where(is_train), df.where(~is_train)
