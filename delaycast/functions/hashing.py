"""Keyed hash buckets for reproducible splits and folds.

A row's bucket depends only on its key text, never on partitioning, task
order or the run, so the same flight always lands in the same split and
fold on any cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_SALT = "split:42:"
FOLD_SALT = "fold:42:"


def hash_bucket(key_text: Column, salt: str, modulus: int) -> Column:
    """First 8 hex digits of MD5(salt || key_text) as an unsigned number, mod ``modulus``."""
    digest = F.md5(F.concat(F.lit(salt), key_text))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % modulus).cast("int")


def id_key(col: str | Column) -> Column:
    """Key text of a numeric id: its decimal digits."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def line_key(file_col: str = "file_name", line_col: str = "line_no") -> Column:
    """Key text of a CSV line: ``file_name:line_no``."""
    return F.concat(F.col(file_col), F.lit(":"), F.col(line_col).cast("string"))
