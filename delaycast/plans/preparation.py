"""Preparation of flight rows for the delay models.

    not cancelled -> fit means -> fill -> drop rows missing carrier or target
    -> fit carrier vocabulary -> carrier index and indicators

Means are fitted on every non-cancelled row, including rows that are
dropped afterwards for a missing carrier or target; the vocabulary is
fitted on the rows that remain. Both fits come from one grouped
aggregation: the rows are grouped by carrier, each group yields its
column sums and counts plus its number of complete rows, and a second
aggregation totals the groups. Partial aggregation runs before the shuffle,
so a carrier holding a third of all rows costs one partial row per task.
Only the totals and the carriers that have complete rows reach the driver.

``prepare_train_fitted`` fits both on training rows only, so held-out
rows cannot leak into them.

The fitted state (``Preparation``) is small: eleven fills and the carrier
vocabulary. It is applied to any table, such as flights still in the air,
as literal projections: no join and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.operators.cleaning import drop_cancelled, missing
from delaycast.operators.encoding import Vocabulary, one_hot, vocabulary_from_counts
from delaycast.operators.imputation import (
    IMPUTED_COLUMNS,
    MeanFills,
    apply_fills,
    fills_from_sums,
    mean_sums,
)
from delaycast.operators.sampling import split_bucket, split_label

CARRIER = "UniqueCarrier"
TARGET = "ArrDelay"


@dataclass(frozen=True)
class Preparation:
    """Fitted preparation state: the fills and the carrier vocabulary."""

    fills: MeanFills
    vocabulary: Vocabulary

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``carrier_index`` (double, null if unknown) and ``carrier_vector``."""
        indexed = df.withColumn("carrier_index", self.vocabulary.index_of(CARRIER))
        return one_hot(indexed, "carrier_index", self.vocabulary, "carrier_vector")

    def clean(self, narrowed: DataFrame, keys: list[str], extra: list[str] | None = None) -> DataFrame:
        """Filled rows that keep a carrier and a raw target, encoded."""
        kept = narrowed.where(complete())
        filled = apply_fills(kept, self.fills, keep=[*keys, CARRIER, TARGET, *(extra or [])])
        return self.encode(filled)


def narrow(flights: DataFrame, keys: list[str], extra: list[str] | None = None) -> DataFrame:
    """Non-cancelled rows with only the columns preparation reads."""
    return drop_cancelled(flights).select(*keys, *(extra or []), CARRIER, *IMPUTED_COLUMNS)


def complete() -> Column:
    """Rows that keep a carrier and a raw target value."""
    return F.col(CARRIER).isNotNull() & ~missing(TARGET)


def fit_preparation(narrowed: DataFrame) -> Preparation:
    """Fit the fills over all rows of ``narrowed`` and the vocabulary over its complete rows."""
    types = {f.name: f.dataType for f in narrowed.schema.fields}
    sums = narrowed.groupBy(CARRIER).agg(
        F.count(F.when(complete(), F.lit(1))).alias("n_complete"), *mean_sums(narrowed)
    )
    carrier = F.when(F.col("n_complete") > 0, F.struct(CARRIER, "n_complete"))
    totals = [F.sum(c).alias(c) for c in sums.columns if c not in (CARRIER, "n_complete")]
    row = sums.agg(F.collect_list(carrier).alias("carriers"), *totals).first()
    vocabulary = vocabulary_from_counts([(c[CARRIER], c["n_complete"]) for c in row["carriers"]])
    return Preparation(fills_from_sums([row], types), vocabulary)


def fit_preparation_before(narrowed: DataFrame, period: str, limits: list) -> dict[object, Preparation]:
    """For each of ``limits`` the state fitted on the rows with a smaller ``period``, all from one scan."""
    types = {f.name: f.dataType for f in narrowed.schema.fields}
    sums = narrowed.groupBy(period, CARRIER).agg(
        F.count(F.when(complete(), F.lit(1))).alias("n_complete"), *mean_sums(narrowed)
    ).collect()
    states = {}
    for limit in limits:
        before = [r for r in sums if r[period] < limit]
        counts: dict[str, int] = {}
        for r in before:
            counts[r[CARRIER]] = counts.get(r[CARRIER], 0) + r["n_complete"]
        states[limit] = Preparation(fills_from_sums(before, types), vocabulary_from_counts(list(counts.items())))
    return states


def prepare(flights: DataFrame, keys: list[str]) -> tuple[DataFrame, Preparation]:
    """Fit and apply preparation on all rows; return the encoded prepared rows.

    The prepared frame has ``keys``, ``UniqueCarrier``, ``ArrDelay``, the
    eleven ``<name>_imputed`` columns, ``carrier_index`` and ``carrier_vector``.
    Fitting is one scan.
    """
    narrowed = narrow(flights, keys)
    state = fit_preparation(narrowed)
    return state.clean(narrowed, keys), state


def prepare_train_fitted(
    flights: DataFrame, keys: list[str], key_text: Column, split: Column | None = None
) -> tuple[DataFrame, Preparation]:
    """As ``prepare``, but means and vocabulary come from training rows only.

    Rows are split by ``split``, or else by the keyed hash, before anything is fitted. The result
    also carries ``split``; a test carrier absent from the training
    vocabulary gets a null ``carrier_index`` (and a null indicator vector).
    """
    split = split_label(split_bucket(key_text)) if split is None else split
    narrowed = narrow(flights, keys).withColumn("split", split)
    state = fit_preparation(narrowed.where(F.col("split") == "train"))
    return state.clean(narrowed, keys, extra=["split"]), state


def prepare_new(rows: DataFrame, state: Preparation, keys: list[str]) -> DataFrame:
    """Prepare rows to score with fitted state: nothing is dropped or refitted.

    The ten integer columns take the fitted fills; the target is not read.
    ``carrier_index`` is null when the carrier is null or not in the
    vocabulary, and ``known_carrier`` says whether it is set.
    """
    numeric = [c for c in state.fills.columns if c != TARGET]
    filled = apply_fills(rows, state.fills, columns=numeric, keep=[*keys, CARRIER])
    return state.encode(filled).withColumn("known_carrier", F.col("carrier_index").isNotNull())
