"""delaycast: arrival-delay regression on Spark DataFrames.

Typed flight records in (Parquet tables or raw CSV lines), then cleaning,
mean imputation, carrier encoding, clock features, keyed train/test splits
and folds, cross-validated linear and tree learners, predictions and
regression metrics out, all as Spark jobs.
"""
