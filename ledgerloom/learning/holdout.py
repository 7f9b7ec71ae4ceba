"""Train/test split by user and model evaluation metrics."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scores are rounded to hide floating-point noise that depends on the order in which Spark sums gradients.
SCORE_DECIMALS = 6

_NUM_SCORE_BINS = 10_000


def is_test() -> Column:
    """Match the 20% of users in the test set. Splitting by user prevents leakage between the train and test sets."""
    return F.substring("user_id", -1, 1).isin("8", "9")


def area_under_roc(scored: DataFrame, label_col: str) -> float | None:
    """Return the ROC AUC of `score`, or None unless both classes are present.

    Scores from 0 to 1 are counted into a fixed number of bins, and only that histogram is collected to the driver.
    """
    histogram = (
        scored.groupBy(F.floor(F.col("score") * _NUM_SCORE_BINS))
        .agg(F.count_if(label_col), F.count_if(~F.col(label_col)))
        .collect()
    )
    _, positives, negatives = np.array(sorted(histogram), float).reshape(-1, 3).T
    num_pairs = positives.sum() * negatives.sum()
    return (
        float(positives @ (negatives.cumsum() - negatives / 2) / num_pairs)
        if num_pairs
        else None
    )


def accuracy(prediction_col: str, label_col: str) -> Column:
    """Return the fraction of labelled rows predicted correctly. Null predictions count as incorrect."""
    return F.try_divide(
        F.count_if(F.col(prediction_col) == F.col(label_col)), F.count(label_col)
    )


def mean_absolute_error(prediction_col: str, label_col: str) -> Column:
    return F.avg(F.abs(F.col(prediction_col).cast("double") - F.col(label_col)))
