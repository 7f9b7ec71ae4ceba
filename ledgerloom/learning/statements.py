"""Classifiers that label a transaction using only its statement fields."""

from __future__ import annotations

from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import feed_text, terms
from ledgerloom.functions.columns import typed_literal
from ledgerloom.functions.dates import second_of_day
from ledgerloom.learning.holdout import SCORE_DECIMALS
from ledgerloom.learning.regression import RegressionModel, add_prior_examples
from ledgerloom.schemas import SOURCE_TYPES, STRING_ARRAY_TYPE
from ledgerloom.session import materialize

# Feature hashing keeps the model size fixed regardless of vocabulary size.
_NUM_HASH_BUCKETS = 1 << 14
_STEM_LENGTH = 6

# Higher precision does not improve accuracy and depends on the order in which Spark sums gradients.
_WEIGHT_DECIMALS = 2


class _StatementModel(RegressionModel):
    @classmethod
    def _fit(cls, df: DataFrame, label: Column, classes: int) -> Self:
        # Many rows are duplicates once reference codes are removed, so train on distinct examples weighted by count.
        examples = (
            _add_tokens(df.filter(label.isNotNull()))
            .groupBy("tokens", label.cast("bigint").alias("label"))
            .agg(F.count("*").alias("weight"))
        )
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=2e-5,
            maxIter=20,
            standardization=False,
            tol=1e-4,
        )
        return cls(
            estimator.fit(
                _hash_tokens(
                    materialize(add_prior_examples(examples, classes), "examples")
                )
            )
        )

    def _with_chances(self, df: DataFrame) -> DataFrame:
        """Add `chances`, the array of class probabilities.

        MLlib stores a mostly zero coefficient matrix in sparse format and scans all of it for every row. Summing only
        the weights of a row's active features is several times faster.
        """
        weights = self.regression.coefficientMatrix.toArray().T.round(_WEIGHT_DECIMALS)
        intercepts = self.regression.interceptVector.toArray().round(_WEIGHT_DECIMALS)

        @F.arrow_udf("array<double>")
        def predict_probabilities(feature_indices: pa.Array) -> pa.Array:
            return _softmax(weights, intercepts, feature_indices)

        scored = _hash_tokens(_add_tokens(df)).withColumn(
            "chances", predict_probabilities(F.unwrap_udt("features")["indices"])
        )
        return scored.drop("features")


class CreditScorer(_StatementModel):
    """Estimates the probability of a binary label, such as income or fraud."""

    @classmethod
    def fit(cls, credits: DataFrame, label_col: str) -> CreditScorer:
        """Train on the boolean column `label_col`, ignoring rows where it is null."""
        return cls._fit(credits, F.col(label_col), classes=2)

    def score(self, credits: DataFrame) -> DataFrame:
        """Add `score`, the probability of the positive class."""
        score = F.round(F.get("chances", 1), SCORE_DECIMALS)
        return self._with_chances(credits).withColumn("score", score).drop("chances")


class SourceTypeClassifier(_StatementModel):
    """Classifies a transaction as one of the twelve source types."""

    @classmethod
    def fit(cls, ledger: DataFrame) -> SourceTypeClassifier:
        label = (
            F.array_position(
                typed_literal(SOURCE_TYPES, STRING_ARRAY_TYPE), F.col("source_type")
            )
            - 1
        )
        return cls._fit(
            ledger.filter(terms.has_source(*SOURCE_TYPES)), label, len(SOURCE_TYPES)
        )

    def predict(self, statements: DataFrame) -> DataFrame:
        """Add the `predicted` source type and the model's `confidence` in it."""
        max_probability = F.array_max("chances")
        predicted = F.element_at(
            typed_literal(SOURCE_TYPES, STRING_ARRAY_TYPE),
            F.array_position("chances", max_probability).cast("int"),
        )
        output_columns = {
            "predicted": predicted,
            "confidence": F.round(max_probability, SCORE_DECIMALS),
        }
        return (
            self._with_chances(statements).withColumns(output_columns).drop("chances")
        )


def _add_tokens(df: DataFrame) -> DataFrame:
    """Add `tokens`, a space-separated string of description word stems plus amount and time features."""
    masked_text = F.regexp_replace(
        F.upper("description_raw"), feed_text.REFERENCE_CODE_PATTERN, " REF "
    )
    keyword_pattern = "|".join(
        (
            "FPS",
            "BACS",
            "ATM",
            "CHQ",
            "CASH",
            "CREDIT",
            "FROM",
            "REFUND",
            *feed_text.SALARY_WORDS,
        )
    )
    spaced_text = F.regexp_replace(
        masked_text, f"{feed_text.CHANNEL_PREFIX_PATTERN}|{keyword_pattern}", " $0 "
    )
    stems = F.regexp_extract_all(
        spaced_text, F.lit(f"([A-Z]{{2,{_STEM_LENGTH}}})[A-Z]*"), 1
    )
    direction = F.when(terms.is_credit(), "in").when(terms.is_debit(), "out")
    feature_tokens = (
        direction,
        F.concat(direction, F.floor(F.log2(terms.size())).cast("string")),
        F.when(F.col("amount") % 50 == 0, "fifties").when(
            F.col("amount") % 1 == 0, "pounds"
        ),
        F.when(second_of_day() < 7 * 3_600, "overnight"),
    )
    return df.withColumn("tokens", F.concat_ws(" ", stems, *feature_tokens))


def _softmax(
    weights: np.ndarray, intercepts: np.ndarray, feature_indices: pa.Array
) -> pa.Array:
    row_indices = feature_indices.value_parent_indices().to_numpy()
    active_weights = weights[feature_indices.flatten().to_numpy()]
    logits = (
        np.column_stack(
            [
                np.bincount(row_indices, column, len(feature_indices))
                for column in active_weights.T
            ]
        )
        + intercepts
    )
    if len(intercepts) == 1:
        logits = np.column_stack([np.zeros(len(feature_indices)), logits])
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    probabilities = exp_logits / exp_logits.sum(axis=1, keepdims=True)
    return pa.FixedSizeListArray.from_arrays(
        probabilities.ravel(), probabilities.shape[1]
    ).cast(pa.list_(pa.float64()))


def _hash_tokens(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=_NUM_HASH_BUCKETS,
        binary=True,
    )
    return hashing_tf.transform(df.withColumn("tokens", F.split("tokens", " "))).drop(
        "tokens"
    )
