"""Predict the merchant and its category code (MCC) from card descriptions, without a merchant directory.

There is one class per merchant, so the model is a lookup table rather than a weight matrix: it maps each text fragment
to its most frequent label and a confidence weight. Prediction is a weighted vote, which tolerates truncation and typos.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import feed_text
from ledgerloom.session import materialize
from ledgerloom.skew import skew_safe_join

PREDICTION_COLUMNS = {"merchant_name": "predicted_merchant", "mcc": "predicted_mcc"}

_NGRAM_LENGTH = 5


@dataclass(frozen=True)
class MerchantClassifier:
    """Weighted-vote classifier. `votes` has one row per fragment and field, with the predicted `value` and its `weight`."""

    votes: DataFrame

    @classmethod
    def fit(cls, purchases: DataFrame) -> MerchantClassifier:
        total_count = F.sum("rows")
        max_count = F.max("rows")
        votes = (
            purchases.groupBy(_name().alias("name"), *PREDICTION_COLUMNS)
            .agg(F.count("*").alias("rows"))
            .unpivot(["name", "rows"], list(PREDICTION_COLUMNS), "field", "value")
            .filter(F.col("value").isNotNull())
            .withColumn("fragment", _explode_name_fragments())
            .groupBy("fragment", "field", "value")
            .agg(total_count.alias("rows"))
            .groupBy("fragment", "field")
            .agg(
                F.max(F.struct("rows", "value"))["value"].alias("value"),
                # The exponent lets one distinctive fragment outweigh many common ones. Integer weights sum exactly.
                F.ceil((max_count / (total_count + 0.5)) ** 4 * 1e6).alias("weight"),
            )
        )
        return cls(materialize(votes, "merchant-votes"))

    def predict(self, purchases: DataFrame) -> DataFrame:
        """Add `predicted_merchant` and `predicted_mcc`, which are null if no fragment was seen in training."""
        with_names = purchases.withColumn("name", _name())
        fragments = materialize(
            with_names.select("name").distinct(), "names"
        ).withColumn("fragment", _explode_name_fragments())
        argmax_exprs = (
            F.max(F.when(F.col("field") == field, F.struct("weight", "value")))[
                "value"
            ].alias(prediction_col)
            for field, prediction_col in PREDICTION_COLUMNS.items()
        )
        predictions = (
            fragments.join(self.votes, "fragment")
            .groupBy("name", "field", "value")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("name")
            .agg(*argmax_exprs)
        )
        return skew_safe_join(with_names, predictions, "name").drop("name")

    def save(self, path: str) -> None:
        self.votes.write.parquet(path)

    @classmethod
    def load(cls, path: str) -> MerchantClassifier:
        return cls(SparkSession.active().read.parquet(path))


def _name() -> Column:
    """Normalize the description by removing the channel, reference codes, till numbers with town suffixes, and non-letters."""
    return F.regexp_replace(
        F.upper("description_raw"),
        rf"\A\s*POS|POS\s*\z|{feed_text.REFERENCE_CODE_PATTERN}|[0-9]+[A-Z]{{0,3}}|[^A-Z]",
        "",
    )


def _explode_name_fragments() -> Column:
    """Explode `name` into its character n-grams, the full name, and its first consonants (as banks abbreviate it)."""
    anchored_name = F.concat(F.lit("^"), "name")
    positions = F.sequence(
        F.lit(1), F.greatest(F.length(anchored_name) - _NGRAM_LENGTH + 1, F.lit(1))
    )
    ngrams = F.transform(
        positions, lambda pos: F.substr(anchored_name, pos, F.lit(_NGRAM_LENGTH))
    )
    consonants = F.lower(
        F.substring(F.translate("name", "AEIOU", ""), 1, _NGRAM_LENGTH)
    )
    return F.explode(
        F.array_union(ngrams, F.array(F.concat(anchored_name, F.lit("$")), consonants))
    )
