"""Model training jobs. Each trains on 80% of the users, saves its model and reports metrics on the held-out 20%.

If `model_dir` points to a saved model, the job loads it for scoring and skips training.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import terms
from ledgerloom.functions.dates import DEFAULT_PERIOD, Period
from ledgerloom.learning import outlook, segments
from ledgerloom.learning.holdout import (
    accuracy,
    area_under_roc,
    is_test,
    mean_absolute_error,
)
from ledgerloom.learning.merchants import PREDICTION_COLUMNS, MerchantClassifier
from ledgerloom.learning.regression import RegressionModel
from ledgerloom.learning.statements import CreditScorer, SourceTypeClassifier
from ledgerloom.learning.unusual import score_anomalies
from ledgerloom.schemas import SOURCE_TYPES
from ledgerloom.session import materialize
from ledgerloom.sources.tables import Tables
from ledgerloom.sources.versioned import save
from ledgerloom.stages.output import OutputLayout

log = logging.getLogger(__name__)

_Model = TypeVar("_Model", bound=RegressionModel | MerchantClassifier)


@dataclass
class _ModelRun:
    """Loads or trains a job's model and records its evaluation metrics."""

    spark: SparkSession
    name: str
    output: OutputLayout
    model_dir: str | None

    def model(self, model_cls: type[_Model], *training_data: object) -> _Model:
        """Load the model from `model_dir` if it is set; otherwise fit and save a new one."""
        if self.model_dir:
            return model_cls.load(self.model_dir)
        fitted, self.model_dir = model_cls.fit(*training_data), self.output.new_model(
            self.name
        )
        fitted.save(self.model_dir)
        return fitted

    def report(self, **metrics: float | None) -> None:
        """Write a single-row report with the model path and its test set metrics."""
        metric_columns = (
            F.lit(value).cast("double").alias(metric)
            for metric, value in metrics.items()
        )
        report_df = self.spark.range(1, numPartitions=1).select(
            F.lit(self.model_dir).alias("model_path"), *metric_columns
        )
        save(report_df, self.output.report(self.name))
        log.info("%s has test quality %s", self.model_dir, metrics)


def learn_income_detection(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train an income classifier and score every credit.

    Features come from statement fields only, so the model can be applied to unlabelled data.
    """
    run = _ModelRun(
        spark, "income_detection", OutputLayout.at(spark, out_dir), model_dir
    )
    scored = _score_credits(
        run, Tables(spark, tables_dir).spread("ledger"), "is_income"
    )
    return scored.select(
        "txn_id", "is_test", "score", (F.col("score") >= 0.5).alias("predicted")
    )


def learn_fraud_scores(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a classifier to predict which credits are flagged as suspicious, and score every credit.

    Unlike a rule, a score lets analysts control alert volume by choosing a threshold.
    """
    run = _ModelRun(spark, "fraud_scores", OutputLayout.at(spark, out_dir), model_dir)
    ledger = (
        Tables(spark, tables_dir)
        .spread("ledger")
        .withColumn("target", terms.has_flag(*terms.SUSPICIOUS_FLAGS))
    )
    return _score_credits(run, ledger, "target").select(
        "txn_id", "is_test", "target", "score"
    )


def learn_source_types(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a transaction classifier and predict a source type for every row.

    The model learns names missing from the counterparty lookup table. Rows with low `confidence` need manual review.
    """
    run = _ModelRun(spark, "source_types", OutputLayout.at(spark, out_dir), model_dir)
    ledger = Tables(spark, tables_dir).spread("ledger")
    predictions = run.model(SourceTypeClassifier, ledger.filter(~is_test())).predict(
        ledger
    )
    test_predictions = predictions.filter(is_test() & terms.has_source(*SOURCE_TYPES))
    run.report(
        accuracy=test_predictions.agg(accuracy("predicted", "source_type")).first()[0]
    )
    return predictions.select(
        "txn_id", is_test().alias("is_test"), "predicted", "confidence"
    )


def learn_merchants(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a classifier on card descriptions and predict the merchant name and MCC of every card transaction.

    Useful for feeds that provide only a description. The model abstains when it recognises no part of the description.
    """
    run = _ModelRun(spark, "merchants", OutputLayout.at(spark, out_dir), model_dir)
    purchases = (
        Tables(spark, tables_dir).spread("ledger").filter(terms.has_source("pos"))
    )
    classified = (
        run.model(MerchantClassifier, purchases.filter(~is_test()))
        .predict(purchases)
        .withColumn("is_test", is_test())
    )
    predictions = materialize(
        classified.select(
            "txn_id", "is_test", *PREDICTION_COLUMNS, *PREDICTION_COLUMNS.values()
        ),
        "merchants",
    )
    metric_columns = (
        accuracy(prediction, field).alias(f"{field}_accuracy")
        for field, prediction in PREDICTION_COLUMNS.items()
    )
    run.report(**predictions.filter("is_test").agg(*metric_columns).first().asDict())
    return predictions.drop(*PREDICTION_COLUMNS)


def learn_payment_distress(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Score each user's risk of a returned debit or an overdraft fee in the period's last two months.

    Only earlier rows and the opening balance are used, so the score is a true early warning.
    """
    run = _ModelRun(
        spark, "payment_distress", OutputLayout.at(spark, out_dir), model_dir
    )
    tables = Tables(spark, tables_dir)
    features = outlook.distress_features(
        tables.read("ledger"), tables.read("opening_balances"), period.last(2)
    )
    user_features = materialize(features, "distress-features")
    scored = run.model(outlook.DistressModel, user_features.filter(~is_test())).score(
        user_features
    )
    run.report(area_under_roc=area_under_roc(scored.filter(is_test()), "target"))
    return scored.select("user_id", is_test().alias("is_test"), "target", "score")


def learn_income_forecast(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast each user's June income from earlier months and compare it with a naive baseline of May's income.

    The previous month is a poor predictor for irregular earners. The report gives the mean absolute error of both.
    """
    run = _ModelRun(
        spark, "income_forecast", OutputLayout.at(spark, out_dir), model_dir
    )
    features = outlook.forecast_features(
        Tables(spark, tables_dir).read("ledger"), DEFAULT_PERIOD.last(1).first_day
    )
    user_features = materialize(features, "forecast-features")
    predictions = run.model(
        outlook.IncomeForecaster, user_features.filter(~is_test())
    ).predict(user_features)
    prediction_by_metric = {
        "mean_absolute_error": "forecast",
        "error_of_repeating_last_month": "previous_income",
    }
    metric_columns = (
        mean_absolute_error(prediction, "income").alias(metric)
        for metric, prediction in prediction_by_metric.items()
    )
    run.report(**predictions.filter(is_test()).agg(*metric_columns).first().asDict())
    renamed = predictions.withColumnsRenamed(
        {"previous_income": "may_income", "income": "june_income"}
    )
    return renamed.select(
        "user_id", is_test().alias("is_test"), "may_income", "june_income", "forecast"
    )


def learn_earner_segments(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    seed: int = 42,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Cluster earners into up to eight segments by income mix and write a summary of each segment.

    The segments show which types of earner the dataset actually contains, regardless of what its personas declare.
    """
    income_mix = materialize(
        segments.income_mix(Tables(spark, tables_dir).read("ledger"), period),
        "income-mix",
    )
    assignments = segments.assign_segments(income_mix, seed)
    save(
        segments.describe_segments(assignments),
        OutputLayout.at(spark, out_dir).report("earner_segments"),
    )
    return assignments


def score_unusual_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each user's transactions by anomaly score, relative to that user's typical behaviour.

    Scoring is unsupervised, so it can surface patterns that the rules and supervised models do not cover.
    """
    return score_anomalies(Tables(spark, tables_dir).spread("ledger"))


def _score_credits(run: _ModelRun, ledger: DataFrame, label_col: str) -> DataFrame:
    credits = ledger.filter(terms.is_credit())
    scored = run.model(CreditScorer, credits.filter(~is_test()), label_col).score(
        credits
    )
    run.report(area_under_roc=area_under_roc(scored.filter(is_test()), label_col))
    return scored.withColumn("is_test", is_test())
