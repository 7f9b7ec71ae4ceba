"""Per-user forecasting models that use ledger history before a cutoff date."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import terms
from ledgerloom.functions.dates import Period, is_before_date, to_utc_date
from ledgerloom.functions.money import ratio, total
from ledgerloom.learning.holdout import SCORE_DECIMALS
from ledgerloom.learning.regression import RegressionModel, add_prior_examples

_RECENT_DAYS = 30

# Balances matter most near zero, so they are log-scaled beyond roughly this many pounds.
_BALANCE_SCALE = 250

# The training label is clipped at this multiple of mean monthly income so that outliers do not distort the fit.
_WINDFALL_RATIO = 2.5


def distress_features(
    ledger: DataFrame, opening_balances: DataFrame, horizon: Period
) -> DataFrame:
    """Return per-user `signals` from before `horizon`, and as `target` whether a fee or returned debit occurs during it."""
    is_past = is_before_date(horizon.first_day)
    is_distress = terms.has_flag(*terms.DISTRESS_FLAGS)
    is_past_cash_flow = is_past & terms.is_home_currency()
    daily_totals = ledger.groupBy(
        "user_id", F.when(is_past, to_utc_date()).alias("day")
    ).agg(
        total("amount", is_past_cash_flow).alias("net"),
        total("amount", is_past_cash_flow & terms.is_credit()).alias("inflow"),
        F.count_if(is_past & is_distress).alias("fees"),
        F.count_if(is_past & terms.has_flag("gambling")).alias("bets"),
        F.count_if(horizon.contains() & is_distress).alias("later_fees"),
    )
    is_recent = F.datediff(F.lit(horizon.first_day), "day") <= _RECENT_DAYS
    user_stats = (
        daily_totals.withColumn(
            "change", F.sum("net").over(Window.partitionBy("user_id").orderBy("day"))
        )
        .groupBy("user_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("net", "inflow", "fees", "bets")),
            F.min("change").alias("lowest"),
            F.min(F.when(is_recent, F.col("change"))).alias("recent_lowest"),
            F.sum(F.when(is_recent, F.col("fees"))).alias("recent_fees"),
            (F.sum("later_fees") > 0).alias("target"),
        )
        .join(opening_balances, "user_id", "left")
    )

    def log_scale_balance(change_col: str) -> Column:
        balance = F.coalesce("balance", F.lit(0)) + F.coalesce(change_col, "net")
        return F.signum(balance) * F.log1p(F.abs(balance) / _BALANCE_SCALE)

    signals = {
        "balance": log_scale_balance("net"),
        "lowest_balance": log_scale_balance("lowest"),
        "recent_lowest_balance": log_scale_balance("recent_lowest"),
        "fees": F.log1p("fees"),
        "recent_fees": F.log1p("recent_fees"),
        "bets": F.log1p("bets"),
        "saving_rate": F.tanh(ratio("net", "inflow")),
    }
    return user_stats.select("user_id", "target", _build_signals_struct(signals))


class DistressModel(RegressionModel):
    """The probability of an overdraft fee or a returned debit, from `distress_features`."""

    @classmethod
    def fit(cls, user_features: DataFrame) -> DistressModel:
        estimator = LogisticRegression(
            weightCol="weight", regParam=0.02, maxIter=15, tol=1e-4
        )
        return cls(
            estimator.fit(
                _build_training_examples(user_features, F.col("target"), labels=2)
            )
        )

    def score(self, user_features: DataFrame) -> DataFrame:
        score = F.round(F.get(vector_to_array(F.col("probability")), 1), SCORE_DECIMALS)
        return self.regression.transform(_add_feature_vector(user_features)).select(
            *user_features.columns, score.alias("score")
        )


def forecast_features(
    ledger: DataFrame, month: date, history_months: int = 5
) -> DataFrame:
    """Return each user's `income` in `month`, their `previous_income`, and `signals` from the preceding months.

    Amount signals are normalized by the user's mean monthly income (`level`), so one model fits high and low earners.
    """
    target_period = Period(month, 1)
    history_period = Period(target_period.month_start(-history_months), history_months)
    monthly_totals = (
        total("amount", terms.is_income(Period(start, 1)))
        for start in history_period.month_starts
    )
    is_past_income = terms.is_income(history_period)
    days_ago = F.datediff(F.lit(month), to_utc_date())

    # Weekly and fortnightly schedules pay one extra time in the month if a pay day falls after the 28th.
    has_extra_pay_day = F.pmod(-days_ago, 14) < target_period.days - 28
    user_stats = ledger.groupBy("user_id").agg(
        total("amount", terms.is_income(target_period)).alias("income"),
        F.array(*monthly_totals).alias("months"),
        ratio(total("amount", is_past_income), F.lit(history_months)).alias("level"),
        total("amount", is_past_income & has_extra_pay_day).alias("on_extra_days"),
        total("amount", is_past_income & (days_ago <= 14)).alias("last_fortnight"),
        F.min(F.when(is_past_income, days_ago)).alias("quiet_days"),
    )
    previous_income = F.element_at("months", -1)
    signals = {
        "previous_month": ratio(previous_income, "level"),
        "median_month": ratio(
            F.get(F.sort_array("months"), history_months // 2), "level"
        ),
        "worst_month": ratio(F.array_min("months"), "level"),
        "best_month": ratio(F.array_max("months"), "level"),
        "on_extra_days": ratio("on_extra_days", "level"),
        "last_fortnight": ratio("last_fortnight", "level"),
        "silence": F.tanh(F.col("quiet_days") / (2 * _RECENT_DAYS)),
    }
    return user_stats.select(
        "user_id",
        "income",
        previous_income.alias("previous_income"),
        "level",
        _build_signals_struct(signals),
    )


class IncomeForecaster(RegressionModel):
    """Predicts next month's income from `forecast_features`. Fitting solves the normal equations in one pass."""

    kind = LinearRegressionModel

    @classmethod
    def fit(cls, user_features: DataFrame) -> IncomeForecaster:
        income_ratio = F.least(ratio("income", "level"), F.lit(_WINDFALL_RATIO))
        estimator = LinearRegression(weightCol="weight", regParam=0.01, solver="normal")
        return cls(
            estimator.fit(
                _build_training_examples(
                    user_features.filter(F.col("level") > 0), income_ratio, labels=3
                )
            )
        )

    def predict(self, user_features: DataFrame) -> DataFrame:
        forecast = F.round(
            F.greatest(F.col("prediction"), F.lit(0.0)) * F.col("level"), 2
        )
        return self.regression.transform(_add_feature_vector(user_features)).select(
            *user_features.columns, forecast.alias("forecast")
        )


def _build_signals_struct(signals: Mapping[str, Column]) -> Column:
    fields = (
        F.coalesce(value.cast("double"), F.lit(0.0)).alias(name)
        for name, value in signals.items()
    )
    return F.struct(*fields).alias("signals")


def _build_training_examples(
    user_features: DataFrame, label: Column, labels: int
) -> DataFrame:
    flattened = user_features.select(
        "signals.*", label.cast("double").alias("label"), F.lit(1.0).alias("weight")
    )
    signals = F.struct(*user_features.schema["signals"].dataType.names)
    return _add_feature_vector(
        add_prior_examples(flattened, labels).withColumn("signals", signals)
    )


def _add_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array("signals.*")))
