"""Tests for model quality on the held-out set, with metrics computed independently of the job reports."""

import numpy as np
import pandas as pd
import pytest

from ledgerloom.learning import outlook
from ledgerloom.learning.merchants import MerchantClassifier
from ledgerloom.learning.segments import SHARE_COLUMNS
from ledgerloom.learning.statements import CreditScorer, SourceTypeClassifier
from ledgerloom.learning.unusual import score_anomalies
from ledgerloom.plans import learning
from ledgerloom.schemas import SOURCE_TYPES, STATEMENT_COLUMNS
from ledgerloom.sources.tables import Tables
from ledgerloom.sources.versioned import VersionedTable
from tests.support import (
    at,
    make_df,
    read_table,
    collect_dicts,
    collect_tuples,
    make_txn,
    write_table,
)


@pytest.fixture(scope="module")
def large(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def ledger(large):
    return pd.read_parquet(f"{large}/ledger.parquet").set_index("txn_id")


def join_ground_truth(result_df, ledger_pdf):
    joined_pdf = result_df.toArrow().to_pandas().join(ledger_pdf, on="txn_id")
    assert (
        joined_pdf.txn_id.is_unique
        and (joined_pdf.is_test == joined_pdf.user_id.str[-1].isin(["8", "9"])).all()
    )
    return joined_pdf


def area_under_roc(y_true, y_score):
    y_true = y_true.astype(bool)
    return (y_score.rank()[y_true].mean() - (y_true.sum() + 1) / 2) / (~y_true).sum()


def report(spark, output, name):
    return VersionedTable(spark, output.report(name)).read().first()


def statements(spark, input_dir):
    return Tables(spark, input_dir).read("ledger").select("txn_id", *STATEMENT_COLUMNS)


def assert_reproduces(result_df, rescored_df, *columns):
    assert (
        result_df.select(*columns).exceptAll(rescored_df.select(*columns)).count() == 0
    )


def test_income_detection(spark, large, ledger, output):
    result_df = learning.learn_income_detection(spark, large, output.folder)
    predictions_pdf = join_ground_truth(result_df, ledger)
    model_report = report(spark, output, "income_detection")
    assert len(predictions_pdf) == (ledger.amount.dropna() > 0).sum()
    assert (
        predictions_pdf.score.between(0, 1).all()
        and (predictions_pdf.predicted == (predictions_pdf.score >= 0.5)).all()
    )
    test_pdf = predictions_pdf[
        predictions_pdf.is_test & predictions_pdf.is_income.notna()
    ]
    assert (
        0.88
        <= area_under_roc(test_pdf.is_income, test_pdf.score)
        == pytest.approx(model_report.area_under_roc, abs=0.002)
    )
    assert_reproduces(
        result_df,
        CreditScorer.load(model_report.model_path).score(statements(spark, large)),
        "txn_id",
        "score",
    )


def test_fraud_scores(spark, large, ledger):
    predictions_pdf = join_ground_truth(
        learning.learn_fraud_scores(spark, large), ledger
    )
    assert (
        predictions_pdf.target
        == predictions_pdf.risk_flag.isin(
            ["fraud_like", "unexplained inflow", "synthetic_loop"]
        )
    ).all()
    assert predictions_pdf.score.between(0, 1).all()
    assert (
        area_under_roc(
            predictions_pdf.target[predictions_pdf.is_test],
            predictions_pdf.score[predictions_pdf.is_test],
        )
        >= 0.85
    )


def test_source_types(spark, large, ledger, output):
    result_df = learning.learn_source_types(spark, large, output.folder)
    predictions_pdf = join_ground_truth(result_df, ledger)
    model_report = report(spark, output, "source_types")
    assert (
        len(predictions_pdf) == len(ledger)
        and predictions_pdf.predicted.isin(SOURCE_TYPES).all()
        and predictions_pdf.confidence.between(0, 1).all()
    )
    test_pdf = predictions_pdf[
        predictions_pdf.is_test & predictions_pdf.source_type.isin(SOURCE_TYPES)
    ]
    assert (
        0.9
        <= (test_pdf.predicted == test_pdf.source_type).mean()
        == pytest.approx(model_report.accuracy)
    )
    loaded_model = SourceTypeClassifier.load(model_report.model_path)
    assert_reproduces(
        result_df, loaded_model.predict(statements(spark, large)), "txn_id", "predicted"
    )


def test_merchants(spark, large, ledger, output):
    result_df = learning.learn_merchants(spark, large, output.folder)
    predictions_pdf = join_ground_truth(result_df, ledger)
    assert len(predictions_pdf) == (ledger.source_type == "pos").sum()
    for label_col, prediction_col in (
        ("merchant_name", "predicted_merchant"),
        ("mcc", "predicted_mcc"),
    ):
        test_pdf = predictions_pdf[
            predictions_pdf.is_test & predictions_pdf[label_col].notna()
        ]
        assert (test_pdf[prediction_col] == test_pdf[label_col]).mean() >= 0.8
        assert set(predictions_pdf[prediction_col].dropna()) <= set(
            predictions_pdf[label_col][~predictions_pdf.is_test]
        )
    loaded_model = MerchantClassifier.load(
        report(spark, output, "merchants").model_path
    )
    assert_reproduces(
        result_df,
        loaded_model.predict(statements(spark, large)),
        "txn_id",
        "predicted_merchant",
    )


def test_payment_distress(spark, large, ledger, output):
    result_df = learning.learn_payment_distress(spark, large, output.folder)
    users_pdf = result_df.toArrow().to_pandas()
    future_pdf = ledger[
        ledger.timestamp.between(at("05-01"), at("07-01"), inclusive="left")
    ]
    assert set(users_pdf.user_id[users_pdf.target]) == set(
        future_pdf.user_id[future_pdf.risk_flag.isin(["bounced_dd", "overdraft_fee"])]
    )
    assert (
        len(users_pdf) == ledger.user_id.nunique()
        and users_pdf.score.between(0, 1).all()
    )
    assert (
        area_under_roc(
            users_pdf.target[users_pdf.is_test], users_pdf.score[users_pdf.is_test]
        )
        >= 0.72
    )

    model_path = report(spark, output, "payment_distress").model_path
    rescored_df = learning.learn_payment_distress(
        spark, large, output.folder, model_dir=model_path
    )
    assert_reproduces(result_df, rescored_df, "user_id", "score")
    assert report(spark, output, "payment_distress").model_path == model_path


def test_income_forecast(spark, large, ledger, output):
    result_df = learning.learn_income_forecast(spark, large, output.folder)
    users_pdf = (
        result_df.toArrow()
        .to_pandas()
        .astype({"may_income": float, "june_income": float})
    )
    assert (
        len(users_pdf) == ledger.user_id.nunique()
        and np.isfinite(users_pdf.forecast).all()
        and (users_pdf.forecast >= 0).all()
    )
    test_pdf = users_pdf[users_pdf.is_test]
    assert (test_pdf.forecast - test_pdf.june_income).abs().mean() <= 0.95 * (
        test_pdf.may_income - test_pdf.june_income
    ).abs().mean()

    loaded_model = outlook.IncomeForecaster.load(
        report(spark, output, "income_forecast").model_path
    )
    features_df = outlook.forecast_features(
        Tables(spark, large).read("ledger"), at("06-01").date()
    )
    assert_reproduces(
        result_df, loaded_model.predict(features_df), "user_id", "forecast"
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_explain_at_least_90_percent_of_variance(
    spark, data_dir, output, scale
):
    users_pdf = (
        learning.learn_earner_segments(spark, str(data_dir / scale), output.folder)
        .toArrow()
        .to_pandas()
    )
    shares_pdf = users_pdf[list(SHARE_COLUMNS)]
    assert (
        np.allclose(shares_pdf.sum(axis=1), 1) and users_pdf.segment.between(0, 7).all()
    )
    within_cluster_sse = (
        ((shares_pdf - shares_pdf.groupby(users_pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        within_cluster_sse
        <= 0.1 * ((shares_pdf - shares_pdf.mean()) ** 2).to_numpy().sum()
    )
    segment_sizes = collect_tuples(
        VersionedTable(spark, output.report("earner_segments")).read(),
        "segment",
        "users",
    )
    assert dict(segment_sizes) == users_pdf.segment.value_counts().to_dict()


def falsify_test_labels(row):
    corrupted_labels = {
        "is_income": not row["is_income"],
        "risk_flag": "fraud_like",
        "merchant_name": "Wrong",
        "mcc": "0000",
    }
    corrupted_labels["source_type"] = "pos" if row["source_type"] == "pos" else "govt"
    return row | corrupted_labels if row["user_id"][-1] in "89" else row


def make_future_test_data_corruptor(cutoff):
    def corrupt_row(row):
        is_future_test_row = row["user_id"][-1] in "89" and (
            row["timestamp"] is None or row["timestamp"] >= at(cutoff)
        )
        return (
            row | {"risk_flag": "bounced_dd", "is_income": True, "amount": 777}
            if is_future_test_row
            else row
        )

    return corrupt_row


@pytest.mark.parametrize(
    ("job", "falsify", "columns"),
    [
        (learning.learn_income_detection, falsify_test_labels, ("txn_id", "score")),
        (learning.learn_fraud_scores, falsify_test_labels, ("txn_id", "score")),
        (
            learning.learn_source_types,
            falsify_test_labels,
            ("txn_id", "predicted", "confidence"),
        ),
        (
            learning.learn_merchants,
            falsify_test_labels,
            ("txn_id", "predicted_merchant", "predicted_mcc"),
        ),
        (
            learning.learn_payment_distress,
            make_future_test_data_corruptor("05-01"),
            ("user_id", "score"),
        ),
        (
            learning.learn_income_forecast,
            make_future_test_data_corruptor("06-01"),
            ("user_id", "forecast"),
        ),
    ],
)
def test_held_out_data_does_not_leak_into_predictions(
    spark, data_dir, tmp_path, job, falsify, columns
):
    source_dir, predictions = data_dir / "sf0.001", []
    for variant, transform in (("true", dict), ("false", falsify)):
        write_table(
            tmp_path / variant,
            "opening_balances",
            read_table(source_dir, "opening_balances"),
        )
        write_table(
            tmp_path / variant,
            "ledger",
            [transform(row) for row in read_table(source_dir, "ledger")],
        )
        predictions.append(
            collect_tuples(job(spark, str(tmp_path / variant)), *columns)
        )
    assert predictions[0] == predictions[1]


def test_injected_anomalies_rank_highest_with_expected_reasons(spark, either_route):
    normal_txns = [
        make_txn(
            i,
            f"01-{i % 28 + 1:02d} 12:30",
            -20 - i % 7,
            description_raw="POS CORNERSHOP",
        )
        for i in range(60)
    ]
    anomalous_txns = [
        make_txn(101, "02-01 12:30", -2_000, description_raw="POS CORNERSHOP"),
        make_txn(102, "02-02 12:30", -23, description_raw="POS JEWELLER"),
        make_txn(103, "02-03 03:00", -23, description_raw="POS CORNERSHOP"),
    ]
    null_or_zero_txns = [
        make_txn(200, None, None, user_id="u2"),
        make_txn(201, "01-01", 0, user_id="u3"),
    ]
    scored_rows = collect_dicts(
        score_anomalies(
            make_df(spark, "ledger", normal_txns + anomalous_txns + null_or_zero_txns)
        )
    )
    assert len(scored_rows) == 65 and all(row["score"] >= 0 for row in scored_rows)
    top_reasons = {
        row["txn_id"]: row["reason"]
        for row in scored_rows
        if row["user_id"] == "u1" and row["user_rank"] <= 3
    }
    assert top_reasons == {101: "amount", 102: "party", 103: "timing"}
