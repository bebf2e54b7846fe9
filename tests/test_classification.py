"""Test network gradients, early stopping and tier classifier accuracy on held-out rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridtally.domain import TIER_WEATHER_FEATURES, TIERS
from gridtally.models.network import Network, NetworkModel
from gridtally.models.stopping import EarlyStopping
from gridtally.plans import classification
from gridtally.plans.baselines_sql import HOUSEHOLD_TIERS
from gridtally.plans.features import build_tier_dataset
from gridtally.plans.features_sql import TIER_DATASET
from gridtally.plans.weather_sql import WEATHER_DAILY_MEAN
from gridtally.sources.inputs import Inputs
from gridtally.sources.outputs import Outputs
from tests.support import assert_same_rows, assert_early_stopping, run_sql


@pytest.mark.parametrize("outputs", [1, 3])
def test_gradient_matches_finite_differences(outputs):
    rng = np.random.default_rng(0)
    network = Network((4, 6, 5, outputs))
    parameters = rng.normal(size=len(network.initial_parameters(0))) / 2
    inputs = rng.normal(size=(9, 4))
    sample_weights = rng.random(9)
    target = rng.integers(0, 3, 9).astype(float)

    def loss(params: np.ndarray) -> float:
        return np.average(
            network.scores(params, inputs, target)[:, 1], weights=sample_weights
        )

    steps = np.eye(len(parameters)) * 1e-6
    expected = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6 for step in steps
    ]
    actual = network.gradient(parameters, inputs, target, sample_weights)
    np.testing.assert_allclose(actual, expected, atol=1e-6)


@given(st.lists(st.integers(0, 5), min_size=12, max_size=12), st.integers(1, 4))
def test_early_stopping_counts_epochs_without_strict_improvement(losses, patience):
    stopping = EarlyStopping(max_epochs=12, patience=patience)
    best_loss = math.inf
    wait_count = 0
    for epoch, loss in enumerate(losses, 1):
        best_loss, wait_count = (
            (loss, 0) if loss < best_loss else (best_loss, wait_count + 1)
        )
        should_stop = wait_count == patience or epoch == 12
        assert stopping.is_due(losses[:epoch]) == should_stop
        if should_stop:
            break


@pytest.fixture(scope="module")
def export(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tiers")
    return classification.tier_classifier_export(
        spark, sample_dir, output_dir
    ), Outputs(spark, output_dir)


def test_export_scores_every_row_and_beats_random_baseline(export, sample_dir):
    scored_df, outputs = export
    labelled_df = scored_df.select(scored_df.columns[:5])
    assert_same_rows(
        labelled_df, run_sql(TIER_DATASET, sample_dir).select(labelled_df.columns)
    )
    rows = scored_df.toPandas()
    test = rows[rows.split == "test"]
    assert len(test) == math.ceil(len(rows) / 5)
    assert list(rows.predicted_tier) == [
        TIERS[level] for level in rows.predicted_consumption_level
    ]
    accuracy = (test.actual_tier == test.predicted_tier).mean()
    assert accuracy > 0.45
    assert (
        outputs.documents("tier_classifier_scores").latest()[0]["accuracy"] == accuracy
    )
    confusion_cells = outputs.documents("tier_classifier_confusion").latest()
    assert sum(cell["count"] for cell in confusion_cells) == len(test)
    expected_df = scored_df.drop("split")
    assert_same_rows(
        outputs.csv("tier_classifier_export", dict(expected_df.dtypes)).read(),
        expected_df,
    )


def test_reloaded_classifier_reproduces_predictions(spark, export, sample_dir):
    scored_df, outputs = export
    model = NetworkModel.from_document(outputs.documents("tier_classifier").latest())
    features_df = classification.with_tier_features(
        build_tier_dataset(Inputs(spark, sample_dir))
    )
    assert_same_rows(
        model.transform(features_df).select("day", "acorn_grouped", "prediction"),
        scored_df.selectExpr(
            "day", "acorn_grouped", "predicted_consumption_level AS prediction"
        ),
    )


def test_report_precision_and_recall_match_exported_predictions(
    spark, export, sample_dir
):
    test = export[0].where("split = 'test'").toPandas()
    report = (
        classification.tier_classifier_report(spark, sample_dir)
        .toPandas()
        .set_index("label")
    )
    correct = test.actual_tier == test.predicted_tier
    for tier in TIERS:
        assert report.recall[tier] == pytest.approx(
            correct[test.actual_tier == tier].mean()
        )
        assert report.precision[tier] == pytest.approx(
            correct[test.predicted_tier == tier].mean()
        )


def test_training_history_is_reproducible_and_best_epoch_is_exported(
    spark, export, sample_dir
):
    scored_df, outputs = export
    history = classification.tier_training_history(spark, sample_dir).toPandas()
    assert_early_stopping(history, "validation_loss", limit=100, patience=15)
    saved_history = outputs.documents("tier_classifier_history").latest()
    np.testing.assert_allclose(
        history.train_loss, [epoch["train_loss"] for epoch in saved_history]
    )
    best_epoch = history[history.is_best].iloc[0]
    test = scored_df.where("split = 'test'").toPandas()
    assert best_epoch.validation_loss < math.log(3)
    assert (
        best_epoch.validation_accuracy
        == (test.actual_tier == test.predicted_tier).mean()
    )
    assert (best_epoch.n_validation, best_epoch.n_train) == (
        len(test),
        scored_df.count() - len(test),
    )


@pytest.mark.parametrize(
    ("tables", "least_accuracy"), [("sample_dir", 0.45), ("rough_dir", 1 / 3)]
)
def test_household_tiers_are_predicted_with_probabilities(
    request, spark, tables, least_accuracy
):
    input_dir = request.getfixturevalue(tables)
    scored = classification.household_tier_classifier(spark, input_dir).toArrow()
    expected_sql = f"""SELECT lclid, day, level
                   FROM ({HOUSEHOLD_TIERS}) JOIN ({WEATHER_DAILY_MEAN}) USING (day)
                   WHERE {" + ".join(TIER_WEATHER_FEATURES)} IS NOT NULL"""
    assert_same_rows(
        scored.select(["lclid", "day", "level"]), run_sql(expected_sql, input_dir)
    )
    rows = scored.to_pandas()
    probabilities = np.stack(rows.probabilities)
    assert probabilities.shape[1] == 3 and (probabilities >= 0).all()
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert list(rows.predicted_level) == list(probabilities.argmax(axis=1))
    test = rows[rows.split == "test"]
    assert 0.17 <= len(test) / len(rows) <= 0.23
    assert (test.level == test.predicted_level).mean() > least_accuracy
