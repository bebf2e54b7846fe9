"""Classify days as Low, Normal or High from calendar and weather features known in advance."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.domain import (
    DEMAND_COLUMN,
    ACORN_GROUPS,
    SEASONS,
    TIER_WEATHER_FEATURES,
    TIERS,
)
from gridtally.errors import NoTrainingDataError
from gridtally.functions.calendar import calendar_columns
from gridtally.functions.expressions import create_literal_df, aliased_exprs
from gridtally.functions.labels import index_to_label, argmax, label_to_index
from gridtally.models.network import (
    Network,
    NetworkModel,
    TrainingConfig,
    train_network,
)
from gridtally.models.stopping import EarlyStopping, best_epoch
from gridtally.operators.enrich import aggregate_daily_weather, with_holiday_flag
from gridtally.operators.evaluation import classification_report, confusion_matrix
from gridtally.operators.scaling import Standardizer
from gridtally.operators.splits import draw, hash_split, ranked_split
from gridtally.plans.baselines import compute_household_tiers
from gridtally.plans.features import build_tier_dataset
from gridtally.sources.inputs import Inputs
from gridtally.sources.outputs import Outputs
from gridtally.sources.scratch import materialize

# Energy and its percentile are excluded to avoid target leakage.
TIER_FEATURES = (
    "group_code",
    "month",
    "day_of_week",
    "season_code",
    "holiday",
    *TIER_WEATHER_FEATURES,
    "num_active_households",
)

TIER_NETWORK = Network((len(TIER_FEATURES), 64, 32, len(TIERS)))
TIER_TRAINING = TrainingConfig(
    EarlyStopping(max_epochs=100, patience=15),
    learning_rate=0.01,
    passes=8,
    dropout=0.3,
)


def with_tier_features(dataset: DataFrame) -> DataFrame:
    """Add the classifier's encoded features to a DataFrame with the tier dataset's schema."""
    return dataset.select(
        "*",
        label_to_index("acorn_grouped", sorted(ACORN_GROUPS)).alias("group_code"),
        *calendar_columns("season_code"),
        *aliased_exprs(holiday="int(is_holiday)"),
    )


def _train_on_groups(
    dataset: DataFrame,
) -> tuple[DataFrame, NetworkModel, list[dict[str, float]]]:
    return train_tier_classifier(with_tier_features(dataset))


def train_tier_classifier(
    features_df: DataFrame,
) -> tuple[DataFrame, NetworkModel, list[dict[str, float]]]:
    """Train the classifier and return the split dataset, best model and training history.

    During training, the 20% test split is used only for early stopping.
    """
    key_cols = ["day", "acorn_grouped", *TIER_WEATHER_FEATURES]
    split_df = materialize(ranked_split(features_df, key_cols))
    scaler = Standardizer.fit(split_df.filter("split = 'train'"), TIER_FEATURES)
    samples = split_df.selectExpr(
        f"{scaler.vector(TIER_FEATURES)} AS inputs",
        "consumption_level AS target",
        "1 AS weight",
        "split = 'test' AS validates",
        f"{draw(key_cols)} AS draw",
    )
    parameters, history = train_network(samples, TIER_NETWORK, TIER_TRAINING)
    model = NetworkModel(TIER_FEATURES, scaler, TIER_NETWORK.sizes, parameters.tolist())
    return split_df, model, history


def classify_group_days(dataset: DataFrame, outputs: Outputs) -> DataFrame:
    """Train on and score the tier dataset, writing the :func:`tier_classifier_export` outputs."""
    label_col = "consumption_level"
    prediction_col = "predicted_consumption_level"
    split_df, model, history = _train_on_groups(dataset)
    predictions = materialize(
        model.transform(split_df).select(
            "day",
            "acorn_grouped",
            DEMAND_COLUMN,
            "season",
            label_col,
            F.col("prediction").alias(prediction_col),
            index_to_label(label_col, TIERS).alias("actual_tier"),
            index_to_label("prediction", TIERS).alias("predicted_tier"),
            "split",
        )
    )
    outputs.documents("tier_classifier").add(model.to_document())
    outputs.documents("tier_classifier_history").add(history)
    test_df = predictions.filter("split = 'test'")
    for name, report_fn in (
        ("confusion", confusion_matrix),
        ("scores", classification_report),
    ):
        rows = report_fn(test_df, label_col, prediction_col).collect()
        outputs.report(f"tier_classifier_{name}", [row.asDict() for row in rows])
    sorted_df = predictions.drop("split").sortWithinPartitions("day", "acorn_grouped")
    outputs.csv("tier_classifier_export").replace(sorted_df)
    return predictions


def tier_classifier_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the peak-risk classifier on the tier dataset, and export every row's prediction.

    A network with 64 and 32 hidden units is trained on a random 80% of the rows. The best epoch's
    model, the training history, and the test confusion matrix and metrics are saved alongside the
    dashboard CSV, ``tier_classifier_export``, which has every column except ``split``.
    """
    dataset = build_tier_dataset(Inputs(spark, input_dir))
    return classify_group_days(dataset, Outputs(spark, output_dir))


def tier_classifier_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return precision, recall, F1 and accuracy of the peak-risk classifier on the test split.

    The same split is used to select the best epoch, so the metrics are slightly optimistic.
    """
    split_df, model, _ = _train_on_groups(build_tier_dataset(Inputs(spark, input_dir)))
    predictions = model.transform(split_df.filter("split = 'test'"))
    return classification_report(predictions, "consumption_level", "prediction")


def tier_training_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the loss and accuracy curves of the peak-risk classifier, one row per epoch.

    Training stops after 100 epochs, or after 15 with no improvement in validation loss. The model
    from the best epoch, rather than the last, is saved as ``tier_classifier``.
    """
    _, model, history = _train_on_groups(build_tier_dataset(Inputs(spark, input_dir)))
    Outputs(spark, output_dir).documents("tier_classifier").add(model.to_document())
    metrics = ("train_loss", "validation_loss", "train_accuracy", "validation_accuracy")
    col_types = {
        "n_train": "bigint",
        "n_validation": "bigint",
        **dict.fromkeys(metrics, "double"),
    }
    best_index = best_epoch([epoch["validation_loss"] for epoch in history])
    rows = [
        (index + 1, *(epoch[name] for name in col_types), index == best_index)
        for index, epoch in enumerate(history)
    ]
    return create_literal_df(
        spark, {"round_no": "int", **col_types, "is_best": "boolean"}, rows
    )


def _build_day_feature_vectors(inputs: Inputs) -> DataFrame:
    """Build a ``features`` vector for every day with complete weather data.

    Tiers are relative to the season, so the vector includes temperature-season interaction terms.
    """
    days = with_holiday_flag(
        aggregate_daily_weather(inputs.weather, TIER_WEATHER_FEATURES).dropna(),
        inputs.holidays,
    )
    feature_exprs = [
        *TIER_WEATHER_FEATURES,
        "double(is_holiday)",
        *(f"double(month = {month})" for month in range(1, 13)),
        *(f"double(day_of_week = {weekday})" for weekday in range(7)),
        *(
            f"IF(season_no = {season}, temperature_high, 0)"
            for season in range(len(SEASONS))
        ),
    ]
    vector = array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    features_df = days.select(
        "*", *calendar_columns("month", "day_of_week", "season_no")
    )
    return features_df.select("day", vector.alias("features"))


def household_tier_classifier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the probabilities that each household-day is Low, Normal or High for that household.

    All features are day-level, so a multinomial logistic regression is fitted on one row per day
    and level, weighted by its training row count. The daily predictions are then joined back.
    """
    inputs = Inputs(spark, input_dir)
    tiers = materialize(
        hash_split(compute_household_tiers(inputs.readings), ["lclid", "day"])
    )
    features_df = materialize(_build_day_feature_vectors(inputs))
    level_counts = tiers.filter("split = 'train'").groupBy("day", "level").count()
    train_df = materialize(level_counts.join(features_df, "day"))
    if train_df.isEmpty():
        raise NoTrainingDataError(
            "No household day with complete weather is left to train on."
        )
    estimator = LogisticRegression(
        family="multinomial",
        labelCol="level",
        weightCol="count",
        regParam=1e-3,
        tol=1e-4,
    )
    # Declare all classes to get three probabilities even if a level is missing from training.
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(TIERS)}}
    scored_df = estimator.fit(train_df.withMetadata("level", label_metadata)).transform(
        features_df
    )
    predictions = scored_df.select(
        "day", vector_to_array("probability").alias("probabilities")
    )
    predictions = materialize(
        predictions.withColumn("predicted_level", argmax("probabilities"))
    )
    return tiers.join(predictions, "day").select(
        *tiers.columns, "probabilities", "predicted_level"
    )
