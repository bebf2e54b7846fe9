"""Registry of all jobs by name, used by the CLI and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from gridtally.plans import (
    baselines,
    classification,
    demand,
    features,
    forecasting,
    households,
    loading,
    outlook,
    preparation,
    profiles,
    quality,
    readings,
    regression,
    runs,
    weather,
)
from gridtally.streaming import demand as live_demand
from gridtally.streaming import readings as live_readings

_JOBS = (
    features.daily_features,
    features.enriched_readings,
    features.tier_dataset,
    demand.daily_demand,
    demand.daily_demand_approx,
    demand.ramp_up_ends,
    demand.group_demand,
    demand.tariff_demand,
    demand.segment_demand_wide,
    demand.segment_trends,
    profiles.demand_summary,
    profiles.demand_histogram,
    profiles.demand_box_stats,
    profiles.seasonality_profiles,
    profiles.household_group_counts,
    profiles.group_profile,
    profiles.tariff_profile,
    profiles.holiday_profile,
    weather.weather_daily_mean,
    weather.demand_with_weather,
    weather.weather_missing_shares,
    weather.weather_correlation,
    weather.temperature_by_group,
    weather.group_temperature_slopes,
    readings.reading_box_stats,
    readings.reading_outliers,
    readings.reading_tiers,
    readings.reading_quartiles_approx,
    readings.tier_thresholds_approx,
    households.household_rolling_mean,
    households.household_summary,
    households.household_monthly_profile,
    households.household_weather_correlation,
    households.household_linear_fits,
    households.household_ramp_up,
    quality.input_checks,
    quality.input_profile,
    quality.duplicate_key_report,
    quality.household_coverage,
    loading.load_source_folder,
    loading.ingest_reading_files,
    loading.reading_file_audit,
    loading.merge_reading_files,
    loading.daily_demand_incremental,
    loading.metrics_log_upsert,
    preparation.reading_label_encoding,
    preparation.reading_random_split,
    preparation.reading_standard_scaling,
    preparation.household_minmax_scaling,
    preparation.household_lookback_windows,
    preparation.group_horizon_windows,
    preparation.multivariate_windows,
    baselines.forecast_baseline_residuals,
    baselines.household_baseline_metrics,
    baselines.tier_confusion_matrix,
    baselines.tier_classification_report,
    regression.linear_fit,
    regression.ridge_fit,
    regression.lasso_fit,
    regression.forest_regression,
    regression.boosted_regression,
    regression.kernel_regression,
    regression.network_regression,
    regression.knn_regression,
    regression.regressor_comparison,
    classification.tier_classifier_export,
    classification.tier_classifier_report,
    classification.tier_training_history,
    classification.household_tier_classifier,
    forecasting.forecast_next_day,
    forecasting.forecast_multivariate,
    forecasting.forecast_three_days_export,
    forecasting.forecast_residuals,
    forecasting.forecast_comparison,
    forecasting.household_forecast,
    forecasting.forecast_backtest,
    forecasting.saved_model_scoring,
    forecasting.train_household_model,
    forecasting.forecast_from_saved_model,
    forecasting.forecast_training_history,
    forecasting.similar_window_forecast,
    outlook.demand_outlook,
    outlook.demand_from_saved_models,
    outlook.tier_outlook,
    outlook.tiers_from_saved_model,
    outlook.saved_regressor_predictions,
    outlook.predict_with_saved_regressor,
    runs.model_suite_run,
    runs.full_analysis_run,
    live_demand.stream_daily_demand,
    live_demand.stream_reading_files,
    live_demand.stream_high_tier_alerts,
    live_readings.stream_enriched_readings,
    live_readings.stream_model_scoring,
    live_readings.stream_quality_monitor,
    live_readings.stream_household_lookback,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}
