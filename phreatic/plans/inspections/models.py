"""Statistical and machine learning models of instrument readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions import fits
from phreatic.operators.catalog import CODE_COLUMN, DEFAULT_TYPE_GROUP
from phreatic.operators.learning import (
    assign_clusters,
    fit_per_row,
    predict_leave_one_out,
)
from phreatic.operators.series import (
    DATE_COLUMN,
    VALUE_COLUMN,
    collect_series,
    instrument_date_window,
)
from phreatic.plans.inputs import read_daily_values, read_register
from phreatic.storage.scratch import stage

_SERIES = ("days", "values")

# Readings are recorded at this precision, so feature scaling is linear rather than logarithmic below it.
_RESOLUTION = 0.01


def reading_normal_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each instrument's normal range by iterative 3-sigma clipping of its daily values."""
    result_schema = "n_rounds int, n_kept bigint, n_dropped bigint, band_low double, band_mean double, band_high double"
    series = collect_series(read_daily_values(spark, data_dir))
    return fit_per_row(series, fits.clipped_band, ["values"], result_schema).drop(
        "n_days", *_SERIES
    )


def reading_trend(
    spark: SparkSession, data_dir: str, *, min_days: int = 10
) -> DataFrame:
    """Estimate each instrument's annual trend with the Theil-Sen slope, which is robust to mistyped readings.

    ``kendall_s`` is the Mann-Kendall S statistic: the number of increasing pairs minus decreasing pairs.
    """
    series = collect_series(read_daily_values(spark, data_dir), min_days)
    return fit_per_row(
        series, fits.median_trend, _SERIES, "slope_per_year double, kendall_s bigint"
    ).drop(*_SERIES)


def seasonal_level_model(
    spark: SparkSession, data_dir: str, *, min_days: int = 24
) -> DataFrame:
    """Fit a level, trend and annual seasonality per instrument, minimizing mean absolute error.

    With t in years since 2020, the model is ``intercept + slope*t + sin_coef*sin(2*pi*t) + cos_coef*cos(2*pi*t)``.
    """
    result_schema = "intercept double, slope double, sin_coef double, cos_coef double, mean_abs_error double"
    series = collect_series(read_daily_values(spark, data_dir), min_days)
    return fit_per_row(series, fits.seasonal_fit, _SERIES, result_schema).drop(*_SERIES)


def next_reading_forecast(
    spark: SparkSession, data_dir: str, *, min_days: int = 24
) -> DataFrame:
    """Backtest a forecast of each instrument's latest daily value, to assess its use for warning field crews.

    ``baseline`` is the naive forecast (the previous value). The ``actual`` value is held out from training.
    """
    backtest_series = collect_series(
        read_daily_values(spark, data_dir), min_days
    ).selectExpr(
        CODE_COLUMN,
        "element_at(days, -1) AS target_day",
        "date_from_unix_date(element_at(days, -1)) AS target_date",
        "n_days - 1 AS n_train",
        "element_at(values, -1) AS actual",
        "element_at(values, -2) AS baseline",
        "slice(days, 1, n_days - 1) AS days",
        "slice(values, 1, n_days - 1) AS values",
    )
    input_columns = [*_SERIES, "target_day"]
    return fit_per_row(
        backtest_series, fits.forecast, input_columns, "predicted double"
    ).drop(*input_columns)


def instrument_type_prediction(
    spark: SparkSession, data_dir: str, *, min_days: int = 10, min_known: int = 10
) -> DataFrame:
    """Predict each instrument's type from its readings, to impute missing types and detect mislabeled ones.

    The features are the median level, the interquartile range and the median absolute change between
    inspections. Predictions are leave-one-out, so an instrument's own label never affects its prediction.
    With fewer than ``min_known`` labeled instruments, all predictions are null.
    """
    known_type = F.nullif(F.upper("type_group"), F.lit(DEFAULT_TYPE_GROUP)).alias(
        "known_type"
    )
    features = (
        read_daily_values(spark, data_dir)
        .withColumn(
            "step",
            F.abs(
                F.col(VALUE_COLUMN) - F.lag(VALUE_COLUMN).over(instrument_date_window())
            ),
        )
        .groupBy(CODE_COLUMN)
        .agg(
            F.count("*").alias("n_days"),
            F.percentile(VALUE_COLUMN, [0.25, 0.5, 0.75]).alias("q"),
            F.median("step").alias("step"),
        )
        .filter(F.col("n_days") >= min_days)
        .selectExpr(CODE_COLUMN, "q[1] AS level", "q[2] - q[0] AS spread", "step")
    )
    feature_columns = features.columns[1:]
    scaled = features.withColumns(
        {name: F.asinh(F.col(name) / _RESOLUTION) for name in feature_columns}
    )
    examples = stage(
        scaled.join(
            read_register(spark, data_dir).select(CODE_COLUMN, known_type), CODE_COLUMN
        ),
        "examples",
    )
    has_enough_labels = examples.filter("known_type IS NOT NULL").count() >= min_known
    predictions = predict_leave_one_out(
        examples.filter(F.lit(has_enough_labels)),
        CODE_COLUMN,
        feature_columns,
        "known_type",
    )
    return examples.join(predictions, CODE_COLUMN, "left").selectExpr(
        CODE_COLUMN, "known_type", "prediction AS predicted_type", "confidence"
    )


def seasonal_profile_clusters(
    spark: SparkSession, data_dir: str, *, n_clusters: int = 4
) -> DataFrame:
    """Cluster instruments by seasonal profile, to find those with similar annual cycles.

    A profile is the vector of twelve monthly medians, mean-centered and L2-normalized. Instruments with a
    missing month or a constant profile are excluded.
    """
    profiles = (
        read_daily_values(spark, data_dir)
        .repartition(CODE_COLUMN)
        .groupBy(CODE_COLUMN, F.month(DATE_COLUMN).alias("month"))
        .agg(F.count("*").alias("n"), F.median(VALUE_COLUMN).alias("level"))
        .groupBy(CODE_COLUMN)
        .agg(
            F.sum("n").alias("n_days"),
            F.expr("sort_array(collect_list(struct(month, level))).level AS levels"),
        )
        .filter("size(levels) = 12 AND array_min(levels) < array_max(levels)")
        .selectExpr(
            "*", "aggregate(levels, 0D, (total, level) -> total + level) / 12 AS mean"
        )
        .selectExpr(
            "*",
            "aggregate(levels, 0D, (length, level) -> hypot(length, level - mean)) AS length",
        )
        .selectExpr(
            CODE_COLUMN,
            "n_days",
            "transform(levels, level -> (level - mean) / length) AS profile",
        )
    )
    return assign_clusters(stage(profiles, "profiles"), "profile", n_clusters).drop(
        "profile"
    )
