"""Time series operators for readings.

All operators work on daily values. However many rows a logger writes, they are pre-aggregated to one per day
before the shuffle, so each instrument's windows and arrays are bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from phreatic.operators.catalog import CODE_COLUMN
from phreatic.operators.skew import skew_safe_join
from phreatic.session import parallelism

DATE_COLUMN = "dt_inspecao"
VALUE_COLUMN = "qt_leitura"

# Scales the median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826


def aggregate_daily_values(measurements: DataFrame) -> DataFrame:
    """Return the maximum reading per instrument code and date, which is the value the catalog publishes."""
    non_null = measurements.filter(
        f"{CODE_COLUMN} IS NOT NULL AND {DATE_COLUMN} IS NOT NULL AND {VALUE_COLUMN} IS NOT NULL"
    )
    return non_null.groupBy(CODE_COLUMN, DATE_COLUMN).agg(
        F.max(VALUE_COLUMN).alias(VALUE_COLUMN)
    )


def instrument_date_window() -> WindowSpec:
    """Return a window partitioned by instrument code and ordered by date."""
    return Window.partitionBy(CODE_COLUMN).orderBy(DATE_COLUMN)


def collect_series(daily: DataFrame, min_days: int = 1) -> DataFrame:
    """Return ``n_days`` and the arrays ``days`` and ``values`` for each code with at least ``min_days`` values.

    Days are counted from 1970-01-01 and sorted ascending. Fitting a series is expensive relative to its size,
    so the partition count is set explicitly instead of being left to adaptive coalescing.
    """
    point = F.struct(
        F.unix_date(DATE_COLUMN).alias("day"), F.col(VALUE_COLUMN).alias("value")
    )
    return (
        daily.repartition(parallelism(daily.sparkSession), CODE_COLUMN)
        .groupBy(CODE_COLUMN)
        .agg(
            F.count("*").alias("n_days"),
            F.sort_array(F.collect_list(point)).alias("points"),
        )
        .filter(F.col("n_days") >= min_days)
        .selectExpr(
            CODE_COLUMN, "n_days", "points.day AS days", "points.value AS values"
        )
    )


def with_changes(daily: DataFrame, lookback_days: int) -> DataFrame:
    """Add the change per day since the previous value, and the min and max over the preceding ``lookback_days``."""
    window = Window.partitionBy(CODE_COLUMN).orderBy("day_no")
    lookback_window = window.rangeBetween(-lookback_days, -1)
    previous_date = F.lag(DATE_COLUMN).over(window)
    columns = {
        "previous_date": previous_date,
        "change_per_day": (F.col(VALUE_COLUMN) - F.lag(VALUE_COLUMN).over(window))
        / F.datediff(DATE_COLUMN, previous_date),
        "prior_min": F.min(VALUE_COLUMN).over(lookback_window),
        "prior_max": F.max(VALUE_COLUMN).over(lookback_window),
    }
    return (
        daily.withColumn("day_no", F.unix_date(DATE_COLUMN))
        .withColumns(columns)
        .drop("day_no")
    )


def with_robust_scores(daily: DataFrame, min_days: int) -> DataFrame:
    """Add each value's robust z-score, based on its code's median and median absolute deviation (MAD).

    Codes with fewer than ``min_days`` values are dropped, and ``score`` is null where the MAD is 0.
    """
    code_window = Window.partitionBy(CODE_COLUMN)
    deviation = F.col(VALUE_COLUMN) - F.col("median_reading")
    return (
        daily.withColumns(
            {
                "n_days": F.count("*").over(code_window),
                "median_reading": F.median(VALUE_COLUMN).over(code_window),
            }
        )
        .filter(F.col("n_days") >= min_days)
        .withColumn("mad", F.median(F.abs(deviation)).over(code_window))
        .withColumn("score", F.try_divide(deviation, MAD_TO_SIGMA * F.col("mad")))
        .drop("n_days")
    )


def find_constant_runs(daily: DataFrame) -> DataFrame:
    """Return maximal runs of identical consecutive values. ``is_ongoing`` flags the last run of each series."""
    boundary_flags = {
        "opens": F.col(VALUE_COLUMN)
        != F.lag(VALUE_COLUMN).over(instrument_date_window()),
        "is_last": F.lead(DATE_COLUMN).over(instrument_date_window()).isNull(),
    }
    return (
        daily.withColumns(boundary_flags)
        .withColumn("run_no", F.count_if("opens").over(instrument_date_window()))
        .groupBy(CODE_COLUMN, "run_no")
        .agg(
            F.min(DATE_COLUMN).alias("first_date"),
            F.max(DATE_COLUMN).alias("last_date"),
            F.count("*").alias("n_days"),
            F.max(VALUE_COLUMN).alias(VALUE_COLUMN),
            F.bool_or("is_last").alias("is_ongoing"),
        )
        .drop("run_no")
    )


def resample_monthly(daily: DataFrame, max_gap_days: int) -> DataFrame:
    """Resample to the first of each month, interpolating linearly across gaps of up to ``max_gap_days``."""
    day = F.col(DATE_COLUMN)
    value = F.col(VALUE_COLUMN)
    gap_days = F.col("span")
    deltas_to_next = {
        "span": F.datediff(F.lead(DATE_COLUMN).over(instrument_date_window()), day),
        "rise": F.lead(VALUE_COLUMN).over(instrument_date_window()) - value,
    }
    covered_until = F.when(
        gap_days <= max_gap_days, F.date_add(day, gap_days - 1)
    ).otherwise(day)
    month = F.trunc(day, "month")
    n_months = F.months_between(F.trunc(covered_until, "month"), month).cast("int")
    elapsed_days = F.datediff("month_start", day)
    return (
        daily.withColumns(deltas_to_next)
        .withColumn("months_on", F.explode(F.sequence(F.lit(0), n_months)))
        .withColumn("month_start", F.add_months(month, "months_on"))
        .filter(elapsed_days >= 0)
        .select(
            CODE_COLUMN,
            "month_start",
            F.when(elapsed_days == 0, value)
            .otherwise(value + F.col("rise") * elapsed_days / gap_days)
            .alias("reading_level"),
            (elapsed_days > 0).alias("interpolated"),
        )
    )


def compute_quartiles(daily: DataFrame, min_days: int) -> DataFrame:
    """Return the nearest-rank quartiles ``q1`` and ``q3`` for each code with at least ``min_days`` values."""
    return (
        daily.groupBy(CODE_COLUMN)
        .agg(
            F.count("*").alias("n"),
            F.sort_array(F.collect_list(VALUE_COLUMN)).alias("ranked"),
        )
        .filter(F.col("n") >= min_days)
        .selectExpr(
            CODE_COLUMN,
            "ranked[int(ceil(n / 4)) - 1] AS q1",
            "ranked[int(ceil(3 * n / 4)) - 1] AS q3",
        )
    )


def join_previous_value(df: DataFrame, daily: DataFrame, date_col: str) -> DataFrame:
    """As-of join: add ``previous_date`` and ``previous_reading``, the code's last value strictly before ``date_col``.

    The window runs only on the distinct (code, date) pairs; the result is then joined back to ``df``.
    """
    lookup_keys = df.select(CODE_COLUMN, F.col(date_col).alias(DATE_COLUMN)).distinct()
    as_of_window = Window.partitionBy(CODE_COLUMN).orderBy(
        DATE_COLUMN, F.asc_nulls_first(VALUE_COLUMN)
    )
    observation = F.when(
        F.col(VALUE_COLUMN).isNotNull(), F.struct(DATE_COLUMN, VALUE_COLUMN)
    )
    previous_values = (
        lookup_keys.unionByName(daily, allowMissingColumns=True)
        .withColumn(
            "previous", F.last(observation, ignorenulls=True).over(as_of_window)
        )
        .filter(F.col(VALUE_COLUMN).isNull())
        .select(CODE_COLUMN, DATE_COLUMN, "previous.*")
        .toDF(CODE_COLUMN, date_col, "previous_date", "previous_reading")
    )
    return skew_safe_join(df, previous_values, [CODE_COLUMN, date_col])
