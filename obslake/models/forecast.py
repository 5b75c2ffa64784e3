"""Short-term hourly temperature forecasts per city."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    isnull,
    lit,
    radians,
    sin,
    timestamp_seconds,
    when,
)

from obslake.functions.instants import HOUR, period_number, period_start
from obslake.functions.numbers import clamp, finite_or_null
from obslake.models.daily_cycle import day_angle, fit_daily_cycles
from obslake.models.training import (
    holdout_cutoff,
    mean_absolute_errors,
    plausible_or_null,
)
from obslake.operators.moments import fit_least_squares
from obslake.sources.scratch import materialize

# Maximum plausible temperature change within hours. Larger changes are clamped so bad readings cannot skew the fit.
_MAX_CHANGE = 15.0


def forecast_temperatures(readings: DataFrame, hours_ahead: int = 6) -> DataFrame:
    """Return (city_id, target_hour, origin_c, actual_c, forecast_c) for the holdout hours, training on earlier ones.

    The forecast is the temperature at the forecast origin plus a predicted change. That change is linear in the change
    expected from the city's daily cycle and in the origin's residual from that cycle. Cities without a fitted cycle
    fall back to local solar time features.
    """
    hourly = readings.where(col("temp_celsius").isNotNull()).groupBy(
        "city_id", period_number("reading_timestamp", HOUR).alias("hour")
    )
    hourly = hourly.agg(
        avg("temp_celsius").alias("temp_celsius"),
        F.max(finite_or_null("longitude")).alias("longitude"),
    )
    # With one row per hour, each city's window partition is bounded by the time span of the data.
    origin_window = (
        Window.partitionBy("city_id")
        .orderBy("hour")
        .rangeBetween(-hours_ahead, -hours_ahead)
    )
    hourly = materialize(
        hourly.select(
            "city_id",
            timestamp_seconds(col("hour") * HOUR).alias("reading_timestamp"),
            timestamp_seconds((col("hour") - hours_ahead) * HOUR).alias("origin_hour"),
            "temp_celsius",
            F.max("temp_celsius").over(origin_window).alias("origin_c"),
            F.max("longitude").over(origin_window).alias("longitude"),
        )
    )
    is_holdout = col("reading_timestamp") >= period_start(
        holdout_cutoff(readings), HOUR
    )
    cycles = fit_daily_cycles(
        hourly.where(~is_holdout & plausible_or_null("temp_celsius").isNotNull()),
        min_hours=12,
    )

    def evaluate_cycle(ts_col: str) -> Column:
        return (
            col("level_c")
            + col("sin_c") * sin(day_angle(ts_col))
            + col("cos_c") * cos(day_angle(ts_col))
        )

    def clamp_change(change: Column) -> Column:
        return clamp(change, -_MAX_CHANGE, _MAX_CHANGE)

    pairs = hourly.where(col("origin_c").isNotNull()).join(
        materialize(cycles), "city_id", "left"
    )
    pairs = pairs.withColumns(
        {
            "usual_origin": evaluate_cycle("origin_hour"),
            "usual_target": evaluate_cycle("reading_timestamp"),
        }
    )
    pairs = pairs.withColumn(
        "stray", clamp_change(finite_or_null("origin_c") - col("usual_origin"))
    )
    solar_time = when(
        isnull("level_c"), day_angle("origin_hour") + radians("longitude")
    )
    features = {
        "usual_change": clamp_change(col("usual_target") - col("usual_origin")),
        "stray": col("stray"),
        "solar_sin": sin(solar_time),
        "solar_cos": cos(solar_time),
    }
    base = coalesce(
        col("usual_origin") + col("stray"),
        finite_or_null("origin_c"),
        "usual_origin",
        lit(0.0),
    )
    imputed_features = {
        name: coalesce(value, lit(0.0)) for name, value in features.items()
    }
    pairs = pairs.withColumns({"base": base} | imputed_features)

    train_df = pairs.where(~is_holdout).withColumn(
        "change", clamp_change(plausible_or_null("temp_celsius") - col("base"))
    )
    predicted_change = fit_least_squares(
        train_df.dropna(subset=["change"]), list(features), "change"
    )
    return pairs.where(is_holdout).select(
        "city_id",
        col("reading_timestamp").alias("target_hour"),
        "origin_c",
        col("temp_celsius").alias("actual_c"),
        (col("base") + predicted_change).alias("forecast_c"),
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the MAE of the forecast and of a persistence (no change) baseline."""
    return mean_absolute_errors(forecasts, "actual_c", "forecast_c", "origin_c")
