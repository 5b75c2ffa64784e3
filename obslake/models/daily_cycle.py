"""Fit a sinusoid with a 24-hour period to each city's temperatures."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    cos,
    count,
    covar_pop,
    sin,
)

from obslake.functions.instants import DAY, MICROS, hour_of_day, micros_of_day
from obslake.functions.numbers import bit_mask


def day_angle(timestamp: Column | str) -> Column:
    """Return the time of day in radians, measured from midnight UTC."""
    return micros_of_day(timestamp) * (2 * math.pi / (DAY * MICROS))


def fit_daily_cycles(readings: DataFrame, min_hours: int = 6) -> DataFrame:
    """Fit temp = level_c + sin_c * sin(angle) + cos_c * cos(angle) per city by least squares.

    Returns the coefficients, amplitude and RMSE for cities with readings in at least `min_hours` distinct hours of
    the day. The fit is solved in closed form from six covariances, so it takes a single aggregation and never
    collects a city's readings into one task.
    """
    angle = day_angle("reading_timestamp")
    points = readings.where(col("temp_celsius").isNotNull()).select(
        "city_id",
        bit_mask(hour_of_day("reading_timestamp")).alias("hour"),
        sin(angle).alias("s"),
        cos(angle).alias("c"),
        col("temp_celsius").alias("t"),
    )
    moments = points.groupBy("city_id").agg(
        count("*").alias("readings"),
        bit_count(bit_or("hour")).alias("hours"),
        *(avg(name).alias(name) for name in "sct"),
        *(
            covar_pop(*pair).alias(pair)
            for pair in ("ss", "cc", "sc", "st", "ct", "tt")
        ),
    )
    coefficients = moments.where(col("hours") >= min_hours).selectExpr(
        "*",
        "try_divide(st * cc - ct * sc, ss * cc - sc * sc) AS sin_c",
        "try_divide(ct * ss - st * sc, ss * cc - sc * sc) AS cos_c",
    )
    return coefficients.selectExpr(
        "city_id",
        "readings",
        "t - sin_c * s - cos_c * c AS level_c",
        "sin_c",
        "cos_c",
        "hypot(sin_c, cos_c) AS amplitude_c",
        "sqrt(greatest(tt - sin_c * st - cos_c * ct, 0)) AS rmse_c",
    )
