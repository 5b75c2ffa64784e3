"""Shared training utilities: range validation, the holdout split and error metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when

from obslake.functions.instants import HOUR, MICROS

HOLDOUT_SECONDS = 48 * HOUR

# Approximate record extremes at the Earth's surface. Out-of-range values are bad readings or sentinel values.
PLAUSIBLE_RANGES = {
    "temp_celsius": (-89.5, 57.0),
    "feels_like_celsius": (-110.0, 85.0),
    "humidity_pct": (0.0, 100.0),
    "pressure_hpa": (870.0, 1085.0),
    "wind_speed_m_s": (0.0, 115.0),
}


def plausible_or_null(measure: str) -> Column:
    """Cast the measure to double, replacing values outside its plausible range with null."""
    return when(
        col(measure).between(*PLAUSIBLE_RANGES[measure]), col(measure).cast("double")
    )


def holdout_cutoff(readings: DataFrame) -> Column:
    """Return the timestamp two days before the latest reading, as a literal to allow predicate pushdown."""
    latest_micros = (
        readings.agg(unix_micros(F.max("reading_timestamp"))).first()[0] or 0
    )
    return timestamp_micros(lit(latest_micros - HOLDOUT_SECONDS * MICROS))


def mean_absolute_errors(
    df: DataFrame, label_col: str, prediction_col: str, baseline_col: str
) -> DataFrame:
    """Return a single row with the row count and the mean absolute error (MAE) of the model and the baseline."""
    return df.selectExpr(
        "count(*) AS holdout_rows",
        f"avg(abs({prediction_col} - {label_col})) AS model_error",
        f"avg(abs({baseline_col} - {label_col})) AS baseline_error",
    )
