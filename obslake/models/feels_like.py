"""Predict the provider's feels-like temperature from the other measures."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from obslake.functions.numbers import clamp, is_finite
from obslake.models.training import (
    PLAUSIBLE_RANGES,
    holdout_cutoff,
    mean_absolute_errors,
    plausible_or_null,
)
from obslake.operators.moments import fit_least_squares

_FEATURES = {
    "temp": "temp_celsius",
    "humidity": "humidity_pct",
    "wind": "wind_speed_m_s",
}


def predict_feels_like(readings: DataFrame) -> DataFrame:
    """Return readings with a null feels-like value (`role` 'imputed') or in the holdout set, with `predicted_c`.

    Apparent temperature is close to linear in air temperature, wind and vapour pressure (Steadman, 1994), so its
    offset from air temperature is fitted by linear regression. Readings with a null or non-finite input are dropped.
    """
    features = {
        name: clamp(col(measure), *PLAUSIBLE_RANGES[measure])
        for name, measure in _FEATURES.items()
    }
    # Vapour pressure in hPa, from the Magnus formula.
    vapour_pressure = expr(
        "humidity / 100 * 6.105 * exp(17.27 * temp / (237.7 + temp))"
    )
    valid_df = readings.withColumns(features).withColumn("vapour", vapour_pressure)
    for measure in _FEATURES.values():
        valid_df = valid_df.where(is_finite(measure))

    is_holdout = col("reading_timestamp") > holdout_cutoff(readings)
    offsets = valid_df.withColumn(
        "difference",
        plausible_or_null("feels_like_celsius") - plausible_or_null("temp_celsius"),
    )
    train_df = offsets.where(~is_holdout).dropna(subset=["difference"])
    predicted_offset = fit_least_squares(train_df, [*features, "vapour"], "difference")

    is_labelled_holdout = is_holdout & is_finite("feels_like_celsius")
    role = when(isnull("feels_like_celsius"), "imputed").when(
        is_labelled_holdout, "holdout"
    )
    prediction = (col("temp_celsius") + predicted_offset).alias("predicted_c")
    return valid_df.select(*readings.columns, role.alias("role"), prediction).dropna(
        subset=["role"]
    )


def feels_like_errors(predictions: DataFrame) -> DataFrame:
    """Return the holdout MAE of the model and of an air temperature baseline."""
    holdout_df = predictions.where("role = 'holdout'")
    return mean_absolute_errors(
        holdout_df, "feels_like_celsius", "predicted_c", "temp_celsius"
    )
