"""Tests for the predictive models: holdout accuracy, data leakage and edge-case input."""

import math

import numpy as np
import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from obslake.functions.instants import HOUR, period_start
from obslake.models.feels_like import feels_like_errors, predict_feels_like
from obslake.models.forecast import forecast_errors, forecast_temperatures
from obslake.models.precipitation import (
    evaluate_precipitation_scores,
    score_precipitation,
)
from obslake.models.training import holdout_cutoff
from obslake.schemas import NATURAL_KEY
from tests.comparison import assert_same_rows
from tests.samples import reading, readings, values

EXTREME_READINGS = [
    reading(
        1,
        9_000,
        1e300,
        feels_like_celsius=None,
        humidity_pct=2**62,
        wind_speed_m_s=-1e300,
    ),
    reading(1, 9_006, math.inf, weather_condition=None, pressure_hpa=None),
    reading(1, 9_012, math.nan, wind_speed_m_s=math.nan),
    reading(1, 9_018, -237.7),
]


def replace_non_null_where(
    df: DataFrame, condition: Column, column: str, value: Column
) -> DataFrame:
    return df.withColumn(
        column, when(condition & col(column).isNotNull(), value).otherwise(col(column))
    )


def test_feels_like_outperforms_air_temperature_baseline(typical):
    predictions = predict_feels_like(typical)
    holdout = predictions.where("role = 'holdout'").toArrow().to_pandas()
    actual = holdout.feels_like_celsius
    model_mae, baseline_mae = (
        (holdout[name] - actual).abs().mean()
        for name in ("predicted_c", "temp_celsius")
    )
    assert model_mae <= 0.6 * baseline_mae
    assert tuple(feels_like_errors(predictions).first()) == pytest.approx(
        (len(holdout), model_mae, baseline_mae)
    )


def test_feels_like_has_no_holdout_leakage(typical):
    is_held_out = col("reading_timestamp") > holdout_cutoff(typical)
    perturbed_df = replace_non_null_where(
        typical, is_held_out, "feels_like_celsius", col("feels_like_celsius") + 20
    )
    assert_same_rows(
        *(
            predict_feels_like(df).select(*NATURAL_KEY, "predicted_c")
            for df in (perturbed_df, typical)
        )
    )


def test_forecast_outperforms_persistence_baseline(typical):
    forecasts = forecast_temperatures(typical)
    forecasts_pdf = forecasts.toArrow().to_pandas()
    model_mae, baseline_mae = (
        (forecasts_pdf[name] - forecasts_pdf.actual_c).abs().mean()
        for name in ("forecast_c", "origin_c")
    )
    assert len(forecasts_pdf) >= 1_000 and model_mae <= 0.8 * baseline_mae
    assert tuple(forecast_errors(forecasts).first()) == pytest.approx(
        (len(forecasts_pdf), model_mae, baseline_mae)
    )


def test_forecast_has_no_lookahead_leakage(typical):
    cutoff = period_start(holdout_cutoff(typical), HOUR) + expr("INTERVAL 2 HOURS")
    perturbed_df = replace_non_null_where(
        typical, col("reading_timestamp") >= cutoff, "temp_celsius", lit(40.0)
    )
    has_earlier_origin = col("target_hour") < cutoff + expr("INTERVAL 6 HOURS")
    changed, original = (
        forecast_temperatures(df).where(has_earlier_origin)
        for df in (perturbed_df, typical)
    )
    assert set(values(changed, "actual_c")) > {40.0}
    assert_same_rows(changed.drop("actual_c"), original.drop("actual_c"))


def test_precipitation_meets_auc_target(typical):
    scores = score_precipitation(typical)
    wet, dry = (
        np.array(values(scores.where(condition), "wet_probability"))
        for condition in ("is_wet", "NOT is_wet")
    )
    pairwise_auc = (np.sign(wet[:, None] - dry).mean() + 1) / 2
    assert pairwise_auc >= 0.8
    assert evaluate_precipitation_scores(
        scores
    ).first().area_under_roc == pytest.approx(pairwise_auc, abs=0.005)


def test_precipitation_has_no_holdout_leakage(typical):
    perturbed_df = replace_non_null_where(
        typical,
        col("reading_timestamp") > holdout_cutoff(typical),
        "weather_condition",
        lit("Rain"),
    )
    assert_same_rows(
        *(score_precipitation(df).drop("is_wet") for df in (perturbed_df, typical))
    )


@pytest.mark.parametrize("has_training_rows", [True, False])
def test_extreme_readings_produce_valid_predictions(spark, odd, has_training_rows):
    df = readings(spark, EXTREME_READINGS).union(odd.where(lit(has_training_rows)))
    feels_like = values(predict_feels_like(df), "predicted_c")
    forecasts = values(forecast_temperatures(df), "forecast_c")
    probabilities = values(score_precipitation(df), "wet_probability")
    assert len(feels_like) >= 2 and len(forecasts) == 3 and len(probabilities) >= 4
    assert all(map(math.isfinite, feels_like + forecasts))
    assert all(0 <= probability <= 1 for probability in probabilities)
