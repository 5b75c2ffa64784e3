"""Estimate the probability of rain or snow from the numeric measures alone."""

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, isnull, lit, when

from obslake.models.training import holdout_cutoff, plausible_or_null
from obslake.operators.moments import (
    Moments,
    moment_aggregates,
    precision_matrix,
    weighted_sum,
)
from obslake.plans.places import WET_CONDITIONS

_FEATURES = ["temp_celsius", "humidity_pct", "pressure_hpa", "wind_speed_m_s"]
_SCORE_DECIMALS = 4


def score_precipitation(readings: DataFrame) -> DataFrame:
    """Predict `wet_probability` for readings with a null condition (`role` 'unlabelled') or in the holdout set.

    Uses linear discriminant analysis, which has the same form as logistic regression but is fitted in one pass over
    the data instead of dozens. Null or implausible measures contribute nothing to the log-odds.
    """
    labelled = readings.select(
        "city_id",
        "reading_timestamp",
        col("weather_condition").isin(*WET_CONDITIONS).alias("is_wet"),
        *(plausible_or_null(name).alias(name) for name in _FEATURES),
    )
    is_holdout = col("reading_timestamp") > holdout_cutoff(readings)
    by_class = (
        labelled.where(~is_holdout)
        .dropna(subset=["is_wet"])
        .groupBy("is_wet")
        .agg(*moment_aggregates(_FEATURES))
    )
    class_moments = {row.is_wet: Moments.of(row) for row in by_class.collect()}

    wet = class_moments.get(True)
    dry = class_moments.get(False)
    prior = math.log(((wet.count if wet else 0) + 1) / ((dry.count if dry else 0) + 1))
    log_odds = lit(prior)
    if wet and dry:
        pooled_cov = np.average(
            [wet.covariance, dry.covariance], axis=0, weights=[wet.count, dry.count]
        )
        log_odds = weighted_sum(
            _FEATURES,
            precision_matrix(pooled_cov) @ (wet.mean - dry.mean),
            (wet.mean + dry.mean) / 2,
            prior,
        )

    role = when(isnull("is_wet"), "unlabelled").otherwise("holdout").alias("role")
    return labelled.where(isnull("is_wet") | is_holdout).select(
        "city_id",
        "reading_timestamp",
        role,
        "is_wet",
        (1 / (1 + exp(-log_odds))).alias("wet_probability"),
    )


def evaluate_precipitation_scores(scores: DataFrame) -> DataFrame:
    """Return the holdout set's wet and dry row counts and its ROC AUC, computed from a histogram of the scores."""
    histogram = (
        scores.where("role = 'holdout'")
        .groupBy(F.round("wet_probability", _SCORE_DECIMALS).alias("score"))
        .agg(count_if("is_wet").alias("wet"), count_if(~col("is_wet")).alias("dry"))
    )
    negatives_below = F.sum("dry").over(Window.orderBy("score")) - col("dry") / 2
    return histogram.withColumn("outscored", negatives_below).selectExpr(
        "sum(wet) AS wet_rows",
        "sum(dry) AS dry_rows",
        "try_divide(sum(wet * outscored), double(sum(wet)) * sum(dry)) AS area_under_roc",
    )
