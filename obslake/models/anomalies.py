"""Detect readings whose measures pass validation but are anomalous in combination, or for their city and time of day."""

import json
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    expr,
    floor,
    from_json,
    get,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from obslake.functions.instants import hour_of_day
from obslake.functions.numbers import finite_or_null
from obslake.models.training import plausible_or_null
from obslake.operators.joins import lookup_join
from obslake.operators.moments import Moments, moment_aggregates, precision_matrix
from obslake.schemas import MEASURES, NATURAL_KEY
from obslake.sources.scratch import materialize

# The 99.9th percentiles of the chi-squared distribution with 1 to 5 degrees of freedom.
_CHI_SQUARED_999 = [10.828, 13.816, 16.266, 18.467, 20.515]
_MEASURE_PAIRS = list(combinations_with_replacement(MEASURES, 2))


def score_anomalies(readings: DataFrame, hours_per_bucket: int = 4) -> DataFrame:
    """Return each reading's `anomaly_score`, the number of `measures` used, its `most_unusual` measure and `is_anomaly`.

    The baseline is the mean per city and time-of-day bucket. The covariance around those means is pooled across all
    cities. The score is the Mahalanobis distance from the baseline over the reading's non-missing measures, and a
    reading is flagged if its score exceeds the 99.9th percentile expected of normal readings. A reading that is the
    only one in its city and time-of-day bucket has no baseline and scores 0.
    """
    bucket = floor(hour_of_day("reading_timestamp") / hours_per_bucket).alias("part")
    cleaned = readings.select(
        "city_id", bucket, *(plausible_or_null(name).alias(name) for name in MEASURES)
    )
    baselines = materialize(
        cleaned.groupBy("city_id", "part")
        .agg(*moment_aggregates(MEASURES))
        .where("rows > 1")
    )
    covariance = _pooled_covariance(baselines)

    # Each reading contributes to its own group mean, which shrinks its residual; this factor corrects that bias.
    correction = sqrt(col("rows") / (col("rows") - 1))
    bucketed = readings.select(*NATURAL_KEY, bucket, *MEASURES)
    joined = lookup_join(
        bucketed,
        baselines.drop("covariance"),
        ["city_id", "part"],
        spread_by=NATURAL_KEY,
        how="left",
    )
    residuals = joined.withColumns(
        {
            name: (finite_or_null(name) - col("mean")[index]) * correction
            for index, name in enumerate(MEASURES)
        }
    )
    presence_mask_sql = " + ".join(
        f"if({name} IS NULL, 0, {2**index})" for index, name in enumerate(MEASURES)
    )
    quadratic_forms = from_json(
        lit(json.dumps(_quadratic_forms(covariance))), "array<array<double>>"
    )
    sq_dist_sql = " + ".join(
        f"coalesce(form[{index}] * {a} * {b}, 0)"
        for index, (a, b) in enumerate(_MEASURE_PAIRS)
    )
    z_scores = [
        struct(
            try_divide(F.abs(name), lit(stddev)).alias("deviation"),
            lit(name).alias("measure"),
        )
        for name, stddev in zip(
            MEASURES, np.sqrt(covariance.diagonal()).tolist(), strict=True
        )
    ]
    max_z_score = greatest(*z_scores)
    num_measures = bit_count("present")
    exceeds_threshold = col("squared") > get(lit(_CHI_SQUARED_999), num_measures - 1)
    return (
        residuals.withColumn("present", expr(presence_mask_sql))
        .withColumn("form", quadratic_forms[col("present")])
        .withColumn("squared", greatest(expr(sq_dist_sql), lit(0.0)))
        .select(
            *NATURAL_KEY,
            sqrt("squared").alias("anomaly_score"),
            num_measures.alias("measures"),
            when(max_z_score["deviation"] > 0, max_z_score["measure"]).alias(
                "most_unusual"
            ),
            coalesce(exceeds_threshold, lit(False)).alias("is_anomaly"),
        )
    )


def _pooled_covariance(baselines: DataFrame) -> np.ndarray:
    pooled_exprs = [
        f"try_divide(sum(rows * covariance[{index}]), sum(rows - 1) FILTER (WHERE covariance[{index}] IS NOT NULL))"
        for index in range(len(_MEASURE_PAIRS))
    ]
    zero_mean = f"array_repeat(0D, {len(MEASURES)}) AS mean"
    moments = baselines.selectExpr(
        "sum(rows) AS rows",
        zero_mean,
        f"array({', '.join(pooled_exprs)}) AS covariance",
    )
    return Moments.of(moments.first()).covariance


def _quadratic_forms(covariance: np.ndarray) -> list[list[float]]:
    """For each bitmask of non-missing measures, return the coefficient of each pair's product in the squared distance."""
    size, forms = len(MEASURES), []
    for mask in range(2**size):
        present_indices = [index for index in range(size) if mask >> index & 1]
        precision = np.zeros((size, size))
        block = np.ix_(present_indices, present_indices)
        precision[block] = precision_matrix(covariance[block])
        forms.append((precision * (2 - np.eye(size)))[np.triu_indices(size)].tolist())
    return forms
