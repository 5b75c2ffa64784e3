"""Models trained on the stored readings. Models with a holdout set also report evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from obslake.models.anomalies import score_anomalies
from obslake.models.climate import cluster_climates
from obslake.models.daily_cycle import fit_daily_cycles
from obslake.models.feels_like import feels_like_errors, predict_feels_like
from obslake.models.forecast import forecast_errors, forecast_temperatures
from obslake.models.precipitation import (
    evaluate_precipitation_scores,
    score_precipitation,
)
from obslake.operators.clipping import sigma_clip
from obslake.queries import sql
from obslake.schemas import NATURAL_KEY
from obslake.sources.datasets import read_table
from obslake.sources.lake import Lake

_CUTOFF = "(SELECT max(reading_timestamp) - INTERVAL 48 HOURS FROM stored_readings)"


def fit_daily_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each city's daily temperature cycle and return its baseline, amplitude and RMSE."""
    return fit_daily_cycles(read_table(spark, data_dir, "stored_readings"))


# Each coefficient is the slope on its term's residual after regressing out the other term.
FIT_DAILY_CYCLE_SQL = """
    WITH points AS (
            SELECT city_id, temp_celsius AS t, fmod(epoch(reading_timestamp), 86400) / 86400 AS part,
                   sin(2 * pi() * part) AS s, cos(2 * pi() * part) AS c
            FROM stored_readings WHERE temp_celsius IS NOT NULL
            QUALIFY count(DISTINCT floor(fmod(epoch(reading_timestamp), 86400) / 3600))
                    OVER (PARTITION BY city_id) >= 6),
         separated AS (
            SELECT *, s - c * regr_slope(s, c) OVER w AS only_s, c - s * regr_slope(c, s) OVER w AS only_c
            FROM points WINDOW w AS (PARTITION BY city_id)),
         fitted AS (
            SELECT *, regr_slope(t, only_s) OVER w AS sin_c, regr_slope(t, only_c) OVER w AS cos_c,
                   t - sin_c * s - cos_c * c AS rest
            FROM separated WINDOW w AS (PARTITION BY city_id))
    SELECT city_id, count(*) AS readings, avg(rest) AS level_c, sin_c, cos_c,
           sqrt(sin_c ** 2 + cos_c ** 2) AS amplitude_c, sqrt(covar_pop(rest, rest)) AS rmse_c
    FROM fitted GROUP BY city_id, sin_c, cos_c"""


def clipped_city_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's plausible temperature range by iterative 3-sigma clipping."""
    bounds = sigma_clip(
        read_table(spark, data_dir, "stored_readings"),
        "city_id",
        "temp_celsius",
        sigmas=3,
    )
    return bounds.toDF(
        "city_id", "kept", "discarded", "rounds", "mean_c", "stddev_c", "min_c", "max_c"
    )


CLIPPED_CITY_BOUNDS_SQL = """
    WITH RECURSIVE passes AS (
        SELECT city_id, count(*) AS total, 0 AS pass, list(temp_celsius) AS temps
        FROM stored_readings WHERE temp_celsius IS NOT NULL GROUP BY city_id
        UNION ALL
        SELECT city_id, total, pass + 1, [t FOR t IN temps IF abs(t - mean) <= 3.000000001 * deviation] AS remaining
        FROM (SELECT *, sqrt(list_avg([(t - mean) ** 2 FOR t IN temps])) AS deviation
              FROM (SELECT *, list_avg(temps) AS mean FROM passes))
        WHERE len(remaining) < len(temps))
    SELECT city_id, len(temps) AS kept, total - kept AS discarded, pass AS rounds, mean_c,
           sqrt(list_avg([(t - mean_c) ** 2 FOR t IN temps])) AS stddev_c,
           list_min(temps) AS min_c, list_max(temps) AS max_c
    FROM (SELECT *, list_avg(temps) AS mean_c FROM passes QUALIFY pass = max(pass) OVER (PARTITION BY city_id))"""


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the cities into five climate types."""
    return cluster_climates(read_table(spark, data_dir, "stored_readings"))


# Omits cluster, which is a model output.
CITY_CLIMATES_SQL = """
    SELECT city_id, avg(temp_celsius) FILTER (isfinite(temp_celsius)) AS avg_temp_c,
           avg(humidity_pct) AS avg_humidity_pct,
           avg(wind_speed_m_s) FILTER (isfinite(wind_speed_m_s)) AS avg_wind_speed
    FROM stored_readings GROUP BY city_id HAVING avg_temp_c + avg_humidity_pct + avg_wind_speed IS NOT NULL"""


def impute_feels_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict feels-like temperatures for readings that lack one and for a holdout of the last two days."""
    predictions = predict_feels_like(read_table(spark, data_dir, "stored_readings"))
    Lake.temporary(spark).reports.store(
        "feels_like_holdout", feels_like_errors(predictions)
    )
    return predictions.select(*NATURAL_KEY, "role", "feels_like_celsius", "predicted_c")


# Omits predicted_c, which is a model output.
FEELS_LIKE_CASES_SQL = f"""
    SELECT city_id, reading_timestamp, if(feels_like_celsius IS NULL, 'imputed', 'holdout') AS role, feels_like_celsius
    FROM stored_readings
    WHERE isfinite(temp_celsius) AND humidity_pct IS NOT NULL AND isfinite(wind_speed_m_s)
        AND (feels_like_celsius IS NULL OR isfinite(feels_like_celsius) AND reading_timestamp > {_CUTOFF})"""


def forecast_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six-hour-ahead temperature forecasts and actual values for the last two days."""
    forecasts = forecast_temperatures(read_table(spark, data_dir, "stored_readings"))
    Lake.temporary(spark).reports.store("forecast_holdout", forecast_errors(forecasts))
    return forecasts


# Omits forecast_c, which is a model output.
FORECAST_CASES_SQL = f"""
    WITH hours AS (SELECT city_id, {sql.utc_hour("reading_timestamp")} AS hour, avg(temp_celsius) AS mean
                   FROM stored_readings WHERE temp_celsius IS NOT NULL GROUP BY ALL)
    SELECT target.city_id, target.hour AS target_hour, origin.mean AS origin_c, target.mean AS actual_c
    FROM hours target
    JOIN hours origin ON origin.city_id = target.city_id AND origin.hour = target.hour - INTERVAL 6 HOURS
    WHERE target.hour >= {sql.utc_hour(_CUTOFF)}"""


def classify_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict precipitation probability for unlabelled readings and for a holdout of the last two days."""
    scores = score_precipitation(read_table(spark, data_dir, "stored_readings"))
    Lake.temporary(spark).reports.store(
        "precipitation_holdout", evaluate_precipitation_scores(scores)
    )
    return scores


# Omits wet_probability, which is a model output.
PRECIPITATION_CASES_SQL = f"""
    SELECT city_id, reading_timestamp, if(weather_condition IS NULL, 'unlabelled', 'holdout') AS role,
           weather_condition IN ('Drizzle', 'Rain', 'Snow', 'Storm') AS is_wet
    FROM stored_readings WHERE weather_condition IS NULL OR reading_timestamp > {_CUTOFF}"""


def score_reading_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's multivariate anomaly score against the baseline for its city and time of day."""
    return score_anomalies(read_table(spark, data_dir, "stored_readings"))
