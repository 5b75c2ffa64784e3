"""Approximate and sampling queries. Results can vary, so the tests check error bounds instead of exact values."""

from pyspark.sql import DataFrame, SparkSession

from obslake.plans import profiling
from obslake.sources.datasets import read_table


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of each measure per country, for choosing quality thresholds."""
    return profiling.estimate_measure_quantiles(
        read_table(spark, data_dir, "stored_readings")
    )


def approx_history_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the raw history's distinct reading and city counts by day, without deduplicating it."""
    return profiling.estimate_history_growth(
        read_table(spark, data_dir, "raw_observations")
    )


def approx_top_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find search terms that account for at least 1% of all searches, regardless of outcome."""
    return profiling.find_frequent_terms(read_table(spark, data_dir, "search_requests"))


def sample_city_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of five readings per city."""
    return profiling.sample_per_city(
        read_table(spark, data_dir, "stored_readings").drop("processed_at")
    )
