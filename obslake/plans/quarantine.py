"""Reporting and replay for quarantined readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    size,
    split,
    when,
)

from obslake.functions.instants import utc_date
from obslake.operators.joins import lookup_join
from obslake.operators.rules import CODE_SEPARATOR, Rule
from obslake.plans.readings import validate
from obslake.schemas import NATURAL_KEY, READING_SCHEMA

_REJECT_COLUMNS = [*READING_SCHEMA.names, "validation_errors"]


def deduplicate_rejects(rejects: DataFrame) -> DataFrame:
    """Return one row per distinct reject, with its first and last processing times and its append count.

    Previously compacted rows contribute their existing counts.
    """
    last_processed_at = col("processed_at")
    append_count = lit(1)
    if "times_appended" in rejects.columns:
        last_processed_at = coalesce("last_processed_at", last_processed_at)
        append_count = coalesce("times_appended", append_count)
    return rejects.groupBy(*_REJECT_COLUMNS).agg(
        F.min("processed_at").alias("processed_at"),
        F.max(last_processed_at).alias("last_processed_at"),
        F.sum(append_count).alias("times_appended"),
    )


def count_rejects_by_day_and_reason(rejects: DataFrame) -> DataFrame:
    """Count distinct rejects and their stored rows per reading date and error code."""
    codes = array_remove(array_distinct(split("validation_errors", CODE_SEPARATOR)), "")
    return (
        deduplicate_rejects(rejects)
        .select("city_id", "reading_timestamp", "times_appended", codes.alias("codes"))
        .withColumn("error_code", explode("codes"))
        .groupBy(utc_date("reading_timestamp").alias("reading_date"), "error_code")
        .agg(
            count("*").alias("rejects"),
            count_if(size("codes") == 1).alias("sole_reason"),
            count_distinct("city_id").alias("cities"),
            F.sum("times_appended").alias("stored_rows"),
        )
    )


def classify_replay_outcomes(
    rejects: DataFrame, rules: Sequence[Rule], clean_readings: DataFrame
) -> DataFrame:
    """Revalidate each distinct quarantined reading against `rules` and assign an `outcome`.

    The outcome is 'rejected' (still invalid), 'known' (already in the clean layer), 'conflict' (another valid version
    has the same natural key) or 'released'. A reading with an incomplete natural key is always rejected.
    """
    validated = validate(rejects.select(*READING_SCHEMA.names).distinct(), rules)
    valid = validated.where("is_valid")
    invalid = validated.where("NOT is_valid")

    outcome = (
        when(col("is_stored"), "known")
        .when(col("count") > 1, "conflict")
        .otherwise("released")
    )
    stored_keys = clean_readings.select(*NATURAL_KEY, lit(True).alias("is_stored"))
    key_stats = (
        valid.groupBy(*NATURAL_KEY).count().join(stored_keys, NATURAL_KEY, "left")
    )
    classified = lookup_join(
        valid,
        key_stats.select(*NATURAL_KEY, outcome.alias("outcome")),
        NATURAL_KEY,
        READING_SCHEMA.names,
    )
    return classified.unionByName(
        invalid.withColumn("outcome", lit("rejected"))
    ).select(*READING_SCHEMA.names, "outcome")
