"""Per-city time series: anomaly detection beyond row-level rules, and resampling for charts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    greatest,
    isnull,
    lead,
    least,
    max_by,
    min_by,
    sort_array,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from obslake.functions.instants import (
    DAY,
    HOUR,
    micros_between,
    period_number,
    seconds_between,
    is_within_seconds,
)
from obslake.operators.sequences import (
    find_runs,
    trailing_day,
    with_neighbours,
    with_preceding_aggregate,
)
from obslake.plans.readings import ARRIVAL_ORDER
from obslake.session import get_shuffle_partitions

# Maximum gap between consecutive readings in a continuous series.
MAX_GAP_SECONDS = 3 * HOUR

_TIME, _TEMP = "reading_timestamp", "temp_celsius"
_HOURS_PER_ARRAY = 1_024


def _drop_null_temperatures(readings: DataFrame) -> DataFrame:
    return readings.where(col(_TEMP).isNotNull())


def stretches(readings: DataFrame, bucket_seconds: int) -> DataFrame:
    """Aggregate readings to (city_id, first_ts, last_ts, readings) per city and time bucket.

    Gaps within a bucket are always shorter than `bucket_seconds`. The result has only a few rows per city and day
    regardless of reporting frequency, so a window partitioned by city alone is safe.
    """
    return (
        readings.groupBy("city_id", period_number(_TIME, bucket_seconds))
        .agg(
            F.min(_TIME).alias("first_ts"),
            F.max(_TIME).alias("last_ts"),
            count("*").alias("readings"),
        )
        .select("city_id", "first_ts", "last_ts", "readings")
    )


def find_gaps(
    readings: DataFrame, cities: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Find gaps longer than `max_gap_seconds`. A gap still open at the latest reading of any city is `ongoing`."""
    next_start = lead("first_ts").over(
        Window.partitionBy("city_id").orderBy("first_ts")
    )
    return (
        stretches(readings, max_gap_seconds)
        .select(
            "city_id", col("last_ts").alias("gap_start"), next_start.alias("resumed")
        )
        .withColumn("gap_end", coalesce("resumed", readings.agg(F.max(_TIME)).scalar()))
        .where(~is_within_seconds("gap_start", "gap_end", max_gap_seconds))
        .join(cities.select("city_id", "city_name"), "city_id")
        .withColumns(
            {
                "gap_seconds": seconds_between("gap_start", "gap_end"),
                "ongoing": isnull("resumed"),
            }
        )
        .select(
            "city_id", "city_name", "gap_start", "gap_end", "gap_seconds", "ongoing"
        )
    )


def merge_sessions(
    intervals: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Merge each city's intervals into sessions where they overlap or are less than `max_gap_seconds` apart."""
    city_window = Window.partitionBy("city_id").orderBy("first_ts")
    max_previous_end = F.max("last_ts").over(
        city_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = seconds_between(max_previous_end, "first_ts") >= max_gap_seconds
    return (
        intervals.withColumn("session", count_if(is_new_session).over(city_window))
        .groupBy("city_id", "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("readings").alias("readings"),
        )
        .drop("session")
    )


def find_spikes(
    readings: DataFrame,
    threshold_celsius: float = 8,
    max_gap_seconds: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Find readings more than `threshold_celsius` above both adjacent readings, or below both.

    Both adjacent readings must be within `max_gap_seconds` of the spike.
    """
    prefixes = ("previous", "next")
    previous_delta, next_delta = (
        F.round(col(_TEMP) - col(f"{prefix}_{_TEMP}"), 2) for prefix in prefixes
    )
    return (
        with_neighbours(_drop_null_temperatures(readings), "city_id", _TIME, _TEMP)
        .where(
            is_within_seconds(f"previous_{_TIME}", _TIME, max_gap_seconds)
            & is_within_seconds(_TIME, f"next_{_TIME}", max_gap_seconds)
        )
        .where(
            (least(previous_delta, next_delta) > threshold_celsius)
            | (greatest(previous_delta, next_delta) < -threshold_celsius)
        )
        .select("city_id", _TIME, _TEMP, *(f"{prefix}_{_TEMP}" for prefix in prefixes))
    )


def find_frozen_runs(readings: DataFrame, min_readings: int = 4) -> DataFrame:
    """Find runs of consecutive readings whose measures stay identical while the timestamp advances."""
    measures = [_TEMP, "humidity_pct", "pressure_hpa", "wind_speed_m_s"]
    frozen_runs = _drop_null_temperatures(
        find_runs(readings, "city_id", _TIME, measures)
    ).where(col("length") >= min_readings)
    return frozen_runs.select(
        "city_id", "first_ts", "last_ts", col("length").alias("readings"), _TEMP
    )


def find_condition_runs(
    readings: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Find runs of the same weather condition. A run ends when the next starts, or at its last reading before a gap."""
    with_condition = readings.where(col("weather_condition").isNotNull())
    next_run = when(
        is_within_seconds("last_ts", "following.first_ts", max_gap_seconds),
        col("following"),
    )
    return find_runs(
        with_condition, "city_id", _TIME, ["weather_condition"], max_gap_seconds
    ).select(
        "city_id",
        "first_ts",
        "last_ts",
        "weather_condition",
        col("length").alias("readings"),
        seconds_between("first_ts", coalesce(next_run["first_ts"], "last_ts")).alias(
            "duration_s"
        ),
        next_run["values"]["weather_condition"].alias("next_condition"),
    )


def with_rolling_24h_stats(readings: DataFrame) -> DataFrame:
    """Add per-city temperature statistics over the trailing 24 hours to each reading."""
    renames = {
        "count": "window_readings",
        "mean": "avg_temp_24h",
        "min": "min_temp_24h",
        "max": "max_temp_24h",
    }
    return trailing_day(readings, "city_id", _TIME, _TEMP).withColumnsRenamed(renames)


def resample_hourly(readings: DataFrame, max_gap_seconds: int = 6 * HOUR) -> DataFrame:
    """Resample each city's temperatures to whole hours, marked as 'observed', 'interpolated' or 'gap' (null)."""

    def ceil_to_hour(time_column: str) -> Column:
        return period_number(timestamp_micros(unix_micros(time_column) - 1), HOUR) + 1

    # Each reading covers the hours in [its timestamp, next timestamp); the last covers only its own timestamp.
    next_time = f"next_{_TIME}"
    temp = col(_TEMP)
    next_temp = col(f"next_{_TEMP}")
    last_hour = coalesce(ceil_to_hour(next_time) - 1, period_number(_TIME, HOUR))
    chunks = (
        with_neighbours(_drop_null_temperatures(readings), "city_id", _TIME, _TEMP)
        .withColumns({"first": ceil_to_hour(_TIME), "last": last_hour})
        .where("first <= last")
        # Explode in two steps so a centuries-long gap from an outlier timestamp causes no huge array or skewed task.
        .selectExpr("*", f"explode(sequence(first, last, {_HOURS_PER_ARRAY})) AS chunk")
    )
    hours = (
        chunks.repartition(
            get_shuffle_partitions(readings.sparkSession), "city_id", "chunk"
        )
        .selectExpr(
            "*",
            f"explode(sequence(chunk, least(chunk + {_HOURS_PER_ARRAY - 1}, last))) AS hour",
        )
        .withColumn("ts", timestamp_seconds(col("hour") * HOUR))
    )
    is_observed = col("ts") == col(_TIME)
    can_interpolate = is_within_seconds(_TIME, next_time, max_gap_seconds)
    interpolated_temp = temp + (next_temp - temp) * (
        micros_between(_TIME, "ts") / micros_between(_TIME, next_time)
    )
    return hours.select(
        "city_id",
        "ts",
        when(is_observed, temp).when(can_interpolate, interpolated_temp).alias(_TEMP),
        when(is_observed, "observed")
        .when(can_interpolate, "interpolated")
        .otherwise("gap")
        .alias("fill"),
    )


def downsample_series(readings: DataFrame) -> DataFrame:
    """Downsample to (city_id, points): the first, last, minimum and maximum temperature per UTC date, in time order.

    This preserves the shape of the full line chart (M4 aggregation; Jugel et al., VLDB 2014) and limits each series
    to four points per day regardless of reporting frequency.
    """
    point = struct(col(_TIME).alias("ts"), _TEMP)
    min_temp_point = min_by(point, struct(_TEMP, _TIME))
    max_temp_point = max_by(point, struct(_TEMP, -unix_micros(_TIME)))
    return (
        _drop_null_temperatures(readings)
        .groupBy("city_id", period_number(_TIME, DAY))
        .agg(
            array_distinct(
                array(F.min(point), F.max(point), min_temp_point, max_temp_point)
            ).alias("points")
        )
        .groupBy("city_id")
        .agg(sort_array(flatten(collect_list("points"))).alias("points"))
    )


def find_late_readings(
    new_readings: DataFrame, high_watermarks: DataFrame
) -> DataFrame:
    """Find readings that arrived after a more recent reading of the same city, with their lag in seconds.

    `high_watermarks` holds each city's maximum reading_timestamp before this batch. Its rows have a null arrival
    time, so they sort first.
    """
    arrivals = new_readings.select("city_id", _TIME, "fetch_id", "fetched_at")
    timeline = arrivals.unionByName(high_watermarks, allowMissingColumns=True)
    return (
        with_preceding_aggregate(
            timeline, "city_id", ARRIVAL_ORDER, F.max, col(_TIME), "newest_seen"
        )
        .where(col(_TIME) < col("newest_seen"))
        .withColumn("behind_s", seconds_between(_TIME, "newest_seen"))
    )
