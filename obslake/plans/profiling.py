"""Data profiling: exact column statistics, sketches, samples and file inventories."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    lit,
    lower,
    percentile_approx,
    regexp_extract,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from obslake.functions.instants import utc_date
from obslake.functions.text import strip
from obslake.operators.picking import top_n_per_key
from obslake.plans.readings import flatten
from obslake.schemas import BIGINT, DOUBLE, MEASURES, NATURAL_KEY, TIMESTAMP

# Quantile sketches have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# HyperLogLog with 2**14 registers has a standard error of 0.8%.
_HLL_REGISTER_BITS = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type and exact row, null and distinct counts, computed in a single scan."""

    def build_cell_sql(position: int, field: StructField) -> str:
        """Build a struct with one field per type, which is cheaper to shuffle than strings or one field per column."""
        bigint_expr = "bigint(NULL)"
        double_expr = "double(NULL)"
        string_expr = "string(NULL)"
        quoted_name = f"`{field.name}`"
        if field.dataType == TIMESTAMP:
            bigint_expr = f"unix_micros({quoted_name})"
        elif field.dataType == BIGINT:
            bigint_expr = quoted_name
        elif field.dataType == DOUBLE:
            double_expr = quoted_name
        else:
            string_expr = f"string({quoted_name})"
        return f"named_struct('position', {position}, 'whole', {bigint_expr}, 'real', {double_expr}, 'text', {string_expr})"

    columns = list(enumerate(df.schema, start=1))
    cells = df.selectExpr(
        f"inline(array({', '.join(build_cell_sql(*column) for column in columns)}))"
    )
    is_null = expr("whole IS NULL AND real IS NULL AND text IS NULL")
    counts = (
        cells.groupBy(*cells.columns)
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
        )
    )
    metadata_structs = [
        struct(*map(lit, (position, field.name, field.dataType.simpleString())))
        for position, field in columns
    ]
    metadata = df.sparkSession.range(1).select(inline(array(*metadata_structs)))
    return (
        metadata.toDF("position", "column_name", "data_type")
        .join(counts, "position", "left")
        .fillna(0)
    )


def summarize_folders(files: DataFrame) -> DataFrame:
    """Aggregate per-file (path, row_count) into file and row counts per folder, plus the overall row count.

    Partition `key=` prefixes are stripped from folder names.
    """
    folder = regexp_extract("path", r"([^/=]*)/[^/]*$", 1).alias("folder")
    folders = files.groupBy(folder).agg(
        count("*").alias("file_count"), F.sum("row_count").alias("row_count")
    )
    return folders.withColumn(
        "total_rows", F.sum("row_count").over(Window.partitionBy())
    )


def estimate_measure_quantiles(readings: DataFrame) -> DataFrame:
    """Return the exact value count and approximate 1st, 50th and 99th percentiles per country and measure."""

    def summarize_measure(name: str) -> Column:
        value = when(~isnan(name), col(name).cast("double"))
        quantiles = percentile_approx(value, [0.01, 0.5, 0.99], _QUANTILE_ACCURACY)
        return struct(
            lit(name).alias("measure"),
            count(value).alias("value_count"),
            quantiles.alias("p"),
        )

    return (
        readings.groupBy("country")
        .agg(array(*map(summarize_measure, MEASURES)).alias("measures"))
        .select("country", inline("measures"))
        .where("value_count > 0")
        .selectExpr(
            "country",
            "measure",
            "value_count",
            "p[0] AS p01",
            "p[1] AS p50",
            "p[2] AS p99",
        )
    )


def estimate_history_growth(observations: DataFrame) -> DataFrame:
    """Estimate distinct cities, distinct readings and cumulative distinct readings per fetch date with HyperLogLog."""
    daily_sketches = (
        flatten(observations)
        .dropna(subset=NATURAL_KEY)
        .groupBy(utc_date("fetched_at").alias("fetch_date"))
        .agg(
            count("*").alias("raw_rows"),
            hll_sketch_agg("city_id", _HLL_REGISTER_BITS).alias("cities"),
            hll_sketch_agg(xxhash64(*NATURAL_KEY), _HLL_REGISTER_BITS).alias(
                "readings"
            ),
        )
    )
    # There is only one sketch per day, so this unpartitioned window stays small.
    cumulative_sketch = hll_union_agg("readings").over(Window.orderBy("fetch_date"))
    return daily_sketches.select(
        "fetch_date",
        "raw_rows",
        hll_sketch_estimate("cities").alias("approx_cities"),
        hll_sketch_estimate("readings").alias("approx_readings"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_readings_to_date"),
    )


def find_frequent_terms(searches: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all terms that make up at least `min_share` of searches. Terms below half that share are never returned.

    The frequent-items sketch has an error below 10% of `min_share`, so the cutoff is set at 75% of `min_share`.
    """
    terms = (
        searches.select("request_id", lower(strip("query_text")).alias("term"))
        .where("term != ''")
        .distinct()
    )
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(50 / min_share)
    return (
        terms.selectExpr(
            f"approx_top_k(term, {top_k}, {max_items_tracked}) AS terms",
            "count(*) AS total_searches",
        )
        .selectExpr("inline(terms) AS (term, approx_searches)", "total_searches")
        .where(col("approx_searches") >= 0.75 * min_share * col("total_searches"))
    )


def sample_per_city(
    readings: DataFrame, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Sample each city's readings uniformly by taking the lowest hashes, so the result is independent of row order."""
    key_hash = xxhash64(lit(seed), *NATURAL_KEY)
    return top_n_per_key(
        readings, ["city_id"], [key_hash, "reading_timestamp"], sample_size
    ).select(*readings.columns)
