"""Removal of boilerplate lines that appear on many sites, using only built-in DataFrame functions.

Line frequency is a poor signal, since a single site can repeat a line many times, so distinct sites are counted
instead. The count is estimated with one HyperLogLog sketch per line, and computed exactly when near the threshold.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from obslake.llm.columns import unique_column_name
from obslake.llm.matching import join_and_apply_matches, likely_among, row_key
from obslake.operators.joins import lookup_join
from obslake.sources.scratch import materialize, staged

# Estimates within this many standard errors of the threshold are verified with an exact count.
_SKETCH_ERROR_MARGIN = 6
_TRIM_CHARS = " \t\r"


def find_boilerplate(
    lines: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Return (line, sites, is_exact) for each line hash that appears on at least `min_sites` distinct sites.

    `lines` is a materialized table of (line, site). Sketches have 2^`sketch_bits` registers and are merged before the
    shuffle, so even a line on every page costs only one sketch per task. Null sites are not counted.
    """
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    margin = 1 + min_sites * _SKETCH_ERROR_MARGIN * 1.04 / 2 ** (sketch_bits / 2)
    approx_counts = lines.groupBy("line").agg(estimate.alias("sites"))
    approx_counts = materialize(approx_counts.where(col("sites") >= min_sites - margin))
    is_certain = col("sites") > min_sites + margin

    borderline = approx_counts.where(~is_certain).select("line")
    exact_counts = (
        likely_among(lines, col("line"), borderline)
        .groupBy("line")
        .agg(count_distinct("site").alias("sites"))
    )
    confirmed = exact_counts.where(col("sites") >= min_sites).join(
        borderline, "line", "left_semi"
    )
    return (
        approx_counts.where(is_certain)
        .withColumn("is_exact", lit(False))
        .union(confirmed.select("*", lit(True)))
    )


def remove_boilerplate(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    *,
    min_sites: int = 10,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove lines that appear on at least `min_sites` sites from every text, and add a `removed_lines` count.

    Texts are split on line feeds. Lines are compared by 64-bit hash after trimming spaces, tabs and carriage returns;
    blank lines are always kept. A null text stays null, and a text with all lines removed becomes empty. Rows with a
    null site are cleaned but not counted. Ids may be null or duplicated, and duplicate rows count once.
    """
    key = row_key(id_col, text_col)
    site_hash = when(col(site_col).isNotNull(), xxhash64(site_col))
    # Compute the key in a separate select from posexplode to avoid rehashing the text for every line.
    keyed = docs.select(
        key.alias("key"), site_hash.alias("site"), _lines(text_col).alias("lines")
    )
    exploded = keyed.select("key", "site", posexplode("lines").alias("place", "text"))
    trimmed_line = btrim("text", lit(_TRIM_CHARS))
    hashed = exploded.where(trimmed_line != "").select(
        "key", "site", "place", xxhash64(trimmed_line).alias("line")
    )

    with staged(hashed) as lines:
        boilerplate = find_boilerplate(lines, min_sites, sketch_bits).select("line")
        matched_lines = lookup_join(lines, boilerplate, ["line"], spread_by=["key"])
        positions_by_key = materialize(
            matched_lines.groupBy("key").agg(collect_set("place"))
        )

    def remove_lines(df: DataFrame, positions: Column) -> DataFrame:
        temp_col = unique_column_name(df, "lines")
        lines = col(temp_col)
        remaining_lines = transform(
            array_except(sequence(lit(0), size(lines) - 1), positions),
            lambda pos: lines[pos],
        )
        cleaned_text = when(
            size(positions) > 0, array_join(remaining_lines, "\n")
        ).otherwise(col(text_col))
        output_cols = {text_col: cleaned_text, "removed_lines": size(positions)}
        return (
            df.withColumn(temp_col, _lines(text_col))
            .withColumns(output_cols)
            .drop(temp_col)
        )

    return join_and_apply_matches(
        docs, key, positions_by_key, remove_lines, {"removed_lines": lit(0)}
    )


def _lines(text_col: str) -> Column:
    return split(text_col, "\n")
