"""Lake maintenance jobs: compaction, retention, and releasing readings from the quarantine."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnull, lit

from obslake.errors import RowCountMismatchError
from obslake.functions.instants import DAY, now, period_start
from obslake.jobs import history
from obslake.operators.joins import anti_join
from obslake.operators.rules import Rule
from obslake.plans import metrics
from obslake.plans.quarantine import deduplicate_rejects, classify_replay_outcomes
from obslake.plans.readings import with_processed_at
from obslake.reporting import log
from obslake.schemas import COMPACTED_REJECT_SCHEMA, NATURAL_KEY
from obslake.sources.dated_table import DatePartitionedTable
from obslake.sources.lake import Lake
from obslake.sources.scratch import materialize

RETENTION_DAYS = 7


def compact_documents(lake: Lake, documents: DataFrame) -> int:
    """Compact individual documents into larger files in the raw store and verify that each is stored exactly once.

    Bodies are not parsed or modified, and the originals are left in place. Returns the number of documents.
    """
    lake.raw.land(documents)
    join_keys = ["document_id", "fetched_at"]
    stored_count = (
        lake.raw.read_dates_of(documents)
        .join(documents.select(*join_keys), join_keys, "left_semi")
        .count()
    )
    expected_count = documents.count()
    if stored_count != expected_count:
        raise RowCountMismatchError(
            f"{expected_count} documents were to be packed, but the raw store holds {stored_count} of them"
        )
    log.info("Packed %d documents", stored_count)
    return stored_count


def compacted_quarantine(lake: Lake) -> DatePartitionedTable:
    """Return the quarantine table with its two compaction columns, which are null in rows not yet compacted."""
    return replace(lake.quarantine, schema=COMPACTED_REJECT_SCHEMA)


def compact_quarantine(lake: Lake) -> None:
    """Deduplicate the rejects and rewrite the quarantine table."""
    table = compacted_quarantine(lake)
    table.rewrite(deduplicate_rejects(table.read()))


def release_from_quarantine(
    lake: Lake, rules: Sequence[Rule], rejects: DataFrame | None = None
) -> DataFrame:
    """Revalidate rejects against `rules`, add those that pass to the clean layer, and return every reject's outcome.

    `rejects` defaults to the lake's quarantine, which is not modified. Readings removed by retention count as existing.
    """
    rejects = lake.quarantine.read() if rejects is None else rejects
    dates = lake.clean.dates_of(rejects)
    existing_keys = (
        lake.clean.read_matching(rejects, dates)
        .select(*NATURAL_KEY)
        .union(history.retired_keys(lake, dates))
    )
    outcomes = materialize(
        classify_replay_outcomes(rejects, rules, existing_keys.distinct())
    )
    history.add_readings(
        lake, with_processed_at(outcomes.where("outcome = 'released'"), now())
    )
    return outcomes


def apply_retention(lake: Lake, days: int = RETENTION_DAYS) -> None:
    """Keep the clean layer's last `days` days, counted from its latest reading, and roll the rest into daily summaries.

    Each expired reading's key is first written to the retention log with the run that expires it. The readings are
    then aggregated per day and run, and only then removed. This order prevents data loss and double counting, even if
    the job fails between writes or a reading reappears as a late duplicate or through a full transform. A new
    late-arriving reading adds another summary row for its day.

    Only expired date partitions are touched. They are moved to the lake's `archive`, which the library never reads or
    purges.
    """
    if days < 1:
        raise ValueError(f"at least one day must be kept, not {days}")
    ordinals = {
        date_str: date.fromisoformat(date_str).toordinal()
        for date_str in lake.clean.dates()
    }
    cutoff_ordinal = max(ordinals.values(), default=0) - days
    expired_dates = {
        date_str for date_str, ordinal in ordinals.items() if ordinal <= cutoff_ordinal
    }
    if not expired_dates:
        return
    started_at = now()
    retention_log = history.retention_log_table(lake)
    summaries = history.daily_summaries_table(lake)
    run_ts = lit(started_at)

    expired_readings = lake.clean.read(expired_dates).join(
        retention_log.read(expired_dates), NATURAL_KEY, "left"
    )
    retention_log.append(
        expired_readings.where(isnull("retired_at")).withColumn("retired_at", run_ts)
    )

    grouping_cols = {
        "period_start": period_start("reading_timestamp", DAY),
        "retired_at": coalesce("retired_at", run_ts),
    }
    totals = metrics.aggregate_totals(
        expired_readings.withColumns(grouping_cols), *summaries.key
    )
    summaries.append(
        anti_join(totals, summaries.read(expired_dates).select(*summaries.key))
    )

    archive_path = lake.folder(f"archive/{started_at:%Y%m%dT%H%M%S.%f}")
    history.amendments(lake).archive(expired_dates, f"{archive_path}/amendments")
    lake.clean.archive(expired_dates, f"{archive_path}/clean")


def temperature_history(lake: Lake) -> DataFrame:
    """Return temperatures from both tiers: 'daily' rows per summarised city and date, 'detail' rows per reading."""
    stat_cols = ["avg_temp_c", "min_temp_c", "max_temp_c"]
    daily = (
        history.daily_summaries_table(lake)
        .read()
        .groupBy("city_id", "period_start")
        .agg(*metrics.build_metric_aggs())
    )
    daily = daily.selectExpr(
        "city_id",
        "period_start",
        "'daily' AS tier",
        "total_readings AS readings",
        *stat_cols,
    )
    detail = lake.clean.read().selectExpr(
        "city_id",
        "reading_timestamp AS period_start",
        "'detail' AS tier",
        "1L AS readings",
        *(f"temp_celsius AS {name}" for name in stat_cols),
    )
    return daily.unionByName(detail)
