"""End-to-end ETL for a single run or a backfill of many runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, isnull, lit, struct

from obslake.functions.instants import now
from obslake.jobs.extract import extract, require_payloads
from obslake.jobs.load import load
from obslake.jobs.transform import transform, write_layers
from obslake.operators.joins import lookup_join, anti_join
from obslake.operators.rules import Rule
from obslake.plans.fetching import RUN_ORDER, build_run_ledger
from obslake.plans.quality import MAX_ERROR_RATE
from obslake.plans.readings import (
    STANDARD_RULES,
    envelope_arrival_order,
    deduplicate_arrivals,
    flatten,
    parse_bodies,
    with_processed_at,
    validate,
)
from obslake.schemas import READING_SCHEMA
from obslake.sources.lake import Lake
from obslake.sources.provider import Provider
from obslake.sources.scratch import materialize_with_metric, staged


def run_all_stages(
    lake: Lake,
    runs: DataFrame,
    locations: DataFrame,
    provider: Provider,
    *,
    rules: Sequence[Rule] = STANDARD_RULES,
    max_error_rate: float = MAX_ERROR_RATE,
) -> Row:
    """Run extract, transform and load, and return the audit row. A failed stage raises, so later stages do not run."""
    require_payloads(extract(lake, runs, locations, provider))
    audit = transform(lake, rules=rules, max_error_rate=max_error_rate)
    load(lake)
    return audit


def backfill_runs(
    lake: Lake, runs: DataFrame, locations: DataFrame, provider: Provider
) -> None:
    """Backfill the runs and record them in the ledger, with the same result as running all stages for each in order.

    Processing runs sequentially would rescan the growing history each time. Instead, each reading is attributed to the
    run that first ingested it, so one pass with cumulative sums gives every run's status. Each publish overwrites the
    previous one, so only the last is executed. The ledger is written last and has one row per run.
    """
    run_statuses = extract(lake, runs, locations, provider)
    ledger = lake.ledger.read()
    prior_entries = anti_join(ledger, runs.select("run_id"))
    last_entry = prior_entries.orderBy(*map(desc, RUN_ORDER)).first()

    sort_key = struct(*RUN_ORDER).alias("turn")
    run_sort_keys = runs.select("run_id", sort_key).union(
        prior_entries.select("run_id", sort_key)
    )
    readings = flatten(parse_bodies(lake.raw.read()))
    keyed_readings = lookup_join(
        readings,
        run_sort_keys,
        ["run_id"],
        spread_by=["document_id", "location_id"],
        how="left",
    )
    deduplicated = deduplicate_arrivals(
        keyed_readings,
        [*READING_SCHEMA.names, "run_id", "turn"],
        ["turn", *envelope_arrival_order()],
    )

    with staged(validate(deduplicated)) as validated:
        entries = build_run_ledger(
            run_statuses, validated, last_entry.fact_rows if last_entry else 0
        )
        entries = entries.join(
            ledger.select("run_id", lit(True).alias("is_entered")), "run_id", "left"
        )
        is_published = col("status") == "published"
        is_new = isnull("is_entered")
        entries, newly_published_count = materialize_with_metric(
            entries, count_if(is_published & is_new)
        )
        if newly_published_count:
            last_published_key = (
                entries.where(is_published).agg(F.max(sort_key)).scalar()
            )
            write_layers(
                lake,
                with_processed_at(
                    validated.where(
                        isnull("turn") | (col("turn") <= last_published_key)
                    ),
                    now(),
                ),
            )
            load(lake)
    lake.ledger.append(entries.where(is_new))
