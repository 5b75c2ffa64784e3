"""Stage 2: transform the raw history into the clean layer and the quarantine."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row

from obslake.errors import QualityGateError
from obslake.functions.instants import now
from obslake.jobs import history
from obslake.operators.rules import Rule
from obslake.plans.quality import MAX_ERROR_RATE, audit
from obslake.plans.readings import (
    STANDARD_RULES,
    select_clean_rows,
    deduplicate_with_counts,
    envelope_arrival_order,
    flatten,
    parse_bodies,
    rejected_rows,
    with_processed_at,
    validate,
)
from obslake.reporting import log
from obslake.schemas import READING_SCHEMA
from obslake.session import run_concurrently
from obslake.sources.lake import Lake
from obslake.sources.scratch import staged


def transform(
    lake: Lake,
    arrivals: DataFrame | None = None,
    *,
    rules: Sequence[Rule] = STANDARD_RULES,
    max_error_rate: float = MAX_ERROR_RATE,
    processed_at: datetime | None = None,
) -> Row:
    """Rebuild the clean layer, quarantine new rejects, and return the quality audit.

    Raises `QualityGateError` before any write if the audit fails.

    `arrivals` is the full history, deduplicated and with arrival counts. By default it is built from the lake's raw
    store. Parsing and deduplication run once; the audit and both writes reuse the result.
    """
    if arrivals is None:
        arrivals = deduplicate_with_counts(
            flatten(parse_bodies(lake.raw.read())),
            READING_SCHEMA.names,
            envelope_arrival_order(),
        )
    with staged(validate(arrivals, rules)) as validated:
        audit_result = audit(validated, max_error_rate).first()
        log.info("Quality audit: %s", audit_result.asDict())
        if audit_result.verdict != "pass":
            raise QualityGateError(audit_result)
        write_layers(lake, with_processed_at(validated, processed_at or now()))
    return audit_result


def write_layers(lake: Lake, validated: DataFrame) -> None:
    """Overwrite the clean layer, and append rejects whose natural key is not yet in the quarantine.

    Merged, revised and released readings are preserved. Readings removed by retention are not reinserted.
    """
    run_concurrently(
        lake.spark,
        lambda: history.rebuild_clean_layer(lake, select_clean_rows(validated)),
        lambda: lake.quarantine.insert_new(rejected_rows(validated)),
    )
