"""JSON exports for dashboards and other consumers, written under the lake's `exports` folder."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from obslake.plans import dashboard, star
from obslake.schemas import MEASURES
from obslake.session import run_concurrently
from obslake.sources.json_lines import write_json_lines
from obslake.sources.lake import Lake


def export_feeds(lake: Lake) -> dict[str, DataFrame]:
    """Overwrite the 'metrics', 'readings' and 'status' feeds, then read them back and return them.

    A feed may span many files, so each record includes its `position`. Raises `TableNotPublishedError` if the
    warehouse has not been published.
    """
    readings, cities = lake.warehouse.open_end(dashboard.DEFAULT_READINGS, newest=True)
    feed_builders = {
        "metrics": lambda: dashboard.rank_by_city_name(lake.warehouse.open().metrics),
        "readings": lambda: dashboard.newest_readings(readings, cities),
        "status": lambda: dashboard.get_freshness(lake.warehouse).select(
            lit(1).alias("position"), "*"
        ),
    }

    def write_feed(name: str) -> DataFrame:
        return write_json_lines(
            feed_builders[name](), lake.folder(f"exports/dashboard/{name}")
        )

    return dict(
        zip(
            feed_builders,
            run_concurrently(
                lake.spark, *(partial(write_feed, name) for name in feed_builders)
            ),
            strict=True,
        )
    )


def export_history(lake: Lake, readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Overwrite the history export with all readings and their current city names, then read it back and return it."""
    enriched = star.join_city_dimension(
        readings, cities, "city_name", "country"
    ).select(
        "city_id",
        "reading_timestamp",
        "city_name",
        "country",
        *MEASURES,
        "weather_condition",
        "weather_description",
        "processed_at",
    )
    return write_json_lines(enriched, lake.folder("exports/history"))
