from obslake.plans.fetching import find_redundant_locations, plan_fetches
from tests.samples import payload, make_polling_inputs, collect_sorted_tuples


def test_redundancy_check_only_considers_locations_with_stable_city_id(spark):
    cities_by_location = [(7, 8), (7, 7), (7, None), (8, 8), (7, 7), (None, None)]
    responses = {
        run: [payload(cities[run]) for cities in cities_by_location] for run in (0, 1)
    }
    runs_df, locations_df, provider = make_polling_inputs(spark, responses)
    redundant_df = find_redundant_locations(
        provider.fetch(plan_fetches(runs_df, locations_df))
    )
    assert collect_sorted_tuples(
        redundant_df, "location_id", "city_id", "kept_location_id", "payloads"
    ) == [(2, 7, 1, 1), (4, 7, 1, 2)]
