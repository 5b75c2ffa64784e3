import pytest

from obslake.plans import dashboard
from tests.samples import at, collect_dicts, table, collect_sorted_tuples


def temperatures(df) -> list[float]:
    return [temp for _, temp in collect_sorted_tuples(df, "position", "temp_celsius")]


def test_newest_readings_break_ties_by_city_id(stored):
    assert temperatures(dashboard.newest_readings(*stored)) == [4.0, 2.0, 3.0, 5.0, 1.0]
    assert temperatures(dashboard.newest_readings(*stored, limit=2)) == [4.0, 2.0]


@pytest.mark.parametrize(
    ("city_id", "expected"),
    [(0, [(None, 4.0)]), (5, [("birch", 1.0), ("birch", 2.0)]), (7, [])],
)
def test_readings_filtered_by_city_use_current_city_name(stored, city_id, expected):
    assert (
        collect_sorted_tuples(
            dashboard.newest_readings(*stored, city_id=city_id),
            "city_name",
            "temp_celsius",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("question", "limit"),
    [
        (dashboard.newest_readings, 0),
        (dashboard.newest_readings, 501),
        (dashboard.chart_points, 10_001),
    ],
)
def test_out_of_range_limit_raises(stored, question, limit):
    with pytest.raises(ValueError):
        question(*stored, limit)


def test_city_filter_and_limit_apply_per_request(spark, stored):
    request_params = [(5, None), (5, 1), (None, 3), (7, 1), (5, 501)]
    requests_df = table(
        spark,
        "reading_requests",
        [
            (request_id, at(), *params)
            for request_id, params in enumerate(request_params)
        ],
    )
    responses = collect_dicts(
        dashboard.answer_reading_requests(requests_df, *stored).orderBy("request_id")
    )
    actual = [
        (response["status"], [row["temp_celsius"] for row in response["readings"]])
        for response in responses
    ]
    assert actual == [
        (200, [2.0, 1.0]),
        (200, [2.0]),
        (200, [4.0, 2.0, 3.0]),
        (200, []),
        (422, []),
    ]


def test_chart_limit_is_global_and_ties_break_by_city_name(stored):
    assert temperatures(dashboard.chart_points(*stored, limit=4)) == [
        1.0,
        5.0,
        3.0,
        2.0,
    ]
    assert temperatures(dashboard.chart_points(*stored, limit=4, newest=True)) == [
        5.0,
        3.0,
        2.0,
        4.0,
    ]


def test_series_are_nested_in_order_of_first_appearance(stored):
    series = collect_dicts(
        dashboard.build_chart_series(dashboard.chart_points(*stored)).orderBy(
            "series_position"
        )
    )
    actual = [
        (row["city_id"], [point["ts"] for point in row["points"]]) for row in series
    ]
    assert actual == [(5, [at(0), at(2)]), (9, [at(1)]), (6, [at(2)]), (0, [at(2)])]


def test_chart_grid_sorts_alphabetically_and_leaves_gaps_null(stored):
    grid = collect_sorted_tuples(
        dashboard.build_chart_grid(dashboard.chart_points(*stored)),
        "series_position",
        "ts",
        "temp_celsius",
    )
    series = [
        [temp for position, _, temp in grid if position == series_position]
        for series_position in (1, 2, 3, 4)
    ]
    assert series == [
        [None, 5.0, None],
        [1.0, None, 2.0],
        [None, None, 3.0],
        [None, None, 4.0],
    ]


def test_freshness_reports_missing_warehouse_without_raising(lake):
    assert collect_sorted_tuples(dashboard.get_freshness(lake.warehouse)) == [
        (False, None, None)
    ]
