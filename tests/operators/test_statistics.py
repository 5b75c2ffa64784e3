"""Compare sigma clipping, exact percentiles and least squares with Python and NumPy reference implementations."""

import math
import random
import statistics

import numpy as np
import pytest

from obslake.operators.clipping import sigma_clip
from obslake.operators.moments import fit_least_squares
from obslake.operators.quantiles import compute_exact_percentiles
from tests.comparison import assert_same_rows
from tests.samples import make_df, collect_sorted_tuples


def clipped(values: list[float]) -> tuple:
    retained, iterations = values, 0
    while True:
        mean, stddev = statistics.mean(retained), statistics.pstdev(retained)
        inliers = [value for value in retained if abs(value - mean) <= 3 * stddev]
        if len(inliers) == len(retained):
            return (
                len(retained),
                len(values) - len(retained),
                iterations,
                mean,
                stddev,
                min(retained),
                max(retained),
            )
        retained, iterations = inliers, iterations + 1


@pytest.mark.parametrize(
    "max_values_per_task", [1_000, 5], ids=["in_memory", "by_aggregation"]
)
def test_sigma_clip_iterates_until_convergence(spark, max_values_per_task):
    rng = random.Random(0)
    groups = {
        0: [rng.gauss(10, 2) for _ in range(150)] + [30.0, 200.0, -5_000.0],
        1: [0.1] * 12,
        2: [4.0],
        3: [0.0] * 9 + [10.0],
        4: [0.0] * 10 + [10.0],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(5, None)]
    actual_df = sigma_clip(
        make_df(spark, rows, "key bigint, value double"),
        "key",
        "value",
        3,
        max_values_per_task,
    )
    assert_same_rows(
        actual_df,
        make_df(
            spark,
            [(key, *clipped(values)) for key, values in groups.items()],
            actual_df.schema,
        ),
    )


def test_exact_percentiles_use_nearest_rank(spark):
    rng = random.Random(0)
    edge_values = [-(2**40), -65_537, -65_536, -1, 0, 0, 65_535, 65_536, 2**40]
    groups = {
        size: [rng.choice([*edge_values, rng.randrange(10**6)]) for _ in range(size)]
        for size in (1, 2, 19, 20, 400)
    }
    df = make_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key int, value bigint",
    )

    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    expected = [
        (
            size,
            *(
                sorted(values)[math.ceil(size * percentile / 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for size, values in groups.items()
    ]
    assert (
        collect_sorted_tuples(
            compute_exact_percentiles(
                df.groupBy("key", "value").count(), "key", "value", percentiles
            )
        )
        == expected
    )


def test_least_squares_handles_constant_and_collinear_features(spark):
    a, b, noise = np.random.default_rng(0).normal(size=(3, 200))
    target = 3 + 2 * a - b + noise
    design = np.column_stack([a, b, 2 * b, np.ones(200)])
    schema = "a double, b double, twice double, constant double, target double"
    df = make_df(spark, np.column_stack([design, target]).tolist(), schema)

    predicted = df.select(
        fit_least_squares(df, ["a", "b", "twice", "constant"], "target")
    ).toArrow()[0]
    assert predicted.to_numpy() == pytest.approx(
        design @ np.linalg.lstsq(design, target)[0], abs=1e-4
    )
