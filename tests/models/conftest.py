import math
import random

import pytest
from pyspark.sql import DataFrame

from obslake.sources.datasets import read_table
from tests.samples import reading, readings

_INVALID_OVERRIDES = [
    {"temp_celsius": None},
    {"temp_celsius": 60.0},
    {"feels_like_celsius": None},
    {"feels_like_celsius": math.nan},
    {"humidity_pct": None, "weather_condition": None},
    {"pressure_hpa": 0},
    {"wind_speed_m_s": -1.0},
]


def _generate_synthetic_weather() -> list[dict]:
    """Generate a week of hourly readings for 24 cities with daily cycles, wind chill and rain at high humidity.

    About one reading in thirty has missing or invalid values.
    """
    rng, rows = random.Random(0), []
    for city_id in range(24):
        base_temp = rng.uniform(-10, 25)
        base_humidity = rng.randrange(40, 70)
        max_wind = rng.uniform(2, 12)
        for hour in range(7 * 24):
            temp = (
                base_temp
                + 6 * math.sin((hour + city_id) * math.pi / 12)
                + rng.gauss(0, 0.5)
            )
            humidity = base_humidity + rng.randrange(-30, 31)
            wind = rng.uniform(0, max_wind)
            measurements = {
                "feels_like_celsius": temp - 0.7 * wind + rng.gauss(0, 0.2),
                "humidity_pct": humidity,
                "wind_speed_m_s": wind,
                "weather_condition": (
                    "Rain" if humidity + rng.gauss(0, 8) > 70 else "Fair"
                ),
            }
            overrides = rng.choice(_INVALID_OVERRIDES) if rng.randrange(30) == 0 else {}
            rows.append(reading(city_id, hour, temp, **measurements) | overrides)
    return rows


@pytest.fixture(params=["made_up", "stored"])
def typical(spark, data_root, request) -> DataFrame:
    if request.param == "made_up":
        return readings(spark, _generate_synthetic_weather())
    return read_table(spark, f"{data_root}/sf0.01", "stored_readings")


@pytest.fixture
def odd(spark, odd_data) -> DataFrame:
    return read_table(spark, odd_data, "stored_readings")
