import pytest
from pyspark.sql import DataFrame

from obslake.plans.star import get_latest_per_city
from tests.samples import reading, readings


@pytest.fixture
def stored(spark) -> tuple[DataFrame, DataFrame]:
    """Return readings and their cities, covering a renamed city, names differing only by case, and a null name."""
    rows = [
        reading(5, 0, 1.0, city_name="Old Birch"),
        reading(5, 2, 2.0, city_name="birch"),
        reading(6, 2, 3.0, city_name="BIRCH"),
        reading(0, 2, 4.0, city_name=None),
        reading(9, 1, 5.0, city_name="Älder"),
    ]
    return readings(spark, rows), get_latest_per_city(readings(spark, rows))
