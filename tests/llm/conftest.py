import pytest

from obslake.session import using_settings


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    """Use few shuffle partitions, since task startup overhead dominates these operators' many small stages."""
    with using_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
