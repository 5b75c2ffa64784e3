"""Tests for JSON exports, Parquet file inventories and scratch space."""

import json
from decimal import Decimal
from pathlib import Path
from unittest import mock
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from obslake.errors import LakeError
from obslake.sources import scratch
from obslake.sources.json_lines import write_json_lines
from obslake.sources.parquet import count_rows_per_file
from tests.samples import at, make_df, collect_sorted_tuples


def test_export_preserves_nulls_and_numbers_and_overwrites_previous_output(
    spark, tmp_path
):
    schema = "price decimal(5, 2), note string, points array<struct<ts: timestamp>>"
    folder = str(tmp_path / "export")
    write_json_lines(spark.range(3), folder)
    exported_df = write_json_lines(
        make_df(
            spark, [(Decimal("1.50"), None, [{"ts": at(seconds=0.5)}, None])], schema
        ),
        folder,
    )

    records = [
        json.loads(line) for path in Path(folder).glob("*.json") for line in path.open()
    ]
    assert records == [
        {
            "price": 1.5,
            "note": None,
            "points": [{"ts": "2025-03-01T00:00:00.500000"}, None],
        }
    ]
    assert collect_sorted_tuples(exported_df, "price", "note", "key_count") == [
        (1.5, None, 3)
    ]


def test_inventory_includes_empty_files_and_excludes_marker_files(spark, tmp_path):
    spark.range(5, numPartitions=2).write.parquet(str(tmp_path / "some" / "two files"))
    spark.range(0).write.parquet(str(tmp_path / "none"))
    actual = [
        (Path(path).parent.name, row_count)
        for path, row_count in collect_sorted_tuples(
            count_rows_per_file(spark, str(tmp_path))
        )
    ]
    assert actual == [("none", 0), ("two%20files", 2), ("two%20files", 3)]


def test_staged_data_uses_configured_dir_and_is_deleted_on_exit(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path / "somewhere else"))
    with scratch.staged(spark.range(3, numPartitions=1)) as staged_df:
        path = Path(urlsplit(staged_df.inputFiles()[0]).path)
        assert path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert staged_df.count() == 3
    assert not path.parent.exists()


@pytest.mark.parametrize("count", [0, 4])
def test_metric_is_computed_during_materialization(spark, count):
    df, total = scratch.materialize_with_metric(spark.range(count), F.sum("id"))
    assert (df.count(), total) == (count, sum(range(count)))


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = mock.Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.conf = {}
    with pytest.raises(LakeError):
        scratch.get_checkpoint_dir(cluster_session)

    cluster_session.conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    scratch.get_checkpoint_dir(cluster_session)
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )
