import json
from pathlib import Path

from obslake.sources.raw_store import read_document_files
from tests.inspection import get_file_mtimes, count_completed_tasks
from tests.samples import at, documents, table, collect_sorted_tuples, values

# Synthetic edge cases for a line-delimited format.
BODIES = [
    "",
    " \n",
    '{"cut": "of',
    'line\r\nbreaks\u2028"quotes" \\u0041',
    "\x00\N{SUN WITH FACE}",
    "x" * 100_000,
]


def test_bodies_round_trip_unchanged(spark, lake):
    lake.raw.land(documents(spark, BODIES))
    assert collect_sorted_tuples(lake.raw.read(), "document_id", "body") == list(
        enumerate(BODIES)
    )


def test_envelopes_are_json_lines_partitioned_by_utc_fetch_date(spark, lake):
    rows = [
        (1, "New Town", at(microseconds=-1), "{}"),
        (2, "New Town", at(), "{}"),
        (3, "New Town", at(), "{}"),
    ]
    lake.raw.land(table(spark, "raw_documents", rows))
    keys_by_partition = {
        str(path.parent.relative_to(lake.raw.path)): [
            json.loads(line)["object_key"] for line in path.open()
        ]
        for path in Path(lake.raw.path).rglob("*.json")
    }
    assert keys_by_partition == {
        "year=2025/month=02/day=28": ["2025/02/28/new_town_20250228_235959.json"],
        "year=2025/month=03/day=01": ["2025/03/01/new_town_20250301_000000.json"] * 2,
    }
    assert (
        collect_sorted_tuples(
            lake.raw.read(), "document_id", "location_name", "fetched_at", "body"
        )
        == rows
    )


def test_repeated_landing_appends_only_new_documents_and_preserves_existing_files(
    spark, lake
):
    lake.raw.land(documents(spark, ["a", "a"]))
    mtimes_before = get_file_mtimes(lake.raw.path)
    lake.raw.land(documents(spark, ["a", "a", "a"]))
    assert values(lake.raw.read(), "document_id") == [0, 1, 2]
    assert mtimes_before.items() < get_file_mtimes(lake.raw.path).items()


def test_batch_and_stream_reads_handle_mixed_compressed_and_plain_envelopes(
    spark, lake, tmp_path
):
    lake.raw.land(documents(spark, BODIES), compressed=True)
    lake.raw.land(documents(spark, [*BODIES, "{}"]))
    assert (
        sum(Path(path).stat().st_size for path in get_file_mtimes(lake.raw.path))
        < 10_000
    )
    assert collect_sorted_tuples(lake.raw.read(), "document_id", "body") == list(
        enumerate([*BODIES, "{}"])
    )

    writer = lake.raw.read_stream().writeStream.trigger(availableNow=True)
    writer.start(
        str(tmp_path / "copy"), checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "copy")), "document_id", "body"
    ) == list(enumerate([*BODIES, "{}"]))


def test_read_includes_single_document_files_and_envelopes(spark, lake):
    folder = Path(lake.raw.path, "2025/03/01")
    folder.mkdir(parents=True)
    (folder / "żuraw_a+b_20250301_013000.json").write_text(
        '{\n  "id": 1\n}', encoding="utf-8"
    )
    (folder / "notes.txt").write_text("not a document")
    lake.raw.land(documents(spark, ["{}"]))
    actual = collect_sorted_tuples(
        lake.raw.read(), "location_name", "fetched_at", "body"
    )
    assert actual == [("Town", at(), "{}"), ("żuraw_a+b", at(1.5), '{\n  "id": 1\n}')]


def test_reads_document_without_timestamp_in_filename(spark, tmp_path):
    (tmp_path / "sample.json").write_text("{}")
    documents_df = read_document_files(spark, str(tmp_path)).where(
        "fetched_at IS NOT NULL"
    )
    assert collect_sorted_tuples(documents_df, "location_name", "body") == [
        ("sample", "{}")
    ]


def test_land_as_files_preserves_id_timestamp_and_body(spark, lake):
    names = ["New Town", " padded", "", "../up:x.json", "Ż" * 300]
    rows = [
        (i - 1, name, at(microseconds=i - 1), BODIES[i + 1])
        for i, name in enumerate(names)
    ]
    lake.raw.land_as_files(table(spark, "raw_documents", rows))
    mtimes_before = get_file_mtimes(lake.raw.path)
    lake.raw.land_as_files(table(spark, "raw_documents", rows))
    assert collect_sorted_tuples(
        lake.raw.read(), "document_id", "fetched_at", "body"
    ) == [(row[0], *row[2:]) for row in rows]
    assert (
        f"{lake.raw.path}/2025/02/28/new_town_20250228_235959.999999_-1.json"
        in mtimes_before
    )
    assert get_file_mtimes(lake.raw.path) == mtimes_before


def test_many_small_files_are_listed_and_read_with_few_tasks(spark, lake, tmp_path):
    bodies = [*BODIES[1:], *map(str, range(1_000))]
    settings = spark.conf.getAll
    lake.raw.land_as_files(documents(spark, bodies))
    tasks_before = count_completed_tasks(spark)
    writer = lake.raw.read_stream().writeStream.trigger(availableNow=True)
    writer.start(
        str(tmp_path / "copy"), checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert 0 < count_completed_tasks(spark) - tasks_before < 20
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "copy")), "document_id", "body"
    ) == list(enumerate(bodies))

    documents_df = read_document_files(spark, lake.raw.path)
    assert documents_df.rdd.getNumPartitions() < 5
    assert documents_df.sparkSession is spark and spark.conf.getAll == settings
