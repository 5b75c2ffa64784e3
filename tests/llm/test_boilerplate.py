import random
from collections import defaultdict

import pytest

from obslake.llm.boilerplate import find_boilerplate, remove_boilerplate
from tests.inspection import get_formatted_plan
from tests.llm.corpora import assert_columns_preserved, with_conflicting_columns
from tests.samples import collect_dicts, make_df, collect_sorted_tuples


def pages(spark, rows):
    return make_df(spark, rows, "doc_id bigint, source string, text string")


@pytest.mark.parametrize("broadcasts", [True, False])
def test_removal_matches_exact_site_counts(request, spark, broadcasts):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    rng = random.Random(0)
    sites_by_line = defaultdict(set)
    rows = [
        (
            doc_id,
            f"site{max(rng.randrange(-10, 20), 0)}",
            [f"line {int(rng.paretovariate(0.5))}" for _ in range(6)],
        )
        for doc_id in range(300)
    ]
    for _, site, lines in rows:
        for line in lines:
            sites_by_line[line].add(site)
    expected = [
        (doc_id, [line for line in lines if len(sites_by_line[line]) < 5])
        for doc_id, _, lines in rows
    ]
    result_df = remove_boilerplate(
        pages(spark, [(*row[:2], "\n".join(row[2])) for row in rows]), min_sites=5
    )
    assert collect_sorted_tuples(result_df, "doc_id", "text", "removed_lines") == [
        (doc_id, "\n".join(remaining), 6 - len(remaining))
        for doc_id, remaining in expected
    ]
    assert {4, 5} <= set(map(len, sites_by_line.values()))
    assert "Python" not in get_formatted_plan(result_df)


def test_falls_back_to_exact_counts_when_sketch_estimate_is_near_threshold(spark):
    lines_df = spark.range(1, 500).selectExpr(
        "id AS line", "explode(sequence(1000 * id + 1, 1001 * id)) AS site"
    )
    actual = collect_dicts(find_boilerplate(lines_df, min_sites=200, sketch_bits=7))
    assert sorted(row["line"] for row in actual) == list(range(200, 500))
    assert all(row["sites"] == row["line"] for row in actual if row["is_exact"])
    assert all(row["is_exact"] for row in actual if row["line"] < 230)
    assert any(row["sites"] != row["line"] for row in actual)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a", "menu\n\nown\nown\n menu\t\r"),
        (1, "a", "menu\n\nown\nown\n menu\t\r"),
        (1, "b", "other\nmenu\n"),
        (None, None, "own\nmenu"),
        (2, "b", "menu"),
        (3, "b", None),
        (4, "a", ""),
    ]
    result_df = remove_boilerplate(
        with_conflicting_columns(pages(spark, rows)), min_sites=2
    )
    assert_columns_preserved(result_df, "removed_lines")
    assert collect_sorted_tuples(result_df, "doc_id", "text", "removed_lines") == [
        (None, "own", 1),
        *[(1, "\nown\nown", 2)] * 2,
        (1, "other\n", 1),
        (2, "", 1),
        (3, None, 0),
        (4, "", 0),
    ]


def test_removes_all_boilerplate_from_very_long_text(spark):
    content_lines = [f"line {number}" for number in range(60_000)]
    rows = [(1, "a", "\nmenu\n".join(content_lines) + "\nmenu"), (2, "b", "menu")]
    result_df = remove_boilerplate(pages(spark, rows), min_sites=2).where("doc_id = 1")
    assert collect_sorted_tuples(result_df, "text", "removed_lines") == [
        ("\n".join(content_lines), 60_000)
    ]


def test_handles_empty_input(spark):
    assert remove_boilerplate(pages(spark, [])).collect() == []
