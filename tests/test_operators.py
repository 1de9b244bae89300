import pytest
from pyspark.sql import functions as F

from emberline.operators.filters import allowlist_filter, drop_unresolved
from emberline.operators.ownership import (
    ancestor_lookup,
    get_building_vertices,
    build_parent_lookup,
)
from emberline.operators.summaries import (
    group_count_with_total,
    most_common,
    pivot_count,
    top_n_per_group,
)
from emberline.plans.facts import vertices
from emberline.plans.reports.inventory import build_device_list
from emberline.sources.tables import Tables
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.fleets import write_tables


@pytest.mark.parametrize("as_table", [False, True])
def test_allowlist_matches_exactly_unless_collation_is_given(spark, as_table):
    names_df = spark.createDataFrame(
        [("Café",), ("CAFE",), ("Other",), (None,)], "name string"
    )
    entries = ["Café", "Café", None]
    allowlist = (
        spark.createDataFrame([(entry,) for entry in entries], "entry string")
        if as_table
        else entries
    )
    assert collect_rows(allowlist_filter(names_df, "name", allowlist)) == [("Café",)]
    assert sorted(
        collect_rows(allowlist_filter(names_df, "name", allowlist, "UNICODE_CI_AI"))
    ) == [("CAFE",), ("Café",)]


def test_drop_unresolved_keeps_nulls(spark):
    df = spark.createDataFrame(
        [("1", None), ("unknown", "2"), ("3", "unknown")], "a string, b string"
    )
    assert collect_rows(drop_unresolved(df, ["a", "b"])) == [("1", None)]


def test_grand_total_excludes_rows_with_null_key(spark):
    rows = [("a", "x", 1), ("a", "x", 1), ("b", "x", None), ("b", None, 2)]
    counts_df = group_count_with_total(
        spark.createDataFrame(rows, "k string, l string, id int"), ["k", "l"], "id", "n"
    )
    assert_same_rows(
        collect_rows(counts_df),
        [("a", "x", 2, False), ("b", "x", 0, False), ("Grand Total", "", 2, True)],
    )


def test_pivot_count_distinguishes_missing_group_from_zero_count(spark):
    rows = [
        ("a", "P", 1),
        ("a", "P", 1),
        ("a", "H", None),
        ("b", "P", 2),
        (None, "H", 3),
    ]
    df = spark.createDataFrame(rows, "k string, model string, id int")
    assert_same_rows(
        collect_rows(pivot_count(df, ["k"], "model", "id", {"H": "h", "P": "p"})),
        [("a", 0, 2), ("b", None, 1)],
    )


def test_most_common_skips_null_and_breaks_ties_by_value(spark):
    counts_df = spark.createDataFrame(
        [(None, 9), ("b", 2), ("B", 2), ("A", 1)], "value string, n int"
    )
    assert collect_rows(counts_df.agg(most_common("value", "n"))) == [("B",)]


def test_top_n_per_group_limits_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).withColumn("k", F.col("id") % 2), ["k"], [F.desc("id")], 2
    )
    assert_same_rows(
        collect_rows(top_df), [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)]
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


@pytest.fixture
def rival_owners(spark, tmp_path):
    def make_device(key, kind="panels"):
        return f"d/{key}", "1", key, kind, None, None, "P", None, None

    edges = "d/y>d/a d/x>d/a d/x>d/a d/gone>d/b b/1>d/gone b/2>d/c b/1>d/x d/x>d/c d/e>d/f d/f>d/e d/a>d/deep"
    input_dir = write_tables(
        tmp_path,
        v_buildings=[
            ("b/1", "1", "buildings", "HQ"),
            ("b/2", "2", "buildings", "Annex"),
        ],
        v_devices=[
            make_device("x", kind=None),
            *map(make_device, ["y", "a", "b", "c", "e", "f", "deep"]),
        ],
        owns=[tuple(edge.split(">")) for edge in edges.split()],
    )
    return Tables(spark, input_dir)


def test_parent_lookup_picks_non_building_owner_with_lowest_id(rival_owners):
    vertices_df = vertices(rival_owners)
    parents_df = build_parent_lookup(
        rival_owners.owns, vertices_df, get_building_vertices(vertices_df)
    )
    parent_by_id = dict(
        collect_rows(parents_df.select("_id", "parent.parent_device_id"))
    )
    assert parent_by_id == {
        "d/a": "x",
        "d/b": None,
        "d/c": "x",
        "d/e": "f",
        "d/f": "e",
        "d/deep": "a",
    }


@pytest.mark.parametrize("max_depth", [1, 2, 3])
def test_ancestor_lookup_returns_nearest_building(rival_owners, max_depth):
    ancestors_df = ancestor_lookup(
        rival_owners.owns, rival_owners.v_buildings, max_depth
    ).select("_id", "ancestor_key", "depth")
    expected = [
        ("d/x", "1", 1),
        ("d/gone", "1", 1),
        ("d/c", "2", 1),
        ("d/a", "1", 2),
        ("d/b", "1", 2),
        ("d/deep", "1", 3),
    ]
    assert_same_rows(
        collect_rows(ancestors_df), [row for row in expected if row[2] <= max_depth]
    )


def test_model_filter_is_pushed_down_to_file_scan(rival_owners, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert "In(model, [H,P])" in get_physical_plan(
        build_device_list(rival_owners, ["P", "H"])
    )
