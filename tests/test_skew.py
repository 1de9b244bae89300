"""Verify correct results and balanced partitions when one hot key accounts for a third of the rows."""

import inspect
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from emberline import catalog
from emberline.operators import skew
from emberline.operators.ordering import (
    last_preceding_value,
    lead_value,
    with_row_number,
    running,
    running_in_window,
    preceding_sum,
)
from emberline.operators.skew import find_hot_key_hashes, skew_join
from emberline.plans.facts import sightings
from emberline.session import setting
from emberline.sources.tables import Tables
from tests.comparison import (
    assert_same_rows,
    get_physical_plan,
    query,
    collect_rows,
    get_reference_sql,
)
from tests.fleets import make_example_fleet, write_tables
from tests.side_by_side import run_cases_concurrently

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NUM_ROWS = 600_000


@pytest.fixture
def facts(spark):
    id_col = F.col("id")
    key_col = F.when(id_col % 3 == 0, 7).when(id_col % 5 != 1, id_col % 50_000)
    return spark.range(NUM_ROWS).withColumn("key", key_col.cast("long"))


def max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_detects_hot_keys_including_null(spark, facts):
    expected = spark.sql("SELECT xxhash64(7L), xxhash64(CAST(NULL AS BIGINT))").first()
    assert sorted(find_hot_key_hashes(facts.select("key"))) == sorted(expected)
    assert find_hot_key_hashes(facts.select("id")) == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, facts, configure, how):
    configure(NO_BROADCAST_CONF)
    # Each join key appears twice and has a narrower type than in the fact table.
    lookup_df = spark.range(40_000).select(
        (F.col("id") % 20_000).cast("int").alias("key"), F.col("id").alias("value")
    )
    salted_df = skew_join(facts, lookup_df, "key", how)
    assert "_salt" in get_physical_plan(salted_df)

    checksum_exprs = [F.count("*"), F.sum(F.hash(*salted_df.columns))]
    assert (
        salted_df.agg(*checksum_exprs).first()
        == facts.join(lookup_df, "key", how).agg(*checksum_exprs).first()
    )


def test_salting_balances_partitions(spark, facts, configure):
    configure({**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"})
    lookup_df = spark.range(50_000).select(
        F.col("id").alias("key"), F.col("id").alias("value")
    )
    assert max_partition_size(facts.join(lookup_df, "key", "left")) > NUM_ROWS / 3
    assert max_partition_size(skew_join(facts, lookup_df, "key", "left")) < NUM_ROWS / 5


def test_small_lookup_is_broadcast_without_salting(spark, facts):
    plan = get_physical_plan(skew_join(facts, spark.range(10).toDF("key"), "key"))
    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


def test_skew_join_rejects_unsupported_join_type(facts):
    with pytest.raises(ValueError, match="full"):
        skew_join(facts, facts, "key", "full")


def may_call_skew_join(obj, visited):
    """Return whether a library function or class references ``skew_join``, directly or transitively."""
    if obj is skew_join:
        return True
    if (
        not callable(obj)
        or not getattr(obj, "__module__", "").startswith("emberline")
        or obj in visited
    ):
        return False
    visited.add(obj)
    namespace = vars(inspect.getmodule(obj))
    return any(
        may_call_skew_join(namespace.get(name), visited)
        for name in set(re.findall(r"\w+", inspect.getsource(obj)))
    )


SALTED_JOBS = [
    name for name, job in catalog.jobs().items() if may_call_skew_join(job, set())
]


def lower_salting_threshold(monkeypatch):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "MIN_SAMPLED_ROWS", 2)


@pytest.fixture(scope="module")
def salted_outcomes(request, awkward):
    def check_job(spark, name):
        job = catalog.jobs()[name]
        expected = (
            query(awkward, get_reference_sql(job))
            if get_reference_sql(job)
            else collect_rows(job(spark, awkward))
        )
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            assert_same_rows(collect_rows(job(spark, awkward)), expected)

    with pytest.MonkeyPatch.context() as monkeypatch:
        lower_salting_threshold(monkeypatch)
        return run_cases_concurrently(
            request,
            test_jobs_give_the_same_rows_on_their_paths_for_large_data,
            check_job,
        )


@pytest.mark.parametrize("name", SALTED_JOBS)
def test_jobs_give_the_same_rows_on_their_paths_for_large_data(
    request, salted_outcomes, name
):
    salted_outcomes[request.node.name].result()


def test_salted_join_preserves_predicate_pushdown(
    spark, tmp_path, configure, monkeypatch
):
    configure({**NO_BROADCAST_CONF, "spark.sql.maxMetadataStringLength": "1000"})
    lower_salting_threshold(monkeypatch)
    tables = Tables(spark, write_tables(tmp_path, **make_example_fleet()))
    plan = get_physical_plan(
        sightings(tables, "id", "building_id", "device_type", "model")
    )
    assert "_salt" in plan
    assert all(
        f"IsNotNull({column})" in plan for column in ("building_id", "type", "model")
    )


@pytest.mark.parametrize("scan", [running, running_in_window])
def test_running_measures_match_python_reference(spark, scan):
    rng = random.Random(0)
    # Keep non-null marks sparse so some blocks have none and must forward-fill from an earlier block.
    rows = [
        (
            rng.choice([0, 5, rng.randrange(40)]),
            step,
            rng.choice([None, 1, 5]),
            step if rng.random() < 0.01 else None,
        )
        for step in range(1500)
    ]
    rows_by_key = defaultdict(list)
    for row in rows:
        rows_by_key[row[0]].append(row)
    expected = []
    for group_rows in rows_by_key.values():
        total, last_mark = 0, None
        for row, next_step in zip(
            group_rows, [next_row[1] for next_row in group_rows[1:]] + [None]
        ):
            expected.append((*row, total, last_mark, next_step))
            total = total + (row[2] or 0)
            last_mark = last_mark if row[3] is None else row[3]

    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "key int, step int, weight int, mark int")
    measures = {
        "a": preceding_sum(F.col("weight")),
        "b": last_preceding_value(F.col("mark")),
        "c": lead_value(F.col("step")),
    }
    assert_same_rows(collect_rows(scan(df, ["key"], ["step"], **measures)), expected)


def test_running_distributes_single_group_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    numbered_df = with_row_number(spark.range(80_000), ["id"])
    assert max_partition_size(numbered_df.where("row_id = id")) < 80_000 / 5
    assert numbered_df.where("row_id = id").count() == 80_000


def test_weighted_row_numbers_are_cumulative_offsets(spark):
    df = spark.createDataFrame(
        [("b", 3), (None, 2), ("a", 1), ("c", 1)], "name string, size int"
    )
    numbered_df = with_row_number(df, ["name"], weight=F.col("size"))
    assert dict(collect_rows(numbered_df.select("name", "row_id"))) == {
        None: 0,
        "a": 2,
        "b": 3,
        "c": 6,
    }
