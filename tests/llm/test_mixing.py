"""Tests for source mixing: token targets against an iterative reallocation reference, and sampling properties."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from emberline.llm import mixing
from tests.llm.corpora import collect_multiset, documents, make_edge_case_rows


def expected_token_allocation(sizes, weights, budget, max_copies=2):
    capped = set()
    while True:
        scale = (budget - sum(max_copies * sizes[s] for s in capped)) / sum(
            weights[s] for s in sizes.keys() - capped
        )
        over_cap = {
            s
            for s in sizes.keys() - capped
            if scale * weights[s] > max_copies * sizes[s]
        }
        if not over_cap:
            return {
                s: max_copies * sizes[s] if s in capped else scale * weights[s]
                for s in sizes
            }
        capped |= over_cap


def make_corpus():
    rng = random.Random(0)
    sources = ["Z", "a", "hot", "hot", "hot", "hot", "é", "￿", "😀", None]
    rows = [
        (i, "w " * int(rng.lognormvariate(4, 0.8)), "xx", rng.choice(sources))
        for i in range(4000)
    ]
    return [
        *rows,
        *[(7, "one row many times", "xx", "hot")] * 900,
        (5000, "", "xx", "void"),
        *make_edge_case_rows(6000, 300),
    ]


@pytest.fixture(scope="module")
def plan(spark):
    return mixing.plan_mix(documents(spark, make_corpus()), (5, 2, 1), total_ratio=1.5)


def test_sources_reach_their_capped_targets(plan):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = defaultdict(int)
    for _, text, _, source in make_corpus():
        sizes[source] += len((text or "").encode().split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = expected_token_allocation(
        sizes,
        {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted_sources)},
        1.5 * sum(sizes.values()),
    )
    assert any(target < 2 * sizes[s] for s, target in targets.items())

    assert collect_multiset(plan, "doc_id", "size") == Counter(
        (row[0], len((row[1] or "").encode().split())) for row in make_corpus()
    )
    for row in plan.collect():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        min_copies = row.target // row.source_size if row.size else 0
        assert min_copies <= row.copies <= min(min_copies + bool(row.size), 2)
        sampled_sizes[row.source] += row.copies * row.size
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    assert all(
        abs(sampled_sizes[s] - targets[s]) <= max_doc_sizes[s] / 2 + 0.005 * targets[s]
        for s in sizes
    )


def test_apply_mix_emits_planned_copies_of_each_row(spark, plan):
    docs_df = documents(spark, make_corpus())
    mixed_df = mixing.apply_mix(docs_df, plan)
    assert mixed_df.columns == docs_df.columns
    assert collect_multiset(mixed_df, "doc_id") == Counter(
        (row.doc_id,) for row in plan.collect() for _ in range(row.copies)
    )


def test_plan_is_independent_of_partitioning(spark, configure, plan):
    configure(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    rerun_plan = mixing.plan_mix(
        documents(spark, make_corpus()[::-1], partitions=7), (5, 2, 1), total_ratio=1.5
    )
    assert collect_multiset(
        rerun_plan, "doc_id", "target", "copies"
    ) == collect_multiset(plan, "doc_id", "target", "copies")


def test_weighted_sample_matches_inclusion_probabilities_and_has_fixed_size(spark):
    rows = [(i, "x" * (64, 76)[i % 2], "xx", "a") for i in range(40_000)] + [
        (-1, "x" * 900, "xx", "a"),
        (-2, "x"),
    ]
    options = {"total_ratio": 0.4, "size": F.length("text"), "size_power": 4}
    plan = mixing.plan_mix(documents(spark, rows), {"a": 1}, **options)
    means_by_size = {
        row[0]: row[1:]
        for row in plan.groupBy("size")
        .agg(F.avg("inclusion"), F.avg("copies"))
        .collect()
    }
    assert (means_by_size[900], means_by_size[1]) == ((1, 1), (0, 0))
    assert means_by_size[76][0] / means_by_size[64][0] == pytest.approx((76 / 64) ** 4)
    for inclusion, sampling_rate in means_by_size.values():
        assert sampling_rate == pytest.approx(inclusion, abs=0.01)
    assert plan.agg(F.sum("copies") == F.round(F.sum("inclusion"))).first()[0]
