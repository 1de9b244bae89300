"""Association rule mining for device types that fail in the same building and month."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.dates import month_start
from emberline.operators.shaping import union_all
from emberline.operators.skew import skew_join, repartition_by_hash
from emberline.plans.facts import BUILDING_TYPE_KEYS, failures
from emberline.sources.scratch import materialize
from emberline.sources.tables import Source, Tables

BASKET_KEYS = ["building_id", "month"]


def co_failing_types(
    spark: SparkSession,
    source: Source,
    *,
    min_baskets: int = 3,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Mine association rules with one or two antecedent types and one consequent, with confidence and lift.

    A basket is the set of types that failed in one building and month. Itemsets are counted level by level
    (Agrawal and Srikant's Apriori): baskets are pruned to frequent types, and only frequent pairs are
    extended to triples. MLlib's FP-growth has no limit on itemset length, so it would enumerate every
    subset of a large site's basket.
    """
    deficiencies = failures(
        Tables(spark, source), *BUILDING_TYPE_KEYS, "last_updated_at"
    )
    items = materialize(
        deficiencies.select(
            *BUILDING_TYPE_KEYS, month_start("last_updated_at").alias("month")
        ).distinct()
    )
    total_baskets = items.select(*BASKET_KEYS).distinct().count()
    support_threshold = max(min_baskets, math.ceil(total_baskets * min_support))

    def find_frequent_itemsets(candidates: DataFrame) -> DataFrame:
        counts = candidates.groupBy("members").agg(
            F.sum("copies").alias("basket_count")
        )
        return materialize(counts.where(F.col("basket_count") >= support_threshold))

    candidate_singles = items.withColumns(
        {"members": F.array("device_type"), "copies": F.lit(1)}
    )
    frequent_singles = find_frequent_itemsets(candidate_singles)
    basket_items = skew_join(
        candidate_singles, frequent_singles, "members", "left_semi"
    ).groupBy(*BASKET_KEYS)
    basket_items = basket_items.agg(
        F.sort_array(F.collect_list("device_type")).alias("rest")
    )
    # Deduplicate identical baskets so each is expanded once, weighted by its count.
    baskets = repartition_by_hash(
        materialize(basket_items.groupBy("rest").agg(F.count("*").alias("copies"))),
        "rest",
    )

    candidate_pairs = _extend_itemsets(
        _extend_itemsets(baskets.withColumn("members", F.array().cast("array<string>")))
    )
    frequent_pairs = find_frequent_itemsets(candidate_pairs)
    frequent_triples = find_frequent_itemsets(
        _extend_itemsets(
            skew_join(candidate_pairs, frequent_pairs, "members", "left_semi")
        )
    )
    return _build_association_rules(
        union_all([frequent_singles, frequent_pairs, frequent_triples]), total_baskets
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend ``members`` by one item, emitting a row for each later type in its sorted basket."""
    exploded = itemsets.select("*", F.posexplode("rest").alias("position", "added"))
    return exploded.select(
        F.array_append("members", F.col("added")).alias("members"),
        F.slice("rest", F.col("position") + 2, F.size("rest")).alias("rest"),
        "copies",
    )


def _build_association_rules(
    frequent_itemsets: DataFrame, total_baskets: int
) -> DataFrame:
    def join_support_count(rules: DataFrame, itemset: Column, name: str) -> DataFrame:
        return skew_join(
            rules.withColumn(name, itemset),
            frequent_itemsets.toDF(name, f"{name}_count"),
            name,
        )

    rules = frequent_itemsets.where(F.size("members") > 1).withColumn(
        "then_type", F.explode("members")
    )
    rules = join_support_count(
        rules, F.array_except("members", F.array("then_type")), "premise"
    )
    rules = join_support_count(rules, F.array("then_type"), "conclusion")
    confidence = F.col("basket_count") / F.col("premise_count")
    return rules.select(
        F.get("premise", 0).alias("if_type"),
        F.get("premise", 1).alias("and_type"),
        "then_type",
        "basket_count",
        confidence.alias("confidence"),
        (confidence / (F.col("conclusion_count") / total_baskets)).alias("lift"),
    )
