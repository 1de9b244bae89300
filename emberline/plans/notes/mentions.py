"""Detection of device models mentioned in notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.text import text_key
from emberline.operators.filters import drop_nulls
from emberline.operators.skew import skew_join
from emberline.plans.facts import BUILDING_TYPE_KEYS, failures, sightings
from emberline.sources.scratch import materialize
from emberline.sources.tables import Source, Tables

# Model codes contain hyphens, so unlike in phrase tokenization a hyphen is not a delimiter.
_MODEL_TOKEN_PATTERN = r"[\p{L}\p{Nd}-]+"


def note_model_mentions(spark: SparkSession, source: Source) -> DataFrame:
    """Filter each deficiency's candidate models to those that exactly match a whole token in its notes.

    Candidates are all models of the deficiency's device type that were ever inspected in its building.
    ``manufacturer_named`` is true if any matching note also contains the manufacturer's name.
    """
    tables = Tables(spark, source)
    products = materialize(
        sightings(tables, *BUILDING_TYPE_KEYS, "manufacturer", "model").distinct()
    )
    deficiency_keys = (
        failures(tables, "id", *BUILDING_TYPE_KEYS)
        .distinct()
        .withColumnRenamed("id", "deficiency_id")
    )
    stages = drop_nulls(tables.deficiency_stages.select("deficiency_id", "note"))
    stages = stages.withColumn("note_key", text_key("note"))

    # Tokenize each distinct note once. Tokens carry only the note's hash key, and the text is joined back at the end.
    notes = materialize(stages.select("note_key", "note").distinct())
    token = F.explode(
        F.array_distinct(F.regexp_extract_all("note", F.lit(_MODEL_TOKEN_PATTERN), 0))
    ).alias("model")
    models = materialize(products.select("model").distinct())
    note_models = materialize(
        skew_join(notes.select("note_key", token), models, "model", "left_semi")
    )

    deficiency_models = materialize(
        skew_join(stages.drop("note"), note_models, "note_key").distinct()
    )
    candidates = skew_join(
        skew_join(deficiency_models, deficiency_keys, "deficiency_id"),
        products,
        [*BUILDING_TYPE_KEYS, "model"],
    )
    mentions = candidates.select(
        "deficiency_id", "note_key", "manufacturer", "model"
    ).distinct()
    with_text = skew_join(mentions, notes, "note_key", skewed_like=deficiency_models)

    mentions_manufacturer = (F.col("manufacturer") != "") & F.contains(
        F.lower("note"), F.lower("manufacturer")
    )
    return with_text.groupBy("deficiency_id", "manufacturer", "model").agg(
        F.count("*").alias("note_count"),
        F.bool_or(mentions_manufacturer).alias("manufacturer_named"),
    )
