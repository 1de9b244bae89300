"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the corpus table directory. All stages
except the last preserve their input columns, including any extra ones. Every stage returns an empty
DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm import lines, minhash, mixing, quality, queries
from emberline.llm.corpus import read_table
from emberline.sources.scratch import release, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table.

    Null text is scored as empty, and duplicate rows get the same result. Without labels, all documents are kept.
    """
    model = quality.train(docs, read_table(spark, sf_dir, "labels"))
    return quality.filter_by_quality(docs, model, queries.QUALITY_THRESHOLD)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every occurrence of lines that appear in ten or more documents, and recompute ``n_chars``.

    Rows are kept even if their text becomes empty. Null text stays null, and duplicate rows count once.
    """
    cleaned_df = lines.drop_common_lines(
        docs, queries.BOILERPLATE_DOCUMENTS, keep_first=False
    )
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster, and deduplicate identical rows.

    Texts that are null or contain no words are never treated as near-duplicates, so they are kept.
    """
    return minhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights, emitting each at most twice with its original ID.

    A null source is treated as a separate source. Texts that are null or contain no words are dropped.
    """
    return mixing.apply_mix(docs, queries.mix_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of all rows, including duplicates, into 1024-token sequences. Null text is treated as empty."""
    return queries.packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", drop_boilerplate),
    ("minhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope(spark) as persist_result:
            result_df = persist_result(stage(spark, docs, sf_dir))
        release(docs)
        docs = result_df
    return docs
