"""Queries that run each operator with its production settings on a full table read from a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm import (
    embeddings,
    language,
    lines,
    minhash,
    mixing,
    packing,
    quality,
    repeats,
    token_counts,
)
from emberline.llm.corpus import text_or_empty, read_table
from emberline.llm.tokens import Encoder
from emberline.sources.files import Location

SOURCE_WEIGHTS = (5, 2, 1)
MIX_RATIO = 1.5
MAX_COPIES = 2
BOILERPLATE_DOCUMENTS = 10
QUALITY_THRESHOLD = 0.3
REPEAT_BYTES = 400
COSINE_THRESHOLD = 0.9
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def document_languages(spark: SparkSession, folder: Location) -> DataFrame:
    """Identify each document's language, excluding the 25% of documents marked ``held_out`` from training."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (_assign_fold(4) == 2).alias("held_out"), "lang", "text"
    )
    docs = docs.fillna(False, "held_out")
    return language.identify_language(
        docs.drop("lang"), language.train(docs.where(~F.col("held_out")))
    ).drop("text")


def source_mix(spark: SparkSession, folder: Location) -> DataFrame:
    """Count the words ``taken`` per document, with source weights 5, 2, 1, ... and a budget of 150% of all words."""
    plan = mix_plan(read_table(spark, folder, "documents"))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def boilerplate_lines(spark: SparkSession, folder: Location) -> DataFrame:
    """Remove lines that occur in ten or more documents and return per-document line counts and checksums."""
    docs = _read_texts(spark, folder)
    cleaned = lines.apply_bitmaps(
        docs, lines.build_keep_bitmaps(docs, BOILERPLATE_DOCUMENTS, keep_first=False)
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, folder: Location) -> DataFrame:
    """Score each document's quality, excluding the 20% of labels marked ``held_out`` from training."""
    docs = _read_texts(spark, folder)
    is_held_out = _assign_fold(5).eqNullSafe(0)
    model = quality.train(docs, read_table(spark, folder, "labels").where(~is_held_out))
    scored = docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        quality.predict_quality(model).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def repeated_passages(spark: SparkSession, folder: Location) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and return per-document counts and checksums."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return repeats.remove_repeats(_read_texts(spark, folder), REPEAT_BYTES).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_lengths(
    spark: SparkSession, folder: Location, vocabulary: Location | None = None
) -> DataFrame:
    """Return a histogram of document token counts, with the quantile and truncated total at each length."""
    return token_counts.length_histogram(
        _read_texts(spark, folder), Encoder(spark, vocabulary)
    ).drop("group")


def similar_embeddings(spark: SparkSession, folder: Location) -> DataFrame:
    """Return each vector's near-duplicate links and cluster at a cosine similarity of at least 0.9."""
    return embeddings.find_near_duplicates(
        read_table(spark, folder, "embeddings"), COSINE_THRESHOLD
    )


def packed_sequences(
    spark: SparkSession, folder: Location, vocabulary: Location | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's sequence and offset."""
    return packing_plan(_read_texts(spark, folder), vocabulary)


def similar_documents(spark: SparkSession, folder: Location) -> DataFrame:
    """Cluster near-duplicate documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return minhash.near_duplicates(_read_texts(spark, folder)).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def mix_plan(docs: DataFrame) -> DataFrame:
    """Plan the source mix for ``docs`` with the production settings."""
    return mixing.plan_mix(docs, SOURCE_WEIGHTS, MIX_RATIO, MAX_COPIES)


def packing_plan(docs: DataFrame, vocabulary: Location | None = None) -> DataFrame:
    """Pack ``docs`` with the production settings, replacing each chunk's token IDs with a checksum."""
    chunks = packing.encode_and_chunk(
        docs, Encoder(docs.sparkSession, vocabulary), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _read_texts(spark: SparkSession, folder: Location) -> DataFrame:
    return read_table(spark, folder, "documents").select(
        "doc_id", F.col("text").cast("string")
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
