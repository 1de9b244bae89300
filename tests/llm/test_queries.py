"""Tests for the production queries and the corpus pipeline on sample, edge-case and empty tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from emberline.llm import queries, sql
from emberline.llm.corpus import read_table
from tests.comparison import assert_same_rows, collect_rows
from tests.llm import test_repeats
from tests.llm.corpora import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_classifiers import make_quality_sample
from tests.llm.test_tokens import encode_token_ids

LEADING_COLUMNS = {
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.boilerplate_lines: "doc_id:bigint,n_lines:bigint,n_dropped:bigint,kept_sha256:string",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.repeated_passages: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    queries.token_lengths: "length:bigint,n_docs:bigint",
    queries.similar_embeddings: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.packed_sequences: "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint",
    queries.similar_documents: "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
}

BANNER = "Ka lo mi ren"


def write_corpus(spark, folder, rows=(), labels=()):
    tables = {
        "documents": documents(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "embeddings": spark.createDataFrame([], "vec_id long, embedding array<float>"),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def no_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("no_corpus"))


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a synthetic corpus with low-quality text, a banner line, exact and near duplicates of document 1, and edge cases."""
    texts = [
        f"{BANNER}\n" * (seed % 3 == 0) + make_quality_sample(seed)[0]
        for seed in range(300)
    ]
    texts += [texts[1], f"{texts[1]} {generate_text(0, 2)}"]
    rows = [
        *((i, text, "xx", "abc"[i % 7 % 3]) for i, text in enumerate(texts)),
        *make_edge_case_rows(long_words=3000),
    ]
    labels = [
        *((seed, make_quality_sample(seed)[1]) for seed in range(200)),
        (None, 1),
        (1, None),
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("planted"), rows, labels)


@pytest.mark.parametrize("query", LEADING_COLUMNS)
def test_empty_input_returns_empty_result_with_expected_schema(spark, no_corpus, query):
    result_df = query(spark, no_corpus)
    assert result_df.schema.simpleString().startswith(
        f"struct<{LEADING_COLUMNS[query]}"
    )
    assert collect_rows(result_df) == []


def test_line_dedup_matches_reference_sql(spark, sample_data, planted):
    for folder, file_pattern in (
        (sample_data / "sf0.01", "documents.parquet"),
        (planted, "documents.parquet/*.parquet"),
    ):
        with duckdb.connect() as connection:
            connection.execute(
                f"CREATE VIEW documents AS FROM '{folder / file_pattern}'"
            )
            expected = connection.sql(sql.BOILERPLATE_LINES).fetchall()
        assert any(n_dropped for _, _, n_dropped, _ in expected)
        assert_same_rows(
            collect_rows(queries.boilerplate_lines(spark, folder)), expected
        )


def test_repeated_passages_match_brute_force_on_sample_data(spark, sample_data):
    folder = sample_data / "sf0.001"
    expected = []
    for doc_id, spans, kept_bytes in test_repeats.brute_force_span_dedup(
        collect_rows(read_table(spark, folder, "documents")), 400
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(collect_rows(queries.repeated_passages(spark, folder)), expected)


@pytest.mark.parametrize(
    ("query", "table", "label", "prediction", "folds", "fold", "wrong"),
    [
        (queries.document_languages, "documents", "lang", "lang_pred", 4, 2, "zz"),
        (queries.quality_scores, "labels", "quality", "predicted", 5, 0, 0),
    ],
)
def test_predicts_held_out_rows_without_label_leakage(
    spark, sample_data, tmp_path, query, table, label, prediction, folds, fold, wrong
):
    folder = sample_data / "sf0.01"
    rows = query(spark, folder).collect()
    true_labels = dict(
        collect_rows(read_table(spark, folder, table).select("doc_id", label))
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    is_correct = [
        row[prediction] == true_labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert np.mean(is_correct) > 0.95

    corrupted_label = F.when(
        F.col("doc_id").isin([row.doc_id for row in rows if row.held_out]), wrong
    ).otherwise(F.col(label))
    for name in ("documents", "labels"):
        table_df = read_table(spark, folder, name).withColumns(
            {label: corrupted_label} if name == table else {}
        )
        table_df.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_same_rows(collect_rows(query(spark, tmp_path)), list(map(tuple, rows)))


def test_each_pipeline_stage_produces_expected_output(spark, planted, monkeypatch):
    expected_dtypes = read_table(spark, planted, "documents").dtypes
    stage_inputs = []

    def spy_on(stage):
        def wrapper(spark, docs_df, folder):
            assert docs_df.dtypes == expected_dtypes
            stage_inputs.append(docs_df.collect())
            return stage(spark, docs_df, folder)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    packed_df = corpus_pipeline.run(spark, str(planted))
    _, filtered, cleaned, deduplicated, mixed = stage_inputs

    def count_ids(rows):
        return Counter(row.doc_id for row in rows)

    assert count_ids(filtered).keys() & range(300) == {
        seed for seed in range(300) if make_quality_sample(seed)[1]
    }
    assert count_ids(cleaned) == count_ids(filtered)
    assert all(
        BANNER not in row.text and row.n_chars == len(row.text)
        for row in cleaned
        if row.text is not None
    )
    assert count_ids(cleaned) - count_ids(deduplicated) == Counter([300, 301, 1020])
    assert set(mixed) < set(deduplicated) and set(Counter(mixed).values()) == {1, 2}
    token_counts = Counter()
    for row in mixed:
        token_counts[row.doc_id] += len(encode_token_ids(row.text)) + 1
    assert collect_multiset(
        packed_df.groupBy("doc_id").agg(F.sum("length")), "*"
    ) == Counter(token_counts.items())


def test_pipeline_handles_empty_input(spark, no_corpus):
    assert collect_rows(corpus_pipeline.run(spark, str(no_corpus))) == []
