"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CORPUS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names of the operators' internal and output columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = "row document digest node label size copies length rank score kept spans lines bitmap offset group".split()
CONFLICTING_COLUMN_NAMES.append("a.b")


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ren tu sha bel or in ve"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_rows(first_id: int = 1000, long_words: int = 200_000) -> list[tuple]:
    """Return rows with nulls in each column, blank, very long and non-ASCII text, and duplicate rows and IDs."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "\n\n",
        "12 + 3",
        "İß ÉCOLE ünï 😀 漢字\x00",
        generate_text(1, long_words),
    ]
    rows = [(first_id + i, text, "xx", "odd") for i, text in enumerate(texts)]
    duplicate = (first_id + 20, generate_text(2, 90), None, None)
    same_id_rows = [
        (first_id + 21, generate_text(seed, 90), "xx", "odd") for seed in (3, 4)
    ]
    null_id_rows = [(None, generate_text(5, 90), "xx", "odd"), (None, None, None, None)]
    return [
        *rows,
        duplicate,
        duplicate,
        *same_id_rows,
        *null_id_rows,
        (-(2**63), "least", "xx", ""),
        (2**63 - 1, "most", "xx", ""),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a ``doc_id, text, lang, source`` DataFrame with extra columns to test for name collisions.

    Rows may omit trailing fields, which default to null.
    """
    table = pa.Table.from_pylist(
        [dict(zip(CORPUS_SCHEMA.names, row)) for row in rows], CORPUS_SCHEMA
    )
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def min_reachable_ids(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the minimum non-null ID in each row's connected component, given ``edges`` as row index pairs."""
    labels = list(range(len(ids)))
    for src, dst in edges:
        old_label, new_label = labels[src], labels[dst]
        if old_label != new_label:
            labels = [new_label if label == old_label else label for label in labels]
    return [
        min(
            (
                id_
                for id_, label in zip(ids, labels)
                if label == component and id_ is not None
            ),
            default=None,
        )
        for component in labels
    ]
