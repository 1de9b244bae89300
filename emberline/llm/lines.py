"""Removing lines that recur across documents, with built-in functions only.

Lines travel as 128-bit hashes. These are range-partitioned with a secondary sort by document and
position, so even a line that is in every document spreads over many tasks. The verdicts come back as
one run-length coded bitmap per document.

A line's key is the line without ASCII white space at its ends and with A-Z in lower case. Blank lines
always stay, and a null or empty text is one blank line. A document is a distinct ``doc_id`` and text:
repeated rows count once and share their result, and a null id is the last in order.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.corpus import (
    WHITE_SPACE,
    wrap_rows,
    document_key,
    text_or_empty,
    unwrap_rows,
    hash128,
)
from emberline.llm.ranges import sample_range_bounds
from emberline.sources.scratch import materialize, scratch_scope

_HASH_COLUMNS = ["high", "low"]


def build_keep_bitmaps(
    docs: DataFrame, min_documents: int = 2, keep_first: bool = True
) -> DataFrame:
    """The ``bitmap`` of lines to keep for each ``document`` (its key) that loses any.

    A key that is in at least ``min_documents`` documents loses its lines. With ``keep_first``, its first
    occurrence by id and position stays. The bitmap lists the line numbers at which the verdict flips,
    starting from "keep": ``[2, 5]`` drops the lines 2, 3 and 4, counted from 0.
    """
    with scratch_scope(docs.sparkSession) as keep:
        lines = _with_occurrences(materialize(_hash_lines(docs)))
        dropped = lines.where(
            (F.col("documents") >= min_documents)
            & ~(F.col("is_first") & F.lit(keep_first))
        )
        positions = dropped.groupBy("document").agg(
            F.collect_set("position").alias("dropped")
        )
        following = F.transform("dropped", lambda position: position + 1)
        flips = F.concat(
            F.array_except("dropped", following), F.array_except(following, "dropped")
        )
        return keep(positions.select("document", F.sort_array(flips).alias("bitmap")))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Every row with its ``kept_text``, its ``n_lines`` before dropping and ``n_dropped``.

    These replace columns of the same names. A null text has the empty ``kept_text``.
    """
    rows = _with_kept_lines(docs, bitmaps)
    n_lines = F.size("lines").cast("long")
    n_kept = F.size("kept")
    return unwrap_rows(
        rows,
        kept_text=F.array_join("kept", "\n"),
        n_lines=n_lines,
        n_dropped=n_lines - n_kept,
    )


def drop_common_lines(
    docs: DataFrame, min_documents: int = 2, keep_first: bool = True
) -> DataFrame:
    """The same rows and columns, with the lines that :func:`keep_bitmaps` drops cut from ``text``. Null stays null."""
    rows = _with_kept_lines(docs, build_keep_bitmaps(docs, min_documents, keep_first))
    return unwrap_rows(
        rows, text=F.when(F.col("row.text").isNotNull(), F.array_join("kept", "\n"))
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    keyed = docs.select(document_key().alias("document"), "text")
    lines = keyed.select(
        "document", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    filled = lines.where(F.col("line").rlike(r"\S")).withColumn(
        "line", F.btrim("line", F.lit(WHITE_SPACE))
    )
    # ``lower`` is much the faster, but would also change capitals beyond ASCII.
    key = F.when(F.octet_length("line") == F.length("line"), F.lower("line")).otherwise(
        F.translate("line", string.ascii_uppercase, string.ascii_lowercase)
    )
    return (
        filled.withColumn("key", key)
        .withColumn("hash", hash128("key"))
        .select("hash.*", "document", "position")
    )


def _with_occurrences(lines: DataFrame) -> DataFrame:
    """Each line with the number of ``documents`` that have its key, and whether it ``is_first`` of them all."""
    order = F.struct(*_HASH_COLUMNS, "document")
    ranges = sample_range_bounds(lines, order)
    parted = lines.withColumn("part", ranges.index_of(order)).repartitionById(
        ranges.count, "part"
    )
    run = Window.partitionBy("part", *_HASH_COLUMNS).orderBy("document", "position")
    whole_run = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    streamed = parted.withColumns(
        {"previous": F.lag("document").over(run), "rank": F.rank().over(run)}
    )
    opens_document = ~F.col("document").eqNullSafe(F.col("previous"))
    counted = streamed.withColumn("in_run", F.count_if(opens_document).over(whole_run))

    # Only a key that a cut passes through has runs in several ranges, so there is one such key per range at most.
    cut_keys = (
        lines.sparkSession.range(1, numPartitions=1)
        .select(F.inline(ranges.cuts))
        .select(*_HASH_COLUMNS)
    )
    at_cuts = lines.join(F.broadcast(cut_keys), _HASH_COLUMNS, "left_semi")
    place = F.struct("document", "position")
    split = at_cuts.groupBy(*_HASH_COLUMNS).agg(
        F.count_distinct("document").alias("in_all"), F.min(place).alias("first")
    )
    return counted.join(F.broadcast(split), _HASH_COLUMNS, "left").select(
        "document",
        "position",
        F.coalesce("in_all", "in_run").alias("documents"),
        F.coalesce(place == F.col("first"), F.col("rank") == 1).alias("is_first"),
    )


def _with_kept_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    rows = wrap_rows(docs, document=document_key()).join(bitmaps, "document", "left")
    rows = rows.withColumn("lines", F.split(text_or_empty("row.text"), "\n"))
    rows = rows.withColumn(
        "edges", F.concat(F.array(F.lit(0)), "bitmap", F.array(F.size("lines")))
    )
    starts = F.filter("edges", lambda _, at: at % 2 == 0)
    ends = F.filter("edges", lambda _, at: at % 2 == 1)
    runs = F.zip_with(
        starts, ends, lambda start, end: F.slice("lines", start + 1, end - start)
    )
    return rows.withColumn("kept", F.coalesce(F.flatten(runs), "lines"))
