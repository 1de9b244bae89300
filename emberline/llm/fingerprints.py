"""A homomorphic multiset hash of a text's paragraphs, with built-in functions only.

Each paragraph hashes to a wide vector, and a fingerprint is the sum of these vectors modulo 2^32. So
texts with the same paragraphs in any order are equal, and an edit updates a fingerprint without
reading the rest of the text. It guards against accident, not against an adversary.

Every piece between two separators is a paragraph, also an empty one, and repeats count. A null or
empty text is one empty paragraph. Everything here is an expression on one row: nothing is shuffled,
and repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.corpus import wrap_rows, text_or_empty, unwrap_rows

LANES = 64
LANE_BITS = 32

# A paragraph adds a small odd number to each lane. Being odd, fewer than 2^32 repeats never cancel.
# Being small and centred on zero, the sums rarely wrap, so the angle between two of them has a meaning.
_TERM_BITS = 16
_HEX_DIGITS = LANE_BITS // 4


def fingerprint(text: Column | str, separator: str = "\n") -> Column:
    """The fingerprint of a text, as an array of signed lanes. ``separator`` is a regular expression."""
    digests = F.transform(
        F.split(text_or_empty(text), separator),
        lambda paragraph: F.unhex(F.sha2(paragraph, 256)),
    )

    def add(sums: Column, digest: Column) -> Column:
        return F.transform(sums, lambda total, lane: total + _lane_term(lane, digest))

    return F.transform(
        F.aggregate(digests, F.array_repeat(F.lit(0).cast("long"), LANES), add),
        _wrap_lane,
    )


def insert(whole: Column, part: Column) -> Column:
    """The fingerprint after the paragraphs behind the fingerprint ``part`` are added anywhere."""
    return F.zip_with(whole, part, lambda total, term: _wrap_lane(total + term))


def delete(whole: Column, part: Column) -> Column:
    """The fingerprint after the paragraphs behind the fingerprint ``part`` are taken out."""
    return F.zip_with(whole, part, lambda total, term: _wrap_lane(total - term))


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """The cosine of two fingerprints, cut off at 0, which estimates that of the paragraph counts.

    It is 1 for equal fingerprints. For texts without a common paragraph its standard error is 1/8.
    """
    cosine = F.try_divide(
        _dot_product(one, other),
        F.sqrt(_dot_product(one, one) * _dot_product(other, other)),
    )
    return F.when(one == other, 1.0).otherwise(
        F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0))
    )


def to_hex(lanes: Column) -> Column:
    """A fingerprint as lower-case hexadecimal text of fixed length."""
    digits = F.transform(
        lanes,
        lambda lane: F.lpad(F.hex(F.pmod(lane, F.lit(2**LANE_BITS))), _HEX_DIGITS, "0"),
    )
    return F.lower(F.array_join(digits, ""))


def from_hex(digits: Column) -> Column:
    """The inverse of :func:`to_hex`."""
    lanes = F.regexp_extract_all(digits, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(
        lanes, lambda lane: _wrap_lane(F.conv(lane, 16, 10).cast("long"))
    )


def compare_versions(
    rows: DataFrame, versions: Mapping[str, str], separator: str = "\n"
) -> DataFrame:
    """Add the hexadecimal ``fingerprint`` of ``text``, and compare it with other texts of the same row.

    ``versions`` maps a name to a text column. Each adds ``NAME_fingerprint`` and the likeness ``near_NAME``.
    The added columns replace any of the same names.
    """
    others = {
        f"of_{name}": fingerprint(column, separator)
        for name, column in versions.items()
    }
    return unwrap_rows(
        wrap_rows(rows, own=fingerprint("text", separator), **others),
        fingerprint=to_hex(F.col("own")),
        **{f"{name}_fingerprint": to_hex(F.col(f"of_{name}")) for name in versions},
        **{
            f"near_{name}": fingerprint_similarity(F.col("own"), F.col(f"of_{name}"))
            for name in versions
        },
    )


def _lane_term(lane: Column, digest: Column) -> Column:
    return F.shiftright(F.xxhash64(lane, digest), 64 - _TERM_BITS).bitwiseOR(1)


def _wrap_lane(lane: Column) -> Column:
    """The lane modulo 2^32, as the residue nearest to zero."""
    return F.shiftright(F.shiftleft(lane, 64 - LANE_BITS), 64 - LANE_BITS)


def _dot_product(one: Column, other: Column) -> Column:
    products = F.zip_with(one, other, lambda left, right: left.cast("double") * right)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)
