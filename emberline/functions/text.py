"""Text normalization and tokenization."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Lowercase text and trim surrounding spaces."""
    return F.lower(F.trim(text))


def normalize_text_or_null(text: Column | str) -> Column:
    """Apply :func:`normalize_text`, returning null for blank text."""
    return F.nullif(normalize_text(text), F.lit(""))


def normalize_unaccented(text: Column | str) -> Column:
    """Apply :func:`normalize_text` and strip accents, for case- and accent-insensitive comparison."""
    accented, unaccented = _build_accent_mapping()
    return F.regexp_replace(
        F.translate(normalize_text(text), accented, unaccented), r"[\u0300-\u036f]", ""
    )


def keep_alphanumeric(text: Column | str) -> Column:
    """Lowercase text and remove everything except letters and decimal digits."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", "")


def words(text: Column | str) -> Column:
    """Tokenize text into an ordered array of lowercase words, each a maximal run of letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def word_bigrams(column: str) -> Column:
    """Return the space-separated bigrams of an array of words."""
    bigram_count = F.greatest(F.size(column) - 1, F.lit(0))
    return F.zip_with(
        F.slice(column, 1, bigram_count),
        F.slice(column, 2, bigram_count),
        lambda first, second: F.concat(first, F.lit(" "), second),
    )


def text_key(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a text, for use as a fixed-size join or grouping key."""
    return F.unhex(F.sha2(text, 256))


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return the accented lowercase Latin, Greek and Cyrillic letters and their corresponding base letters."""
    letters = (chr(code_point) for code_point in range(0xC0, 0x2000))
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in letters
        if letter.islower()
    }
    accent_map = {
        letter: base for letter, base in base_letters.items() if base != letter
    }
    return "".join(accent_map), "".join(accent_map.values())
