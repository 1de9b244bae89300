"""Normalize the two device type formats into a common join key.

Deficiencies use a free-text label (``Smoke Detector``) and inspected devices use a plural
(``smokedetectors``). Both normalize to ``smokedetector``. Nulls are preserved.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Overrides for values that the general normalization rules get wrong.
EXACT_LABEL_REPLACEMENTS = {"firedept.connection": "firedeptconnection"}
STEM_REPLACEMENTS = {"batterie": "battery", "waterflowswitche": "waterflowswitch"}
EXACT_STEM_REPLACEMENTS = {"tamperswitche": "tamperswitch"}


def normalize_type_rate(label: Column | str) -> Column:
    """Normalize a deficiency's device type for rate calculations: ``Horn / Strobe`` becomes ``hornstrobe``."""
    return _replace_exact(
        _replace_substrings(_compact_label(label), {"/": ""}), EXACT_LABEL_REPLACEMENTS
    )


def normalize_type_mode(label: Column | str) -> Column:
    """Normalize a deficiency's device type for failure modes: ``Horn / Strobe`` becomes ``horn/strobe``."""
    return _replace_exact(_compact_label(label), {"/": "", **EXACT_LABEL_REPLACEMENTS})


def singularize_type(plural: Column | str) -> Column:
    """Singularize an inspected device's type, preserving case and whitespace."""
    stem = F.rtrim(plural, F.lit("s"))
    return _replace_exact(
        _replace_substrings(stem, STEM_REPLACEMENTS), EXACT_STEM_REPLACEMENTS
    )


def _compact_label(label: Column | str) -> Column:
    return _replace_substrings(_replace_exact(F.lower(label), {".": ""}), {" ": ""})


def _replace_substrings(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _replace_exact(text: Column, replacements: Mapping[str, str]) -> Column:
    replaced = text
    for old, new in replacements.items():
        replaced = F.when(text == old, new).otherwise(replaced)
    return replaced
