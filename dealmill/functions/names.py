"""Helpers for fuzzy matching of company names that differ by case, punctuation or typos."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, overlay, regexp_replace, translate

from dealmill.functions.columns import ColumnOrName


def name_core(name: ColumnOrName) -> Column:
    """Normalise a name to lowercase letters and digits, preserving accents.

    The Greek final sigma is replaced with the regular sigma so spacing does not affect the result.
    """
    return regexp_replace(translate(lower(name), "ς", "σ"), r"[^\p{L}\p{Nd}]+", "")


def remove_char_at(text: ColumnOrName, position: ColumnOrName) -> Column:
    """Remove the code point at the 1-based ``position``."""
    return overlay(text, lit(""), position, 1)
