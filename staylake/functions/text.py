"""Cleaning functions for free text and place names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches everything except letters, ASCII digits, ASCII whitespace and the characters _ ' . -
_SYMBOLS = r"[^\p{L}0-9\s_'.-]+"


def remove_symbols(text: Column | str) -> Column:
    """Remove markup characters, emoji, combining marks and other symbols."""
    return F.regexp_replace(text, _SYMBOLS, "")


def sanitize_text(text: Column | str) -> Column:
    """Trim spaces, then remove symbols, which may leave new leading or trailing spaces."""
    return remove_symbols(F.trim(text))


def normalize_place_name(name: Column | str) -> Column:
    """Build the listing-to-boundary join key: remove symbols and lowercase, without trimming."""
    return F.lower(remove_symbols(name))
