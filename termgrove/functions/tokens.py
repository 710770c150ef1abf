"""Tokenisers as column expressions.

Both lower-case by full Unicode rules first (so 'İ' becomes 'i' plus a combining
dot, which then separates).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termgrove.functions.text import col_of

# Maximal runs of Unicode letters and digits (general categories L and N).
UNICODE_TOKEN = r"[\p{L}\p{N}]+"
# Maximal runs of ASCII letters, digits and underscore.
ASCII_TOKEN = r"[a-z0-9_]+"

TOKENIZERS = {"unicode": UNICODE_TOKEN, "ascii": ASCII_TOKEN}


def tokens(text, tokenizer: str = "unicode") -> Column:
    """Array of the tokens of ``text`` in order; null or empty text gives []."""
    try:
        pattern = TOKENIZERS[tokenizer]
    except KeyError:
        raise ValueError(f"unknown tokenizer {tokenizer!r}; use one of {sorted(TOKENIZERS)}") from None
    lowered = F.lower(F.coalesce(col_of(text), F.lit("")))
    return F.regexp_extract_all(lowered, F.lit(pattern), 0)
