"""Missing-value handling and label standardization for feed text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    create_map,
    lit,
    lower,
    replace,
    try_element_at,
    when,
)

from fundlake.functions import ColumnOrName, as_column

# Tokens treated as missing when they match the entire untrimmed field.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Every character with Unicode's White_Space property.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def is_missing(text: ColumnOrName) -> Column:
    """Check whether the text is null or a missing-value token. Never returns null."""
    text = as_column(text)
    return text.isNull() | text.isin(*MISSING_TOKENS)


def null_if_missing(text: ColumnOrName) -> Column:
    """Replace missing-value tokens with null, leaving other text unchanged."""
    return when(~is_missing(text), as_column(text))


def _unicode_lower(text: ColumnOrName) -> Column:
    """Lowercase using Unicode rules. In a Turkish JVM locale, Spark alone would map a dotted capital I to plain i."""
    return lower(replace(text, lit("\u0130"), lit("i\u0307")))


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase the text, preserving internal whitespace."""
    return _unicode_lower(btrim(text, lit(WHITESPACE_CHARS)))


def standardize_label(text: ColumnOrName, synonyms: Mapping[str, str]) -> Column:
    """Map the normalized text to its canonical label in `synonyms`, or null if there is no match.

    Few values are padded, so the more expensive trim only runs when the untrimmed lookup misses.
    """
    label_map = create_map(*[lit(item) for pair in synonyms.items() for item in pair])
    return coalesce(
        try_element_at(label_map, _unicode_lower(text)),
        try_element_at(label_map, normalize_text(text)),
    )
