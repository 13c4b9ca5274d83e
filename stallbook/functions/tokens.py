"""Parse pipe-delimited lists, such as seller lists and category breadcrumbs.

These helpers avoid higher-order functions to preserve whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallbook.functions.basics import ColumnOrName, as_column


def tokens(text: ColumnOrName) -> Column:
    """Split on `|`, keeping empty tokens. An empty string gives one token; null gives null."""
    return F.split(text, r"\|")


def token_count(text: ColumnOrName) -> Column:
    """Return the number of delimiters plus one, or null for null input."""
    return F.array_size(tokens(text))


def first_token(text: ColumnOrName) -> Column:
    """Return the substring before the first delimiter."""
    return F.substring_index(text, "|", 1)


def last_token(text: ColumnOrName) -> Column:
    """Return the substring after the last delimiter."""
    return F.substring_index(text, "|", -1)


def named_tokens(text: ColumnOrName) -> Column:
    """Return the distinct non-empty tokens, or an empty array for null input."""
    return F.array_remove(F.array_distinct(tokens(F.coalesce(text, F.lit("")))), "")


def listed_tokens(text: ColumnOrName) -> Column:
    """Split into tokens, ignoring a single trailing delimiter."""
    return tokens(F.regexp_replace(text, r"\|\z", ""))


def key_tokens(text: ColumnOrName, width: int) -> Column:
    """Return `listed_tokens` as key values: truncated to `width`, deduplicated and never null."""
    text = as_column(text)
    needs_trimming = (F.octet_length(text) > width) | text.endswith("|")
    trimmed = F.regexp_replace(text, rf"([^|]{{{width}}})[^|]+|\|\z", "$1")
    return F.array_distinct(
        tokens(F.coalesce(F.when(needs_trimming, trimmed), text, F.lit("")))
    )


def format_path(text: ColumnOrName) -> Column:
    """Format a breadcrumb for display: `10|20` becomes `10 > 20`."""
    return F.replace(text, F.lit("|"), F.lit(" > "))


def path_levels(text: ColumnOrName, depth: int) -> list[Column]:
    """Return the first `depth` breadcrumb levels as columns, with null for missing levels."""
    levels = tokens(text)
    return [F.get(levels, level) for level in range(depth)]
