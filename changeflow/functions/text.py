"""Text expressions: word tokens, message texts and display labels.

Tokens follow Java's `String.split("\\\\W+")` on a lower-cased line, which is what
the word count this mirrors does: separators are runs of characters other than
ASCII letters, digits and underscore; trailing empty tokens are dropped; a
leading separator yields one empty token; an empty line yields one empty token
and a line of separators only yields none. Spark's `split` keeps trailing empty
strings, so trailing separators are stripped first and the two empty cases are
told apart explicitly. Everything is a built-in expression (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = "[^A-Za-z0-9_]+"


def tokens(text: Column) -> Column:
    """Array of lower-case word tokens of a line; null for a null line."""
    lowered = F.lower(text)
    stripped = F.regexp_replace(lowered, SEPARATORS + r"\z", "")
    return (
        F.when(lowered.isNull(), F.lit(None))
        .when(lowered == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, SEPARATORS, -1))
    )


def tokenize(df: DataFrame, text: str, keep: list[str] | None = None) -> DataFrame:
    """One row per token with its position in the line, from 0."""
    return df.select(*(keep or []), F.posexplode(tokens(F.col(text))).alias("position", "word"))


def render(pattern: str, *columns: Column) -> Column:
    """Message text from a `format_string` pattern and columns."""
    return F.format_string(pattern, *columns)
