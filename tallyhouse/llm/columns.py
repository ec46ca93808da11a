"""Text column expressions that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    split,
    transform,
)


def text_or_empty(text_col: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(text_col).cast("string"), lit(""))


def split_into_words(text: Column) -> Column:
    """Split text on ASCII whitespace into an array of words."""
    return array_remove(split(text, r"[\x20\x09-\x0D]"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return transform(array(value), lambda x: body(x))[0]
