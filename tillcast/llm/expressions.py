"""Column expressions shared by the corpus operators. All of them run in the JVM."""

import json
from collections.abc import Callable, Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    length,
    lit,
    lower,
    md5,
    octet_length,
    transform,
    translate,
    unhex,
    when,
)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def text_hash_key() -> Column:
    """Return a 128-bit hash of `text`, for grouping duplicates without shuffling the full text."""
    return unhex(md5(text_or_empty()))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if a lambda in `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def long_array(values: Iterable[int]) -> Column:
    """Build a constant array of longs, sending all values to the JVM in a single call."""
    return from_json(lit(json.dumps(list(values))), "array<long>")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
