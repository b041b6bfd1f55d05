"""Column expressions shared by the text operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract_all,
    sequence,
    transform,
    translate,
    when,
)

WHITESPACE = r"[\x20\x09-\x0D]"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def document_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def find_matches(text: Column, pattern: str | Column) -> Column:
    """Return an array of the leftmost non-overlapping matches of a regular expression."""
    return regexp_extract_all(text, lit(pattern), 0)


def words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return find_matches(text, f"{NON_WHITESPACE}+")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def index_range(count: Column) -> Column:
    """Return the array [0, 1, ..., count - 1], or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once no matter how often it is referenced.

    Spark's subexpression elimination does not apply inside lambdas, so an array expression that is
    only assigned to a Python variable would be recomputed for every element that references it.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any existing columns with the same names.

    Exploding a single-element array prevents the optimizer from inlining the struct expression
    into every filter and field that references it.
    """
    temp_name = unique_column_name(df, "record")
    with_struct = df.select("*", explode(array(struct_col)).alias(temp_name))
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)
