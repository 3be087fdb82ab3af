"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    split,
    transform,
)

WHITESPACE_CHARS = r"\x20\x09-\x0D"


def sanitize_text(column: str = "text") -> Column:
    """Sanitize text for all operators: nulls become empty strings and invalid UTF-8 becomes replacement characters."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and sanitized `text`, so other columns are pruned and can't collide with temporary ones."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, f"[{WHITESPACE_CHARS}]+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda x: body(x))[0]
