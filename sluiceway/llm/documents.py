"""Helpers for the `doc_id` and `text` input columns shared by the text operators.

Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD. Other columns are
kept separate from an operator's internal columns, so their names cannot collide.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

_MAX_DOC_ID = (1 << 63) - 1


def text_or_empty() -> Column:
    """Return `text` as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, cast to long, and the non-null `text`."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def document_key() -> Column:
    """Return the key that identifies and orders documents: the id (nulls last), then a text hash.

    Rows share a key only if they have the same id and text.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    return struct(doc_id.alias("id"), xxhash64(text_or_empty()).alias("version"))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return each document's key as `doc` and its original columns as the struct `row`."""
    return docs.select(document_key().alias("doc"), struct("*").alias("row"))
