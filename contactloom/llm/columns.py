"""Column expressions shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length, lower, octet_length, translate, when, xxhash64


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged. Pure ASCII text uses the faster ``lower``."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def text_hash(documents: DataFrame) -> Column:
    """Hash the text to distinguish documents with duplicate or null IDs."""
    return xxhash64(documents["text"])


def document_join_condition(documents: DataFrame, keys_df: DataFrame) -> Column:
    """Build the condition that joins documents to ``keys_df`` on ``doc_id`` (null-safe) and ``text_hash``."""
    return documents["doc_id"].eqNullSafe(keys_df["doc_id"]) & (
        text_hash(documents) == keys_df["text_hash"]
    )
