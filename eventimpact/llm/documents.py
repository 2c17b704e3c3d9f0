"""Shared helpers for corpus operators: build document keys and select documents by key.

Operators work on narrow tables that omit the text. Documents are keyed by ID and text hash, so null
IDs and different texts with the same ID need no special handling. Rows with the same key are
treated as one document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    lit,
    struct,
    xxhash64,
)

from eventimpact.operators.ordering import top_n_per_group

KEY_FIELD = "key struct<doc_id: bigint, text_hash: bigint>"


def document_key() -> Column:
    """Build the document key from doc_id and text. Struct fields compare null-safely."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text_hash"))


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's key and text, replacing null text with an empty string."""
    return docs.select(document_key().alias("key"), text_or_empty().alias("text"))


def select_documents_by_key(
    docs: DataFrame, selected_keys: DataFrame, copies: Column | None = None
) -> DataFrame:
    """Return the documents whose ``key`` is in ``selected_keys``, with all their columns.

    Each document appears once, or ``copies`` times if that expression over ``selected_keys`` is
    given. Rows with the same key are deduplicated by keeping the one whose other columns sort first
    when cast to a string.
    """
    key_col, copies_col, rank_col = (
        _unique_column_name(docs, base) for base in ("key", "copies", "place")
    )
    copy_counts = selected_keys.groupBy(col("key").alias(key_col)).agg(
        F.max(lit(1) if copies is None else copies).cast("int").alias(copies_col)
    )
    # A sort-merge join already produces the ordering needed to deduplicate by key.
    # This holds only if both join keys have identical types, including field nullability.
    join_key = document_key().cast(copy_counts.schema[key_col].dataType)
    joined = docs.withColumn(key_col, join_key).join(copy_counts.hint("merge"), key_col)
    tiebreaker = struct(docs.colRegex("`(?!text$).*`")).cast("string")
    deduplicated = top_n_per_group(joined, [key_col], [tiebreaker], 1, rank_col)
    return deduplicated.withColumn(
        rank_col, explode(array_repeat(copies_col, copies_col))
    ).drop(key_col, copies_col, rank_col)


def _unique_column_name(df: DataFrame, base_name: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name
