"""Corpus table schemas and helpers for joining per-document decisions back to documents."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def document_key(*extra_columns: str) -> Column:
    """Build a composite key from `doc_id`, a hash of the text and any extra columns.

    The hash distinguishes documents with duplicate or null IDs. Struct equality is null-safe
    for fields, so the result can be used directly as a join key.
    """
    return F.struct(
        "doc_id", F.xxhash64(text_or_empty()).alias("digest"), *extra_columns
    )


def make_temp_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def apply_decisions(
    documents: DataFrame,
    decisions: DataFrame,
    apply_fn: Callable[[DataFrame, Column], DataFrame],
    key_columns: Sequence[str] = (),
) -> DataFrame:
    """Left join decisions to documents, then pass the result and decision column to `apply_fn`.

    `decisions` must have one row per `key`. Documents are deduplicated by key, and unmatched
    documents get a null decision.
    """
    key = make_temp_column_name(documents, "key")
    decision = make_temp_column_name(documents, "decision")
    # Identical key types on both sides let the join reuse the deduplication shuffle.
    join_key = document_key(*key_columns).cast(
        decisions.schema["key"].dataType.toNullable()
    )
    deduped_df = documents.withColumn(key, join_key).dropDuplicates([key])
    lookup_df = decisions.select(
        F.col("key").alias(key), F.col("decision").alias(decision)
    )
    return apply_fn(deduped_df.join(lookup_df, key, "left"), F.col(decision)).drop(
        key, decision
    )
