"""Helpers for reading corpus tables and joining findings back to their source documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct, when, xxhash64

from pixflock.operators.skew import join_sparse
from pixflock.storage import stored_bytes

# Rows use a composite key of id and text hash, so different texts with null or duplicate ids stay distinct.
# Keys sort by id, with null ids last.
KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, version: bigint>"
REPARTITION_BYTES = 32 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` (``documents``, ``labels`` or ``pages``) from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a small table because it has too few row groups to use all cores."""
    documents = read_corpus_table(spark, data_dir, "documents")
    if stored_bytes(spark, f"{data_dir}/documents.parquet") < REPARTITION_BYTES:
        return documents.repartition(spark.sparkContext.defaultParallelism)
    return documents


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        null_to_empty("text").alias("text"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's ``key`` and ``text``. Rows share a key only if both id and text match."""
    return docs.select(_key().alias("key"), null_to_empty("text").alias("text"))


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``key`` and ``text``, nesting all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(
        _key().alias("key"),
        null_to_empty("text").alias("text"),
        struct("*").alias("row"),
    )


def join_findings(keyed_df: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``findings`` (at most one row per ``key``). Unmatched rows skip the shuffle where possible."""
    return join_sparse(keyed_df, findings, ["key"], how="left")


def unwrap_rows_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Unpack the output of :func:`wrap_rows`, replacing ``text`` and recomputing ``n_chars`` if present.

    Null texts remain null.
    """
    df = df.select("row", when(col("row.text").isNotNull(), text).alias("text"))
    row = col("row").withField("text", col("text"))
    row_schema = df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        n_chars = coalesce(
            length("text").cast(row_schema["n_chars"].dataType), "row.n_chars"
        )
        row = row.withField("n_chars", n_chars)
    return df.select(row.alias("row")).select("row.*")


def _key() -> Column:
    doc_id = col("doc_id").cast("bigint")
    text_hash = xxhash64(null_to_empty("text"))
    # Match the stored key type exactly, so joins need no cast and can reuse existing partitioning.
    return struct(doc_id.isNull(), doc_id, text_hash).cast(KEY_TYPE)
