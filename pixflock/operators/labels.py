"""Label encoding, class statistics and the default cluster count derived from the labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from pixflock.operators.skew import join_lookup, with_position


def encode_labels(df: DataFrame, key_col: str) -> DataFrame:
    """Add ``label_id``, the zero-based index among distinct labels in code point order, or null if unlabelled."""
    indexed_df = with_position(df.select("label").dropna().distinct(), [], "label")
    lookup_df = indexed_df.select(
        "label", col("position").cast("int").alias("label_id")
    )
    return join_lookup(
        df, lookup_df, ["label"], spread_by=[key_col], how="left"
    ).select(*df.columns, "label_id")


def class_count(df: DataFrame) -> int:
    """Return the default cluster count: the number of distinct non-null labels, with a minimum of 1."""
    return max(1, df.agg(count_distinct("label")).first()[0])


def dataset_summary(df: DataFrame, is_usable: Column) -> DataFrame:
    """Return a single row with the total and usable row counts, and class statistics for the usable rows."""
    counts_df = df.groupBy(is_usable.alias("usable"), "label").agg(
        count("*").alias("n")
    )
    usable_count = when(col("usable"), col("n"))
    class_size = when(col("label").isNotNull(), usable_count)
    return counts_df.agg(
        F.sum("n").alias("n_rows"),
        F.sum(usable_count).alias("n_usable"),
        F.sum(when(col("label").isNull(), usable_count)).alias("n_unlabelled"),
        count(class_size).alias("n_classes"),
        F.min(class_size).alias("smallest_class"),
        F.max(class_size).alias("largest_class"),
    ).fillna(0, ["n_rows", "n_usable", "n_unlabelled"])
