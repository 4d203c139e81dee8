"""Skew-resistant exact deduplication for corpora where a single text may dominate. Uses only Spark SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    explode,
    length,
    lit,
    posexplode,
    replace,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
)

from pixflock.llm.corpus import texts
from pixflock.operators.skew import join_sparse
from pixflock.storage import write_scratch_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
NUM_SALTS = 64


def find_exact_duplicates(
    docs: DataFrame, salts: int = NUM_SALTS, digest_chars: int = 64
) -> DataFrame:
    """Group documents with identical text, ignoring ASCII whitespace, and select one to keep per group.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the
    text without whitespace). The longest original text is kept, with ties broken by smallest id, nulls last.
    Null, empty and blank texts form one group. Identical rows are all counted, and only one of them is ``kept``.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.

    The first ``digest_chars`` characters of the digest are only used to bucket rows. A unique digest implies a unique
    text; all other texts are compared by full content, so even a short digest cannot cause false positives.
    """
    hashed = (
        texts(docs)
        .select(
            "doc_id",
            length("text").alias("n_chars"),
            _remove_white_space(col("text")).alias("content"),
        )
        .withColumn("text_sha256", sha2("content", 256))
    )
    digest = substring("text_sha256", 1, digest_chars)
    duplicate_digests = (
        hashed.groupBy(digest.alias("digest")).count().filter("count > 1")
    )
    joined = join_sparse(
        hashed.withColumn("digest", digest),
        duplicate_digests,
        ["digest"],
        spread_by=["doc_id"],
        how="left",
    )
    content = when(col("count").isNotNull(), col("content"))
    hashed = write_scratch_table(
        joined.select("doc_id", "n_chars", "text_sha256", content.alias("content")),
        "digests",
    )

    resolved = _resolve_duplicate_groups(
        hashed.filter(col("content").isNotNull()).withColumn("digest", digest), salts
    )
    unique_docs = hashed.filter(col("content").isNull())
    return resolved.union(
        unique_docs.select(
            "doc_id", "doc_id", lit(1).cast("bigint"), lit(True), "text_sha256"
        )
    )


def _remove_white_space(text: Column) -> Column:
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text)


def _resolve_duplicate_groups(candidates: DataFrame, salts: int) -> DataFrame:
    """Select the row to keep for each distinct content and join the result back to every candidate.

    Aggregation runs in three stages, each keyed on the full content: per partition before any shuffle, per salt,
    then globally. The last stage therefore sees at most ``salts`` rows even for a hot key. Rows stay collected
    under their partition's winner, so the result is joined back on a unique key.
    """
    sort_key = struct(
        (-col("n_chars")).alias("shortness"),
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
    )
    partition_groups = (
        candidates.withColumn("task", spark_partition_id())
        .groupBy("digest", "task", "content")
        .agg(
            sort_array(collect_list(sort_key)).alias("members"),
            F.min("text_sha256").alias("text_sha256"),
        )
        .withColumn(
            "winner", struct(col("members")[0].alias("best"), "task", "text_sha256")
        )
    )
    partition_groups = write_scratch_table(partition_groups, "winners")
    salted_groups = partition_groups.groupBy(
        "digest", (col("task") % salts).alias("salt"), "content"
    ).agg(
        collect_list("winner").alias("winners"), F.sum(size("members")).alias("copies")
    )
    content_window = Window.partitionBy("digest", "content")
    global_groups = salted_groups.select(
        "winners",
        F.min(array_min("winners")).over(content_window).alias("overall"),
        F.sum("copies").over(content_window).alias("group_size"),
    )
    joined = partition_groups.join(
        global_groups.withColumn("winner", explode("winners")).drop("winners"), "winner"
    )
    members = joined.select(
        "winner",
        "overall",
        "group_size",
        posexplode("members").alias("place", "member"),
    )
    is_kept = (col("winner") == col("overall")) & (col("place") == 0)
    keep_id = col("overall.best.doc_id").alias("keep_id")
    return members.select(
        "member.doc_id",
        keep_id,
        "group_size",
        is_kept.alias("kept"),
        "winner.text_sha256",
    )
