"""Skew-resistant joins and rankings for data with hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from pixflock.storage import materialize, write_scratch_with_size, write_scratch_table

BROADCAST_BYTES = 16 << 20
SALT_BUCKETS = 1024
# Maximum Bloom filter size in 64-bit words. The false positive rate is 1% at 4 keys per word and one third at 24.
FILTER_WORDS = 1 << 20
USUAL_KEYS_PER_WORD, MOST_KEYS_PER_WORD = 4, 24


def prepare_join_side(
    lookup: DataFrame, broadcast_bytes: int | None = None
) -> DataFrame:
    """Materialise one side of a join without hot keys. Hint a broadcast join if it is small, otherwise sort-merge."""
    lookup, can_broadcast = _materialize_lookup(lookup, broadcast_bytes)
    return broadcast(lookup) if can_broadcast else lookup.hint("merge")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, with a ``lookup`` that has few rows per key.

    The lookup is materialised, and broadcast only if its files are small. Otherwise the rows are salted by
    ``spread_by``, and each lookup row is replicated only to the salt buckets where its key occurs. A hot key
    is spread over all buckets, while a rare key is replicated at most once per matching row.
    """
    lookup, can_broadcast = _materialize_lookup(lookup, broadcast_bytes)
    if can_broadcast:
        return rows.join(broadcast(lookup), list(keys), how)
    return _shuffled_join(rows, lookup, keys, spread_by, how)


def join_sparse(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = (),
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join like :func:`join_lookup` when many ``rows`` have no match. Rows are salted only if ``spread_by`` is set.

    If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only the
    rows that pass it are shuffled. The filter's size is bounded, so beyond about 25 million keys all rows
    are shuffled. Every join strategy gives the same result. A left join may read ``rows`` twice.
    """
    lookup, can_broadcast = _materialize_lookup(lookup, None)
    if can_broadcast:
        return rows.join(broadcast(lookup), list(keys), how)
    count = lookup.count()
    # The Bloom filter needs matching key types, because equal values of different types hash differently.
    if (
        count > MOST_KEYS_PER_WORD * FILTER_WORDS
        or rows.select(*keys).dtypes != lookup.select(*keys).dtypes
    ):
        return _shuffled_join(rows, lookup, keys, spread_by, how)
    candidates_df, unmatched_df = _split_by_bloom_filter(
        rows, lookup, keys, min(FILTER_WORDS, count // USUAL_KEYS_PER_WORD + 1)
    )
    joined_df = _shuffled_join(candidates_df, lookup, keys, spread_by, how)
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def with_position(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Assign 0-based row numbers within each group by ``order``, without shuffling a group into a single task.

    Adds ``position`` and ``group_size``. Rows are range-partitioned, so a large group spans many partitions;
    only the counts per group and partition are accumulated. Keys must not be null, and ``order`` must be
    unique within a group. If ``keys`` is empty, all rows form one group.
    """
    partitioned_df = materialize(
        rows.repartitionByRange(*keys, order)
        .sortWithinPartitions(*keys, order)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    counts_df = partitioned_df.groupBy(*keys, "_range").agg(
        F.count("*").alias("_count"), F.min("_row").alias("_row")
    )
    # The window stays small: each group has at most one row per range partition, regardless of its size.
    group_window = Window.partitionBy(*keys)
    offsets_df = counts_df.select(
        *keys,
        "_range",
        (
            F.sum("_count").over(group_window.orderBy("_range"))
            - col("_count")
            - col("_row")
        ).alias("_shift"),
        F.sum("_count").over(group_window).alias("group_size"),
    )
    return (
        join_lookup(partitioned_df, offsets_df, [*keys, "_range"], spread_by=["_range"])
        .withColumn("position", col("_row") + col("_shift"))
        .drop("_range", "_row", "_shift")
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, with a 1-based ``rank``.

    Spark applies this limit in every task before the shuffle, so few rows are shuffled even for a hot key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= count)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``version`` for each key, using map-side aggregation."""
    latest = max_by(struct(*rows.columns), struct(*version))
    return rows.groupBy(*keys).agg(latest.alias("_latest")).select("_latest.*")


def _shuffled_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    if not spread_by:
        return rows.join(lookup.hint("merge"), list(keys), how)
    salted_df = write_scratch_table(
        rows.withColumn("_salt", pmod(xxhash64(*spread_by), lit(SALT_BUCKETS))),
        "salted",
    )
    salted_lookup_df = (
        salted_df.select(*keys, "_salt")
        .distinct()
        .join(lookup.hint("merge"), list(keys))
    )
    return salted_df.join(salted_lookup_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], words: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches. Each key sets three bits in one filter word."""
    key_hash = xxhash64(*keys)
    word_index = (shiftrightunsigned(key_hash, 18) % words).alias("_word")
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in bit_positions
    )
    bitmask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_df = write_scratch_table(
        lookup.groupBy(word_index).agg(bit_or(bitmask).alias("_bits")), "bloom"
    )
    probed_df = rows.select("*", word_index).join(broadcast(bloom_df), "_word", "left")
    might_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed_df.filter(might_match).drop("_word", "_bits"), probed_df.filter(
        ~might_match
    ).drop("_word", "_bits")


def _materialize_lookup(
    lookup: DataFrame, broadcast_bytes: int | None
) -> tuple[DataFrame, bool]:
    """Return the materialised lookup and whether it is small enough to broadcast."""
    materialized_df, size_bytes = write_scratch_with_size(lookup, "lookup")
    return materialized_df, size_bytes <= (
        BROADCAST_BYTES if broadcast_bytes is None else broadcast_bytes
    )
