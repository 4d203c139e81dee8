import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from pixflock.operators import skew
from pixflock.operators.skew import (
    join_lookup,
    join_sparse,
    latest_per_key,
    with_position,
)
from tests.helpers import assert_same_rows, get_executed_plan


@pytest.fixture
def hot(spark):
    """Yield a skewed DataFrame in which half of the rows share one hot key.

    AQE partition coalescing is disabled so that the row distribution is observable on small data.
    """
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield spark.range(4000).select(
        xxhash64("id").alias("id"),
        when(col("id") % 2 == 0, 0).otherwise(col("id") % 301).alias("key"),
    )
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def largest_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_is_salted_instead_of_broadcast(spark, hot, how):
    lookup = spark.range(200).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    broadcast, salted = (
        join_lookup(hot, lookup, ["key"], ["id"], how, broadcast_bytes=limit)
        for limit in (10**6, 100)
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        broadcast
    ) and "Broadcast" not in get_executed_plan(salted)
    for joined in (broadcast, salted):
        assert_same_rows(joined.collect(), hot.join(lookup, "key", how).collect())
    assert largest_partition_fraction(salted) < 0.2


@pytest.fixture
def shuffled_rows(monkeypatch):
    """Disable lookup broadcasting and record the left-side row count of each shuffle join."""
    row_counts = []
    original_join = skew._shuffled_join

    def join_spy(df, *args):
        row_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "_shuffled_join", join_spy)
    return row_counts


@pytest.mark.parametrize(
    "how, spread_by", [("inner", []), ("left", []), ("left", ["id"])]
)
def test_sparse_join_shuffles_few_unmatched_rows(spark, shuffled_rows, how, spread_by):
    df = spark.range(5000).withColumn("key", nullif("id", lit(7)))
    lookup = df.filter("id < 200").select("key", (-col("id")).alias("value"))
    joined = join_sparse(df, lookup, ["key"], spread_by, how)
    expected = df.join(lookup, "key", how)
    assert joined.columns == expected.columns
    assert_same_rows(joined.collect(), expected.collect())
    assert 199 <= shuffled_rows[0] < 300


@pytest.mark.parametrize(
    "words, kind, size",
    [(10, "long", 200), (1, "long", 200), (99, "int", 200), (9, "long", 0)],
)
def test_sparse_join_is_exact_for_any_filter_selectivity(
    spark, hot, shuffled_rows, monkeypatch, words, kind, size
):
    monkeypatch.setattr(skew, "FILTER_WORDS", words)
    lookup = spark.range(size).select(
        col("id").cast(kind).alias("key"), (-col("id")).alias("value")
    )
    joined = join_sparse(hot, lookup, ["key"], ["id"], "left")
    assert_same_rows(joined.collect(), hot.join(lookup, "key", "left").collect())


@pytest.mark.parametrize("keys", [["key"], []])
def test_with_position_matches_row_number_without_partition_skew(hot, keys):
    window = Window.partitionBy(*keys)
    expected = hot.select(
        "id", row_number().over(window.orderBy("id")) - 1, count("*").over(window)
    )
    numbered = with_position(hot, keys, "id")
    assert_same_rows(
        numbered.select("id", "position", "group_size").collect(), expected.collect()
    )
    assert largest_partition_fraction(numbered) < 0.2


def test_latest_per_key_treats_null_version_as_oldest(spark):
    df = spark.createDataFrame(
        [(1, None, "old"), (1, -5, None), (2, None, "only")],
        "key int, version int, value string",
    )
    assert_same_rows(
        latest_per_key(df, ["key"], ["version"]).collect(),
        [(1, -5, None), (2, None, "only")],
    )
