from pyspark.sql.functions import spark_partition_id

from pixflock.sources import tables


def test_partition_size_stays_bounded_for_large_photo_table(
    spark, tmp_path, monkeypatch
):
    n_rows = 40_000 * spark.sparkContext.defaultParallelism
    spark.range(n_rows, numPartitions=1).toDF("photo_id").write.parquet(
        f"{tmp_path}/photos.parquet"
    )
    for threshold_bytes in (1 << 30, 0):
        monkeypatch.setitem(tables.REPARTITION_BYTES, "photos", threshold_bytes)
        photos_df = tables.read_table(spark, str(tmp_path), "photos", spread=True)
        partition_sizes = [
            row["count"]
            for row in photos_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == n_rows and max(partition_sizes) < 17_000
