"""Test that an export's records, pages and published rows do not depend on part file or input split boundaries."""

import random

import pytest
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    octet_length,
    spark_partition_id,
    when,
)

from pixflock.bounded import create_small_dataframe
from pixflock.plans import exports
from pixflock.sources import csv_splits, result_files
from pixflock.sources.result_store import ResultStore
from pixflock.sources.tables import read_table
from tests.helpers import assert_same_rows, setting, write_files
from tests.queries.test_exports import parse_csv


def stored_run(spark, base_dir, rows_per_part):
    """Write a finished run of 4,000 images in two clusters, with newlines and quotes in some labels."""
    label = when(col("id") % 5 == 0, 'two\n"lines"').otherwise(col("id").cast("string"))
    df = spark.range(4000, numPartitions=3).withColumns(
        {
            "feature": lit("hog"),
            "model": lit("kmeans"),
            "image_id": col("id") * 37 % 4000,
            "label": label,
        }
    )
    df = df.withColumns(
        {"cluster": col("id") % 2, **dict.fromkeys("xyz", col("image_id"))}
    )
    store = ResultStore(spark, str(base_dir / "output"))
    with setting(spark, "spark.sql.files.maxRecordsPerFile", rows_per_part):
        store.write_assignments(df)
    store.record([("hog", "kmeans")], attempt=1, finished=True)
    assert len(list(base_dir.rglob("part-*.csv"))) == 4000 // rows_per_part
    return store.folder


def test_multipart_export_matches_single_file_export(spark, tmp_path, built):
    def publish_and_collect(files_df, output_dir):
        exports.publish_runs(files_df, f"{output_dir}/published")
        result_dfs = (
            exports.load_exports(spark, files_df, output_dir),
            exports.browse_exports(
                spark,
                files_df,
                read_table(spark, built.path, "image_files"),
                output_dir,
            ),
            exports.published_runs(spark, f"{output_dir}/published"),
            result_files.validate_results(files_df),
        )
        return [sorted(df.drop("modified_at").collect()) for df in result_dfs]

    single_file_df, multipart_df = (
        result_files.result_files(spark, stored_run(spark, tmp_path / str(n), n))
        for n in (4000, 1000)
    )
    records, pages, published, validation_rows = expected = publish_and_collect(
        single_file_df, str(tmp_path / "one")
    )
    assert [(row.record_no, row.x) for row in records] == [
        (idx + 1, idx) for idx in range(4000)
    ]
    assert len(pages) == 2 * 223 and {
        (row.n_members, row.n_pages) for row in pages
    } == {(2000, 223)}
    assert [row.record_no for row in published] == list(range(1, 4001))
    assert [(row.status, row.n_kept) for row in validation_rows] == [("ok", 4000)]
    assert publish_and_collect(multipart_df, str(tmp_path / "four")) == expected

    in_memory_df = spark.createDataFrame(
        multipart_df.select("path", "modified_at", "content").toArrow()
    )
    assert (
        sorted(result_files.read_results(in_memory_df).drop("modified_at").collect())
        == records
    )


@pytest.mark.parametrize("split_bytes", [7, 300])
def test_csv_parsing_is_independent_of_split_boundaries(
    spark, tmp_path, monkeypatch, split_bytes
):
    # Synthetic CSV files with unbalanced quotes and truncated endings.
    rng = random.Random(split_bytes)
    header = 'x,y,z,cluster,"a\nb",label'
    labels = [
        "plain",
        'in"side',
        '"a,b"',
        '"a\n\n1,2,3,4,5,6\r\nb"',
        '"""\n"""',
        '"a"b"',
        "é😀",
        "",
        '"',
        "7,8",
    ]
    line_endings = ["\n", "\r\n", "\n\n", "\r"]
    texts = [
        "",
        "\n" * 20,
        header,
        "y,z\n1,2\n",
        f'{header}\n1,2,3,4,,"never\nclosed\n',
    ]
    for count in (1, 5, 150, 150):
        records = (
            f"{idx},0,0,{idx % 3},,{rng.choice(labels)}{rng.choice(line_endings)}"
            for idx in range(count)
        )
        texts.append(
            ("\n" * count + header + rng.choice(line_endings) + "".join(records))[:-1]
        )
    contents = {
        f"save_clustering__f{idx}__m.csv": text.encode()
        for idx, text in enumerate(texts)
    }
    monkeypatch.setattr(csv_splits, "SPLIT_BYTES", split_bytes)

    files_df = result_files.result_files(
        spark, str(write_files(tmp_path / "job", contents))
    )
    chunks_df = result_files.read_export_chunks(files_df)
    unsplit_df = create_small_dataframe(
        spark,
        files_df.select("path", "content").collect(),
        "path string, content string",
    )
    unsplit_df = unsplit_df.withColumn("modified_at", current_timestamp())
    for reader in (
        result_files.read_results,
        result_files.rejected_records,
        result_files.validate_results,
    ):
        assert_same_rows(
            *(
                reader(df).drop("modified_at").collect()
                for df in (chunks_df, unsplit_df)
            )
        )
    counts = dict(
        result_files.validate_results(chunks_df)
        .select("feature", "n_records")
        .collect()
    )
    assert counts == {
        f"f{idx}": len(parse_csv(text)[1]) for idx, text in enumerate(texts)
    }
    assert result_files.files_lacking_columns(chunks_df).count() == 3

    chunk_stats = (
        chunks_df.filter("feature = 'f8'")
        .select(spark_partition_id(), octet_length("content"))
        .collect()
    )
    assert (
        len({partition_id for partition_id, _ in chunk_stats}) > 1
        and max(size for _, size in chunk_stats) < len(texts[8]) / 4
    )
