"""Readers for result files: the three flat files per run exported by single-machine jobs, and result store files.

The functions take a file table (``path``, ``modified_at``, text ``content``); :func:`result_files` builds
one from a folder. Files are parsed row by row with column expressions, so parsing needs no shuffle,
supports streaming and never fails on malformed content. Clustering files are read as *exports*: a
flat file, or all part files of a stored run, with consecutively numbered records; see :func:`read_export_chunks`.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    array_remove,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    forall,
    format_string,
    from_json,
    get,
    inline,
    least,
    lit,
    lower,
    make_valid_utf8,
    map_from_entries,
    nullif,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from pixflock.functions.text import (
    parse_csv_header,
    csv_records,
    parse_finite_double,
    sweep_points,
    parse_int,
)
from pixflock.names import RUN_KEYS, is_run
from pixflock.operators.skew import join_lookup
from pixflock.sources.csv_splits import parts_to_chunks, split_files, files_to_chunks
from pixflock.sources.folders import read_folder, with_content

log = logging.getLogger(__name__)


class FileKind(NamedTuple):
    prefix: str
    extension: str
    table: str

    def name(self, feature: str, model: str) -> str:
        return f"{self.prefix}__{feature}__{model}{self.extension}"


# Naming scheme and corresponding result store table for each of a run's three files.
CLUSTERING = FileKind("save_clustering", ".csv", "assignments")
METRIC = FileKind("save_metric", ".csv", "metrics")
SWEEP = FileKind("sweep_silhouette", ".json", "sweeps")
# Captures the output folder, table, feature and model of a result store part file.
_STORE_PART_PATTERN = r"(?s)\A(.*)/(assignments|metrics|sweeps|ledger)/feature=([^/]+)/model=([^/]+)/part-[^/]*\.(?:csv|json)\z"
# Captures the output folder of other job artifacts too, such as checksums, vectors and rejected rows.
_STORE_PATH_PATTERN = (
    r"(?s)\A(.*?)/(?:(?:assignments|metrics|sweeps|ledger|points|fits|layouts|pages|class_counts|rejected/\w+)"
    r"/(?:(?:feature|model|space|version)=|[._])|images/[0-9a-f]{2}/[0-9a-f]{64})"
)

# The column that pandas adds when a table is saved with its index.
INDEX_COLUMN = "Unnamed: 0"
REQUIRED_COLUMNS = ("cluster", "x", "y", "z")
NON_METRIC_COLUMNS = (INDEX_COLUMN, "descriptor", "feature", "model")
RECORD_COLUMNS = ("x", "y", "z", "label", "cluster", "image_path")


def result_files(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Load a results folder as a file table, or return ``source`` unchanged if it is already a DataFrame.

    When loading a folder, a stored run's files are flagged ``unfinished`` unless its ledger marks it as finished.
    """
    if isinstance(source, DataFrame):
        return source

    def with_text_content(df: DataFrame) -> DataFrame:
        df = with_content(df, "file") if "address" in df.columns else df
        return df.withColumn("content", make_valid_utf8(col("content").cast("string")))

    folder_prefix = lit(source.rstrip("/").rpartition("/")[2] + "/")
    files = read_folder(spark, source).withColumns(
        {"file": col("path"), "path": concat(folder_prefix, "path")}
    )
    stored_run = when(
        _is_store_part(), concat_ws("/", _stored(1), _stored(3), _stored(4))
    ).alias("stored_run")
    ledger = with_text_content(files.where(_stored(2) == "ledger"))
    run_status = ledger.select(
        stored_run, from_json("content", "finished boolean").finished.alias("finished")
    )
    run_status = run_status.groupBy("stored_run").agg(
        bool_and("finished").alias("finished")
    )
    listing = files.drop("content") if "address" in files.columns else files
    joined_df = join_lookup(
        listing.select("*", stored_run),
        run_status,
        ["stored_run"],
        spread_by=["path"],
        how="left",
    )
    is_unfinished = _is_store_part() & ~col("finished").eqNullSafe(True)
    return with_text_content(joined_df).select(
        *files.columns, is_unfinished.alias("unfinished")
    )


def file_name() -> Column:
    """Return the lowercase file name, mapping result store part files to their equivalent flat file name."""
    flat_names = [
        when(
            _stored(2) == kind.table,
            format_string(kind.name("%s", "%s"), _stored(3), _stored(4)),
        )
        for kind in (CLUSTERING, METRIC, SWEEP)
    ]
    return lower(
        coalesce(
            when(_is_store_part(), coalesce(*flat_names)),
            substring_index("path", "/", -1),
        )
    )


def output_folder() -> Column:
    """Return the output folder of the job that wrote the file."""
    return coalesce(
        nullif(regexp_extract("path", _STORE_PATH_PATTERN, 1), lit("")),
        _parent_folder(),
    )


def export_name() -> Column:
    """Return the key that groups files by export: the path of a flat file, or the parent folder of a part file."""
    return when(_is_store_part(), _parent_folder()).otherwise(col("path"))


def is_finished(files: DataFrame) -> Column:
    """Return a predicate that excludes files flagged ``unfinished``."""
    return ~col("unfinished") if "unfinished" in files.columns else lit(True)


def select_run_files(files: DataFrame, kind: FileKind) -> DataFrame:
    """Select files of one kind, case-insensitively, adding lowercase ``feature`` and ``model`` from the file name."""
    key_pattern = "((?:(?!__).)+?)"
    pattern = rf"(?s)\A{kind.prefix}__{key_pattern}__{key_pattern}\{kind.extension}\z"
    matched_files = files.where(
        col("path").contains("/") & file_name().rlike(pattern) & is_finished(files)
    )
    return matched_files.withColumns(
        {
            name: regexp_extract(file_name(), pattern, i)
            for i, name in enumerate(RUN_KEYS, 1)
        }
    )


def filter_by_run(
    files: DataFrame, feature: str | None, model: str | None
) -> DataFrame:
    """Return a run's clustering files, or all files if no run is given. Log a warning if the run has none."""
    if (feature is None) != (model is None):
        raise ValueError("Name a run by both feature and model")
    if feature is None:
        return files
    run_files = (
        select_run_files(files, CLUSTERING)
        .where(is_run(feature, model))
        .select(files.columns)
    )
    if run_files.isEmpty():
        log.warning(
            "There is no file %s", CLUSTERING.name(feature.lower(), model.lower())
        )
    return run_files


def read_export_chunks(files: DataFrame) -> DataFrame:
    """Read clustering exports as record-aligned chunks, which the next four functions accept in place of files.

    ``path`` identifies the export, and ``modified_at`` comes from its latest part file. Files in storage are split
    across tasks; in a plain file table, each row is one chunk. Reuse the result to avoid chunking in each function.
    """
    if "records_before" in files.columns:
        return files
    export_files = select_run_files(files, CLUSTERING).withColumn(
        "export", export_name()
    )
    if "address" in files.columns:
        chunks = split_files(export_files, RUN_KEYS)
    elif files.where(_is_store_part()).isEmpty():
        chunks = files_to_chunks(export_files, RUN_KEYS)
    else:
        chunks = files_to_chunks(export_files.where(~_is_store_part()), RUN_KEYS).union(
            parts_to_chunks(export_files.where(_is_store_part()), RUN_KEYS)
        )
    chunks = _with_columns_evaluated_once(
        chunks.withColumnRenamed("export", "path"), header=parse_csv_header(col("head"))
    ).drop("head")
    return chunks.withColumn(
        "missing_columns", array_except(lit(list(REQUIRED_COLUMNS)), "header")
    )


def read_results(
    files: DataFrame, feature: str | None = None, model: str | None = None
) -> DataFrame:
    """Read valid, typed records with their ``record_no`` from the clustering exports of one run or all runs.

    Columns are resolved by name and extra columns are dropped. Logs a warning if the requested run has no file.
    """
    return (
        _parse_records(read_export_chunks(filter_by_run(files, feature, model)))
        .where("kept")
        .drop("kept", "fields")
    )


def rejected_records(files: DataFrame) -> DataFrame:
    """Return the invalid records that :func:`read_results` drops, as raw ``fields``."""
    return (
        _parse_records(read_export_chunks(files))
        .where(~col("kept"))
        .select("path", "record_no", "fields")
    )


def files_lacking_columns(files: DataFrame) -> DataFrame:
    """Return the export ``path`` and ``missing_columns`` of clustering files that lack columns needed for browsing."""
    has_missing_columns = (col("skipped_lines") > 0) & (size("missing_columns") > 0)
    return (
        read_export_chunks(files)
        .where(has_missing_columns)
        .select("path", *RUN_KEYS, "missing_columns")
    )


def validate_results(files: DataFrame) -> DataFrame:
    """Report each clustering export's ``status``, missing columns, and total and valid record counts."""
    validated_df = _with_columns_evaluated_once(
        read_export_chunks(files),
        verdicts=transform(_parse_chunk_records(), _is_valid_record),
    )
    summary = validated_df.groupBy("path", "modified_at", *RUN_KEYS).agg(
        sort_array(array_distinct(flatten(collect_set("missing_columns")))).alias(
            "missing_columns"
        ),
        bool_or(array_contains("header", INDEX_COLUMN)).alias("has_index_column"),
        F.sum(size("verdicts")).alias("n_records"),
        F.sum(size(array_remove("verdicts", False))).alias("n_kept"),
    )
    status = (
        when(size("missing_columns") > 0, "missing_columns")
        .when(col("n_records") == 0, "no_records")
        .when(col("n_kept") < col("n_records"), "bad_records")
        .otherwise("ok")
    )
    return summary.select(
        "path", "modified_at", *RUN_KEYS, status.alias("status"), *summary.columns[-4:]
    )


def read_metrics(files: DataFrame) -> DataFrame:
    """Parse metric files into a ``scores`` map of each numeric column's first value, skipping files without metrics."""
    content = col("content")
    parsed_df = _with_columns_evaluated_once(
        select_run_files(files, METRIC), header=parse_csv_header(content)
    )
    parsed_df = _with_columns_evaluated_once(
        parsed_df,
        records=F.filter(
            csv_records(content), lambda fields: size(fields) == size("header")
        ),
    )

    def build_score_entry(name: Column, i: Column) -> Column:
        is_first_occurrence = array_position("header", name) == i + 1
        is_numeric = forall(
            "records",
            lambda fields: (fields[i] == "")
            | parse_finite_double(fields[i]).isNotNull(),
        )
        is_metric = (
            (size("records") > 0)
            & is_first_occurrence
            & ~name.isin(*NON_METRIC_COLUMNS)
            & is_numeric
        )
        return when(
            is_metric, struct(name, parse_finite_double(get(get("records", 0), i)))
        )

    scores_df = _with_columns_evaluated_once(
        parsed_df,
        scores=map_from_entries(array_compact(transform("header", build_score_entry))),
    )
    return scores_df.where(size("scores") > 0).select(
        "path", "modified_at", *RUN_KEYS, "scores"
    )


def metric_profiles(files: DataFrame) -> DataFrame:
    """Return one row per metric file and numeric column, with ``metric`` and ``value`` (null if empty)."""
    return read_metrics(files).select(
        "path", *RUN_KEYS, explode("scores").alias("metric", "value")
    )


def sweep_curves(files: DataFrame) -> DataFrame:
    """Return the points of every well-formed sweep file; see :func:`sweep_curve`."""
    return sweep_curve(
        select_run_files(files, SWEEP).select("path", *RUN_KEYS, "content")
    )


def sweep_curve(sweeps: DataFrame) -> DataFrame:
    """Explode JSON ``content`` into rows of ``k``, ``silhouette`` and a 1-based ``position`` ordered by ``k``.

    Duplicate keys keep their last value. Malformed content produces no rows.
    """
    indexed_points = transform(
        sweep_points(col("content")),
        lambda point, i: struct(point.k, -i, point.silhouette),
    )
    sorted_df = _with_columns_evaluated_once(
        sweeps,
        points=sort_array(
            indexed_points.cast("array<struct<k int, back int, silhouette double>>")
        ),
    )
    deduplicated_points = F.filter(
        "points", lambda point, i: ~point.k.eqNullSafe(get("points", i - 1).k)
    )
    passthrough_columns = sweeps.drop("content").columns
    return sorted_df.select(
        *passthrough_columns, posexplode(deduplicated_points)
    ).select(
        *passthrough_columns,
        "col.k",
        (col("pos") + 1).alias("position"),
        "col.silhouette",
    )


def malformed_sweeps(files: DataFrame) -> DataFrame:
    """Return the malformed sweep files that :func:`sweep_curves` skips."""
    return (
        select_run_files(files, SWEEP)
        .where(sweep_points(col("content")).isNull())
        .select("path", *RUN_KEYS)
    )


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so that downstream filters and lambdas do not recompute them."""
    return df.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def _is_store_part() -> Column:
    return col("path").contains("/model=") & col("path").rlike(_STORE_PART_PATTERN)


def _stored(group_index: int) -> Column:
    return regexp_extract("path", _STORE_PART_PATTERN, group_index)


def _parent_folder() -> Column:
    return regexp_extract("path", r"(?s)\A(.*)/", 1)


def _parse_chunk_records() -> Column:
    return csv_records(col("content"), col("skipped_lines"))


def _get_field(fields: Column, name: str) -> Column:
    return get(fields, (array_position("header", name) - 1).cast("int"))


def _is_valid_record(fields: Column) -> Column:
    numbers = [parse_finite_double(_get_field(fields, axis)) for axis in "xyz"] + [
        parse_int(_get_field(fields, "cluster"))
    ]
    return least(
        size(fields) == size("header"), *(number.isNotNull() for number in numbers)
    )


def _parse_records(chunks: DataFrame) -> DataFrame:
    fields = col("fields")
    records = chunks.where(size("missing_columns") == 0).select(
        "path",
        "modified_at",
        *RUN_KEYS,
        "header",
        "records_before",
        posexplode(_parse_chunk_records()).alias("at", "fields"),
    )
    return records.select(
        "path",
        "modified_at",
        (col("records_before") + col("at") + 1).alias("record_no"),
        *RUN_KEYS,
        *(_get_field(fields, axis).try_cast("double").alias(axis) for axis in "xyz"),
        nullif(_get_field(fields, "label"), lit("")).alias("label"),
        _get_field(fields, "cluster").try_cast("int").alias("cluster"),
        nullif(_get_field(fields, "image_path"), lit("")).alias("image_path"),
        array_contains("header", "label").alias("has_labels"),
        _is_valid_record(fields).alias("kept"),
        "fields",
    )
