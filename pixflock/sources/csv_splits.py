"""Split CSV exports into record-aligned chunks with record offsets, regardless of storage layout.

An export is a single file or several part files, and a file may be too large for one task. Quoted fields can contain
newlines, so a task that starts mid-file cannot locate record boundaries on its own. Splits are therefore aligned to
line boundaries, where the parser is either between records or inside quotes, and each split is scanned under both
quote states (Ge et al. 2019). A sequential pass over the scan summaries resolves the actual state, and with it the
byte offset and index of each split's first record. Only summaries are shuffled; each chunk then reads its own bytes.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator, Sequence
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    length,
    lit,
    make_valid_utf8,
    sequence,
)

from pixflock.functions.text import CSV_RECORD, split_csv_records
from pixflock.operators.skew import prepare_join_side
from pixflock.sources.file_access import fetch_bytes, open_root
from pixflock.sources.folders import OPEN_BYTES, TASK_BYTES
from pixflock.storage import write_scratch_with_metrics, write_scratch_table
from pixflock.tasks import (
    Batches,
    columns_of,
    rows_to_batches,
    map_batches,
    iter_rows,
    task_count,
)

SPLIT_BYTES = 8 << 20
# A chunk has its text, its file's ``head`` (containing the CSV header), and its record offset within the export.
CHUNK_COLUMNS = (
    "export",
    "modified_at",
    "content",
    "head",
    "skipped_lines",
    "records_before",
)

_RECORD = re.compile(CSV_RECORD.encode())
_LINE_END = re.compile(rb"[\r\n]")
_LOOKAHEAD_BYTES = 4096
_SPLIT_SCAN_SCHEMA = (
    "struct<lines: bigint, first: bigint, second: bigint, ends_quoted: boolean>"
)
_FILE_COLUMNS = ("export", "modified_at", "address", "file", "size_bytes")
_RANGE_COLUMNS = ("start", "stop", "head_bytes", "skipped_lines", "records_before")


class _SplitScan(NamedTuple):
    """The number of records starting in a split, the byte offsets of the first two, and the final quote state."""

    lines: int
    first: int | None
    second: int | None
    ends_quoted: bool


def files_to_chunks(files: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    """Convert each single-file export (``export, modified_at, content``) to one chunk, keeping ``extra_cols``."""
    chunk_cols = {
        "head": col("content"),
        "skipped_lines": lit(1),
        "records_before": lit(0).cast("bigint"),
    }
    return files.withColumns(chunk_cols).select(*extra_cols, *CHUNK_COLUMNS)


def parts_to_chunks(parts: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    """Convert each part to one chunk, with record offsets in ``path`` order and its export's latest ``modified_at``."""
    line_counts = parts.select(
        "export",
        "path",
        "modified_at",
        F.size(split_csv_records(col("content"))).alias("lines"),
    )
    export_window = Window.partitionBy("export")
    record_count = greatest(col("lines") - 1, lit(0))
    records_before = (
        F.sum(record_count).over(export_window.orderBy(length("path"), "path"))
        - record_count
    )
    offsets = line_counts.select(
        "path", F.max("modified_at").over(export_window), records_before
    )
    joined = parts.drop("modified_at").join(
        prepare_join_side(offsets.toDF("path", "modified_at", "records_before")), "path"
    )
    return joined.withColumns({"head": col("content"), "skipped_lines": lit(1)}).select(
        *extra_cols, *CHUNK_COLUMNS
    )


def split_files(files: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    """Split files in storage (``address, file, size_bytes``) into chunks of about ``SPLIT_BYTES``.

    Record offsets and timestamps are assigned as in :func:`parts_to_chunks`.
    """
    spark = files.sparkSession
    manifest, (total_bytes,) = write_scratch_with_metrics(
        files.select(*extra_cols, *_FILE_COLUMNS),
        "exports",
        F.sum(col("size_bytes") + OPEN_BYTES),
    )
    num_partitions = task_count(
        spark, total_bytes or 0, least=SPLIT_BYTES / 8, most=TASK_BYTES
    )

    start_offsets = sequence(
        lit(0), greatest(col("size_bytes") - 1, lit(0)), lit(SPLIT_BYTES)
    )
    splits = manifest.withColumn("start", explode(start_offsets)).repartition(
        num_partitions, "file", "start"
    )
    schema = f"{splits.schema.toDDL()}, outside {_SPLIT_SCAN_SCHEMA}, inside {_SPLIT_SCAN_SCHEMA}"
    scans = map_batches(splits, partial(_scan_splits, split_bytes=SPLIT_BYTES), schema)

    sorted_scans = scans.repartition("export").sortWithinPartitions(
        "export", length("file"), "file", "start"
    )
    schema = ", ".join(
        [manifest.schema.toDDL(), *(f"{name} bigint" for name in _RANGE_COLUMNS)]
    )
    ranges = map_batches(
        sorted_scans, partial(_resolve_split_ranges, names=manifest.columns), schema
    )
    ranges = write_scratch_table(ranges, "splits").repartition(
        num_partitions, "file", "start"
    )

    def fetch_text(start: Column, stop: Column) -> Column:
        content = fetch_bytes(spark, col("address"), col("file"), start, stop - start)
        return make_valid_utf8(content.cast("string"))

    text_cols = {
        "content": fetch_text(col("start"), col("stop")),
        "head": fetch_text(lit(0), col("head_bytes")),
    }
    return ranges.withColumns(text_cols).select(*extra_cols, *CHUNK_COLUMNS)


def _scan_splits(batches: Batches, split_bytes: int):
    for batch in filter(len, batches):
        unquoted_scans, quoted_scans = zip(
            *(_scan_both_quote_states(row, split_bytes) for row in batch.to_pylist())
        )
        yield {**columns_of(batch), "outside": unquoted_scans, "inside": quoted_scans}


def _scan_both_quote_states(
    split: dict, split_bytes: int
) -> tuple[_SplitScan, _SplitScan]:
    with open_root(split["address"]).open(split["file"]) as file:
        start, stop = (
            _find_line_start(file, split["start"] + offset, split["size_bytes"])
            for offset in (0, split_bytes)
        )
        text = file.read_at(stop - start, start) if stop > start else b""
    return _scan_split(text, start, quoted=False), _scan_split(text, start, quoted=True)


def _find_line_start(file: pa.NativeFile, place: int, size: int) -> int:
    """Return the offset of the first line start at or after byte ``place``, or ``size`` if there is none."""
    if not place:
        return 0
    for offset in range(place - 1, size, _LOOKAHEAD_BYTES):
        if match := _LINE_END.search(
            file.read_at(min(_LOOKAHEAD_BYTES, size - offset), offset)
        ):
            return offset + match.end()
    return size


def _scan_split(text: bytes, start: int, quoted: bool) -> _SplitScan:
    """Scan a split for record boundaries, given its initial quote state.

    If ``quoted``, prepend a quote to start inside a field and skip that record, which belongs to an earlier split.
    """
    spans = [match.span() for match in _RECORD.finditer(b'"' * quoted + text)]
    first, second, *_ = [
        start + span_start - quoted for span_start, _ in spans[quoted : quoted + 2]
    ] + [None, None]
    return _SplitScan(
        len(spans) - quoted,
        first,
        second,
        bool(spans) and spans[-1][1] == len(text) + quoted,
    )


def _resolve_split_ranges(batches: Batches, names: Sequence[str]):
    """Compute the byte range and record offset of each split where a record starts. Empty files get an empty range."""

    def iter_ranges() -> Iterator[tuple]:
        for _, export_splits in itertools.groupby(
            iter_rows(batches), itemgetter("export")
        ):
            export_splits, records_before = list(export_splits), 0
            latest_modified = {
                "modified_at": max(split["modified_at"] for split in export_splits)
            }
            for _, file_splits in itertools.groupby(export_splits, itemgetter("file")):
                file_splits = list(file_splits)
                for *range_fields, line_count in _compute_file_ranges(file_splits):
                    yield *itemgetter(*names)(
                        file_splits[0] | latest_modified
                    ), *range_fields, records_before
                    records_before += max(0, line_count - range_fields[-1])

    return rows_to_batches(iter_ranges(), (*names, *_RANGE_COLUMNS))


def _compute_file_ranges(
    splits: list[dict],
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield each chunk's start and stop offsets, file header size, header lines to skip (0 or 1) and line count."""
    scans, quoted, size = [], False, splits[0]["size_bytes"]
    for split in splits:
        scan = _SplitScan(**split["inside" if quoted else "outside"])
        scans.append(scan)
        quoted = scan.ends_quoted
    scans = [scan for scan in scans if scan.lines] or [_SplitScan(0, size, None, False)]
    stop_offsets = [*(scan.first for scan in scans[1:]), size]
    head_bytes = (scans[0].second or stop_offsets[0]) if scans[0].lines else 0
    for index, (scan, stop) in enumerate(zip(scans, stop_offsets)):
        yield scan.first, stop, head_bytes, int(index == 0), scan.lines
