"""Write web pages to WARC archives and read archives back into complete payloads.

I/O uses Spark's built-in writer and reader, so any storage backend works and task retries never leave
duplicate output. Large records are segmented, and their segments may end up in different files.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import repeat
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    sequence,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from pixflock.llm import warc_records
from pixflock.llm.corpus import null_to_empty
from pixflock.llm.warc_records import CorruptRecordError, Record
from pixflock.operators.skew import join_lookup, prepare_join_side, join_sparse
from pixflock.storage import write_scratch_table
from pixflock.tasks import rows_to_batches, map_batches, iter_rows, slice_by_rows

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, refers_to_id string, payload binary, "
    "problem string, file string"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_BATCH_ROWS = 256
COPIES_PER_BUCKET = 1024


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive size limits. A file holds at most ``records_per_file`` blocks of at most ``segment_bytes`` each."""

    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    records_per_file: int = 4096


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    layout: ArchiveLayout = ArchiveLayout(),
    fetched_at: datetime | None = None,
) -> None:
    """Write ``pages`` (``page_id, url, html``) to a new ``folder`` as gzipped WARC files of chunked responses.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the first page by id (nulls last), then url,
    becomes the response, and the others become revisits of it. Null html is written as an empty payload and a
    null or empty url as ``about:blank``; a null id is omitted from the header. Duplicate rows produce duplicate
    records. Large pages are segmented as needed, other columns are ignored, and empty input produces no records.
    """
    payload = null_to_empty("html").cast("binary")
    page_id = col("page_id").cast("bigint")
    page = struct(
        page_id.isNull().alias("unnamed"),
        page_id.alias("page_id"),
        null_to_empty("url").alias("url"),
    )
    rows = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("digest"),
    )
    originals = rows.filter(length("payload") >= min_revisit_bytes).groupBy("digest")
    originals = (
        originals.agg(F.min("page").alias("first"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    rows = join_sparse(
        rows, originals, ["digest"], spread_by=["page"], how="left"
    ).drop("digest")
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialize_page(row: dict) -> Iterator[tuple]:
        record = _build_record(row, date, layout.chunk_bytes)
        return (
            (segment.serialised(),)
            for segment in warc_records.split_record(record, layout.segment_bytes)
        )

    # The text writer outputs string bytes unchanged, and its line separator serves as the record terminator.
    records = _flat_map(rows, serialize_page, "record binary", _BATCH_ROWS).select(
        col("record").cast("string")
    )
    options = {
        "maxRecordsPerFile": layout.records_per_file,
        "zlib.compress.level": "BEST_SPEED",
    }
    records.write.options(**options).text(
        folder, compression="gzip", lineSep=warc_records.RECORD_END.decode()
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the logical records of all plain or gzipped WARC files in ``folder`` as ``RECORD_SCHEMA`` rows.

    Segments are grouped by origin id, ordered by number and validated against the total length; unsegmented
    records are not shuffled. The ``payload`` of an HTTP message is its dechunked body, verified against its
    SHA-1 digest. Revisits have no payload; see :func:`resolve_revisits`. Nothing is dropped silently: a corrupt
    record or the unreadable remainder of a file produces a row with a ``problem`` and a null payload. A task
    holds one compressed file, or the distinct segments of a few records, in memory at a time. Each copy of a
    segmented record produces a row, whose ``file`` is the first one containing the record's first segment.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    segments = _flat_map(
        files,
        _read_segments,
        "origin string, fields map<string, string>, block binary, file string",
    )
    reassembled = _flat_map(
        _group_segments_by_origin(segments),
        _reassemble_records,
        RECORD_SCHEMA,
        _BATCH_ROWS,
    )
    return _flat_map(files, _read_unsegmented_records, RECORD_SCHEMA).union(reassembled)


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its original record, and add the original's page id as ``refers_to``.

    A revisit whose original is missing gets nulls and the problem ``missing_original``.
    """
    records = write_scratch_table(records, "records")
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit)
    non_revisits = records.filter(~is_revisit)
    referenced_ids = revisits.select(col("refers_to_id").alias("record_id")).distinct()
    originals = (
        non_revisits.filter("problem IS NULL")
        .join(prepare_join_side(referenced_ids), "record_id")
        .dropDuplicates(["record_id"])
    )
    originals = originals.select("record_id", struct("page_id", *columns)).toDF(
        "refers_to_id", "original"
    )
    revisits = join_lookup(
        revisits, originals, ["refers_to_id"], spread_by=["record_id"], how="left"
    )
    original = col("original")
    resolved_cols = {name: original[name] for name in columns}
    resolved_cols["problem"] = coalesce(
        "problem", when(original.isNull(), "missing_original")
    )
    revisits = revisits.withColumns(
        {**resolved_cols, "refers_to": original["page_id"]}
    ).drop("original")
    return non_revisits.unionByName(revisits, allowMissingColumns=True)


def _flat_map(
    df: DataFrame,
    func: Callable[[dict], Iterator[tuple]],
    schema: str,
    batch_size: int = 1,
) -> DataFrame:
    """Flat-map ``func`` over ``df``. Input rows are large, so only ``batch_size`` are held in Python at a time."""
    column_names = StructType.fromDDL(schema).names

    def process_batches(batches):
        return rows_to_batches(
            (
                result
                for row in iter_rows(slice_by_rows(batches, batch_size))
                for result in func(row)
            ),
            column_names,
            _BATCH_ROWS,
        )

    return map_batches(df, process_batches, schema)


def _build_record(row: dict, date: str, chunk_bytes: int) -> Record:
    page = row["page"]
    original = row["first"] or row["page"]
    digest = warc_records.payload_digest(row["payload"])
    fields = {
        "WARC-Type": "response" if page == original else "revisit",
        "WARC-Record-ID": warc_records.record_id(page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if page == original:
        return Record(
            fields,
            _HTTP_HEAD + warc_records.encode_chunked(row["payload"], chunk_bytes),
        )
    fields["WARC-Profile"] = REVISIT_PROFILE
    fields["WARC-Refers-To"] = warc_records.record_id(
        original["page_id"], original["url"], digest
    )
    fields["WARC-Refers-To-Target-URI"] = _encode_uri(original["url"])
    fields["WARC-Refers-To-Date"] = date
    return Record(fields, _HTTP_HEAD)


def _encode_uri(url: str) -> str:
    """Percent-encode characters that are not allowed in a header line."""
    return quote(url, safe="%/:=&?~#+!$,;'@()*[]") or "about:blank"


def _read_file_records(file: dict) -> Iterator[Record | CorruptRecordError]:
    try:
        yield from warc_records.read_records(file["content"])
    except CorruptRecordError as error:
        yield error


def _get_origin_id(record: Record | CorruptRecordError) -> str | None:
    """Return the id of the logical record a segment belongs to, or None if ``record`` is not a segment."""
    if (
        isinstance(record, CorruptRecordError)
        or "warc-segment-number" not in record.fields
    ):
        return None
    return record.fields.get("warc-segment-origin-id") or record.fields.get(
        "warc-record-id"
    )


def _read_unsegmented_records(file: dict) -> Iterator[tuple]:
    for record in _read_file_records(file):
        if isinstance(record, CorruptRecordError):
            yield None, None, None, None, None, None, str(record), file["path"]
        elif _get_origin_id(record) is None:
            yield _row(record.fields, [record], file["path"])


def _read_segments(file: dict) -> Iterator[tuple]:
    return (
        (origin_id, *record, file["path"])
        for record in _read_file_records(file)
        if (origin_id := _get_origin_id(record)) is not None
    )


def _group_segments_by_origin(segments: DataFrame) -> DataFrame:
    """Collect each record's distinct ``segments`` and count their ``copies``, deduplicating before the shuffle.

    A heavily duplicated record is spread across tasks, each emitting the rows of one bucket (``lot``).
    """
    deduplicated = segments.groupBy("origin", "fields", "block")
    deduplicated = deduplicated.agg(
        F.min("file").alias("file"), count("*").alias("copies")
    )
    grouped = deduplicated.groupBy("origin").agg(
        collect_list(struct("fields", "block", "file", "copies")).alias("segments"),
        ceil(F.max("copies") / COPIES_PER_BUCKET).alias("lots"),
    )
    buckets = grouped.withColumn("lot", explode(sequence(lit(0), col("lots") - 1)))
    return buckets.filter("lots = 1").union(
        buckets.filter("lots > 1").repartition("origin", "lot")
    )


def _reassemble_records(group: dict) -> Iterator[tuple]:
    """Yield a row per copy of the record's first segment in this bucket, or a single error row if it is missing."""
    segment_rows = sorted(
        group["segments"], key=lambda segment_row: segment_row["file"]
    )
    segments = [
        Record(dict(segment_row["fields"]), segment_row["block"])
        for segment_row in segment_rows
    ]
    first_segment_indices = [
        i
        for i, segment in enumerate(segments)
        if "warc-segment-origin-id" not in segment.fields
    ]
    for i in first_segment_indices or [0]:
        row = _row(
            {**segments[i].fields, "warc-record-id": group["origin"]},
            segments,
            segment_rows[i]["file"],
        )
        copies = segment_rows[i]["copies"] if first_segment_indices else 1
        yield from repeat(
            row, min(COPIES_PER_BUCKET, copies - group["lot"] * COPIES_PER_BUCKET)
        )


def _row(fields: dict[str, str], segments: Sequence[Record], file: str) -> tuple:
    payload = problem = None
    try:
        payload = _extract_payload(fields, segments)
    except CorruptRecordError as error:
        problem = str(error)
    raw_id = fields.get("warc-page-id", "")
    page_id = (
        int(raw_id)
        if re.fullmatch("-?[0-9]{1,19}", raw_id) and -(2**63) <= int(raw_id) < 2**63
        else None
    )
    record_id, record_type, url, refers_to_id = map(
        fields.get, ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to")
    )
    return record_id, record_type, page_id, url, refers_to_id, payload, problem, file


def _extract_payload(
    fields: dict[str, str], segments: Sequence[Record]
) -> bytes | None:
    block = (
        warc_records.join_segments(segments)
        if "warc-segment-number" in fields
        else segments[0].block
    )
    if fields.get("warc-type") == "revisit":
        return None
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = warc_records.extract_http_payload(block) if is_http else block
    expected_digest = fields.get("warc-payload-digest", "")
    if re.fullmatch(
        "sha1:[A-Z2-7]{32}", expected_digest
    ) and expected_digest != warc_records.payload_digest(payload):
        raise CorruptRecordError("wrong_digest")
    return payload
