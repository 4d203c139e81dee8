"""WARC tests using synthetic pages and archives, some of which are deliberately corrupted."""

import gzip
from base64 import b32encode
from collections import Counter
from hashlib import sha1

import pyarrow.parquet as pq
import pytest

from pixflock.bounded import create_small_dataframe
from pixflock.llm import queries, warc_records
from pixflock.llm.warc import (
    COPIES_PER_BUCKET,
    ArchiveLayout,
    read_warc,
    resolve_revisits,
    write_warc,
)
from pixflock.llm.warc_records import CorruptRecordError, Record
from tests.llm.corpora import collect_multiset, make_text, with_conflicting_columns

TINY_LAYOUT = ArchiveLayout(segment_bytes=150, chunk_bytes=7, records_per_file=40)
EDGE_CASE_TEXT = "é😀\0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n"
PAGES = [
    (5, "https://example.com/a", EDGE_CASE_TEXT),
    (-3, "https://example.com/b\r\nWARC-Type: x", EDGE_CASE_TEXT),
    (None, None, EDGE_CASE_TEXT),
    (7, "", None),
    (8, "https://example.com/c", ""),
    (9, "https://example.com/d", make_text(1, 2000)),
    (9, "https://example.com/d", make_text(1, 2000)),
]


def round_trip_warc(spark, base_dir, rows, **write_options):
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id bigint, url string, html string")
    ).repartition(2)
    write_warc(pages_df, str(base_dir / "archive"), **write_options)
    return resolve_revisits(read_warc(spark, str(base_dir / "archive")))


def test_edge_case_pages_round_trip_when_segmented_across_files(spark, tmp_path):
    records_df = round_trip_warc(spark, tmp_path, PAGES, layout=TINY_LAYOUT)
    refers_to = {5: -3, None: -3, 8: 7}
    assert collect_multiset(
        records_df, "page_id", "payload", "record_type", "refers_to", "problem"
    ) == Counter(
        (
            page_id,
            (html or "").encode(),
            "revisit" if page_id in refers_to else "response",
            refers_to.get(page_id),
            None,
        )
        for page_id, _, html in PAGES
    )
    contents = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("archive/*.gz")
    ]
    assert len(contents) > 4 and all(
        data.startswith(b"WARC/1.1\r\n") and data.endswith(b"\r\n\r\n")
        for data in contents
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(
    spark, tmp_path, no_broadcasts
):
    records_df = round_trip_warc(spark, tmp_path, PAGES, min_revisit_bytes=1)
    assert collect_multiset(
        records_df.filter("record_type = 'revisit'"), "page_id", "url"
    ) == Counter([(5, "https://example.com/a"), (None, "about:blank")])


def test_heavily_duplicated_segmented_page_round_trips(spark, tmp_path):
    num_copies = 2 * COPIES_PER_BUCKET + 5
    html = make_text(2, 30)
    rows = [(1, "https://example.com/hot", html)] * num_copies + [(2, None, html + "!")]
    records_df = round_trip_warc(
        spark,
        tmp_path,
        rows,
        layout=ArchiveLayout(segment_bytes=150, records_per_file=1000),
    )
    expected = {
        (1, html.encode(), None): num_copies,
        (2, html.encode() + b"!", None): 1,
    }
    assert collect_multiset(records_df, "page_id", "payload", "problem") == expected


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip_warc(spark, tmp_path, []).count() == 0


def test_reports_each_corruption_type(spark, tmp_path):
    def make_segments(record_id, **extra_headers):
        headers = {
            "WARC-Type": "resource",
            "WARC-Record-ID": record_id,
            "WARC-Date": "2025-03-01",
            "WARC-Target-URI": "x:y",
        }
        return list(
            warc_records.split_record(
                Record(headers | extra_headers, bytes(range(120))), 10
            )
        )

    short_segments = make_segments("short")
    conflicting_segments = make_segments("forked")
    records = [
        *reversed(make_segments("sound")),
        *make_segments("headless")[1:],
        *make_segments("endless")[:-1],
        *make_segments("gap")[::11],
        short_segments[0]._replace(block=b"1"),
        *short_segments[1:],
        conflicting_segments[3]._replace(block=b"0123456789"),
        *conflicting_segments,
        *make_segments(
            "forged", **{"WARC-Payload-Digest": warc_records.payload_digest(b"other")}
        ),
        Record(
            {
                "WARC-Type": "revisit",
                "WARC-Record-ID": "orphan",
                "WARC-Refers-To": "gap",
            },
            b"",
        ),
    ]
    serialised = [record.serialised() + warc_records.RECORD_END for record in records]
    (tmp_path / "a.warc").write_bytes(b"".join(serialised[::2]) + serialised[0][:-8])
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, serialised[1::2])))
    assert set(
        collect_multiset(
            resolve_revisits(read_warc(spark, str(tmp_path))),
            "record_id",
            "payload",
            "problem",
        )
    ) == {
        ("sound", bytes(range(120)), None),
        ("headless", None, "missing_segment"),
        ("endless", None, "missing_segment"),
        ("gap", None, "missing_segment"),
        ("short", None, "wrong_total_length"),
        ("forked", None, "conflicting_segments"),
        ("forged", None, "wrong_digest"),
        ("orphan", None, "missing_original"),
        (None, None, "truncated"),
    }


def test_chunked_transfer_decoding_follows_http_spec():
    headers = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    chunked_body = b"4;note=1\r\nab\r\n\r\nA\r\n0123456789\r\n0\r\nX: y\r\n\r\n"
    assert (
        warc_records.extract_http_payload(headers + chunked_body) == b"ab\r\n0123456789"
    )
    assert (
        warc_records.extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n2\r\nab")
        == b"2\r\nab"
    )
    for malformed_body in (b"", b"2\r\nab\r\n", b"3\r\nab\r\n0\r\n\r\n", b"x\r\n"):
        with pytest.raises(CorruptRecordError, match="bad_chunking"):
            warc_records.extract_http_payload(headers + malformed_body)


def test_round_trip_query_matches_source_pages(spark, data_dir):
    expected, original_ids = Counter(), {}
    for page in (
        pq.read_table(f"{data_dir}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        payload = (page["html"] or "").encode()
        page_id = page["page_id"]
        type_and_ref = (
            ("response", None)
            if original_ids.setdefault(payload, page_id) == page_id
            else ("revisit", original_ids[payload])
        )
        expected[
            page_id,
            len(payload),
            b32encode(sha1(payload).digest()).decode(),
            *type_and_ref,
            None,
        ] += 1
    assert collect_multiset(queries.warc_round_trip(spark, data_dir)) == expected
