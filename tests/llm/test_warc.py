from __future__ import annotations

import gzip
import hashlib
import random

import pytest

from shelfindex.llm.queries import archived_pages
from shelfindex.llm.warc import (
    ArchiveLayout,
    open_archives,
    read_records,
    resolve_revisits,
    write_archives,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_query_matches_sql,
    generate_text,
    table,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"
HTTP_HEADERS = b"HTTP/1.1 404 Gone\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    HTTP_HEADERS + b"3;note=x\r\nabc\r\nA\r\n0\r\n\r\n56789\r\n0\r\nX: y\r\n\r\n"
)


def record(block: bytes, **fields: object) -> bytes:
    """Build a raw WARC record. Keyword arguments become headers, e.g. ``Segment_Number`` sets ``WARC-Segment-Number``."""
    header_lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header = f"WARC/1.0\r\n{header_lines}content-type:\r\n application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def segments(
    record_id: str, block: bytes = CHUNKED_RESPONSE, total: int = len(CHUNKED_RESPONSE)
) -> list[bytes]:
    continuation_fields = {"Type": "continuation", "Segment_Origin_ID": record_id}
    return [
        record(block[:20], Type="response", Record_ID=record_id, Segment_Number=1),
        record(block[20:62], Segment_Number=2, **continuation_fields),
        record(
            block[62:],
            Segment_Number=3,
            Segment_Total_Length=total,
            **continuation_fields,
        ),
    ]


@pytest.mark.parametrize(
    "layout", [None, ArchiveLayout(700, 33), ArchiveLayout(1 << 30, None)]
)
def test_round_trip_preserves_pages(spark, tmp_path, layout):
    long_page = generate_text(2, 1000) * (
        2000 if layout and layout.chunk_bytes is None else 30
    )
    originals = [
        *EDGE_CASE_TEXTS,
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "\r\n\r\nWARC/1.1\r\n0\r\n\r\n",
        generate_text(1, 900),
        long_page,
    ]
    pages = [
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in enumerate(originals)
    ]
    pages += [pages[12], (None, None, originals[12])]
    duplicates = [
        (100, "", originals[10]),
        *((page_id, "u", originals[12]) for page_id in range(101, 130)),
    ]

    write_archives(
        table(spark, [*pages, *duplicates, (99, "a b\r\n", "")], PAGE_SCHEMA),
        str(tmp_path / "out"),
        layout,
    )
    records_df = resolve_revisits(
        read_records(open_archives(spark, str(tmp_path / "out"))), "page_id", "payload"
    )
    expected = [
        (page_id, url, "response", page_id, (html or "").encode())
        for page_id, url, html in pages
    ]
    expected += [
        (page_id, url, "revisit", originals.index(html), html.encode())
        for page_id, url, html in duplicates
    ]
    expected.append((99, "a%20b%0D%0A", "response", 99, b""))
    assert_rows_equal(
        records_df.select("page_id", "url", "record_type", "original.*"), expected
    )

    decompressed = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "out").glob("part-*.warc.gz")
    )
    assert decompressed.startswith(b"WARC/1.1\r\n") and decompressed.count(
        b"WARC-Type: revisit"
    ) == len(duplicates)
    assert (b"WARC-Type: continuation" in decompressed) == (
        layout is None or layout.segment_bytes < 1000
    )


def test_reassembles_out_of_order_segments_and_reports_corruption(spark):
    # The corruption in these records is synthetic.
    response_fields = {
        "Type": "response",
        "Payload_Digest": "sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5",
    }
    records = [
        *segments("good"),
        *segments("twice") * 2,
        *segments("no-first")[1:],
        *segments("no-middle")[::2],
        *segments("no-last")[:2],
        *segments("short", total=999),
        *segments("forked"),
        segments("forked", CHUNKED_RESPONSE.upper())[1],
        record(CHUNKED_RESPONSE[:-20], Type="response", Record_ID="cut"),
        record(b"nonsense", Type="response", Record_ID="headless"),
        record(b"HTTP/1.0 200 OK\n\nabc", Record_ID="plain", **response_fields),
        record(b"HTTP/1.0 200 OK\n\nabd", Record_ID="altered", **response_fields),
        record(b"software: test", Type="warcinfo", Record_ID="info"),
    ]
    random.Random(1).shuffle(records)
    files = [
        b"".join(records[:9]),
        b"".join(map(gzip.compress, records[9:])) + gzip.compress(records[0])[:30],
    ]
    archives_df = table(
        spark, zip("abcde", [*files, b"junk", b"", None]), "path string, content binary"
    )
    expected_valid = [
        (record_id, 404, b"abc0\r\n\r\n56789", None)
        for record_id in ("good", "twice", "twice")
    ]
    expected_valid += [
        ("plain", 200, b"abc", None),
        ("info", None, b"software: test", None),
    ]
    expected_errors = [
        (record_id, "missing_segment")
        for record_id in ("no-first", "no-middle", "no-last")
    ]
    expected_errors += [
        ("short", "length_mismatch"),
        ("forked", "conflicting_segments"),
        ("cut", "bad_chunking"),
    ]
    expected_errors += [
        ("headless", "bad_http_head"),
        (None, "damaged_archive"),
        (None, "damaged_archive"),
    ]
    assert_rows_equal(
        read_records(archives_df).select("record_id", "status", "payload", "problem"),
        [
            *expected_valid,
            ("altered", 200, None, "digest_mismatch"),
            *((record_id, None, None, code) for record_id, code in expected_errors),
        ],
    )


def test_unmatched_revisit_has_null_original(spark):
    rows = [
        ("a", "revisit", "gone"),
        ("b", "revisit", None),
        (None, "response", None),
        (None, None, None),
    ]
    records_df = table(
        spark, rows, "record_id string, record_type string, refers_to_record string"
    )
    resolved_df = resolve_revisits(records_df, "record_type").select(
        "record_id", "original.record_type", "salt"
    )
    assert_rows_equal(
        resolved_df,
        [
            (*row, "extra")
            for row in [("a", None), ("b", None), (None, "response"), (None, None)]
        ],
    )


def test_empty_input_writes_no_records_and_existing_output_path_raises(spark, tmp_path):
    write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path / "out"))
    assert read_records(open_archives(spark, str(tmp_path / "out"))).count() == 0
    with pytest.raises(Exception, match="already exists"):
        write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path / "out"))


def test_archived_pages_matches_sql(spark, sample_dir):
    assert_query_matches_sql(spark, "archived_pages", sample_dir)


def test_reads_each_archive_once_including_hidden_paths(spark, tmp_path):
    names = ["a.warc.gz", "_c.warc.gz", "_b/b.warc.gz", ".d.warc"]
    orphan_segment = record(b"x", Type="continuation", Segment_Number=2)
    (tmp_path / "_b").mkdir()
    for name, segment in zip(
        [*names, "notes.txt"], [*segments("spread"), orphan_segment * 2, b""]
    ):
        content = record(b"", Type="warcinfo", Record_ID=name) + segment
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    records_df = read_records(open_archives(spark, str(tmp_path)))
    for name in names:
        (tmp_path / name).write_bytes(b"made-up damage")
    expected = [(names[0], "spread", None), *[(names[3], None, "missing_segment")] * 2]
    assert_rows_equal(
        records_df.select("archive", "record_id", "problem"),
        [*((name, name, None) for name in names), *expected],
    )


def test_archived_pages_matches_reference_with_duplicate_payloads(spark, tmp_path):
    html_bodies = [
        None,
        "",
        "x" * 99,
        "é" * 50,
        generate_text(1, 20),
        generate_text(2, 5000),
    ]
    pages = [
        (page_id, "u", html_bodies[page_id % 6])
        for page_id in random.Random(0).sample(range(-9, 90), 30)
    ]
    table(spark, pages, PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(
            other_id for other_id, _, other_html in pages if other_html == html
        )
        type_and_original = (
            ("revisit", original_id)
            if len(payload) >= 100 and original_id < page_id
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_original,
                None,
            )
        )
    assert_rows_equal(archived_pages(spark, str(tmp_path)), expected)
