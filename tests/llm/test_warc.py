"""Tests for WARC format conformance and capture assembly. All records are synthetic."""

import base64
import gzip
import hashlib
import re
import zlib
from itertools import product

from swellframe.llm.captures import (
    assemble_captures,
    build_page_inventory,
    build_page_records,
)
from swellframe.llm.warc import read_warc, write_warc
from tests.llm.corpus import create_df, same, collect_sorted_tuples

RECORD_SCHEMA = "record_id string, record_type string, concurrent_to array<string>"


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(data)
        assert decompressor.eof
        data = decompressor.unused_data


def test_pages_round_trip_through_warc(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\r\n"
    pages = [
        (1, "http://example.com/a?b#c", warc_like_html, 3),
        (3, "http://example.com/\r\nWARC-Type: forged", warc_like_html, None),
        (None, None, warc_like_html, 3),
        (4, "", None, 5),
        (5, "x", "", None),
        (6, "x", "long " * 3_500_000, None),
        *[(7, "x", "twice\r", None)] * 2,
    ]
    pages_df = create_df(
        spark, [page[:3] for page in pages], "page_id long, url string, html string"
    )
    write_warc(
        build_page_records(pages_df), str(tmp_path / "archive"), records_per_file=4
    )

    def build_expected_row(page_id, url, html, original_id):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if original_id else "response"
        return (
            page_id and str(page_id),
            len(payload),
            digest,
            record_type,
            original_id and str(original_id),
        )

    inventory_df = build_page_inventory(read_warc(spark, str(tmp_path / "archive")))
    same(
        collect_sorted_tuples(inventory_df),
        [build_expected_row(*page) for page in pages],
    )

    files = list((tmp_path / "archive").glob("*.warc.gz"))
    records = [
        member
        for file in files
        for member in iter_gzip_members(file.read_bytes())
        if member
    ]
    assert len(records) == 3 * len(pages) and len(files) >= 6
    for record in records:
        header, _, rest = record.partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\nWARC-Type: ")
            and header.count(b"\nWARC-Type") == 1
        )
        assert (
            rest[int(re.search(rb"Content-Length: (\d+)", header)[1]) :] == b"\r\n\r\n"
        )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    pages_df = create_df(spark, rows, "page_id long, url string, html string")
    responses_df = build_page_records(pages_df, min_revisit_bytes=3).filter(
        "record_type = 'response'"
    )
    assert collect_sorted_tuples(responses_df, "payload") == [
        (b"ab",),
        (b"ab",),
        (b"abc",),
    ]


def make_raw_warc_record(record_id, block, content_length=None):
    header = f"WARC/1.0\r\nwarc-record-id:\r\n {record_id}\r\nContent-Length: {content_length or len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_reads_third_party_files_and_reports_malformed_records(spark, tmp_path):
    binary = bytes(range(256)) + b"\r\n"
    data = (
        make_raw_warc_record("a", binary)
        + b"junk"
        + make_raw_warc_record("b", b"", "?")
        + make_raw_warc_record("c", b"")
    )
    data += make_raw_warc_record("d", b"abc", 99)[:-4]
    (tmp_path / "plain.warc").write_bytes(data)
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(data))
    expected = [
        ("a", binary, None),
        (None, b"junk", "not a record"),
        ("b", b"", "no length"),
    ]
    expected += [("c", b"", None), ("d", b"abc", "cut off")]
    same(
        collect_sorted_tuples(
            read_warc(spark, str(tmp_path)), "record_id", "payload", "fault"
        ),
        expected * 2,
    )


def test_reports_invalid_content_length_without_losing_other_records(spark, tmp_path):
    # The first record in each file is intentionally malformed.
    malformed_records = {
        ("short", b"abcdef", "wrong length"): make_raw_warc_record(
            "short", b"abcdef", 2
        ),
        ("long", b"abcdef", "wrong length"): make_raw_warc_record(
            "long", b"abcdef", 30
        ),
        ("vast", b"abcdef", "cut off"): make_raw_warc_record("vast", b"abcdef", 10**12),
        ("endless", b"", "no length"): make_raw_warc_record(
            "endless", b"", "9" * 5_000
        ),
        ("tight", b"abc", None): make_raw_warc_record("tight", b"abc")[:-2],
    }
    for (name, *_), data in malformed_records.items():
        data += (
            make_raw_warc_record("next", b"x\r\n")
            + make_raw_warc_record("last", b"abc")[:-5]
        )
        (tmp_path / f"{name}.warc").write_bytes(data)
        (tmp_path / f"{name}.warc.gz").write_bytes(gzip.compress(data))
    trailing_records = [("next", b"x\r\n", None), ("last", b"ab", "cut off")] * len(
        malformed_records
    )
    records_df = read_warc(spark, str(tmp_path))
    same(
        collect_sorted_tuples(records_df, "record_id", "payload", "fault"),
        [*malformed_records, *trailing_records] * 2,
    )


def test_preserves_trailing_line_breaks_in_blocks(spark, tmp_path):
    fragments = (b"\r", b"\n", b"\r\n", b"WARC/1.1", b"")
    blocks = sorted({b"".join(parts) for parts in product(fragments, repeat=4)})
    data = b"".join(make_raw_warc_record(i, block) for i, block in enumerate(blocks))
    (tmp_path / "plain.warc").write_bytes(data)
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(data))
    expected = [(str(i), block, None) for i, block in enumerate(blocks)]
    same(
        collect_sorted_tuples(
            read_warc(spark, str(tmp_path)), "record_id", "payload", "fault"
        ),
        expected * 2,
    )


def test_resolves_concurrent_to_links_in_both_directions(spark):
    records = [
        *[
            ("r1", "response", []),
            ("q1", "request", ["r1"]),
            ("m1", "metadata", ["r1", "q1"]),
        ],
        *[
            ("r2", "revisit", ["q2"]),
            ("q2", "request", None),
            ("m2", "metadata", ["q2"]),
        ],
        *[("m3", "metadata", ["r2", None])] * 2,
        *[
            ("r4", "response", ["gone"]),
            ("q5", "request", ["gone"]),
            (None, "request", []),
        ],
        *[("i", "warcinfo", []), ("j", None, [])],
    ]
    captures_df = assemble_captures(create_df(spark, records, RECORD_SCHEMA))
    id_columns = (
        f"{field}.record_id" for field in ("response", "requests", "metadata")
    )
    same(
        collect_sorted_tuples(captures_df, "capture_id", *id_columns),
        [
            ("r1", "r1", ["q1"], ["m1"]),
            ("r2", "r2", ["q2"], ["m2", "m3"]),
            ("r4", "r4", [], []),
        ]
        + [("q5", None, ["q5"], []), (None, None, [None], [])],
    )
