"""Tests for WARC round trips and for assembling linked records into captures. All pages are synthetic."""

import base64
import gzip
import hashlib
import random
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from salesmart.llm import queries, warc
from salesmart.session import setting
from tests.helpers import rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, sort_rows, table

PAGE_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 1, 2, 12, tzinfo=UTC)
WARC_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\npage-id: 1\r\n"
)


def make_warc_record(record_type, id=None, *concurrent_to):
    id_headers = [f"WARC-Record-ID: {id}"] * bool(id) + [
        f"warc-concurrent-to:{linked_id}" for linked_id in concurrent_to
    ]
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        *id_headers,
        "Content-Length: 2",
        "",
        "\xff\x00",
        "",
        "",
    ]
    return "\r\n".join(lines).encode("latin-1")


@pytest.mark.parametrize(
    "htmls",
    [
        [],
        [
            *EDGE_CASE_TEXTS,
            WARC_LIKE_PAYLOAD,
            *["<p>same</p>"] * 30,
            *EDGE_CASE_TEXTS[3:6],
        ],
    ],
)
def test_pages_round_trip_as_response_or_revisit_of_last_duplicate(
    spark, without_broadcasts, tmp_path, htmls
):
    urls = [
        None,
        "http://example.test/a b\r\nWARC-Type: x",
        "https://amy@example.test?q#top",
    ]
    pages = [(id - 2, urls[id % 3], html) for id, html in enumerate(htmls)]
    pages += [(None, None, html) for html in htmls[-1:]]
    table(spark, pages + pages[-3:], PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    last_id_by_html = {html or "": id for id, _, html in pages if id is not None}
    expected = []
    for id, _, html in pages:
        payload = (html or "").encode()
        original_id = last_id_by_html[html or ""]
        type_and_ref = (
            ("response", None) if id == original_id else ("revisit", original_id)
        )
        expected.append(
            (
                id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert rows_of(queries.warc_captures(spark, str(tmp_path))) == sort_rows(expected)


def test_captures_include_payload_request_and_metadata(spark, tmp_path):
    pages = [
        (id, f"http://example.test/{id}?q#top", html)
        for id, html in enumerate(["é", "é", "long", "long"])
    ]
    archive_dir = str(tmp_path / "archives")
    warc.write_archives(
        table(spark, pages, PAGE_SCHEMA).coalesce(1),
        archive_dir,
        NOON,
        revisit_from_bytes=3,
        captures_per_file=3,
    )
    archives = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("archives/part-*")
    ]
    assert len(archives) == 2 and all(
        archive.startswith(b"WARC/1.1\r\n") and archive.endswith(b"\r\n\r\n")
        for archive in archives
    )
    captures = warc.assemble_captures(warc.read_records(spark, archive_dir)).filter(
        F.col("response.date") == NOON
    )
    result = captures.selectExpr(
        "metadata[0].payload m", "response.payload p", "requests[0].http_headers r"
    )
    assert rows_of(result) == [
        (
            f"page-id: {id}\r\n".encode(),
            html.encode(),
            f"GET /{id}?q HTTP/1.1\r\nHost: example.test",
        )
        for id, html in enumerate(["é", "é", "", "long"])
    ]


def test_resolves_record_links_in_both_directions_and_across_files(spark, tmp_path):
    (tmp_path / "one.warc").write_bytes(
        make_warc_record("warcinfo", "i")
        + make_warc_record("response", "a")
        + make_warc_record("response", "b", "qb")
        + make_warc_record("revisit", "c")
    )
    record_specs = [
        ("request", "qa", "a"),
        ("request", "qb"),
        ("metadata", "m1", "qa"),
        ("metadata", "m2", "a", "qa"),
    ]
    record_specs += [
        ("metadata", "m3", "qb"),
        ("request", "lost", "nowhere"),
        ("metadata",),
        ("metadata",),
    ]
    (tmp_path / "two.warc.gz").write_bytes(
        b"".join(gzip.compress(make_warc_record(*fields)) for fields in record_specs)
    )
    captures = warc.assemble_captures(
        warc.read_records(spark, str(tmp_path)).withColumn("capture", F.lit("extra"))
    )
    record_ids = captures.selectExpr(
        "response.record_id", "requests.record_id q", "sort_array(metadata.record_id) m"
    )
    assert sorted(map(tuple, record_ids.collect()), key=str) == [
        ("a", ["qa"], ["m1", "m2"]),
        ("b", ["qb"], ["m3"]),
        ("c", [], []),
        (None, ["lost"], []),
        *[(None, [], [None])] * 2,
    ]


def test_streaming_read_preserves_binary_payloads_with_line_breaks(spark, tmp_path):
    rng = random.Random(0)
    fragments = [b"\r", b"\n", b"\r\n", b"\r\n\r\n", b"\xff", b"\x00", b"\xef\xbb\xbf"]
    expected = []
    for file_index, last_payload in enumerate(
        [b"x", b"", b"\r\n", b"\r\n\r\n", b"\r\n\r"]
    ):
        payloads = [
            *(
                b"".join(rng.choices(fragments, k=size))
                for size in (*range(20), 100_000)
            ),
            last_payload,
        ]
        records = [
            (f"{file_index}-{record_index}", payload)
            for record_index, payload in enumerate(payloads)
        ]
        template = (
            b"WARC/1.1\r\nWARC-Record-ID: %b\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        )
        gzip_members = (
            gzip.compress(template % (id.encode(), len(payload), payload))
            for id, payload in records
        )
        (tmp_path / (f"{file_index}.warc.gz" if file_index else "unnamed")).write_bytes(
            b"".join(gzip_members)
        )
        expected += records
    with setting(spark, "spark.sql.files.maxPartitionBytes", "4096"):
        assert rows_of(
            warc.read_records(spark, str(tmp_path)), "record_id", "payload"
        ) == sorted(expected)


def test_parser_yields_records_lazily():
    chunks = iter((make_warc_record("response", "a") * 1000).split(b"\r\n\r\n"))
    assert next(warc._parse_file("long.warc.gz", chunks))[-1] == b"\xff\x00"
    assert len(list(chunks)) > 1990


@pytest.mark.parametrize(
    ("name", "pack"), [("broken.warc", bytes), ("broken.warc.gz", gzip.compress)]
)
@pytest.mark.parametrize(
    "content", [make_warc_record("response", "a")[:-5], b"not an archive"]
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content, name, pack):
    (tmp_path / name).write_bytes(pack(content))
    with pytest.raises(PythonException, match=name):
        warc.read_records(spark, str(tmp_path)).collect()
