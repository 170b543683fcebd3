"""Write pages to WARC archives, read archives, and group their records into captures.

File I/O uses Spark's own writer and reader, so any Spark-supported storage works and a
failed task leaves no partial archive. Only record framing is parsed in Python.
"""

import gzip
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.batches import SLICE_BYTES, Columns, map_partitions, slice_batches
from salesmart.llm.documents import materialize_with_row_ids
from salesmart.operators.lookup import Lookup, broadcast_if_small
from salesmart.scratch import materialize_to_parquet

CAPTURES_PER_FILE = 10_000
CRLF = "\r\n"
BLANK_LINE = CRLF * 2
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Base32 alphabets used by Spark's conv and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    revisit_from_bytes: int = 0,
    captures_per_file: int = CAPTURES_PER_FILE,
) -> None:
    """Write a request, a response and a metadata record for each row (``page_id``, ``url``, ``html``).

    Archives are written to a new ``output_dir`` as gzipped WARC 1.1 with Spark's default file names. Payloads of at
    least ``revisit_from_bytes`` are deduplicated: the page with the largest id gets the response record and the
    others get revisit records that refer to it. Null html becomes an empty payload, a null url becomes
    ``about:blank``, and a null id sorts lowest. Duplicate rows produce duplicate records with the same record ids.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    target_uri = F.regexp_replace(
        F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20"
    )
    df = pages.select(
        "page_id",
        target_uri.alias("target"),
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    )
    df = df.withColumn("capture", F.md5(F.concat_ws(" ", "sha1", "target", "page_id")))
    dedup_candidates = df.filter(F.octet_length("payload") >= revisit_from_bytes)
    digests = materialize_to_parquet(
        dedup_candidates.select("sha1", "page_id", "capture", "target")
    )
    original = F.max(F.struct("page_id", "capture", "target")).alias("original")
    duplicate_digests = (
        digests.groupBy("sha1")
        .agg(original, F.count("*").alias("pages"))
        .filter(F.col("pages") > 1)
    )
    duplicates = Lookup(
        materialize_to_parquet(duplicate_digests), "sha1"
    ).attach_matching(digests)
    revisits = (
        duplicates.filter(F.col("capture") != F.col("original.capture"))
        .select("capture", "original")
        .distinct()
    )
    captures = df.join(
        broadcast_if_small(materialize_to_parquet(revisits)), "capture", "left"
    )
    options = {
        "maxRecordsPerFile": captures_per_file,
        "zlib.compress.level": "BEST_SPEED",
    }
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    _format_records(captures, warc_date).write.options(**options).text(
        output_dir, compression="gzip", lineSep=BLANK_LINE
    )


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read records from the plain or gzipped archives in a directory. Malformed files raise an error.

    Returns ``record_id``, ``record_type``, ``concurrent_to``, ``refers_to``, ``target_uri``, ``date``, ``file``,
    ``warc_headers`` and ``http_headers`` as text, and the raw ``payload``, with ``payload_bytes`` and
    the Base32 SHA-1 ``payload_digest`` computed from it. Files named ``*.gz`` are streamed and have no size limit.
    Spark would split other files mid-record, so they are loaded whole and must be smaller than 2 GB.
    """
    path = F.col("_metadata.file_path").alias("path")
    gzip_chunks = spark.read.text(input_dir, lineSep=BLANK_LINE, pathGlobFilter="*.gz")
    whole_files = (
        spark.read.format("binaryFile")
        .load(input_dir)
        .filter(~F.col("_metadata.file_name").endswith(".gz"))
    )
    chunks = whole_files.select(path, "content").union(
        gzip_chunks.select(path, F.col("value").cast("binary"))
    )
    records = map_partitions(
        chunks,
        _parse_files,
        "file string, warc_headers string, http_headers string, payload binary",
    )
    return records.withColumn("sha1", F.sha1("payload")).select(
        F.get(_header_values("WARC-Record-ID"), 0).alias("record_id"),
        F.lower(F.get(_header_values("WARC-Type"), 0)).alias("record_type"),
        _header_values("WARC-Concurrent-To").alias("concurrent_to"),
        F.get(_header_values("WARC-Refers-To"), 0).alias("refers_to"),
        F.get(_header_values("WARC-Target-URI"), 0).alias("target_uri"),
        F.get(_header_values("WARC-Date"), 0).try_cast("timestamp").alias("date"),
        *records.columns,
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        _base32(F.col("sha1")).alias("payload_digest"),
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture, with its ``response`` (or revisit) record and ``requests`` and ``metadata`` arrays.

    Records are nested with all their columns, so prune unused columns first. A capture may span files, and
    WARC-Concurrent-To may point in either direction or link metadata via a request. A record that matches
    several responses is assigned to the one with the smallest id; an unmatched record gets its own row with a
    null response. Records are deduplicated by id unless the id is null. Other record types are dropped.
    """
    record_type = F.col("record.record_type")
    is_capture_record = record_type.isin("response", "revisit", "request", "metadata")
    nested = records.select(F.struct("*").alias("record")).filter(is_capture_record)
    keyed = materialize_with_row_ids(nested).withColumn(
        "id", F.coalesce("record.record_id", F.col("row").cast("string"))
    )
    join_keys = F.array_append(
        F.coalesce("record.concurrent_to", F.array()), F.col("id")
    )
    keys = keyed.select(
        "id", record_type.alias("kind"), F.explode(join_keys).alias("name")
    )
    response_keys = keys.filter(F.col("kind").isin("response", "revisit")).select(
        "name", F.col("id").alias("capture")
    )
    requests = materialize_to_parquet(
        _match_records_to_captures(
            keys.filter(F.col("kind") == "request"), response_keys
        )
    )
    metadata = _match_records_to_captures(
        keys.filter(F.col("kind") == "metadata"), response_keys.union(requests)
    )
    assigned = keyed.dropDuplicates(["id"]).join(requests.union(metadata), "id", "left")
    return assigned.groupBy(F.coalesce("capture", "id").alias("capture_id")).agg(
        F.first(
            F.when(record_type.isin("response", "revisit"), F.col("record")),
            ignorenulls=True,
        ).alias("response"),
        F.collect_list(F.when(record_type == "request", F.col("record"))).alias(
            "requests"
        ),
        F.collect_list(F.when(record_type == "metadata", F.col("record"))).alias(
            "metadata"
        ),
    )


def metadata_field(payload: Column, name: str) -> Column:
    """Extract a field from a metadata record's payload, or return null if it is missing."""
    return F.get(_field_values(payload.cast("string"), name), 0)


def _match_records_to_captures(
    record_keys: DataFrame, capture_keys: DataFrame
) -> DataFrame:
    """Map each record ``id`` to the smallest ``capture`` that matches on the join key ``name``."""
    capture_by_key = capture_keys.groupBy("name").agg(F.min("capture").alias("capture"))
    return (
        record_keys.join(capture_by_key, "name")
        .groupBy("id")
        .agg(F.min("capture").alias("capture"))
    )


def _format_records(captures: DataFrame, warc_date: str) -> DataFrame:
    """Serialize each capture's three records into one string, without the trailing record separator."""
    is_revisit = F.col("original").isNotNull()
    response_id = _record_id(F.col("capture"), "response")
    path = F.regexp_replace("target", r"^[^/]*(//[^/?#]*)?/?|#.*", "")
    host = F.regexp_extract("target", r"^[^/]*//(?:[^/?#@]*@)?([^/?#]*)", 1)
    request = F.concat(
        F.lit("GET /"),
        path,
        F.lit(f" HTTP/1.1{CRLF}"),
        _fields({"Host": host}),
        F.lit(CRLF),
    )
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.octet_length("payload"),
    }
    body = F.when(is_revisit, "").otherwise(F.col("payload").cast("string"))
    response = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}"), _fields(http_headers), F.lit(CRLF), body
    )
    blocks = {
        "request": request,
        "response": response,
        "metadata": _fields({"page-id": F.col("page_id")}),
    }
    headers = {
        "request": {
            "WARC-Concurrent-To": response_id,
            "Content-Type": "application/http; msgtype=request",
        },
        "response": {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32(F.col("sha1"))),
            "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": _record_id(F.col("original.capture"), "response"),
            "WARC-Refers-To-Target-URI": F.col("original.target"),
            "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
            "Content-Type": "application/http; msgtype=response",
        },
        "metadata": {
            "WARC-Concurrent-To": response_id,
            "Content-Type": "application/warc-fields",
        },
    }

    def format_record(kind: str) -> Column:
        common = {
            "WARC-Type": kind,
            "WARC-Record-ID": _record_id(F.col("capture"), kind),
            "WARC-Date": warc_date,
        }
        fields = common | {
            "WARC-Target-URI": F.col("target"),
            **headers[kind],
            "Content-Length": F.octet_length(kind),
        }
        return F.concat(
            F.lit(f"WARC/1.1{CRLF}"), _fields(fields), F.lit(CRLF), F.col(kind)
        )

    return captures.withColumns(blocks).select(
        F.concat_ws(BLANK_LINE, *map(format_record, blocks))
    )


def _fields(fields: dict[str, Column | str]) -> Column:
    """Format fields as header lines, skipping null values."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"), F.lit(CRLF))
        for name, value in fields.items()
    )
    return F.concat_ws("", *lines)


def _record_id(capture_id: Column, record_type: str) -> Column:
    """Build a deterministic record id, so that task retries write the same id."""
    return F.concat(F.lit("<urn:capture:"), capture_id, F.lit(f":{record_type}>"))


def _base32(sha1: Column) -> Column:
    groups = (
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return F.translate(F.concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)


def _header_values(name: str) -> Column:
    return _field_values(F.col("warc_headers"), name)


def _field_values(lines: Column, name: str) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit("\n"), lines), F.lit(rf"\n(?i:\Q{name}\E):[ \t]*([^\r\n]*)"), 1
    )


class _RejoinedStream(io.RawIOBase):
    """A byte stream over one file's chunks that restores the blank-line delimiters Spark split on."""

    def __init__(self, chunks: Iterator[bytes]):
        self._parts = chunks
        self._unread = memoryview(next(chunks))
        self._position = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        if not self._unread and (chunk := next(self._parts, None)) is not None:
            self._unread = memoryview(BLANK_LINE.encode() + chunk)
        size = min(len(buffer), len(self._unread))
        buffer[:size], self._unread = self._unread[:size], self._unread[size:]
        self._position += size
        return size


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Parse file chunks into record batches. Files never span tasks, so their chunks are contiguous and ordered."""
    rows = (
        row
        for batch in slice_batches(batches, "content")
        for row in zip(*batch.to_pydict().values())
    )
    records, buffered_size = [], 0
    for path, file_rows in groupby(rows, itemgetter(0)):
        for record in _parse_file(path, map(itemgetter(1), file_rows)):
            records.append(record)
            buffered_size += sum(map(len, record))
            if buffered_size > SLICE_BYTES:
                yield list(map(list, zip(*records)))
                records, buffered_size = [], 0
    if records:
        yield list(map(list, zip(*records)))


def _parse_file(
    path: str, chunks: Iterator[bytes]
) -> Iterator[tuple[str, str, str, bytes]]:
    """Parse one archive, splitting records by Content-Length only, since a payload may itself look like a record."""
    stream = io.BufferedReader(_RejoinedStream(chunks), 1 << 16)
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    for version_line in stream:
        if version_line.isspace():
            continue
        header_lines = []
        while (line := stream.readline()).strip():
            header_lines.append(line)
        fields = dict(line.lower().partition(b":")[::2] for line in header_lines)
        content_length = fields.get(b"content-length", b"").strip()
        if not version_line.startswith(b"WARC/") or not content_length.isdigit():
            raise ValueError(
                f"{path} has no valid record header before byte {stream.tell()}"
            )
        http_headers = b""
        payload = stream.read(int(content_length))
        if len(payload) < int(content_length):
            raise ValueError(f"{path} ends within a record")
        if b"application/http" in fields.get(b"content-type", b""):
            http_headers, _, payload = payload.partition(b"\r\n\r\n")
        yield path, b"".join(header_lines).decode(
            errors="replace"
        ), http_headers.decode(errors="replace"), payload
