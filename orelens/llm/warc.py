"""Read and write WARC 1.1 web archives, compressed per record with a Zstandard dictionary.

Each ``.warc.zst`` file starts with a skippable frame containing a dictionary trained on its own
records. Every record is a separate frame, so it can be read independently, while the dictionary
recovers the compression that small frames would lose on shared headers and markup.
"""

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from string import ascii_uppercase, digits, punctuation
from typing import BinaryIO
from urllib.parse import quote

import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orelens.llm import output_files
from orelens.llm.tasks import map_rows
from orelens.operators.skew import join_lookup

MANIFEST_SCHEMA = "file string, records long, plain_bytes long, stored_bytes long"
RECORD_SCHEMA = (
    "file string, page_id long, url string, record_type string, refers_to long,"
    " payload_bytes long, payload_digest string, payload binary"
)

# Magic numbers for the dictionary's skippable frame and for a regular Zstandard frame.
DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)
_ZSTANDARD_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_DICTIONARY_BYTES = 112_640
_TRAINING_BYTES = 4 << 20


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 64 << 20,
    level: int = 3,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and the rest as revisit records referring to it. Each archive holds about
    ``archive_bytes`` of uncompressed records. Records are dated ``captured_at`` (default: now).

    Null html becomes an empty payload, and a null or empty URL is written as ``about:blank``. Null
    ids sort last and ties are broken by URL. Duplicate rows produce duplicate records. Other
    columns are ignored. Empty input produces an empty manifest and no archives.
    """
    output_dir = output_files.qualified(pages.sparkSession, output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    sort_key = F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "url")
    originals = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min(sort_key).alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    record_rows = join_lookup(
        hashed_pages, originals.drop("copies"), ["content"], "left"
    ).select(
        "page_id",
        "url",
        "payload",
        F.when(F.col("original") != sort_key, F.col("original")),
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        records = (_build_page_record(date, *row) for row in rows)
        for archive_index, chunk in enumerate(_chunk_records(records, archive_bytes)):
            compressed = compress_records(
                [_build_warcinfo_record(date, chunk[0]), *chunk], level
            )
            name = output_files.publish(
                output_dir, archive_index, ".warc.zst", compressed
            )
            yield name, len(chunk), sum(map(len, chunk)), len(compressed)

    return output_files.commit(
        map_rows(record_rows, write_partition, MANIFEST_SCHEMA), output_dir
    )


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the response and revisit records from archives written by ``write_warc``.

    ``payload_bytes`` and ``payload_digest`` (base32, without the algorithm prefix) come from the
    headers and describe the full payload. For a revisit, ``payload`` is null and ``refers_to`` is
    the page id of the original response.
    """
    return output_files.read_files(spark, input_dir, _parse_page_rows, RECORD_SCHEMA)


def payload_digest(payload: Column) -> Column:
    """Return the payload's base32-encoded SHA-1 digest, as used in WARC headers."""
    groups = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    base_32 = F.array_join(
        F.transform(groups, lambda x: F.lpad(F.conv(x, 16, 32), 8, "0")), ""
    )
    return F.translate(
        base_32, digits + ascii_uppercase[:22], ascii_uppercase + "234567"
    )


def compress_records(records: list[bytes], level: int) -> memoryview:
    """Compress records into a single archive.

    The dictionary is omitted if the records are too few or too small to train one.
    """
    archive = io.BytesIO()
    dictionary = _train_dictionary(records, level)
    if dictionary is not None:
        compressed = zstandard.compress(dictionary.as_bytes())
        archive.write(
            DICTIONARY_FRAME_MAGIC + struct.pack("<I", len(compressed)) + compressed
        )
    compressor = zstandard.ZstdCompressor(
        level, dict_data=dictionary, write_checksum=True
    )
    for record in records:
        archive.write(compressor.compress(record))
    return archive.getbuffer()


def parse_archive(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Stream each record's headers (with lowercased names) and content block."""
    dictionary = None
    if archive.read(4) == DICTIONARY_FRAME_MAGIC:
        dict_data = archive.read(*struct.unpack("<I", archive.read(4)))
        is_compressed = dict_data.startswith(_ZSTANDARD_FRAME_MAGIC)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(dict_data) if is_compressed else dict_data
        )
    else:
        archive.seek(0)
    reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        archive, read_across_frames=True, closefd=False
    )
    with io.BufferedReader(reader, 1 << 20) as stream:
        while version := stream.readline():
            headers = _read_headers(stream)
            block = stream.read(int(headers["content-length"]))
            if not version.startswith(b"WARC/") or stream.read(4) != b"\r\n\r\n":
                raise ValueError(f"broken WARC record {headers.get('warc-record-id')}")
            yield headers, block


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    digest = _digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(url),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Truncated": "length",
            "WARC-Refers-To": _record_id(
                date, original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return _serialize_record(
        headers,
        _serialize_headers("HTTP/1.1 200 OK", http_headers)
        + (b"" if original else payload),
    )


def _build_warcinfo_record(date: str, first_record: bytes) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, _digest(first_record)),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: orelens\r\nformat: WARC File Format 1.1\r\n"
    )


def _serialize_record(headers: dict, block: bytes) -> bytes:
    block_headers = {"WARC-Block-Digest": _digest(block), "Content-Length": len(block)}
    return _serialize_headers("WARC/1.1", headers | block_headers) + block + b"\r\n\r\n"


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(*key_parts: object) -> str:
    """Build a deterministic id, so a revisit can derive its response's id independently."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters to prevent header injection."""
    return quote(url or _PLACEHOLDER_URL, safe=punctuation)


def _chunk_records(
    records: Iterable[bytes], target_bytes: int
) -> Iterator[list[bytes]]:
    chunk, chunk_bytes = [], 0
    for record in records:
        chunk.append(record)
        chunk_bytes += len(record)
        if chunk_bytes >= target_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _train_dictionary(
    records: list[bytes], level: int
) -> zstandard.ZstdCompressionDict | None:
    """Train a dictionary on a few megabytes of records sampled evenly across the archive."""
    total_bytes = sum(map(len, records))
    samples = records[:: total_bytes // _TRAINING_BYTES + 1]
    dict_size = min(_DICTIONARY_BYTES, max(total_bytes // 50, 1_024))
    try:
        return zstandard.train_dictionary(dict_size, samples, k=256, d=8, level=level)
    except zstandard.ZstdError:
        return None


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        headers[name.lower()] = value.strip()
    return headers


def _parse_page_rows(name: str, archive: BinaryIO) -> Iterator[tuple]:
    for headers, block in parse_archive(archive):
        record_type = headers["warc-type"]
        if record_type not in ("response", "revisit"):
            continue
        http_message = io.BytesIO(block)
        http_message.readline()
        length = int(_read_headers(http_message)["content-length"])
        page_id, refers_to = (
            int(headers[field]) if field in headers else None
            for field in ("page-id", "refers-to-page-id")
        )
        digest = headers["warc-payload-digest"].removeprefix("sha1:")
        payload = http_message.read() if record_type == "response" else None
        yield name, page_id, headers[
            "warc-target-uri"
        ], record_type, refers_to, length, digest, payload
