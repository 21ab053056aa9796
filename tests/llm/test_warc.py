"""Test WARC round trips and the archive file format. All pages are synthetic."""

import base64
import hashlib
import io
import random
import re
import struct
from collections import Counter

import pandas as pd
import pytest
import zstandard

from orelens.llm import warc
from orelens.llm.queries import archived_pages
from tests.llm.corpus import generate_text, table

PAGES_SCHEMA = "page_id long, url string, html string"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def decompress_records(content):
    """Yield each record, decompressed independently using the archive's leading dictionary."""
    magic, dict_size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + dict_size])
    )
    remaining = content[8 + dict_size :]
    while remaining:
        assert (
            zstandard.get_frame_parameters(remaining).dict_id
            == dictionary.dict_id()
            != 0
        )
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        yield decompressor.decompress(remaining)
        remaining = decompressor.unused_data


def test_writes_one_frame_per_page_and_dictionary_reduces_total_size(
    spark, medium_corpus, tmp_path
):
    pages = pd.read_parquet(f"{medium_corpus}/pages.parquet")
    result = archived_pages(spark, medium_corpus, str(tmp_path)).collect()
    expected = [
        (n, len(html.encode()), digest(html))
        for n, html in zip(pages.page_id, pages.html)
    ]
    assert sorted(row[:3] for row in result) == sorted(expected)

    archives = [file.read_bytes() for file in tmp_path.glob("*.warc.zst")]
    records = [record for content in archives for record in decompress_records(content)]
    assert len(records) == len(pages) + len(archives)
    for record in records:
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n")
        assert len(block) == int(re.search(rb"Content-Length: (\d+)", header)[1]) + 4
    assert sum(map(len, archives)) < 0.9 * sum(
        map(len, map(zstandard.compress, records))
    )


@pytest.mark.parametrize("least", [0, 5])
def test_duplicate_payloads_become_revisits_of_min_page_id(
    spark, tmp_path, as_if_huge, least
):
    bodies = [
        None,
        "",
        "é😀",
        "tiny",
        "\r\n\r\nWARC/1.1\r\n",
        generate_text(random.Random(0), 100_000),
    ]
    rows = [
        (n, f"http://a.example/{n}", bodies[n % 6 if n < 18 else 2]) for n in range(200)
    ]
    pages_df = table(spark, rows[::-1], PAGES_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS original"
    )
    warc.write_warc(pages_df, str(tmp_path), least, archive_bytes=20_000)

    def build_expected_row(page_id, url, html):
        payload = (html or "").encode()
        original_id = min(
            n for n, _, other_html in rows if (other_html or "") == (html or "")
        )
        is_revisit = original_id != page_id and len(payload) >= least
        type_and_ref = ("revisit", original_id) if is_revisit else ("response", None)
        return (
            page_id,
            url,
            *type_and_ref,
            len(payload),
            digest(html),
            None if is_revisit else payload,
        )

    actual = warc.read_warc(spark, str(tmp_path)).drop("file").collect()
    assert sorted(actual) == [build_expected_row(*row) for row in rows]

    files = (io.BytesIO(file.read_bytes()) for file in tmp_path.glob("*.warc.zst"))
    headers = [header for file in files for header, _ in warc.parse_archive(file)]
    types_by_id = {header["warc-record-id"]: header["warc-type"] for header in headers}
    assert len(types_by_id) == len(headers)
    referenced_ids = {
        header["warc-refers-to"]
        for header in headers
        if header["warc-type"] == "revisit"
    }
    assert {types_by_id[record_id] for record_id in referenced_ids} == {"response"}
    truncations = {
        (header["warc-type"], header.get("warc-truncated")) for header in headers
    }
    assert truncations == {
        ("warcinfo", None),
        ("response", None),
        ("revisit", "length"),
    }


def test_handles_nulls_duplicates_and_url_header_injection(spark, tmp_path):
    rows = [(None, None, "x"), (1, "u", "x"), (1, "u", "x"), (1, "v", "x")]
    rows.append((2, "a\r\nPage-ID: 9", "y"))
    warc.write_warc(table(spark, rows, PAGES_SCHEMA), str(tmp_path))
    assert Counter(
        row[1:5] for row in warc.read_warc(spark, str(tmp_path)).collect()
    ) == {
        (None, "about:blank", "revisit", 1): 1,
        (1, "u", "response", None): 2,
        (1, "v", "revisit", 1): 1,
        (2, "a%0D%0APage-ID:%209", "response", None): 1,
    }


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert warc.write_warc(table(spark, [], PAGES_SCHEMA), str(tmp_path)).isEmpty()
    assert warc.read_warc(spark, str(tmp_path)).isEmpty()


def test_truncated_record_raises():
    archive = warc.compress_records(
        [b"WARC/1.1\r\nContent-Length: 99\r\n\r\nshort"], level=3
    )
    with pytest.raises(ValueError, match="broken WARC record"):
        list(warc.parse_archive(io.BytesIO(archive)))
