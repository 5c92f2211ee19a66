"""Test WARC archive round trips and compatibility with an independent reader. All pages are synthetic."""

from __future__ import annotations

import io
import re
import struct

import pytest
import zstandard
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, assert_matches_sql, generate_text, table
from tests.support import collect_records, sample_dir
from wickwork.llm import queries, queries_sql
from wickwork.llm.warc import read_archives, unpack_archive, write_archives


def pages(htmls: list[str | None]) -> list[dict]:
    return [
        {"page_id": n, "url": f"https://example.com/{n}", "html": html}
        for n, html in enumerate(htmls)
    ]


def test_archived_pages_query_matches_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(
        queries.archived_pages(spark, data_dir), queries_sql.ARCHIVED_PAGES, data_dir
    )


def test_edge_case_pages_round_trip_and_large_duplicates_become_revisit_records(
    spark, tmp_path
):
    fake_warc_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    rows = pages(
        ["é" * 500] * 3
        + ["a" * 999] * 2
        + [*EDGE_CASE_TEXTS, fake_warc_header, generate_text(0, 300_000)]
    )
    rows += [
        rows[0],
        rows[2],
        rows[0] | {"page_id": None, "url": None},
        {"page_id": -1, "url": "a b\r\nX: é"},
    ]
    output_dir = str(tmp_path / "warc")
    write_archives(
        table(spark, "pages", rows).withColumn("payload", F.lit(1)),
        output_dir,
        archive_bytes=500,
    )
    actual = collect_records(read_archives(spark, output_dir))
    payloads = {row["page_id"]: (row.get("html") or "").encode() for row in rows}
    assert sorted(str(row["page_id"]) for row in actual) == sorted(
        str(row["page_id"]) for row in rows
    )
    revisits = [
        (row["page_id"], row["refers_to"])
        for row in actual
        if row["record_type"] == "revisit"
    ]
    assert sorted(revisits) == [(0, 2), (0, 2), (1, 2)]
    assert all(row["payload_bytes"] == len(payloads[row["page_id"]]) for row in actual)
    assert all(
        row["payload"] == payloads[row["page_id"]]
        for row in actual
        if row["record_type"] == "response"
    )
    assert (
        len({row["payload_digest"] for row in actual if row["page_id"] in (0, 1, 2)})
        == 1
    )
    assert {"about:blank", "a%20b%0D%0AX:%20é"} <= {row["url"] for row in actual}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> bytes:
    output_dir = tmp_path_factory.mktemp("archive") / "warc"
    htmls = [
        f"<html><nav>{generate_text(0, 200)}</nav><p>{generate_text(seed % 199, 30)}</p></html>"
        for seed in range(200)
    ]
    write_archives(table(spark, "pages", pages(htmls)).coalesce(1), str(output_dir))
    (path,) = output_dir.glob("*.warc.zst")
    return path.read_bytes()


def test_zstandard_reads_archive_using_dictionary_from_first_frame(archive):
    magic, dictionary_size = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + dictionary_size])
    )
    decompressed = (
        zstandard.ZstdDecompressor(dictionary)
        .stream_reader(io.BytesIO(archive), read_across_frames=True)
        .read()
    )
    (original_record_id,) = re.findall(rb"WARC-Refers-To: (.*)\r", decompressed)
    assert magic == 0x184D2A5D and dictionary.dict_id()
    assert (
        decompressed.count(b"WARC/1.1\r\n") == 200
        and decompressed.count(b"WARC-Record-ID: " + original_record_id) == 1
    )
    for offset, compressed_size, record in unpack_archive(archive):
        assert (
            zstandard.ZstdDecompressor(dictionary).decompress(
                archive[offset : offset + compressed_size]
            )
            == record
        )


def test_dictionary_improves_compression_ratio(archive):
    assert len(archive) < 0.6 * sum(
        len(zstandard.compress(record, 6)) for _, _, record in unpack_archive(archive)
    )


def test_rejects_truncated_or_corrupted_archive(archive):
    with pytest.raises(ValueError):
        list(unpack_archive(archive[:-30]))
    with pytest.raises(zstandard.ZstdError):
        list(unpack_archive(archive[:-30] + bytes([archive[-30] ^ 1]) + archive[-29:]))
