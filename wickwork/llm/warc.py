"""Read and write WARC 1.1 archives compressed with Zstandard and a shared dictionary.

An archive starts with a skippable frame containing the dictionary. Each record is compressed as a separate frame,
which allows random access by offset, while the dictionary removes redundancy across records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickwork.llm import batches
from wickwork.llm.binary_files import FILE_SCHEMA, file_row, read_files, write_files
from wickwork.operators.skew import materialize_lookup, with_group_aggregates
from wickwork.sources.files import stage

SUFFIX = ".warc.zst"
RECORD_SCHEMA = """
    page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string,
    archive string, offset bigint, stored_bytes bigint, payload binary"""

# Magic numbers for skippable frames (low four bits masked), the dictionary frame, and data frames.
_SKIPPABLE = 0x184D2A50
_DICTIONARY_FRAME = 0x184D2A5D
_DATA_FRAME = b"\x28\xb5\x2f\xfd"
_FRAME_HEADER_FORMAT = "<II"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_SAMPLE_BYTES = 16_384
_MIN_SAMPLES = 32
_READ_BYTES = 8_192


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    dictionary_bytes: int = 112_640,
    max_dictionary_samples: int = 2_000,
    archive_bytes: int = 32 * 2**20,
    compression_level: int = 6,
) -> None:
    """Write ``(page_id, url, html)`` rows to a new directory as archives of up to roughly ``archive_bytes`` each.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response
    and the others as revisits of it. The dictionary is trained on the first 16 KB of up to ``max_dictionary_samples``
    records sampled from the whole table; it only affects archive size.

    A null ``html`` becomes an empty payload, and a null or empty ``url`` becomes ``about:blank``. Whitespace and
    control characters in URLs are percent-encoded. A page without an id is always a response. Duplicate rows each
    produce an identical record. Other columns are ignored, and empty input produces a directory with no data.
    """
    warc_date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    samples = _sample_records(captures, max_dictionary_samples, warc_date)
    dictionary = pages.sparkSession.sparkContext.broadcast(
        _train_dictionary(samples, dictionary_bytes, compression_level)
    )

    # Records carry a SHA-1 digest, but deduplicate on SHA-256 because SHA-1 is vulnerable to collision attacks.
    hashed = captures.withColumn("content", F.unhex(F.sha2("payload", 256)))
    candidates = stage(
        hashed.where(
            F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
        ).drop("payload")
    )
    with_original = with_group_aggregates(
        candidates,
        ["content"],
        ["page_id"],
        original=(F.max, F.struct("page_id", "url")),
    )
    revisits = (
        with_original.where("page_id < original.page_id")
        .select("page_id", "content", "original")
        .distinct()
    )
    annotated = hashed.join(
        materialize_lookup(revisits), ["page_id", "content"], "left"
    ).drop("content")

    def pack_partition(input_batches):
        records = (
            _serialize_record(warc_date, **page)
            for batch in batches.split_batches(input_batches, "payload")
            for page in batch.to_pylist()
        )
        return map(
            file_row,
            pack_archives(records, dictionary.value, archive_bytes, compression_level),
        )

    write_files(annotated.mapInArrow(pack_partition, FILE_SCHEMA), output_dir, SUFFIX)


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the response and revisit records of all archives in a directory as ``RECORD_SCHEMA`` rows.

    For a response, the length and digest are computed from the payload, and a digest mismatch with the header fails
    the job. A revisit has no payload; it reports the payload length and digest of the page in ``refers_to``.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def unpack_partition(input_batches):
        for batch in input_batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                parsed_records = (
                    fields | {"archive": path, "offset": offset, "stored_bytes": size}
                    for offset, size, record in unpack_archive(
                        memoryview(content.as_buffer())
                    )
                    if (fields := _parse_record(record))
                )
                while chunk := list(islice(parsed_records, 256)):
                    yield pa.RecordBatch.from_pylist(chunk, schema)

    return read_files(spark, input_dir, SUFFIX).mapInArrow(
        unpack_partition, RECORD_SCHEMA
    )


def _sample_records(
    captures: DataFrame, max_samples: int, warc_date: str
) -> list[bytes]:
    modulus = captures.count() // max_samples + 1
    sampled = captures.where(F.pmod(F.xxhash64("page_id", "url"), F.lit(modulus)) == 0)
    truncated = sampled.withColumn(
        "payload", F.substring("payload", 1, _SAMPLE_BYTES)
    ).limit(max_samples)
    return sorted(
        _serialize_record(warc_date, **page) for page in truncated.toArrow().to_pylist()
    )


def _train_dictionary(
    samples: list[bytes], dictionary_bytes: int, compression_level: int
) -> bytes:
    """Train a dictionary, repeating samples to reach the trainer's minimum and using an empty page if there are none."""
    samples = samples or [_serialize_record("1970-01-01T00:00:00Z", None, None, b"")]
    samples = samples * -(-_MIN_SAMPLES // len(samples))
    return zstandard.train_dictionary(
        dictionary_bytes, samples, k=256, d=8, level=compression_level
    ).as_bytes()


def _format_target_uri(url: str | None) -> str:
    return (
        re.sub(r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url)
        if url
        else _PLACEHOLDER_URL
    )


def _make_record_id(
    warc_date: str, page_id: int | None, url: str | None, digest: str
) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_format_target_uri(url)} {warc_date} {page_id} {digest}').urn}>"


def _serialize_record(
    warc_date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None = None,
) -> bytes:
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(warc_date, page_id, url, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _format_target_uri(url),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                warc_date, original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (warc_header.encode(), block)


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lowercase name, and its body. The start line is skipped."""
    header, _, body = message.partition(b"\r\n\r\n")
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_record(record: bytes) -> dict | None:
    warc_headers, body = _split_headers(record)
    record_type = warc_headers.get("warc-type")
    if record_type not in ("response", "revisit"):
        return None
    http_headers, payload = _split_headers(body[: int(warc_headers["content-length"])])
    algorithm, _, encoded_digest = warc_headers.get(
        "warc-payload-digest", ""
    ).partition(":")
    header_digest = (
        base64.b32decode(encoded_digest).hex() if algorithm == "sha1" else None
    )

    def parse_int(text: str | None) -> int | None:
        return None if text is None else int(text)

    parsed = {
        "page_id": parse_int(warc_headers.get("page-id")),
        "url": warc_headers.get("warc-target-uri"),
        "record_type": record_type,
    }
    if record_type == "revisit":
        refers_to = parse_int(warc_headers.get("refers-to-page-id"))
        size = parse_int(http_headers.get("content-length"))
        return parsed | {
            "refers_to": refers_to,
            "payload_bytes": size,
            "payload_digest": header_digest,
        }
    digest = hashlib.sha1(payload).hexdigest()
    if header_digest not in (None, digest):
        raise ValueError(
            f"the payload of record {warc_headers.get('warc-record-id')} does not match its digest"
        )
    return parsed | {
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "payload": payload,
    }


def pack_archives(
    records: Iterable[bytes],
    dictionary: bytes,
    archive_bytes: int,
    compression_level: int,
) -> Iterator[bytes]:
    """Compress records into archives, each ending in a skippable frame header whose one data byte is left to the writer."""
    compressor = zstandard.ZstdCompressor(
        compression_level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
    )
    compressed_dictionary = zstandard.ZstdCompressor(
        compression_level, write_checksum=True
    ).compress(dictionary)
    dictionary_frame = (
        struct.pack(_FRAME_HEADER_FORMAT, _DICTIONARY_FRAME, len(compressed_dictionary))
        + compressed_dictionary
    )
    trailer = struct.pack(_FRAME_HEADER_FORMAT, _SKIPPABLE, 1)
    frames = bytearray()
    for record in records:
        frames += compressor.compress(record)
        if len(frames) >= archive_bytes:
            yield b"".join([dictionary_frame, frames, trailer])
            frames.clear()
    if frames:
        yield b"".join([dictionary_frame, frames, trailer])


def unpack_archive(content: bytes | memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed size and decompressed bytes of each record. The dictionary frame is optional."""
    decompressor = zstandard.ZstdDecompressor()
    position = 0
    while position < len(content):
        magic, size = struct.unpack_from(_FRAME_HEADER_FORMAT, content, position)
        if magic & ~0xF == _SKIPPABLE:
            position += struct.calcsize(_FRAME_HEADER_FORMAT) + size
            if magic == _DICTIONARY_FRAME:
                dictionary = bytes(content[position - size : position])
                if dictionary.startswith(_DATA_FRAME):
                    dictionary = zstandard.decompress(dictionary)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            continue
        frame_decoder = decompressor.decompressobj()
        start = position
        parts = []
        while not frame_decoder.eof:
            if position == len(content):
                raise ValueError(f"the archive ends within the record at {start}")
            chunk = content[position : position + _READ_BYTES]
            parts.append(frame_decoder.decompress(chunk))
            position += len(chunk) - len(frame_decoder.unused_data)
        yield start, position - start, b"".join(parts)
