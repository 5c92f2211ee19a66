"""Read and write token ids as range-coded files.

Documents never span files. A file's token ids are concatenated and split into fixed-length blocks that are encoded
independently (see ``range_coder``); the last block is zero-padded. All numbers are little-endian:

====================  ===========================================================================================
header                ``WTK1``; u64 token count; u32 each: vocabulary size, block length, documents, null doc ids
documents             i64 ``doc_id`` of each document, then u32 token count of each
blocks                per block, u32 each: word count, CRC-32 of the words, CRC-32 of the decoded ids
checksum              u32 CRC-32 of everything above
words                 the range-coded u32 words of every block
end                   a line feed
====================  ===========================================================================================
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wickwork.llm import batches, range_coder
from wickwork.llm.binary_files import FILE_SCHEMA, file_row, read_files, write_files
from wickwork.llm.pretokens import CachedEncoder
from wickwork.operators.ordering import with_running_totals
from wickwork.operators.skew import materialize_lookup
from wickwork.session import estimate_size_bytes, get_max_shuffle_partitions
from wickwork.sources.files import stage

SUFFIX = ".tokens"
IDS_PER_BLOCK = 4096
MAX_IDS_PER_FILE = 12_000_000

_MAGIC = b"WTK1"
_HEADER_FORMAT = "<4sQIIII"
# Range coder throughput grows with the number of blocks per call, so each task should get enough data to fill a file.
_STORED_BYTES_PER_TASK = 16 * 2**20


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_json: bytes,
    end_id: int,
    block_ids: int = IDS_PER_BLOCK,
    file_ids: int = MAX_IDS_PER_FILE,
) -> None:
    """Tokenize each full ``text`` with a ``tokenizers`` definition, append ``end_id``, and write to a new directory.

    Each file holds up to roughly ``file_ids`` token ids. File names and contents are ordered by ascending ``doc_id``,
    with nulls first and ties broken by text. Every row is written; a null or empty text is stored as just ``end_id``.
    Other columns are ignored, and empty input produces a directory with no data.
    """
    vocab_size = (
        max(end_id, *Tokenizer.from_buffer(tokenizer_json).get_vocab().values()) + 1
    )
    if (
        end_id < 0
        or vocab_size > range_coder.MAX_VOCABULARY_SIZE
        or not 0 < block_ids <= range_coder.MAX_BLOCK_LENGTH
    ):
        raise ValueError("the ids or the block length are beyond what the format holds")
    encoder = batches.WorkerSingleton(docs.sparkSession, CachedEncoder, tokenizer_json)

    def encode_batch(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        ids, offsets = batches.values_of(encoder.get().encode(batch["text"]))
        terminated_ids = np.insert(
            ids.astype(range_coder.get_id_dtype(vocab_size)), offsets[1:], end_id
        )
        return pa.concat_arrays([batch["doc_id"]]), np.diff(offsets) + 1, terminated_ids

    def pack_partition(record_batches):
        for file_data in _group_into_files(
            map(
                encode_batch,
                batches.split_batches(
                    record_batches, "text", min(file_ids, batches.BATCH_BYTES)
                ),
            ),
            file_ids,
        ):
            yield file_row(pack_file(*file_data, vocab_size, block_ids))

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    num_partitions = min(
        get_max_shuffle_partitions(docs.sparkSession),
        estimate_size_bytes(docs) // _STORED_BYTES_PER_TASK + 1,
    )
    sorted_texts = texts.repartitionByRange(
        num_partitions, "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    write_files(
        sorted_texts.mapInArrow(pack_partition, FILE_SCHEMA), output_dir, SUFFIX
    )


def read_token_files(
    spark: SparkSession, input_dir: str, with_ids: bool = True
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids_crc32, ids)`` for every stored document. A corrupt file fails the job.

    ``start`` is the document's global token offset, and ``ids_crc32`` is the CRC-32 of its ids as little-endian 32-bit
    integers. If ``with_ids`` is false, all data is still decoded and verified, but the ``ids`` column is omitted.
    """
    files = read_files(spark, input_dir, SUFFIX)
    count_bytes_sql = ", ".join(
        f"substring(content, {len(_MAGIC) + position}, 1)"
        for position in range(8, 0, -1)
    )
    token_counts = stage(
        files.selectExpr(
            "path", f"bigint(conv(hex(concat({count_bytes_sql})), 16, 10)) AS size"
        )
    )
    end_offsets = with_running_totals(
        token_counts, [], ["path"], {"end": F.col("size")}
    )
    base_offsets = materialize_lookup(
        end_offsets.selectExpr("path", "end - size AS base")
    )

    def unpack_partition(record_batches):
        for batch in record_batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield from _iter_document_batches(
                    path, *unpack_file(memoryview(content.as_buffer())), with_ids
                )

    columns = [
        "doc_id bigint",
        "start bigint",
        "n_tokens bigint",
        "ids_crc32 bigint",
        *["ids array<int>"] * with_ids,
    ]
    documents = files.mapInArrow(unpack_partition, ", ".join(["path string", *columns]))
    return (
        documents.join(base_offsets, "path")
        .withColumn("start", F.expr("base + start"))
        .drop("path", "base")
    )


def _group_into_files(
    chunks: Iterable[tuple], file_ids: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Concatenate ``(doc_ids, lengths, ids)`` chunks into one per file, flushing once ``file_ids`` ids are buffered."""
    buffer: list[tuple] = []

    def flush() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, lengths, ids = zip(*buffer)
        buffer.clear()
        return pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(ids)

    for chunk in chunks:
        buffer.append(chunk)
        if sum(len(ids) for _, _, ids in buffer) >= file_ids:
            yield flush()
    if buffer:
        yield flush()


def _compute_checksums(values: np.ndarray, offsets: np.ndarray) -> list[int]:
    return [
        zlib.crc32(values[start:stop]) for start, stop in pairwise(offsets.tolist())
    ]


def pack_file(
    doc_ids: pa.Array,
    lengths: np.ndarray,
    ids: np.ndarray,
    vocab_size: int,
    block_ids: int,
) -> bytes:
    """Serialize a token file, excluding the trailing line feed. Null ``doc_ids`` must come first."""
    block_ids = min(block_ids, len(ids))
    blocks = np.pad(ids, (0, -len(ids) % block_ids)).reshape(-1, block_ids)
    words, block_sizes = range_coder.encode(blocks, vocab_size)
    block_table = np.column_stack(
        [
            block_sizes,
            _compute_checksums(words, batches.lengths_to_offsets(block_sizes)),
            [*map(zlib.crc32, blocks)],
        ]
    )
    metadata = b"".join(
        [
            struct.pack(
                _HEADER_FORMAT,
                _MAGIC,
                len(ids),
                vocab_size,
                block_ids,
                len(doc_ids),
                doc_ids.null_count,
            ),
            pc.fill_null(doc_ids, 0).to_numpy().astype("<i8"),
            lengths.astype("<u4"),
            block_table.astype("<u4"),
        ]
    )
    return b"".join([metadata, struct.pack("<I", zlib.crc32(metadata)), words])


def unpack_file(content: bytes | memoryview) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Deserialize a token file into ``(doc_ids, lengths, ids)``. Raises ``ValueError`` if corrupt or truncated."""
    position = struct.calcsize(_HEADER_FORMAT)
    if len(content) < position or bytes(content[: len(_MAGIC)]) != _MAGIC:
        raise ValueError("not a token file")
    _, num_tokens, vocab_size, block_ids, num_docs, null_count = struct.unpack_from(
        _HEADER_FORMAT, content
    )

    def read_array(dtype: str, count: int) -> np.ndarray:
        nonlocal position
        values = np.frombuffer(content, dtype, count, position)
        position += values.nbytes
        return values.copy()

    def verify_checksums(section: str, expected: np.ndarray, actual: list[int]) -> None:
        if expected.tolist() != actual:
            raise ValueError(
                f"wrong checksum of {section} {np.flatnonzero(expected != actual).tolist()}"
            )

    doc_ids, lengths = read_array("<i8", num_docs), read_array("<u4", num_docs)
    block_sizes, word_checksums, id_checksums = (
        read_array("<u4", 3 * -(-num_tokens // max(block_ids, 1))).reshape(-1, 3).T
    )
    metadata_checksum = zlib.crc32(content[:position])
    verify_checksums("header", read_array("<u4", 1), [metadata_checksum])
    words = read_array("<u4", int(block_sizes.sum()))
    verify_checksums(
        "blocks",
        word_checksums,
        _compute_checksums(words, batches.lengths_to_offsets(block_sizes)),
    )
    blocks = range_coder.decode(words, block_sizes, block_ids, vocab_size)
    verify_checksums("decoded blocks", id_checksums, [*map(zlib.crc32, blocks)])
    return (
        pa.array(doc_ids, mask=np.arange(num_docs) < null_count),
        lengths.astype(np.int64),
        blocks.ravel()[:num_tokens],
    )


def _iter_document_batches(
    path: pa.Scalar,
    doc_ids: pa.Array,
    lengths: np.ndarray,
    ids: np.ndarray,
    with_ids: bool,
) -> Iterator[pa.RecordBatch]:
    starts = batches.lengths_to_offsets(lengths)
    for first, stop in pairwise(batches.run_offsets(starts[:-1] // 2**20).tolist()):
        ids_int32 = ids[starts[first] : starts[stop]].astype("<i4")
        offsets = starts[first : stop + 1] - starts[first]
        columns = {
            "path": pa.repeat(path, stop - first),
            "doc_id": doc_ids[first:stop],
            "start": starts[first:stop],
            "n_tokens": lengths[first:stop],
            "ids_crc32": _compute_checksums(ids_int32, offsets),
        }
        yield pa.record_batch(
            columns
            | ({"ids": batches.list_array(ids_int32, offsets)} if with_ids else {})
        )
