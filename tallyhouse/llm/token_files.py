"""Read and write a corpus as compressed token ids: files of independent, checksummed blocks, plus a block index.

    <folder>/part-<n>.tok    blocks, sorted by ascending doc_id across files
    <folder>/index/          Parquet: each block's file, offset, size, doc_id range and first token position

Documents never span blocks. All numbers in a block are little-endian:

    header      magic, vocabulary size, document count, payload size in bytes, CRC-32 of the ids as 32-bit integers
    documents   each document's id (int64), token count (uint32) and null-id flag (uint8)
    payload     the token ids, range-coded with a model that is reset for each block
    trailer     CRC-32 of all the above

The index is written last, so its presence marks the folder as complete.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import rangecoder
from tallyhouse.llm.files import create_file, create_output_folder, open_file
from tallyhouse.llm.tasks import (
    lengths_to_offsets,
    from_blobs,
    ship_package,
    split_batches,
    to_blobs,
)
from tallyhouse.llm.tokenizer import Encoder
from tallyhouse.operators.ordering import sum_before, with_running_aggregates
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.files import SharedPath
from tallyhouse.sources.scratch import materialize

_BATCH_BYTES = 20 << 20
_MAGIC = b"TOK1"
_HEADER = struct.Struct("<4sIIII")
_TRAILER = struct.Struct("<I")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("is_null", "?")])
_BLOCK_INDEX_SCHEMA = "file string, offset bigint, size bigint, first_doc_id bigint, last_doc_id bigint, n_tokens bigint"


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


def write_token_files(
    documents: DataFrame, folder: str, encoder: Encoder, block_ids: int = 1_500_000
) -> None:
    """Tokenize documents and write them in blocks of about `block_ids` ids. `folder` must not already exist.

    A null or empty text encodes to just the end-of-text id, and a long text can exceed the target block size.
    Null ids sort first, rows with the same id are ordered by text hash, and duplicate rows are preserved.
    """
    spark = documents.sparkSession
    broadcast_encoder = encoder.broadcast(spark)
    output_path = create_output_folder(spark, folder)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": to_blobs(*broadcast_encoder.value.encode(batch["text"])),
            }
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = broadcast_encoder.value.dtype
        block_batches = split_batches(
            map(encode_batch, split_batches(batches, "text", _BATCH_BYTES)),
            "ids",
            block_ids * dtype.itemsize,
        )
        first_batch = next(block_batches, None)
        if first_batch is None:
            return
        filename = f"part-{TaskContext.get().partitionId():08d}.tok"
        index_entries = []
        with create_file(output_path, filename) as file:
            for batch in chain([first_batch], block_batches):
                ids, offsets = from_blobs(batch["ids"], dtype)
                block = pack_block(
                    batch["doc_id"],
                    np.diff(offsets),
                    ids,
                    broadcast_encoder.value.vocabulary_size,
                )
                index_entries.append(
                    (
                        file.tell(),
                        len(block),
                        batch["doc_id"][0],
                        batch["doc_id"][-1],
                        len(ids),
                    )
                )
                file.write(block)
        numeric_columns = [
            pa.array(column, pa.int64()) for column in zip(*index_entries)
        ]
        yield pa.record_batch(
            [pa.repeat(filename, len(index_entries)), *numeric_columns],
            _BLOCK_INDEX_SCHEMA.split()[::2],
        )

    df = documents.select(F.col("doc_id").cast("bigint"), "text")
    sort_keys = ["doc_id", F.xxhash64("text")]
    block_index = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _BLOCK_INDEX_SCHEMA)
    )
    with_running_aggregates(
        block_index, [], ["file", "offset"], start=sum_before("n_tokens")
    ).write.parquet(f"{output_path}/index")


def read_token_files(
    spark: SparkSession, folder: str, block_filter: Column | None = None
) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start`, `n_tokens` and `ids` (little-endian 32-bit integers).

    `block_filter` is a predicate on the index that selects the blocks to decode. A corrupt block fails the read.
    """
    ship_package(spark)
    input_path = SharedPath(spark, folder).qualified()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{input_path}/{entry['file']}") as file:
                block = file.read_at(entry["size"], entry["offset"])
            try:
                doc_ids, token_counts, ids = unpack_block(block)
            except CorruptBlockError as error:
                raise CorruptBlockError(
                    f"{entry['file']} at byte {entry['offset']}: {error}"
                ) from None
            offsets = lengths_to_offsets(token_counts)
            columns = {
                "doc_id": doc_ids,
                "start": entry["start"] + offsets[:-1],
                "n_tokens": token_counts,
            }
            yield pa.record_batch(columns | {"ids": to_blobs(ids, offsets)})

    block_index = spark.read.schema(f"{_BLOCK_INDEX_SCHEMA}, start bigint").parquet(
        f"{input_path}/index"
    )
    selected_blocks = (
        block_index if block_filter is None else block_index.filter(block_filter)
    ).repartition(shuffle_partitions(spark))
    return selected_blocks.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def pack_block(
    doc_ids: pa.Array, token_counts: np.ndarray, ids: np.ndarray, vocab_size: int
) -> bytes:
    """Serialize document ids, their token counts and their concatenated token ids into a block."""
    doc_table = np.empty(len(token_counts), _DOCUMENT_DTYPE)
    doc_table["doc_id"], doc_table["n_tokens"], doc_table["is_null"] = (
        doc_ids.fill_null(0),
        token_counts,
        doc_ids.is_null(),
    )
    payload = rangecoder.encode(ids, vocab_size)
    header = _HEADER.pack(
        _MAGIC, vocab_size, len(doc_table), len(payload), zlib.crc32(ids.astype("<u4"))
    )
    body = header + doc_table.tobytes() + payload
    return body + _TRAILER.pack(zlib.crc32(body))


def unpack_block(block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Validate and deserialize a block into document ids, token counts and token ids. Inverse of `pack_block`."""
    body = block[: -_TRAILER.size]
    trailer = block[-_TRAILER.size :]
    if (
        len(body) < _HEADER.size
        or not body.startswith(_MAGIC)
        or _TRAILER.pack(zlib.crc32(body)) != trailer
    ):
        raise CorruptBlockError("the stored bytes fail their checksum")
    _, vocab_size, n_documents, payload_size, checksum = _HEADER.unpack_from(body)
    doc_table = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents, _HEADER.size)
    token_counts = doc_table["n_tokens"].astype(np.int64)
    ids = rangecoder.decode(
        body[len(body) - payload_size :], int(token_counts.sum()), vocab_size
    ).astype("<u4")
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the decoded ids fail their checksum")
    return (
        pa.array(doc_table["doc_id"].copy(), mask=doc_table["is_null"].copy()),
        token_counts,
        ids,
    )
