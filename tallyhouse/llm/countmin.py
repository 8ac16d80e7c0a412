"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) that scales with the corpus.

A sketch small enough to broadcast saturates on a large corpus. This one is sharded by hash
and never materialized on a single node:

1. Documents are hash-partitioned into chunks of bounded size. Each chunk builds a partial sketch. It touches few
   cells, so the sketch is sparse: one count per 32-bit key, where a key maps to one cell in each row.
2. Each shard merges the sparse sketches into its dense rows and sends each chunk the minimum
   cell value for each of its keys.
3. A second pass processes each chunk with an estimate for every item. Counts are never underestimated.

Each item shuffles about five bytes, and a hot key costs no more than that per chunk.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.tasks import from_blobs, ship_package, to_blobs
from tallyhouse.llm.words import mix64, text_or_empty
from tallyhouse.session import shuffle_partitions

# Python workers need about 20x the chunk size in memory. Larger chunks produce fewer, larger shuffle rows.
CHUNK_BYTES = 3 << 20
# Per-row overhead, so that rows with empty text still count toward the chunk size.
_ROW_BYTES = 16

# Maps all of a chunk's items, in any order, to their estimated counts.
Estimator = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Chunks:
    """Documents tagged with a `chunk` ID. All passes within a query reuse the same shuffle."""

    rows: DataFrame
    count: int

    @classmethod
    def deal(cls, documents: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> Chunks:
        """Assign documents to chunks by hashing `doc_id`, which spreads out skewed sources and duplicate groups."""
        spark = documents.sparkSession
        ship_package(spark)
        total_bytes = (
            documents.agg(F.sum(F.octet_length(text_or_empty()) + _ROW_BYTES)).first()[
                0
            ]
            or 0
        )
        num_chunks = max(
            math.ceil(total_bytes / chunk_bytes),
            min(shuffle_partitions(spark), 1 + 16 * total_bytes // chunk_bytes),
        )
        return cls(
            documents.withColumn(
                "chunk", F.pmod(F.xxhash64("doc_id"), F.lit(num_chunks))
            ),
            num_chunks,
        )

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to each chunk's documents."""
        return self.rows.groupBy("chunk").applyInArrow(
            lambda chunk: func(chunk), schema
        )

    def apply_with(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply `func` to each chunk's documents, sorted by ID and text, and its cogrouped `messages`."""
        sort_keys = [("doc_id", "ascending"), ("text", "ascending")]
        cogrouped = self.rows.groupBy("chunk").cogroup(messages.groupBy("chunk"))
        return cogrouped.applyInArrow(
            lambda chunk, chunk_messages: func(
                chunk.sort_by(sort_keys), chunk_messages
            ),
            schema,
        )


def split_by_shard(
    chunk: pa.Table, shard_ids: np.ndarray, **values: np.ndarray
) -> pa.Table:
    """Split a chunk's `values` into one message row per shard. `shard_ids` must be sorted in ascending order."""
    starts = np.flatnonzero(np.diff(shard_ids.astype(np.int64), prepend=-1))
    offsets = np.append(starts, len(shard_ids))
    key_columns = {
        "chunk": pa.repeat(chunk["chunk"][0], len(starts)),
        "shard": shard_ids[starts].astype(np.int64),
    }
    return pa.table(
        key_columns
        | {name: to_blobs(column, offsets) for name, column in values.items()}
    )


@dataclass(frozen=True)
class CountMinSketch:
    """Sketch dimensions. With the defaults, about 1% of the items that occur once are overestimated.

    Counts saturate at `ceiling`. When a low ceiling is sufficient, counts can be shuffled as single bytes.
    """

    depth: int = 3
    cells_per_item: float = 4.0
    ceiling: int = (1 << 32) - 1

    @property
    def _count_type(self) -> np.dtype:
        return np.min_scalar_type(self.ceiling)

    def estimate(
        self,
        chunks: Chunks,
        extract_hashes: Callable[[pa.Table], np.ndarray],
        process_chunk: Callable[[pa.Table, Estimator], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count the 64-bit hashes from `extract_hashes`, then apply `process_chunk` to each chunk and its estimator."""
        num_shards = chunks.count

        def to_keys(hashes: np.ndarray) -> np.ndarray:
            return (hashes >> 32) % num_shards << 32 | hashes & 0xFFFFFFFF

        def build_partial_sketch(chunk: pa.Table) -> pa.Table:
            unique_keys, counts = np.unique(
                to_keys(extract_hashes(chunk)), return_counts=True
            )
            counts = np.minimum(counts, self.ceiling).astype(self._count_type)
            return split_by_shard(
                chunk, unique_keys >> 32, keys=unique_keys.astype("<u4"), counts=counts
            )

        def apply_estimates(chunk: pa.Table, shard_estimates: pa.Table) -> pa.Table:
            estimates, _ = from_blobs(
                shard_estimates.sort_by("shard")["estimates"], self._count_type
            )
            return process_chunk(
                chunk,
                lambda hashes: estimates[
                    np.unique(to_keys(hashes), return_inverse=True)[1]
                ],
            )

        sketches = chunks.apply(
            build_partial_sketch,
            "chunk bigint, shard bigint, keys binary, counts binary",
        )
        merged = sketches.groupBy("shard").applyInArrow(
            lambda partials: self._merge(partials),
            "chunk bigint, shard bigint, estimates binary",
        )
        return chunks.apply_with(merged, apply_estimates, schema)

    def _merge(self, partials: pa.Table) -> pa.Table:
        keys, offsets = from_blobs(partials["keys"], "<u4")
        counts, _ = from_blobs(partials["counts"], self._count_type)
        width = math.ceil(self.cells_per_item * len(keys))
        estimates = np.full(len(keys), self.ceiling, np.float64)
        hashes = keys.astype(np.uint64)
        for _ in range(self.depth):
            hashes = mix64(hashes)
            cells = ((hashes >> 32) * width >> 32).astype(np.int64)
            np.minimum(estimates, np.bincount(cells, counts)[cells], out=estimates)
        estimate_blobs = to_blobs(estimates.astype(self._count_type), offsets)
        return partials.select(["chunk", "shard"]).append_column(
            "estimates", estimate_blobs
        )
