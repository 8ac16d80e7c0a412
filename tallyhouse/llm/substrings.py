"""Corpus-wide exact substring deduplication with a count-min sketch prefilter.

Most word windows occur only once. The merged sketch rules out nearly all of those, so only windows with an
estimated count above 1 are grouped by content. The sketch never underestimates, so no duplicate is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from tallyhouse.llm.countmin import (
    CHUNK_BYTES,
    Chunks,
    CountMinSketch,
    Estimator,
    split_by_shard,
)
from tallyhouse.llm.tasks import lengths_to_offsets, from_blobs, to_blobs
from tallyhouse.llm.words import TokenizedTexts, window_hashes

_MAX_ID = np.iinfo(np.int64).max
_DIGEST_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8")])
_RESULT_COLUMNS = ("text", "n_words", "n_removed")


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 20,
    sketch: CountMinSketch = CountMinSketch(ceiling=2),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove from `text` every word covered by a run of `window` words that has an earlier occurrence.

    Occurrences are ordered by document id, then by start position. Windows are computed on the original input
    and grouped by a 128-bit digest of their words, ignoring whitespace differences. All rows and columns are
    returned, plus `n_words` (before removal) and `n_removed`. A word is removed with its trailing whitespace;
    everything else is preserved, so null, empty and short texts are unchanged. Null ids sort last. Rows with the
    same id are ordered by text, and one of each set of duplicate rows keeps its words. Each text must fit in memory.
    """
    if window < 1 or sketch.ceiling < 2:
        raise ValueError(
            "a window has at least one word, and the sketch has to count to two"
        )
    passthrough_cols = [
        F.col(f"`{name.replace('`', '``')}`")
        for name in documents.columns
        if name.lower() not in _RESULT_COLUMNS
    ]
    df = documents.select(
        F.col("doc_id").cast("bigint"),
        "text",
        F.struct(*passthrough_cols).alias("others"),
    )
    chunks = Chunks.deal(df, chunk_bytes)
    n_shards = chunks.count

    candidates = sketch.estimate(
        chunks,
        lambda chunk: _hash_windows(TokenizedTexts(chunk["text"]), window),
        lambda chunk, estimate: _find_candidate_repeats(
            chunk, estimate, window, n_shards
        ),
        "chunk bigint, shard bigint, digests binary, doc_ids binary, starts binary, repeats binary",
    )
    duplicates = candidates.groupBy("shard").applyInArrow(
        _find_duplicate_windows, "chunk bigint, repeats binary"
    )
    schema = StructType(
        [
            df.schema["others"],
            *StructType.fromDDL("text string, n_words bigint, n_removed bigint"),
        ]
    )
    deduplicated = chunks.apply_with(
        duplicates,
        lambda chunk, chunk_duplicates: _remove_windows(
            chunk, chunk_duplicates, window
        ),
        schema,
    )
    output_cols = [
        F.col("text") if name.lower() == "text" else F.col("others")[name].alias(name)
        for name in documents.columns
        if name.lower() not in _RESULT_COLUMNS[1:]
    ]
    return deduplicated.select(*output_cols, "n_words", "n_removed")


def _hash_windows(words: TokenizedTexts, window: int) -> np.ndarray:
    return window_hashes(words.hashes(), window)[words.window_starts(window)]


def _find_candidate_repeats(
    chunk: pa.Table, estimate: Estimator, window: int, n_shards: int
) -> pa.Table:
    """Return the chunk's first occurrence of each candidate duplicate window, sharded by digest.

    Later occurrences are already known to be `repeats`, so a hot window is shuffled only once per chunk.
    """
    words = TokenizedTexts(chunk["text"])
    starts = words.window_starts(window)[estimate(_hash_windows(words, window)) > 1]
    word_bytes, byte_offsets = from_blobs(
        pc.binary_join_element_wise(words.values.cast(pa.string()), "", " "), np.uint8
    )
    content = word_bytes.tobytes()
    spans = zip(byte_offsets[starts].data, byte_offsets[starts + window].data)
    digests = np.fromiter(
        (xxh3_128_digest(content[start:end]) for start, end in spans),
        "V16",
        len(starts),
    ).view(_DIGEST_DTYPE)

    is_duplicate = _has_earlier_occurrence(digests, starts)
    first_indices = np.flatnonzero(~is_duplicate)
    first_indices = first_indices[
        np.argsort(digests["high"][first_indices] % n_shards, kind="stable")
    ]
    doc_ids = chunk["doc_id"].fill_null(_MAX_ID).to_numpy()
    shard_rows = split_by_shard(
        chunk,
        digests["high"][first_indices] % n_shards,
        digests=digests[first_indices],
        doc_ids=doc_ids[
            np.searchsorted(words.bounds, starts[first_indices], side="right") - 1
        ],
        starts=starts[first_indices].astype("<u4"),
    )
    duplicate_starts = starts[is_duplicate].astype("<u4")
    split_offsets = np.linspace(0, len(duplicate_starts), len(shard_rows) + 1).astype(
        np.int64
    )
    return shard_rows.append_column(
        "repeats", to_blobs(duplicate_starts, split_offsets)
    )


def _has_earlier_occurrence(digests: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the digests that also occur at an earlier position."""
    order = np.lexsort((positions, digests["low"], digests["high"]))
    sorted_digests = digests[order]
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[order[1:]] = sorted_digests[1:] == sorted_digests[:-1]
    return is_duplicate


def _find_duplicate_windows(suspects: pa.Table) -> pa.Table:
    """Return, per chunk, the start positions of this shard's windows that have an earlier occurrence."""
    digests, offsets = from_blobs(suspects["digests"], _DIGEST_DTYPE)
    is_duplicate = _has_earlier_occurrence(
        digests, from_blobs(suspects["doc_ids"], "<i8")[0]
    )
    duplicate_starts = to_blobs(
        from_blobs(suspects["starts"], "<u4")[0][is_duplicate],
        lengths_to_offsets(is_duplicate)[offsets],
    )
    repeats = pc.binary_join_element_wise(
        suspects["repeats"].cast(pa.binary()), duplicate_starts, b""
    )
    return pa.table({"chunk": suspects["chunk"], "repeats": repeats})


def _remove_windows(chunk: pa.Table, duplicates: pa.Table, window: int) -> pa.Table:
    content, byte_offsets = from_blobs(chunk["text"].fill_null(""), np.uint8)
    is_space = (content == 0x20) | ((content >= 0x09) & (content <= 0x0D))
    follows_boundary = np.concatenate([[True], is_space])
    follows_boundary[byte_offsets] = True
    word_starts = np.flatnonzero(follows_boundary[:-1] & ~is_space)
    word_offsets = np.searchsorted(word_starts, byte_offsets)

    window_ends = np.zeros(len(word_starts), np.int64)
    duplicate_starts, _ = from_blobs(duplicates["repeats"], "<u4")
    window_ends[duplicate_starts] = duplicate_starts + window
    is_removed = np.maximum.accumulate(window_ends) > np.arange(len(window_ends))

    # A segment is either a word with its trailing whitespace, or a text's leading whitespace.
    segment_offsets = np.sort(np.concatenate([word_starts, byte_offsets]))
    lengths = np.diff(segment_offsets)
    keep_mask = np.ones(len(lengths), bool)
    keep_mask[
        np.searchsorted(segment_offsets, word_starts[is_removed], side="right") - 1
    ] = False
    output_offsets = lengths_to_offsets(lengths * keep_mask)[
        np.searchsorted(segment_offsets, byte_offsets)
    ]
    texts = to_blobs(content[np.repeat(keep_mask, lengths)], output_offsets).view(
        pa.string()
    )
    return pa.table(
        {
            "others": chunk["others"],
            "text": pc.if_else(chunk["text"].is_valid(), texts, None),
            "n_words": np.diff(word_offsets),
            "n_removed": np.diff(lengths_to_offsets(is_removed)[word_offsets]),
        }
    )
