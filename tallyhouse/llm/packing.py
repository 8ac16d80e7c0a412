"""Pack documents into full context windows that each contain the sources in their target proportions.

Each source is a token queue scheduled by deficit round-robin (Shreedhar and Varghese, 1995). A round corresponds
to one window: each queue is credited its share (its quantum), emits as many whole units of `grain` tokens as its
credit covers, and carries the rest over as its deficit. These turns are concatenated into a single token stream,
which is split into windows.

A queue's deficit after r rounds is r times its quantum modulo the grain. Any task can therefore compute any turn
independently, and deficits carry across windows and partitions exactly as they would in a sequential scheduler.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import null_safe_key, replicate_rows, integer_divide
from tallyhouse.llm.mixing import Weighting
from tallyhouse.llm.tasks import lengths_to_offsets, from_blobs, split_batches, to_blobs
from tallyhouse.llm.tokenizer import Encoder
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import sum_before, with_running_aggregates
from tallyhouse.sources.scratch import materialize

_BATCH_BYTES = 10 << 20
_SPLIT_FIELDS = ("start", "length", "sequence_id", "offset")


def pack_documents(
    documents: DataFrame,
    encoder: Encoder,
    window: int = 4096,
    grain: int = 32,
    weighting: Weighting | None = None,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and pack documents into windows, returning one row per document segment.

    A segment is `length` tokens from position `start` of a document, placed at `offset` in window `sequence_id`.
    It also has its document's `doc_id`, `source` and `doc_tokens`, and its token `ids` as little-endian 32-bit
    integers. Every token is in exactly one segment, and every window but the last is full. Source proportions
    follow the corpus unless a `weighting` with positive weights is given, in which case a queue may be exhausted
    early and its share goes to the others. A larger `grain` gives fewer, longer segments and less exact proportions.

    Each queue is shuffled using `seed`. Null is treated as its own source, a null or empty text encodes to just
    the end token, a long text spans multiple windows, and duplicate rows count as separate documents.
    """
    if window < 1 or grain < 1:
        raise ValueError("window and grain must be positive")
    encoded = materialize(_encode(documents, encoder))
    # Identify materialized rows by file and row index, which are stable across task retries.
    row_key = F.struct(
        F.xxhash64("_metadata.file_name").alias("file"), F.col("_metadata.row_index")
    )
    encoded = encoded.select("*", row_key.alias("row"))
    sort_key = F.xxhash64("doc_id", "content", F.lit(seed)).alias("lot")
    doc_sizes = encoded.select(
        "row", "source", null_safe_key("source").alias("key"), sort_key, "doc_tokens"
    )
    splits = _compute_splits(
        doc_sizes,
        _build_source_queues(doc_sizes, window, grain, weighting),
        window,
        grain,
    )
    splits_by_document = splits.groupBy("row").agg(
        F.collect_list(F.struct(*_SPLIT_FIELDS)).alias("cuts")
    )
    dtype = encoder.dtype
    return (
        encoded.join(materialize(splits_by_document).hint("shuffle_hash"), "row")
        .select("doc_id", "source", "doc_tokens", "cuts", "ids")
        .mapInArrow(
            lambda batches: (
                _slice_documents(batch, dtype)
                for batch in split_batches(batches, "ids", _BATCH_BYTES // 4)
            ),
            f"doc_id bigint, source string, doc_tokens bigint, {' bigint, '.join(_SPLIT_FIELDS)} bigint, ids binary",
        )
    )


def assemble_sequences(
    segments: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return each window's token `ids`, its unpadded `length`, and its segment `offsets` for attention masks.

    A short window is padded to `window` tokens, unless its length is a power of two.
    """
    sorted_segments = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    windows = segments.groupBy("sequence_id").agg(
        sorted_segments.alias("parts"), F.sum("length").alias("length")
    )
    pad_length = (
        F.when(F.bit_count("length") == 1, 0)
        .otherwise(window - F.col("length"))
        .cast("int")
    )
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    ids = F.aggregate(
        "parts", F.lit(b""), lambda acc, segment: F.concat(acc, segment["ids"])
    )
    offsets = F.col("parts.offset").alias("offsets")
    return windows.select(
        "sequence_id", F.concat(ids, padding).alias("ids"), "length", offsets
    )


def _encode(documents: DataFrame, encoder: Encoder) -> DataFrame:
    broadcast_encoder = encoder.broadcast(documents.sparkSession)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            ids, offsets = broadcast_encoder.value.encode(batch["text"])
            with_counts = batch.drop_columns("text").append_column(
                "doc_tokens", pa.array(np.diff(offsets))
            )
            yield with_counts.append_column("ids", to_blobs(ids, offsets))

    id_columns = [F.col("doc_id").cast("bigint"), F.col("source").cast("string")]
    rows = documents.select(*id_columns, F.xxhash64("text").alias("content"), "text")
    return rows.mapInArrow(
        encode_batches,
        "doc_id bigint, source string, content bigint, doc_tokens bigint, ids binary",
    )


def _build_source_queues(
    doc_sizes: DataFrame, window: int, grain: int, weighting: Weighting | None
) -> DataFrame:
    """Compute each source's `source_size` in tokens and its per-round `quantum` in units of `grain` tokens."""
    totals = materialize(
        doc_sizes.groupBy("key", "source").agg(F.sum("doc_tokens").alias("source_size"))
    )
    weighted = (
        weighting(totals)
        if weighting
        else totals.withColumn("weight", F.col("source_size"))
    )
    total_weight, min_weight = weighted.agg(
        F.sum("weight"), F.min(F.coalesce("weight", F.lit(0)))
    ).first()
    if min_weight is not None and min_weight <= 0:
        raise ValueError(
            "every source needs a positive weight; filter out those that are not to be packed"
        )
    quantum = (
        F.col("weight").cast("double")
        * window
        / (F.lit(total_weight).cast("double") * grain)
    )
    return weighted.select("key", "source_size", quantum.alias("quantum"))


def _tokens_before_turn(turn: Column, grain: int) -> Column:
    """Count the tokens a queue emits before `turn`. Rounds in which it emits nothing do not count as turns."""
    return F.least(
        F.floor(turn * F.greatest("quantum", F.lit(1.0))) * grain, F.col("source_size")
    )


def _estimate_turn(token_offset: Column, grain: int) -> Column:
    """Estimate the turn in which a queue emits the token at `token_offset`, to within one turn."""
    return F.floor(
        integer_divide(token_offset, grain) / F.greatest("quantum", F.lit(1.0))
    )


def _schedule_turns(queues: DataFrame, grain: int) -> DataFrame:
    """Return each queue's turns, with their token range [`first`, `first + sent`) and `position` in the stream."""
    turn = F.col("turn")
    turn_start = _tokens_before_turn(turn, grain)
    round_index = F.greatest(turn, F.ceil((turn + 1) / F.col("quantum")) - 1)
    turn_length = _tokens_before_turn(turn + 1, grain) - turn_start
    nonempty_turns = replicate_rows(
        queues, _estimate_turn(F.col("source_size"), grain) + 2, "turn"
    ).filter(turn_length > 0)
    turns = nonempty_turns.select(
        "key",
        "turn",
        round_index.alias("round"),
        turn_start.alias("first"),
        turn_length.alias("sent"),
    )
    return with_running_aggregates(
        turns, [], ["round", "key", "turn"], position=sum_before("sent")
    ).drop("round")


def _compute_splits(
    doc_sizes: DataFrame, queues: DataFrame, window: int, grain: int
) -> DataFrame:
    """Split each document at its queue's turn boundaries, then at window boundaries."""
    doc_offsets = with_running_aggregates(
        doc_sizes.drop("source"), ["key"], ["lot", "row"], head=sum_before("doc_tokens")
    )
    doc_start = F.col("head")
    doc_end = F.col("head") + F.col("doc_tokens")
    candidate_turns = F.sequence(
        F.greatest(_estimate_turn(doc_start, grain) - 1, F.lit(0)),
        _estimate_turn(doc_end - 1, grain) + 1,
    )
    turn = F.col("turn")
    doc_turns = (
        lookup_join(doc_offsets, queues, "key", "inner")
        .withColumn("turn", F.explode(candidate_turns))
        .filter(
            (_tokens_before_turn(turn, grain) < doc_end)
            & (_tokens_before_turn(turn + 1, grain) > doc_start)
        )
        .select("row", "key", "turn", "head", "doc_tokens")
        .join(_schedule_turns(queues, grain), ["key", "turn"])
    )
    stream_shift = F.col("position") - F.col("first")
    stream_start = F.greatest(doc_start, "first") + stream_shift
    stream_end = F.least(doc_end, F.col("first") + F.col("sent")) + stream_shift
    sequence_ids = F.sequence(
        integer_divide(stream_start, window), integer_divide(stream_end - 1, window)
    )
    window_start = F.col("sequence_id") * window
    segment_start = F.greatest(stream_start, window_start)
    return doc_turns.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "row",
        (segment_start - stream_shift - doc_start).alias("start"),
        (F.least(stream_end, window_start + window) - segment_start).alias("length"),
        "sequence_id",
        (segment_start - window_start).alias("offset"),
    )


def _slice_documents(batch: pa.RecordBatch, dtype: np.dtype) -> pa.RecordBatch:
    doc_indices = batch["cuts"].value_parent_indices().to_numpy()
    splits = batch["cuts"].flatten()
    splits = splits.take(np.lexsort((splits.field("start").to_numpy(), doc_indices)))
    ids, _ = from_blobs(batch["ids"], dtype)
    columns = {
        name: batch[name].take(doc_indices)
        for name in ("doc_id", "source", "doc_tokens")
    }
    columns |= {name: splits.field(name) for name in _SPLIT_FIELDS}
    return pa.record_batch(
        columns
        | {
            "ids": to_blobs(
                ids.astype("<u4"), lengths_to_offsets(splits.field("length").to_numpy())
            )
        }
    )
