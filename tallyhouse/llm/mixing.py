"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are concatenated and split into blocks. Each output slot (`seat`) is allocated to the
source with the highest quotient target / (2 * slots allocated + 1). Slots fill the shards in that order, so
every shard has integer quotas close to the target weights. A seeded permutation then assigns blocks to slots.

Sources, blocks and slots are all DataFrame rows, numbered by range-partitioned running sums. None are collected
to the driver, and no source has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.columns import (
    null_safe_key,
    replicate_rows,
    integer_divide,
    with_columns_evaluated_once,
)
from tallyhouse.llm.words import WHITESPACE_PATTERN, WORD_PATTERN, tokenize
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import (
    group_sum,
    rows_before,
    sum_before,
    with_running_aggregates,
)
from tallyhouse.sources.scratch import materialize

# Adds a `weight` column to a DataFrame with `source` and `source_size` columns.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source by name, falling back to `default`."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default)))
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns `weights` round-robin to the sources sorted by name, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_running_aggregates(
            sources, [], [F.asc_nulls_last("source")], weight=rows_before()
        )
        weight_index = (F.col("weight") % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[weight_index]
        )

    return assign_weights


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a source mixture. It holds no text; use `excerpts` to fetch it."""

    sources: DataFrame
    placed: DataFrame
    seats: DataFrame
    pieces: DataFrame

    def quotas(self) -> DataFrame:
        """Return the number of `blocks` allocated to each `source` in each `shard`."""
        return self.seats.groupBy("shard", "source").agg(F.count("*").alias("blocks"))

    def spans(self) -> DataFrame:
        """Return the document word ranges [`start`, `end`) in each `shard`, with their source's `epoch`."""
        return self.pieces.select(
            "shard", "seat", "source", "doc_id", "epoch", "start", "end"
        )

    def usage(self) -> DataFrame:
        """Return each document's `size` and sampled word count (`taken`), with its `source_size` and `target`."""
        sampled_counts = self.pieces.groupBy("key", "row").agg(
            F.sum(F.col("end") - F.col("start")).alias("taken")
        )
        doc_usage = self.placed.join(sampled_counts, ["key", "row"], "left").fillna(
            0, ["taken"]
        )
        enriched = lookup_join(
            doc_usage, self.sources.select("key", "source_size", "target"), "key"
        )
        return enriched.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def excerpts(self, documents: DataFrame) -> DataFrame:
        """Apply the plan to the `documents` it was built from, returning one row per contiguous run of sampled words.

        A document that is sampled in full keeps its exact text and appears once per epoch.
        """
        window_spec = Window.partitionBy("key", "row", "epoch").orderBy("start")
        length = F.col("end") - F.col("start")
        runs = (
            self.pieces.withColumn(
                "skipped", F.col("end") - F.sum(length).over(window_spec)
            )
            .groupBy("key", "row", "epoch", "skipped", "identity", "size")
            .agg(
                F.struct(
                    F.min("start").alias("start"), F.sum(length).alias("length")
                ).alias("run")
            )
            .groupBy("identity", "size")
            .agg(F.collect_list("run").alias("runs"))
        )
        temp_columns = [
            "text" if name == "text" else f"column_{index}"
            for index, name in enumerate(documents.columns)
        ]
        rows = documents.select("*", _document_tiebreaker()).toDF(
            *temp_columns, "identity"
        )
        # The runs of duplicate rows are already collected into one list, so keep only one of those rows.
        row_number = F.row_number().over(Window.partitionBy("identity").orderBy("size"))
        matched = (
            rows.join(runs, "identity")
            .withColumn("copy", row_number)
            .filter("copy = 1")
        )
        has_partial_run = F.exists("runs", lambda run: run["length"] < F.col("size"))
        words_with_whitespace = F.when(
            has_partial_run,
            F.regexp_extract_all(
                "text", F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
            ),
        )

        def extract_text(run: Column) -> Column:
            run_words = F.slice(
                "spaced", (run["start"] + 1).cast("int"), run["length"].cast("int")
            )
            return F.when(
                run["length"] < F.col("size"), F.array_join(run_words, "")
            ).otherwise(F.col("text"))

        exploded = with_columns_evaluated_once(
            matched, spaced=words_with_whitespace
        ).withColumn("text", F.explode(F.transform("runs", extract_text)))
        return exploded.select(*temp_columns).toDF(*documents.columns)


def mix_sources(
    documents: DataFrame,
    weighting: Weighting,
    volume: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 512,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of `volume` times the corpus word count, divided among the values of `source` by weight.

    Each target is capped at `max_epochs` times its source's size, and the excess is redistributed by weight. A
    source is exhausted before it is repeated, and its sampled word count is within about a block of its target.
    Its last block may be partial and is sampled last. Ties between quotients go to the source that sorts first,
    and the result does not depend on input partitioning. Null is treated as its own source. Documents without
    words and sources without a positive weight are never sampled. Duplicate rows count as separate documents.
    """
    word_count = F.size(tokenize()).cast("bigint")
    metadata_columns = [
        null_safe_key("source").alias("key"),
        _document_tiebreaker().alias("identity"),
        word_count.alias("size"),
    ]
    doc_sizes = materialize(documents.select("doc_id", "source", *metadata_columns))
    shuffle_order = [F.xxhash64("doc_id", F.lit(seed)), "identity"]
    doc_offsets = materialize(
        with_running_aggregates(
            doc_sizes,
            ["key"],
            shuffle_order,
            offset=sum_before("size"),
            row=rows_before(),
        )
    )

    totals = materialize(
        doc_sizes.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    )
    sources = materialize(_with_targets(weighting(totals), volume, max_epochs))
    slots = materialize(
        _allocate_blocks(sources, max_epochs, block_words, shard_blocks)
    )

    first_block = integer_divide("offset", block_words)
    last_block = integer_divide(F.col("offset") + F.col("size") - 1, block_words)
    block_start = F.col("block") * block_words - F.col("offset")
    segments = doc_offsets.filter("size > 0").withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    )
    segments = segments.withColumns(
        {
            "start": F.greatest(block_start, F.lit(0)),
            "end": F.least(block_start + block_words, "size"),
        }
    )
    block_assignments = slots.drop("source").join(
        _permute_blocks(sources, block_words, seed), ["key", "draw"]
    )
    return Mixture(
        sources, doc_offsets, slots, segments.join(block_assignments, ["key", "block"])
    )


def _document_tiebreaker() -> Column:
    """Build a key from id and content hashes to distinguish documents that share an id."""
    fields = [
        F.xxhash64("doc_id"),
        F.xxhash64(null_safe_key("source"), null_safe_key("text")),
    ]
    return F.struct(
        *[field.alias(name) for field, name in zip(fields, ["id", "content"])]
    )


def _with_targets(sources: DataFrame, volume: float, max_epochs: int) -> DataFrame:
    """Compute each source's capped `target` word count by water-filling.

    Sources reach their cap in order of cap / weight, so running sums find all capped sources in one pass.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * max_epochs).otherwise(0)
    running_totals = with_running_aggregates(
        sources.withColumns({"weight": weight, "cap": cap}),
        [],
        [F.try_divide("cap", "weight"), "key"],
        caps_before=sum_before("cap"),
        weight_before=sum_before("weight"),
        all_weight=group_sum("weight"),
        all_words=group_sum("source_size"),
    )
    # Compute the words per unit of weight if exactly the preceding sources were capped. The maximum is the true rate.
    remaining_words = volume * F.col("all_words") - F.col("caps_before")
    candidate_rates = F.try_divide(
        remaining_words, F.col("all_weight") - F.col("weight_before")
    )
    words_per_weight = running_totals.agg(F.max(candidate_rates)).first()[0] or 0.0
    return sources.select(
        "key",
        "source",
        "source_size",
        F.least(cap.cast("double"), weight * words_per_weight).alias("target"),
    )


def _block_count(block_words: int) -> Column:
    return integer_divide(F.col("source_size") + block_words - 1, block_words)


def _allocate_blocks(
    sources: DataFrame, max_epochs: int, block_words: int, shard_blocks: int
) -> DataFrame:
    """Return one row per allocated slot, with its source's `epoch` and its `draw` index within that epoch.

    Slots are weighted by word count, so a partial block does not count as a full one. Allocation stops when
    the quotient falls below half a block, which rounds each target to the nearest block.
    """
    num_blocks = _block_count(block_words)
    max_slots = F.least(
        num_blocks * max_epochs, F.ceil(F.col("target") / block_words) + max_epochs
    )
    candidates = replicate_rows(sources, max_slots, "claim")
    candidates = candidates.withColumns(
        {
            "epoch": F.call_function("div", "claim", num_blocks),
            "draw": F.col("claim") % num_blocks,
        }
    )
    blocks_allocated = F.col("epoch") * F.col("source_size") / block_words + F.col(
        "draw"
    )
    fill_ratio = F.least(F.col("source_size") / block_words - F.col("draw"), F.lit(1.0))
    quotients = candidates.select(
        "key",
        "source",
        "epoch",
        "draw",
        (F.col("target") / (2 * blocks_allocated + fill_ratio)).alias("bid"),
    )
    selected = quotients.filter(F.col("bid") >= block_words / 2)
    slots = with_running_aggregates(
        selected, [], [F.desc("bid"), "key", "epoch", "draw"], seat=rows_before()
    )
    return slots.withColumn("shard", integer_divide("seat", shard_blocks)).drop("bid")


def _permute_blocks(sources: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Assign each `block` its `draw` index in a seeded per-source permutation, with any partial block last."""
    blocks = replicate_rows(sources, _block_count(block_words), "block")
    is_partial = (F.col("block") + 1) * block_words > F.col("source_size")
    flagged_blocks = blocks.select("key", "block", is_partial.alias("is_short"))
    order = ["is_short", F.xxhash64("key", "block", F.lit(seed)), "block"]
    return with_running_aggregates(
        flagged_blocks, ["key"], order, draw=rows_before()
    ).drop("is_short")
