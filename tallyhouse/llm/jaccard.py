"""Near-duplicate clustering with an exact Jaccard self-join on word shingles, using grouped prefix filtering.

Shingles are ordered by ascending frequency. Two similar sets must share a shingle in their prefixes, at a position
early enough to reach the minimum overlap for their sizes. Sets with the same size and prefix pass or fail those
filters together, so they are filtered as one group, and only the members of candidate group pairs are verified
(Bouros, Ge and Mamoulis, 2012).

Enumerating all similar pairs is quadratic in the number of duplicates, so a pair is verified only if it is not yet
known to be connected. This takes two passes over blocks of bounded size:

1. Each group is assigned a representative from the most typical group that it may match. Groups that share a
   representative (a `family`) are split into blocks, the representative is replicated to each of those blocks,
   and each block is self-joined. This resolves most clusters, regardless of their size.
2. A prefix shingle that still spans several blocks and clusters may indicate a missing link. Its sets outside
   its largest cluster are compared with all its other sets, one block pair at a time.

Block assignment affects only performance. The clusters are the same as those of the full join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import shingles
from tallyhouse.llm.countmin import CHUNK_BYTES, Chunks, CountMinSketch
from tallyhouse.llm.tasks import workspace
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize


@dataclass(frozen=True)
class NearDuplicates:
    """Clusters of near-duplicate documents and the links that connect them.

    `members` has each document's `doc_id`, `n_shingles`, `set_id` (the smallest id with the same shingles) and
    `component_id` (the smallest id in its connected component). `links` has pairs of set ids, `one` and `other`,
    with their `similarity`. It holds enough pairs to connect every cluster, not necessarily all similar pairs.
    """

    members: DataFrame
    links: DataFrame


def find_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 1 << 20,
    chunk_bytes: int = CHUNK_BYTES,
) -> NearDuplicates:
    """Link documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    ASCII letters are lowercased, and shingles are compared by 64-bit hash. A text shorter than `width` words is a
    single shingle. Null texts and texts without words have no shingles and are never linked, nor are rows with a
    null id. Every input row produces a row in `members`; rows that share an id form one node with the union of
    their links. Each text must fit in memory.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    with workspace(documents.sparkSession) as persist_result:
        chunks = Chunks.deal(
            documents.select(F.col("doc_id").cast("bigint"), "text"), chunk_bytes
        )
        profiled = CountMinSketch().estimate(
            chunks,
            lambda chunk: shingles.build_shingle_sets(chunk["text"], width)[0],
            lambda chunk, estimate: shingles.profile_shingle_sets(
                chunk, estimate, width, min_similarity
            ),
            shingles.PROFILE_SCHEMA,
        )
        stored_profiles = materialize(profiled)
        # Deduplicate identical sets before the join, keeping the stored row that sorts first.
        row_key = F.struct(
            "doc_id",
            F.xxhash64("_metadata.file_name", "_metadata.row_index").alias("set"),
        )
        profiles = stored_profiles.select("*", row_key.alias("row"))
        matchable = profiles.filter(F.isnotnull("digest"))
        canonical_rows = materialize(
            matchable.groupBy("digest").agg(F.min("row").alias("first"))
        )
        with_canonical = lookup_join(
            profiles.select("doc_id", "size", "digest"), canonical_rows, "digest"
        )
        doc_set_ids = materialize(
            with_canonical.select(
                "doc_id", "size", F.coalesce("first.doc_id", "doc_id").alias("set_id")
            )
        )

        sets = matchable.select("row.set", *stored_profiles.columns)
        links = _similarity_join(
            sets, canonical_rows.select("first.set"), min_similarity, block_shingles
        )
        edges = links.select("one", "other").union(
            doc_set_ids.select("doc_id", "set_id")
        )
        members = _with_component(doc_set_ids, edges).withColumnRenamed(
            "size", "n_shingles"
        )
        return NearDuplicates(persist_result(members), persist_result(links))


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows whose id is null or the smallest in its cluster, leaving their contents unchanged."""
    members = find_near_duplicates(documents, width, threshold).members
    duplicate_ids = materialize(
        members.filter("doc_id != component_id").select("doc_id")
    )
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    return lookup_join(rows, duplicate_ids, "doc_id", "anti").select("row.*")


def _similarity_join(
    sets: DataFrame, distinct_keys: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Return links among the sets in `distinct_keys` that yield the same components as all similar pairs would."""
    signatures = materialize(sets.drop("shingles", "digest").join(distinct_keys, "set"))
    with_representative = materialize(
        lookup_join(
            signatures.select("set", "doc_id", "size", "group"),
            _assign_representatives(signatures, threshold),
            "group",
        )
    )

    blocks = materialize(
        _assign_blocks(with_representative, ["family"], block_shingles)
    )
    is_representative = F.col("set") == F.col("family")
    block_indices = F.when(
        is_representative, F.sequence(F.lit(0), F.col("parts") - 1)
    ).otherwise(F.array("part"))
    block_members = blocks.filter("peers > 1").withColumn(
        "part", F.explode(block_indices)
    )
    links = _verify_candidates(
        sets,
        block_members.select(
            "set", *_tile_columns(_block_id(["family"]), _block_id(["family"]))
        ),
        threshold,
    )

    components = _with_component(
        blocks.select("set", "doc_id", "family", _block_id(["family"]).alias("home")),
        links,
    )
    candidates = materialize(
        _filter_candidate_postings(
            signatures.drop("doc_id").join(components, "set"), threshold
        )
    )
    if candidates.isEmpty():
        return links
    return links.union(
        _verify_candidates(sets, _assign_tiles(candidates, block_shingles), threshold)
    )


def _build_postings(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per prefix `token`, with the maximum size (`reach`) of a similar set that first overlaps there."""
    remaining = F.col("size") - F.col("private") - F.col("position")
    max_match_size = F.call_function(
        "div",
        remaining * (threshold.numerator + threshold.denominator),
        F.lit(threshold.numerator),
    ) - F.col("size")
    postings = signatures.select("*", F.posexplode("prefix").alias("position", "token"))
    return postings.withColumn("reach", max_match_size).drop(
        "prefix", "position", "private"
    )


def _passes_candidate_filters(size_col: str, max_match_size_col: str) -> Column:
    """Check the length and positional filters against another posting, or the loosest bounds of several."""
    return (F.col(size_col) <= F.col("reach")) & (
        F.col("size") <= F.col(max_match_size_col)
    )


def _assign_representatives(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Find each group's representative set in two hops, each to the most typical group that passes the filters."""
    groups = signatures.groupBy("group").agg(
        F.max(F.struct("typicality", "set")).alias("best"),
        *[F.first(name).alias(name) for name in ("size", "private", "prefix")],
    )
    postings = _build_postings(materialize(groups), threshold)
    top_postings = postings.groupBy("token").agg(
        F.max(F.struct("best", "group", "size", "reach")).alias("leader")
    )
    current_group = F.struct("best", "group")
    candidate_group = F.when(
        _passes_candidate_filters("leader.size", "leader.reach"),
        F.struct("leader.best", "leader.group"),
    )
    best_group = F.max(candidate_group.otherwise(current_group)).alias("to")
    first_hop = materialize(
        lookup_join(postings, top_postings, "token").groupBy("group").agg(best_group)
    )
    second_hop = first_hop.select(
        F.col("group").alias("via"), F.col("to.best.set").alias("family")
    )
    return lookup_join(
        first_hop.select("group", F.col("to.group").alias("via")), second_hop, "via"
    ).drop("via")


def _assign_blocks(
    sets: DataFrame, keys: Sequence[str], block_shingles: int
) -> DataFrame:
    """Hash-partition the sets of each key into blocks of roughly `block_shingles` shingles."""
    num_blocks = F.least(F.ceil(F.sum("size") / block_shingles), F.count("*"))
    key_counts = sets.groupBy(*keys).agg(
        num_blocks.alias("parts"), F.count("*").alias("peers")
    )
    return lookup_join(sets, key_counts, keys).withColumn(
        "part", F.pmod(F.xxhash64("set"), "parts")
    )


def _block_id(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys, "part")


def _tile_columns(block: Column, other_block: Column) -> list[Column]:
    """Return the key of a tile (a block pair) and the side that `block` is on. A self-join uses side 0."""
    side = F.when(block < other_block, 1).when(block > other_block, -1).otherwise(0)
    return [
        F.least(block, other_block).alias("low"),
        F.greatest(block, other_block).alias("high"),
        side.alias("side"),
    ]


def _verify_candidates(
    sets: DataFrame, tile_assignments: DataFrame, threshold: Fraction
) -> DataFrame:
    tiled_sets = sets.drop("digest", "typicality").join(tile_assignments, "set")
    links = tiled_sets.groupBy("low", "high").applyInArrow(
        lambda tile: shingles.join(tile, threshold), shingles.LINK_SCHEMA
    )
    return materialize(links)


def _with_component(df: DataFrame, links: DataFrame) -> DataFrame:
    components = connected_components(links, "one", "other").toDF(
        "doc_id", "component_id"
    )
    return lookup_join(df, components, "doc_id").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def _filter_candidate_postings(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Return postings that may yield a new link, flagging those outside their token's largest cluster as `stray`."""
    postings = _build_postings(signatures, threshold).select(
        "token", "set", "size", "reach", "family", "home", "component_id"
    )
    cluster_stats = postings.groupBy("token", "component_id").agg(
        F.count("*").alias("sets"),
        F.min("home").alias("first_home"),
        F.max("home").alias("last_home"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    token_stats = cluster_stats.groupBy("token").agg(
        ((F.count("*") > 1) & (F.min("first_home") < F.max("last_home"))).alias(
            "is_contested"
        ),
        F.max(F.struct("sets", "component_id"))["component_id"].alias("largest"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    candidate_tokens = token_stats.filter("is_contested AND least_size <= most_reach")
    candidates = lookup_join(postings, candidate_tokens, "token", "inner").filter(
        _passes_candidate_filters("least_size", "most_reach")
    )
    outside_largest_cluster = F.col("component_id") != F.col("largest")
    return candidates.select(
        "token",
        "set",
        "size",
        "reach",
        "family",
        outside_largest_cluster.alias("stray"),
    )


def _assign_tiles(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each set a tile per block it may match. `stray` sets are blocked separately to limit the tile count."""
    sets = candidates.groupBy("set", "size", "family").agg(
        F.max("stray").alias("strays")
    )
    keys = ["family", "strays"]
    blocks = _assign_blocks(materialize(sets), keys, block_shingles).select(
        "set", _block_id(keys).alias("block")
    )
    block_postings = materialize(lookup_join(candidates.drop("family"), blocks, "set"))
    block_bounds = block_postings.groupBy(
        "token", F.col("stray").alias("wanted"), F.col("block").alias("other")
    ).agg(F.min("size").alias("least_size"), F.max("reach").alias("most_reach"))
    flags_to_match = F.when(F.col("stray"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    pairs = lookup_join(
        block_postings.withColumn("wanted", F.explode(flags_to_match)),
        block_bounds,
        ["token", "wanted"],
        "inner",
    )
    return (
        pairs.filter(_passes_candidate_filters("least_size", "most_reach"))
        .select("set", *_tile_columns(pairs.block, pairs.other))
        .distinct()
    )
