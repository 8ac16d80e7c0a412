"""Per-chunk and per-tile shingle operations for the grouped prefix-filter similarity join."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tallyhouse.llm.countmin import Estimator
from tallyhouse.llm.tasks import (
    lengths_to_offsets,
    from_blobs,
    concat_ranges,
    to_contiguous_array,
)
from tallyhouse.llm.words import TokenizedTexts, window_hashes

PROFILE_SCHEMA = (
    "doc_id bigint, size bigint, digest binary, group binary, private bigint, prefix array<bigint>, "
    "typicality double, shingles binary"
)
LINK_SCHEMA = "one bigint, other bigint, similarity double"

_PROFILE_TYPE = pa.struct(
    {
        "digest": pa.binary(),
        "group": pa.binary(),
        "private": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "typicality": pa.float64(),
        "shingles": pa.binary(),
    }
)
_LINK_TYPE = pa.struct(
    {"one": pa.int64(), "other": pa.int64(), "similarity": pa.float64()}
)


def build_shingle_sets(
    texts: pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, plus per-text offsets."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, shingle_size)
    shingle_sets = []
    for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        if end - start >= shingle_size:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_size + 1])
            shingle_sets.append(
                sorted_hashes[
                    np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
                ]
            )
        else:
            shingle_sets.append(
                np.array(
                    [xxh3_64_intdigest(word_hashes[start:end])] if end > start else [],
                    np.uint64,
                )
            )
    return np.concatenate(shingle_sets), lengths_to_offsets(
        [len(shingle_set) for shingle_set in shingle_sets]
    )


def profile_shingle_sets(
    chunk: pa.Table, estimate: Estimator, shingle_size: int, threshold: Fraction
) -> pa.Table:
    """Return each document's shingle set `size` and, for match candidates, the other `PROFILE_SCHEMA` fields.

    A shingle with an estimated count of 1 is guaranteed unique to its document. These sort first in the prefix,
    and only their count is stored, as `private`. Most prefixes contain nothing else, so those documents are pruned.
    """
    shingles, offsets = build_shingle_sets(chunk["text"], shingle_size)
    counts = estimate(shingles)
    sizes = np.diff(offsets)
    n_private = np.diff(lengths_to_offsets(counts == 1)[offsets])
    n_shared = (
        sizes + sizes * -threshold.numerator // threshold.denominator + 1 - n_private
    )
    profiles = [None] * len(chunk)
    for row in np.flatnonzero(
        (sizes > 0) & (n_shared > 0) & chunk["doc_id"].is_valid().to_numpy()
    ):
        doc_shingles = shingles[offsets[row] : offsets[row + 1]]
        frequencies = counts[offsets[row] : offsets[row + 1]]
        order = np.argsort(frequencies, kind="stable")
        prefix = doc_shingles[
            order[n_private[row] : n_private[row] + n_shared[row]]
        ].view(np.int64)
        group_key = xxh3_128_digest(np.append(prefix, sizes[row]))
        # Typicality is highest for the original among near-duplicates, which has no missing or extra shingles.
        median_freq = float(frequencies[order[len(order) // 2]])
        typicality = np.minimum(
            frequencies, median_freq * median_freq / frequencies
        ).sum() / math.sqrt(len(doc_shingles))
        profiles[row] = (
            xxh3_128_digest(doc_shingles),
            group_key,
            n_private[row],
            prefix,
            typicality,
            doc_shingles.tobytes(),
        )
    profile_columns = pa.array(profiles, _PROFILE_TYPE).flatten()
    return pa.table(
        [chunk["doc_id"], sizes, *profile_columns],
        ["doc_id", "size", *_PROFILE_TYPE.names],
    )


class _GroupIndex:
    """The groups of a tile, with an inverted index of their prefixes."""

    def __init__(self, tile: pa.Table, threshold: Fraction):
        self.of_set = (
            to_contiguous_array(tile["group"]).dictionary_encode().indices.to_numpy()
        )
        self._sets = np.argsort(self.of_set, kind="stable")
        self._set_bounds = lengths_to_offsets(np.bincount(self.of_set))
        groups = tile.select(["size", "private", "prefix"]).take(
            self._sets[self._set_bounds[:-1]]
        )
        self.count = len(groups)

        prefixes = to_contiguous_array(groups["prefix"])
        self._owner = prefixes.value_parent_indices().to_numpy()
        self._bounds = lengths_to_offsets(prefixes.value_lengths().to_numpy())
        self._size = groups["size"].to_numpy()[self._owner]
        position = (
            np.arange(len(self._owner))
            - self._bounds[self._owner]
            + groups["private"].to_numpy()[self._owner]
        )
        self._reach = (self._size - position) * (
            threshold.numerator + threshold.denominator
        ) // threshold.numerator - self._size
        self._token = prefixes.flatten().dictionary_encode().indices.to_numpy()
        self._by_token = np.argsort(self._token, kind="stable")
        self._list_lengths = np.bincount(self._token)
        self._list_starts = lengths_to_offsets(self._list_lengths)

    def partners(self, group: int) -> np.ndarray:
        """Return the groups up to and including `group` that pass the prefix, length and position filters with it."""
        entries = np.arange(self._bounds[group], self._bounds[group + 1])
        lengths = self._list_lengths[self._token[entries]]
        postings = self._by_token[
            concat_ranges(self._list_starts[self._token[entries]], lengths)
        ]
        size = self._size[entries[0]]
        max_match_size = np.repeat(self._reach[entries], lengths)
        passes_filters = (self._size[postings] <= max_match_size) & (
            size <= self._reach[postings]
        )
        candidates = np.unique(self._owner[postings[passes_filters]])
        return candidates[candidates <= group]

    def members(self, groups: np.ndarray) -> np.ndarray:
        starts = self._set_bounds[groups]
        return self._sets[concat_ranges(starts, self._set_bounds[groups + 1] - starts)]


def join(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a spanning forest of the pairs from opposite sides of a tile that meet the Jaccard `threshold`."""
    index = _GroupIndex(tile, threshold)
    hashes, offsets = from_blobs(tile["shingles"], np.uint64)
    shingle_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
    in_probe = np.zeros(shingle_ids.max() + 1, bool)
    doc_ids, sizes, sides = (
        tile[name].to_numpy() for name in ("doc_id", "size", "side")
    )
    components, edges = np.arange(len(tile)), []

    for group in range(index.count):
        candidates = index.members(index.partners(group))
        for probe in index.members(np.array([group])):
            is_earlier = (index.of_set[candidates] < group) | (candidates < probe)
            pending = candidates[is_earlier & (sides[candidates] == -sides[probe])]
            in_probe[shingle_ids[offsets[probe] : offsets[probe + 1]]] = True
            # One edge per connected component is enough, so verify candidates in batches that start small.
            batch_size = 4
            while len(pending := pending[components[pending] != components[probe]]):
                batch = pending[:batch_size]
                pending = pending[batch_size:]
                batch_size = 8 * batch_size
                hits = in_probe[
                    shingle_ids[concat_ranges(offsets[batch], sizes[batch])]
                ]
                intersection = np.add.reduceat(
                    hits, lengths_to_offsets(sizes[batch])[:-1], dtype=np.int64
                )
                union = sizes[probe] + sizes[batch] - intersection
                for i in np.flatnonzero(
                    intersection * threshold.denominator >= union * threshold.numerator
                ):
                    if components[batch[i]] != components[probe]:
                        components[components == components[probe]] = components[
                            batch[i]
                        ]
                        edges.append(
                            (
                                doc_ids[batch[i]],
                                doc_ids[probe],
                                intersection[i] / union[i],
                            )
                        )
            in_probe[shingle_ids[offsets[probe] : offsets[probe + 1]]] = False
    return pa.Table.from_struct_array(pa.array(edges, _LINK_TYPE))
