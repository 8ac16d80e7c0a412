"""An adaptive, context-mixing range coder for one block of token ids.

The coder's probability distribution is a mixture of three models:

- order 0: the frequency of each id in the block so far;
- order 1: the id that usually follows the previous id;
- order 2: the id that usually follows the previous two.

Mixture weights are learned online, separately for each confidence state of the two higher orders. The model is
reset for every block, and the decoder replays the encoder's updates, so no model is stored. All arithmetic
is exact and platform-independent.

To vectorize with NumPy, a block is split into lanes of `IDS_PER_LANE` consecutive ids. Each lane has its own
coder state. All lanes advance in lockstep, one id per step, and update one shared model.
"""

from __future__ import annotations

from itertools import product

import numpy as np

IDS_PER_LANE = 250
MAX_VOCABULARY = 1 << 19

_FREQUENCY_BITS = 20
_WEIGHT_BITS = 10
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_PAIR_BITS = 18
_WORD = 1 << 32
# A lane emits at most one word per id, plus one for the final flush.
_LANE_WORDS = IDS_PER_LANE + 1

# A prediction is stored as 4 * id + confidence. A state packs both confidences and whether the predictions agree.
_STATES = 32


class _MixtureModel:
    """The mixture model shared by all lanes. An id's interval width is its order-0 frequency times `weight`,
    plus `bonus[k]` if it equals `guess[k]`, the prediction of order k + 1. Intervals are ordered by id.
    """

    def __init__(self, vocab_size: int, n_lanes: int):
        self.id_type = np.min_scalar_type(vocab_size - 1)
        self._counts = np.zeros(vocab_size, np.int64)
        self._steps = 0
        self._predictions = np.zeros(vocab_size + (1 << _PAIR_BITS), np.int32)
        self._contexts = np.zeros((2, n_lanes), np.intp)
        self._contexts[1] = vocab_size
        self._outcomes = np.tile([[8], [1], [1], [0]], _STATES)
        self._rescale()

    def predict(self) -> None:
        entries = self._predictions.take(self._contexts)
        self.guess, self._confidence = entries >> 2, entries & 3
        agree = (self.guess[0] == self.guess[1]).astype(np.int32)
        self._state = (
            self._confidence[0] << 3 | self._confidence[1] << 1 | agree
        ).astype(np.intp)
        misses, order1_hits, order2_hits, joint_hits = self._outcomes
        weights = (
            np.array([order1_hits, order2_hits + joint_hits])
            * ((1 << _WEIGHT_BITS) - 1)
            // (misses + order1_hits + order2_hits + joint_hits)
        )
        weights = weights.astype(np.int32).take(self._state, axis=1)
        self.weight = (1 << _WEIGHT_BITS) - weights[0] - weights[1]
        self.bonus = weights << _FREQUENCY_BITS

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of the coding interval for each lane's id."""
        bonus_below = _where_negative(self.guess - ids, self.bonus)
        bonus_at_id = _where_negative((self.guess ^ ids) - 1, self.bonus)
        indices = ids.astype(np.intp)
        start = (
            self._cumulative.take(indices) * self.weight
            + bonus_below[0]
            + bonus_below[1]
        )
        width = (
            self._frequency.take(indices) * self.weight
            + bonus_at_id[0]
            + bonus_at_id[1]
        )
        return start.astype(np.uint64), width.astype(np.uint64)

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each lane's target value."""
        if self._owners is None:
            self._owners = np.repeat(
                np.arange(len(self._counts), dtype=self.id_type), self._frequency
            )
        # Treat each bonus as the leading part of its id's interval. Subtracting the bonuses leaves only order 0.
        starts = self._cumulative.take(self.guess) * self.weight
        is_order2_lower = self.guess[1] < self.guess[0]
        starts[0] += is_order2_lower * self.bonus[1]
        starts[1] += ~is_order2_lower * self.bonus[0]
        bonus_below = np.minimum(np.maximum(targets - starts, 0), self.bonus)
        # Float64 division gives exact results at this magnitude and is faster than integer division.
        slots = ((targets - bonus_below[0] - bonus_below[1]) / self.weight).astype(
            np.intp
        )
        return self._owners.take(slots).astype(np.int32)

    def learn(self, ids: np.ndarray) -> None:
        hits = (self.guess == ids).astype(np.int32)
        outcomes = self._state + (hits[0] + 2 * hits[1]) * _STATES
        self._outcomes += np.bincount(outcomes, minlength=4 * _STATES).reshape(
            4, _STATES
        )

        # A hit increments confidence (capped at 3) and a miss decrements it. Below 0, the prediction is replaced.
        confidence = self._confidence + 2 * hits - 1
        predicted_ids = self.guess ^ _where_negative(confidence, self.guess ^ ids)
        confidence -= confidence >> 2
        # When several lanes share a context, the last write wins.
        self._predictions[self._contexts.ravel()] = (
            predicted_ids << 2 | confidence
        ).ravel()

        previous_ids = self._contexts[0].astype(np.uint32)
        pair_hashes = (
            previous_ids * np.uint32(0x2545F491) + ids.view(np.uint32)
        ) * np.uint32(0x9E3779B1)
        self._contexts[0] = ids
        self._contexts[1] = (pair_hashes >> (32 - _PAIR_BITS)) + np.uint32(
            len(self._counts)
        )

        np.add.at(self._counts, self._contexts[0], 1)
        self._steps += 1
        if self._steps & (self._steps - 1) == 0:
            self._rescale()

    def _rescale(self) -> None:
        """Normalize counts to frequencies of at least 1 per id. Called each time the total count doubles."""
        weights = 8 * self._counts + 1
        free_slots = (1 << _FREQUENCY_BITS) - len(weights)
        ends = np.cumsum(weights) * free_slots // weights.sum() + np.arange(
            1, len(weights) + 1
        )
        self._frequency = np.diff(ends, prepend=0).astype(np.int32)
        self._cumulative = ends.astype(np.int32) - self._frequency
        self._owners = None


def encode(ids: np.ndarray, vocab_size: int) -> bytes:
    """Compress ids below `vocab_size`. The output is each lane's count of 32-bit words, followed by the words."""
    if vocab_size > MAX_VOCABULARY:
        raise ValueError(f"a vocabulary has at most {MAX_VOCABULARY} ids")
    n_lanes, n_steps = _lane_shape(len(ids))
    padded = np.zeros(n_lanes * n_steps, ids.dtype)
    padded[: len(ids)] = ids
    model = _MixtureModel(vocab_size, n_lanes)
    low, range_size = np.zeros(n_lanes, np.uint64), np.full(
        n_lanes, (1 << 64) - 1, np.uint64
    )
    carry = np.zeros(n_lanes, bool)
    words = np.zeros((_LANE_WORDS, n_lanes), np.uint32)
    carries = np.zeros((_LANE_WORDS, n_lanes), bool)
    write_offsets = np.arange(n_lanes)

    def emit(lanes: np.ndarray) -> None:
        offsets = write_offsets[lanes]
        lane_low = low[lanes]
        words.put(offsets, lane_low >> 32)
        carries.put(offsets, carry[lanes])
        write_offsets[lanes], low[lanes], carry[lanes] = (
            offsets + n_lanes,
            lane_low << 32,
            False,
        )
        range_size[lanes] <<= 32

    for row in _tiled_transpose(padded.reshape(n_lanes, n_steps)):
        step_ids = row.astype(np.int32)
        model.predict()
        start, width = model.interval(step_ids)
        range_size >>= _TOTAL_BITS
        start *= range_size
        low += start
        carry |= low < start
        range_size *= width
        emit(np.flatnonzero(range_size < _WORD))
        model.learn(step_ids)

    # Rounding `low` up to a word boundary keeps it within the final range.
    low += _WORD - 1
    carry |= low < _WORD - 1
    emit(np.arange(n_lanes))
    pending_carries = np.flatnonzero(carries)
    while len(pending_carries):
        pending_carries -= n_lanes
        words.reshape(-1)[pending_carries] += 1
        pending_carries = pending_carries[words.take(pending_carries) == 0]
    lengths = write_offsets // max(n_lanes, 1)
    is_used = np.arange(lengths.max(initial=0)) < lengths[:, None]
    return (
        lengths.astype("<u2").tobytes()
        + words[: is_used.shape[1]].T[is_used].astype("<u4").tobytes()
    )


def decode(payload: bytes, count: int, vocab_size: int) -> np.ndarray:
    """Decompress `count` ids from a `payload` produced by `encode`."""
    n_lanes, n_steps = _lane_shape(count)
    lengths = np.frombuffer(payload, "<u2", n_lanes)
    is_used = np.arange(lengths.max(initial=0)) < lengths[:, None]
    words = np.zeros((is_used.shape[1] + 2, n_lanes), np.uint32)
    words[: is_used.shape[1]].T[is_used] = np.frombuffer(
        payload, "<u4", offset=2 * n_lanes
    )
    model = _MixtureModel(vocab_size, n_lanes)
    value = words[0].astype(np.uint64) << 32 | words[1]
    range_size = np.full(n_lanes, (1 << 64) - 1, np.uint64)
    read_offsets = np.arange(n_lanes) + 2 * n_lanes
    ids = np.empty((n_steps, n_lanes), model.id_type)
    for step in range(n_steps):
        model.predict()
        range_size >>= _TOTAL_BITS
        ids[step] = step_ids = model.find((value // range_size).astype(np.int32))
        start, width = model.interval(step_ids)
        value -= start * range_size
        range_size *= width
        refill_lanes = np.flatnonzero(range_size < _WORD)
        offsets = read_offsets[refill_lanes]
        value[refill_lanes] = value[refill_lanes] << 32 | words.take(offsets)
        read_offsets[refill_lanes] = offsets + n_lanes
        range_size[refill_lanes] <<= 32
        model.learn(step_ids)
    return _tiled_transpose(ids).ravel()[:count]


def _where_negative(selector: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Compute a branchless `where(selector < 0, values, 0)` for 32-bit integers, avoiding branch mispredictions."""
    return selector >> 31 & values


def _tiled_transpose(matrix: np.ndarray, tile_size: int = 256) -> np.ndarray:
    """Return a transposed copy, built in tiles that fit in the CPU cache."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for row, col in product(*[range(0, size, tile_size) for size in matrix.shape]):
        result[col : col + tile_size, row : row + tile_size] = matrix[
            row : row + tile_size, col : col + tile_size
        ].T
    return result


def _lane_shape(count: int) -> tuple[int, int]:
    return -(-count // IDS_PER_LANE), min(count, IDS_PER_LANE)
