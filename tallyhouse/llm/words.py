"""Split text into words on ASCII whitespace, using Spark expressions or in-memory arrays within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.tasks import lengths_to_offsets, concat_ranges, to_contiguous_array

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_or_empty(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def tokenize(text: Column | str = "text") -> Column:
    """Split text into an ordered array of words. Null input returns an empty array."""
    # Splitting on a single literal character is several times faster than regex matching.
    normalized = text_or_empty(text)
    for char in "\t\n\v\f\r":
        normalized = F.replace(normalized, F.lit(char), F.lit(" "))
    return F.array_remove(F.split(normalized, " "), "")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every input bit affects both halves of the output."""
    values = (values ^ (values >> 32)) * _HASH_MULTIPLIER
    return values ^ (values >> 29)


class TokenizedTexts:
    """A batch of texts as a flat word array. The words of text i are `values[bounds[i]:bounds[i + 1]]`."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        tokens = pc.ascii_split_whitespace(to_contiguous_array(texts).fill_null(""))
        # Leading or trailing whitespace produces an empty token.
        is_word = pc.greater(pc.binary_length(tokens.values), 0)
        self.values = tokens.values.filter(is_word)
        self.bounds = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
            tokens.offsets.to_numpy()
        ]
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.values.dictionary_encode()
        distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))[
            encoded.indices.to_numpy()
        ]

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every sliding window of `window_size` words that fits within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - window_size + 1, 0)
        )


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of `window_size` hashes by combining windows of doubling size."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = mix64(hashes[:-step] * _HASH_MULTIPLIER + hashes[step:])
        current_size += step
    return hashes
