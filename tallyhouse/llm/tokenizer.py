"""Encode text as token IDs using a Hugging Face `tokenizers` vocabulary file."""

from __future__ import annotations

import codecs
import json
import os
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit

from tallyhouse.llm.tasks import (
    lengths_to_offsets,
    ship_package,
    to_blobs,
    to_contiguous_array,
)

# Config of a lowercasing word tokenizer. With these settings, no token spans whitespace or combines letters
# with punctuation, so words can be encoded independently.
_WORD_CACHEABLE_CONFIG = {
    "truncation": None,
    "padding": None,
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
_PLAIN_WORD_PATTERN = f"^(?P<letters>{_LETTERS})(?P<marks>[!#$%&*,.:;?]*)$"
_WORDS_PER_CALL = 1000


def resolve_vocabulary_path(name: str) -> str:
    """Return a vocabulary path unchanged, or resolve a bare file name against TOKENIZER_DIR."""
    return (
        name
        if os.path.dirname(name)
        else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


class Encoder:
    """Encodes documents without special tokens and appends `end_id` to each.

    If the vocabulary supports word-level caching, each distinct word is encoded once and up to `cache_size` words
    are cached. Otherwise, texts are encoded whole. Both paths produce the same token IDs.
    """

    def __init__(self, vocabulary: str, end_id: int, cache_size: int = 1 << 20):
        with open(resolve_vocabulary_path(vocabulary), encoding="utf-8") as file:
            self._definition = file.read()
        config = json.loads(self._definition)
        self._is_wordwise = (
            _WORD_CACHEABLE_CONFIG.items() <= config.items()
            and config["model"].get("end_of_word_suffix") == "</w>"
            and all(
                re.fullmatch(r"<\|\S+", token["content"])
                for token in config["added_tokens"]
            )
        )
        self.end_id = end_id
        token_to_id = Tokenizer.from_str(self._definition).get_vocab()
        self.vocabulary_size = max(end_id, *token_to_id.values()) + 1
        self._ends_word = np.zeros(self.vocabulary_size, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in token_to_id.items()
                if token.endswith("</w>")
            ]
        ] = True
        self.dtype = np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")
        self._cache_words = cache_size
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def broadcast(self, spark: SparkSession) -> Broadcast[Encoder]:
        """Broadcast the encoder (a few megabytes) to the executors. Each worker reuses its cache across tasks."""
        ship_package(spark)
        return spark.sparkContext.broadcast(self)

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs and the offsets delimiting each text. Nulls are treated as empty."""
        texts = to_contiguous_array(texts).cast(pa.string()).fill_null("")
        if self._is_wordwise:
            words = pc.ascii_split_whitespace(texts)
            dict_encoded = words.values.dictionary_encode()
            ids_per_word = self._word_ids(dict_encoded.dictionary).take(
                dict_encoded.indices
            )
            _, offsets_buf, data_buf = ids_per_word.buffers()
            offsets = np.frombuffer(offsets_buf, np.int32)[
                words.offsets.to_numpy()
            ] // np.int64(self.dtype.itemsize)
            ids = np.frombuffer(data_buf, self.dtype, offsets[-1])
        else:
            encodings = (
                self._tokenizer.encode(text.as_py(), add_special_tokens=False)
                for text in texts
            )
            parts = [np.array(encoding.ids, self.dtype) for encoding in encodings]
            ids = np.concatenate([np.empty(0, self.dtype), *parts])
            offsets = lengths_to_offsets([len(part) for part in parts])
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _bare_model(self) -> Tokenizer:
        # Disable parallelism by default because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = CharDelimiterSplit(",")
        return tokenizer

    @cached_property
    def _byte_symbols(self) -> str:
        """Lookup table mapping the UTF-8 bytes of Latin-1 characters to the model's byte-level symbols."""
        latin1_chars = "".join(map(chr, range(256)))
        ((symbols, _),) = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str(latin1_chars)
        return latin1_chars.translate(dict(zip(latin1_chars.encode(), symbols)))

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return the token IDs for each word. `Word`, `word` and `word,` share one cache entry."""
        parts = pc.extract_regex(words, _PLAIN_WORD_PATTERN)
        base_words = pc.coalesce(
            pc.utf8_lower(pc.struct_field(parts, "letters")), words
        )
        punctuation = pc.struct_field(parts, "marks").fill_null("").dictionary_encode()
        ids = self._look_up(pa.concat_arrays([base_words, punctuation.dictionary]))
        return pc.binary_join_element_wise(
            ids[: len(words)], ids[len(words) :].take(punctuation.indices), b""
        )

    def _look_up(self, keys: pa.Array) -> pa.Array:
        dict_encoded = keys.dictionary_encode()
        # Use the cache as the probe side of the hash lookup because it is the larger array.
        key_indices = (
            pc.index_in(self._known, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[key_indices[key_indices >= 0]] = np.flatnonzero(key_indices >= 0)
        miss_indices = np.flatnonzero(cache_indices < 0)
        uncached_keys = dict_encoded.dictionary.take(miss_indices)
        is_alpha = pc.match_substring_regex(uncached_keys, f"^{_LETTERS}$").to_numpy(
            zero_copy_only=False
        )
        key_chunks, ids = [self._known], [self._known_ids]
        for mask, encode in (
            (is_alpha, self._encode_letters),
            (~is_alpha, self._encode_words),
        ):
            words = uncached_keys.filter(mask)
            cache_indices[miss_indices[mask]] = sum(map(len, key_chunks)) + np.arange(
                len(words)
            )
            word_list = words.to_numpy(zero_copy_only=False).tolist()
            ids += [
                encode(word_list[i : i + _WORDS_PER_CALL])
                for i in range(0, len(word_list), _WORDS_PER_CALL)
            ]
            key_chunks.append(words)
        ids = pa.concat_arrays(ids)
        self._known = pa.concat_arrays(key_chunks)[: self._cache_words]
        self._known_ids = ids[: self._cache_words]
        return ids.take(cache_indices[dict_encoded.indices.to_numpy()])

    def _encode_letters(self, words: list[str]) -> pa.Array:
        """Encode lowercase alphabetic words, which need no normalization or regex splitting.

        Word boundaries are recovered from the end-of-word tokens.
        """
        symbols, _ = codecs.charmap_decode(
            ",".join(words).encode(), "strict", self._byte_symbols
        )
        ids = np.fromiter(
            self._bare_model.encode_batch_fast([symbols])[0].ids, self.dtype
        )
        return to_blobs(ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1))

    def _encode_words(self, words: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = lengths_to_offsets(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
        )
        return to_blobs(np.array(encoding.ids, self.dtype), offsets)
