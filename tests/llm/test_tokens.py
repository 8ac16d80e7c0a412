"""Test encoding against the reference tokenizer, and round trips through the range coder and token files."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm import rangecoder
from tallyhouse.llm.jobs import VOCABULARY
from tallyhouse.llm.token_files import (
    CorruptBlockError,
    pack_block,
    read_token_files,
    unpack_block,
    write_token_files,
)
from tallyhouse.llm.tokenizer import Encoder, resolve_vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_words


@pytest.mark.parametrize("vocabulary", [VOCABULARY, "byte_bpe_50k.json"])
@pytest.mark.parametrize("cache_words", [20, 1 << 20])
def test_token_ids_match_reference_tokenizer(vocabulary, cache_words):
    rng = random.Random(1)
    fragments = [
        *"aAzJÉéÿßµ×İΣ漢😀1'.,!$-<|",
        *" " * 8,
        "\n",
        "\x1c",
        "\x85",
        " ",
        "̌",
        "'s",
        "The",
        "word",
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>", *map(chr, range(0xC0, 0x100, 7))]
    encoder = Encoder(vocabulary, 1, cache_words)
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(vocabulary))
    batches = [
        ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
        for _ in range(4)
    ]
    for texts in [[], [None], EDGE_CASE_TEXTS, *batches, batches[0]]:
        ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
        expected = [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
            for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected


@pytest.mark.parametrize("vocabulary", [1, 2, 49_408, 200_000])
@pytest.mark.parametrize(
    "count", [0, 1, rangecoder.IDS_PER_LANE, rangecoder.IDS_PER_LANE + 1, 300_001]
)
def test_range_coder_round_trip(vocabulary, count):
    rng = np.random.default_rng(count)
    uniform = rng.integers(vocabulary, size=count)
    skewed = -rng.zipf(1.3, count) % vocabulary
    for ids in (uniform, skewed, np.full(count, vocabulary - 1)):
        assert np.array_equal(
            rangecoder.decode(rangecoder.encode(ids, vocabulary), count, vocabulary),
            ids,
        )


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(1)
    transitions = rng.integers(256, size=(256, 256)).tolist()
    second_order = [0, 1]
    for noise in rng.integers(256 * 64, size=1_000_000).tolist():
        second_order.append(
            noise if noise < 256 else transitions[second_order[-2]][second_order[-1]]
        )

    def bits_per_token(ids):
        return 8 * len(rangecoder.encode(np.array(ids), 50_000)) / len(ids)

    assert 8 < bits_per_token(rng.integers(256, size=1_000_000)) < 8.5
    assert bits_per_token(np.tile(rng.permutation(251), 4000)) < 1
    assert bits_per_token(second_order) < 2


def test_detects_block_corruption_at_any_offset():
    block = pack_block(
        pa.array([5, None]), np.array([3, 1]), np.array([7, 8, 1, 1]), 100
    )
    assert [part.tolist() for part in unpack_block(block)] == [
        [5, None],
        [3, 1],
        [7, 8, 1, 1],
    ]
    # Simulate a truncation and a bit flip at each byte offset.
    for offset in range(len(block)):
        for corrupted in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                unpack_block(corrupted)


def test_token_files_round_trip_all_documents_in_order(spark, as_if_large, tmp_path):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(random_words(rng, 30_000)),
        *[" ".join(random_words(rng, rng.randrange(90))) for _ in range(100)],
    ]
    rows = list(zip(rng.sample(range(-(2**62), 2**62, 2**50), len(texts)), texts))
    rows += [rows[20], (None, "no id")]
    output_dir = str(tmp_path / "my tokens%20")
    write_token_files(
        make_documents(spark, rows), output_dir, Encoder(VOCABULARY, 1), block_ids=1000
    )

    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(VOCABULARY))
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    encoded_docs = [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for _, text in rows
    ]
    starts = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (row[0], start, len(ids), ids.tobytes())
        for row, start, ids in zip(rows, starts, encoded_docs)
    ]
    assert (
        sorted(read_token_files(spark, output_dir).collect(), key=lambda row: row.start)
        == expected
    )

    # Corrupt the first block; the other blocks must remain readable.
    first_file = min(tmp_path.glob("*/*.tok"))
    first_file.write_bytes(b"?" + first_file.read_bytes()[1:])
    assert (
        expected[-1]
        in read_token_files(spark, output_dir, F.col("start") > 0).collect()
    )
    with pytest.raises(PythonException, match=f"{first_file.name} at byte 0"):
        read_token_files(spark, output_dir).collect()
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents(spark, rows), output_dir, Encoder(VOCABULARY, 1)
        )


def test_empty_input(spark, tmp_path):
    write_token_files(
        make_documents(spark, []), str(tmp_path / "tokens"), Encoder(VOCABULARY, 1)
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).isEmpty()
