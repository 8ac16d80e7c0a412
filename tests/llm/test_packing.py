"""Test sequence packing against a sequential deficit round-robin scheduler."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.jobs import VOCABULARY
from tallyhouse.llm.mixing import named_weights
from tallyhouse.llm.packing import assemble_sequences, pack_documents
from tallyhouse.llm.tokenizer import Encoder, resolve_vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_words

WINDOW, END = 256, 2


@pytest.fixture(scope="module")
def encoder():
    return Encoder(VOCABULARY, END)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(random_words(rng, 2000)),
        *[" ".join(random_words(rng, rng.randrange(40))) for _ in range(150)],
    ]
    rows = [
        (n, text, rng.choice(["a", "hot", "hot", "hot", None]))
        for n, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[20],
        rows[20],
        (None, "no id", "a"),
        (900, "a tiny source", "tiny"),
    ]


@pytest.fixture(scope="module")
def ids_of(rows):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(VOCABULARY))
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        for doc_id, text, _ in rows
    }


def validate_and_get_token_sources(pieces, rows, ids_by_doc):
    """Assert that every input token is packed exactly once, and return each token's source in packed order."""
    token_sources, coverage = [], Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert divmod(len(token_sources), WINDOW) == (piece.sequence_id, piece.offset)
        assert piece.offset + piece.length <= WINDOW
        token_ids = ids_by_doc[piece.doc_id]
        assert (
            np.frombuffer(piece.ids, "<u4").tolist()
            == token_ids[piece.start : piece.start + piece.length]
            != []
        )
        assert piece.doc_tokens == len(token_ids)
        coverage.update((piece.doc_id, piece.start + i) for i in range(piece.length))
        token_sources += [piece.source] * piece.length
    assert coverage == Counter(
        (doc_id, i) for doc_id, _, _ in rows for i in range(len(ids_by_doc[doc_id]))
    )
    return token_sources


def test_token_order_matches_sequential_deficit_round_robin(
    spark, as_if_large, encoder, rows, ids_of
):
    weights = {"a": 37, "hot": 70, "tiny": 1, None: 20}
    granularity = 8
    pieces_df = pack_documents(
        make_documents(spark, rows, "source"),
        encoder,
        WINDOW,
        granularity,
        named_weights(weights),
    )
    pending_tokens = Counter()
    deficits = defaultdict(Fraction)
    expected = []
    for doc_id, _, source in rows:
        pending_tokens[source] += len(ids_of[doc_id])
    while pending_tokens.total():
        for source, weight in weights.items():
            deficits[source] += Fraction(WINDOW * weight, sum(weights.values()))
            n_emitted = min(
                deficits[source] // granularity * granularity, pending_tokens[source]
            )
            deficits[source] -= n_emitted
            pending_tokens[source] -= n_emitted
            expected += [source] * n_emitted
    assert validate_and_get_token_sources(pieces_df.collect(), rows, ids_of) == expected


def test_sequences_preserve_corpus_source_proportions(spark, encoder, rows, ids_of):
    pieces_df = pack_documents(
        make_documents(spark, rows, "source"), encoder, WINDOW, grain=1
    )
    token_sources = validate_and_get_token_sources(pieces_df.collect(), rows, ids_of)
    for start in range(0, len(token_sources) - 2 * WINDOW, WINDOW):
        window_counts = Counter(token_sources[start : start + WINDOW])
        assert all(
            abs(window_counts[source] - count * WINDOW / len(token_sources)) < 5
            for source, count in Counter(token_sources).items()
        )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def make_piece(sequence_id, offset, *ids):
        return sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes()

    pieces = [
        make_piece(0, 2, 70_000),
        make_piece(0, 0, 5, 6),
        make_piece(1, 0, 1, 2, 3, 4),
    ]
    pieces_df = spark.createDataFrame(
        pieces, "sequence_id bigint, offset bigint, length bigint, ids binary"
    )
    sequences = (
        assemble_sequences(pieces_df, window=8, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    assert [
        (np.frombuffer(row.ids, "<u4").tolist(), row.length, row.offsets)
        for row in sequences
    ] == [
        ([5, 6, 70_000, 9, 9, 9, 9, 9], 3, [0, 2]),
        ([1, 2, 3, 4], 4, [0]),
    ]


def test_handles_empty_input_and_rejects_missing_weights(spark, encoder):
    assert pack_documents(make_documents(spark, [], "source"), encoder).isEmpty()
    with pytest.raises(ValueError, match="positive weight"):
        pack_documents(
            make_documents(spark, [(1, "x", "a")], "source"),
            encoder,
            weighting=named_weights({}),
        )
