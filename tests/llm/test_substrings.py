"""Test substring deduplication against a brute-force scan of all sliding windows."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.countmin import Chunks, CountMinSketch
from tallyhouse.llm.substrings import remove_repeated_passages
from tallyhouse.llm.words import TokenizedTexts
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    words,
)


def brute_force_deduplicate(rows, window):
    seen, results = set(), []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0], (row[1] or "").encode())
    ):
        tokens, removed = words(text), set()
        for start in range(len(tokens) - window + 1):
            passage = tuple(tokens[start : start + window])
            if passage in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        results.append(
            (
                doc_id,
                len(tokens),
                len(removed),
                *[word for i, word in enumerate(tokens) if i not in removed],
            )
        )
    return Counter(results)


def collect_trimmed_results(trimmed_df):
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, *words(row.text))
        for row in trimmed_df.collect()
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    frequent_passage = random_words(rng, 30)
    texts = [*EDGE_CASE_TEXTS, "again " * 500, " ".join(random_words(rng, 50_000, 3))]
    for i in range(150):
        tokens = random_words(
            rng, rng.randrange(60), 4 if i % 5 == 0 else 5000
        ) + frequent_passage * (i % 3 == 0)
        texts.append(
            "".join(
                word + rng.choice([" ", "\n", " \t "])
                for word in tokens + random_words(rng, rng.randrange(3))
            )
        )
    texts += texts[-20:]
    doc_ids = rng.sample(range(-(2**62), 2**62, 2**50), len(texts))
    new_text = " ".join(random_words(rng, 40))
    return [
        *zip(doc_ids, texts),
        (7, new_text),
        (7, new_text),
        (7, f"a {new_text}"),
        (None, texts[-1]),
        (None, None),
    ]


@pytest.mark.parametrize(
    ("window", "sketch"),
    [(20, CountMinSketch()), (3, CountMinSketch(1, cells_per_item=0.01))],
)
def test_matches_brute_force_regardless_of_sketch_saturation(
    spark, as_if_large, rows, window, sketch
):
    trimmed_df = remove_repeated_passages(
        make_documents(spark, rows), window, sketch, chunk_bytes=20_000
    )
    assert collect_trimmed_results(trimmed_df) == brute_force_deduplicate(rows, window)


def test_preserves_remaining_text_and_extra_columns(spark):
    rows = [
        (1, " a  b\nc "),
        (2, "\tx a b c\n\ny\tz "),
        (3, "a b c"),
        (4, None),
        (5, " "),
    ]
    trimmed = (
        remove_repeated_passages(make_documents(spark, rows), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in trimmed] == [" a  b\nc ", "\tx y\tz ", "", None, " "]
    assert [row.n_removed for row in trimmed] == [0, 3, 3, 0, 0]
    assert {
        trimmed[0][name] for name in set(COLLIDING_COLUMNS) - {"n_words", "n_removed"}
    } == {"extra"}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, ""), (2, "short")]])
def test_empty_input_and_documents_shorter_than_window(spark, rows):
    assert collect_trimmed_results(
        remove_repeated_passages(make_documents(spark, rows))
    ) == brute_force_deduplicate(rows, 20)


def test_sketch_never_underestimates_and_rarely_overestimates(spark):
    rng = random.Random(2)
    rows = [(doc_id, " ".join(random_words(rng, 200, 50_000))) for doc_id in range(100)]

    def hash_words(chunk):
        return TokenizedTexts(chunk["text"]).hashes()

    def estimate_word_counts(chunk, estimate):
        return pa.table(
            {
                "word": TokenizedTexts(chunk["text"]).values,
                "estimate": estimate(hash_words(chunk)).astype(np.int64),
            }
        )

    chunks = Chunks.deal(
        make_documents(spark, rows).select("doc_id", "text"), chunk_bytes=20_000
    )
    estimates = dict(
        CountMinSketch()
        .estimate(
            chunks, hash_words, estimate_word_counts, "word string, estimate bigint"
        )
        .collect()
    )
    counts = Counter(word for _, text in rows for word in words(text))
    assert chunks.count > 5 and all(
        estimates[word] >= count for word, count in counts.items()
    )
    assert np.mean([estimates[word] > count for word, count in counts.items()]) < 0.03
