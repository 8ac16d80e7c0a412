"""Test the grouped prefix-filter join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tallyhouse.llm.jaccard import drop_near_duplicates, find_near_duplicates
from tests.compare import to_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_words, words


def shingle_set(text, width):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def reference_clusters(rows, width, threshold):
    shingle_sets = [(doc_id, shingle_set(text, width)) for doc_id, text in rows]
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    exact_threshold = Fraction(str(threshold))
    for (left_id, left), (right_id, right) in combinations(
        [doc for doc in shingle_sets if doc[0] is not None and doc[1]], 2
    ):
        overlap = len(left & right)
        if overlap and overlap >= exact_threshold * (len(left) + len(right) - overlap):
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return Counter(
        (doc_id, len(shingles), min(clusters[doc_id]))
        for doc_id, shingles in shingle_sets
    )


def make_near_duplicates(seed):
    """Generate clusters and chains of copies near the threshold, short texts that overlap by chance, and edge cases."""
    rng = random.Random(seed)

    def mutate(tokens, n_edits):
        tokens = list(tokens)
        for _ in range(n_edits):
            pos = rng.randrange(len(tokens))
            tokens[pos : pos + rng.randrange(2)] = random_words(
                rng, rng.randrange(2), 3
            )
        return tokens

    base, chain_doc, long_doc = (
        random_words(rng, 120),
        random_words(rng, 80),
        random_words(rng, 20_000),
    )
    texts = (
        [mutate(base, rng.randrange(9)) for _ in range(120)]
        + [base] * 20
        + [long_doc, mutate(long_doc, 9)]
    )
    texts += [chain_doc := mutate(chain_doc, 2) for _ in range(60)] + [
        base[:length] for length in range(60, 120, 7)
    ]
    texts += [random_words(rng, rng.randrange(1, 14), 2) for _ in range(100)] + [
        random_words(rng, 50) for _ in range(20)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "ÜNÏ",
        "ünï",
        *map(" ".join, texts),
    ]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    return [*rows, *rows[40:44], (None, " ".join(base))]


@pytest.mark.parametrize(
    ("width", "threshold", "block_shingles"),
    [(3, 0.9, 1 << 20), (3, 0.9, 600), (5, 0.8, 150), (2, 0.5, 2000)],
)
def test_clusters_match_brute_force_for_any_block_size(
    spark, configure, width, threshold, block_shingles
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1" if width == 5 else "10m")
    rows = make_near_duplicates(block_shingles)
    result = find_near_duplicates(
        make_documents(spark, rows),
        width,
        threshold,
        block_shingles,
        chunk_bytes=50_000,
    )
    assert to_multiset(
        result.members.select("doc_id", "n_shingles", "component_id")
    ) == reference_clusters(rows, width, threshold)

    shingles = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    for left_id, right_id, similarity in result.links.collect():
        assert (
            threshold
            <= similarity
            == len(shingles[left_id] & shingles[right_id])
            / len(shingles[left_id] | shingles[right_id])
        )
    assert all(
        shingles[row.doc_id] == shingles[row.set_id] for row in result.members.collect()
    )


def test_large_cluster_produces_about_one_edge_per_document(spark):
    base = random_words(random.Random(3), 300)
    rows = [
        (n, " ".join([*base[: n % 300], f"own{n}", *base[n % 300 + 1 :]]))
        for n in range(1500)
    ]
    result = find_near_duplicates(make_documents(spark, rows), block_shingles=30_000)
    assert to_multiset(result.members.select("component_id")) == Counter({(0,): 1500})
    assert result.links.count() < 2 * len(rows)


def test_keeps_one_unmodified_document_per_cluster(spark):
    text = " ".join(random_words(random.Random(4), 100))
    docs_df = make_documents(
        spark,
        [
            (3, text),
            (2, f"{text} more"),
            (5, text.upper()),
            (6, None),
            (7, None),
            (None, text),
        ],
    )
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        docs_df.filter("doc_id IS NULL OR doc_id NOT IN (3, 5)")
    )


def test_empty_input(spark):
    assert find_near_duplicates(make_documents(spark, [])).members.isEmpty()
