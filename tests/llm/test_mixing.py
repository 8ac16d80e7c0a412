"""Test source mixing against sequential Sainte-Lague apportionment of blocks."""

import random
from collections import Counter

import pytest

from tallyhouse.llm.mixing import cyclic_weights, mix_sources, named_weights
from tests.compare import to_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, words

BLOCK, SHARD = 10, 16


def compute_target_token_counts(sizes, weights, budget_ratio=1.5, max_epochs=2):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = budget_ratio * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def numbered_text(doc_id, length):
    return " " + "\n".join(f"{doc_id}:{i}" for i in range(length))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["hot"] * 5 + ["a", "B", "é", "null", None]
    rows = [
        (n, numbered_text(n, rng.randrange(1, 60)), rng.choice(sources))
        for n in range(200)
    ]
    rows += [(300 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (400, None, "silent")
    ]
    return [
        *rows,
        (500, numbered_text(500, 3000), "hot"),
        *rows[:3],
        (None, numbered_text(None, 9), None),
    ]


def mix_with_defaults(rows, seed=0):
    return mix_sources(rows, cyclic_weights([3, 1, 2]), 1.5, 2, BLOCK, SHARD, seed)


@pytest.fixture(scope="module")
def mixture(spark, rows):
    return mix_with_defaults(make_documents(spark, rows, "source"))


def test_source_totals_are_within_one_block_of_capped_targets(rows, mixture):
    sizes, sampled_counts = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_target_token_counts(
        sizes,
        {source: [3, 1, 2][rank % 3] for rank, source in enumerate(sorted_sources)},
    )
    usage = mixture.usage().collect()
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (doc_id, len(words(text))) for doc_id, text, _ in rows
    )
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.size * (row.target >= row.source_size) <= row.taken
        assert row.taken <= row.size * (1 + (row.target > row.source_size))
        sampled_counts[row.source] += row.taken
    assert dict(sampled_counts) == pytest.approx(targets, abs=BLOCK / 2)


def test_excerpts_contain_exactly_the_sampled_words(spark, rows, mixture):
    texts = {doc_id: text for doc_id, text, _ in rows}
    docs_df = make_documents(spark, rows, "source")
    excerpts_df = mixture.excerpts(docs_df)
    assert excerpts_df.columns == docs_df.columns
    spans = mixture.spans().collect()
    expected = Counter(
        word
        for span in spans
        for word in words(texts[span.doc_id])[span.start : span.end]
    )
    excerpts = excerpts_df.collect()
    assert Counter(word for row in excerpts for word in words(row.text)) == expected
    for row in excerpts:
        full_text = texts[row.doc_id]
        assert (
            row.text == full_text
            if words(row.text) == words(full_text)
            else row.text in full_text
        )


def test_same_seed_gives_same_spans_regardless_of_partitioning(
    spark, as_if_large, rows, mixture
):
    repartitioned_df = make_documents(spark, rows[::-1], "source").repartition(5)
    assert to_multiset(mix_with_defaults(repartitioned_df).spans()) == to_multiset(
        mixture.spans()
    )


def test_shard_quotas_match_sainte_lague_apportionment(spark):
    weights = {"a": 53, "b": 24, "c": 24, "d": 1, "e": 0}
    docs_df = make_documents(
        spark, [(n, numbered_text(n, 100), "abcde"[n % 5]) for n in range(50)], "source"
    )
    mixtures = [
        mix_sources(docs_df, named_weights(weights), 0.2, 1, BLOCK, SHARD, seed)
        for seed in (1, 2)
    ]
    block_counts, quotas = Counter(), Counter()
    for block_index in range(mixtures[0].seats.count()):
        selected_source = max(
            weights, key=lambda source: weights[source] / (2 * block_counts[source] + 1)
        )
        block_counts[selected_source] += 1
        quotas[block_index // SHARD, selected_source] += 1
    assert block_counts == {"a": 52, "b": 24, "c": 24, "d": 1}
    for mixture in mixtures:
        assert {
            (shard, source): blocks
            for shard, source, blocks in mixture.quotas().collect()
        } == quotas
    assert to_multiset(mixtures[0].spans()) != to_multiset(mixtures[1].spans())


@pytest.mark.parametrize("wordless", [[], [(1, None, None), (2, " ", "a")]])
def test_empty_or_blank_input_has_zero_usage(spark, wordless):
    usage_df = mix_with_defaults(make_documents(spark, wordless, "source")).usage()
    assert to_multiset(usage_df.drop("source")) == Counter(
        (doc_id, 0, 0, 0.0, 0) for doc_id, _, _ in wordless
    )
