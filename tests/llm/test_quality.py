"""Test quality metrics against pure Python and filter decisions against labels. Low-quality samples are synthetic."""

import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.quality import evaluate_quality, fit_language_profiles
from tests.compare import to_multiset, physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, words

STOP_WORDS = {"en": ["the", "the", "of", "and"], "de": ["der", "der", "die", "für"]}
BASE_METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_metrics(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 2 * n_repeat_words > len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def count_character_classes(text):
    class_by_category = {"Ll": 1, "Lu": 2, "Nd": 3}
    class_ids = [
        (
            0
            if char in " \n"
            else (
                4
                if char in ".,"
                else class_by_category.get(unicodedata.category(char), 5)
            )
        )
        for char in text
    ]
    return np.bincount(class_ids, minlength=6)


def jensen_shannon_distance(counts, reference_probs):
    distributions = np.array([counts / np.sum(counts), reference_probs])
    return np.sqrt(
        sum(
            p * np.log2(p / m)
            for row in distributions
            for p, m in zip(row, distributions.mean(axis=0))
            if p
        )
        / 2
    )


def generate_text(rng, lang, length):
    def sample_word():
        return (
            rng.choice(STOP_WORDS[lang])
            if rng.random() < 0.4
            else "".join(rng.choices("abcdeü", k=6))
        )

    return " ".join(
        sample_word() if i % 15 else f"{sample_word().title()}." for i in range(length)
    )


def test_base_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "c ", "a\n", "\n", " \n", "\r\n", "#", "😀", "\t", "<|"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(200)]
    rows = [
        *enumerate(
            [*texts, *EDGE_CASE_TEXTS, "a a a a", generate_text(rng, "en", 100_000)]
        ),
        (None, "x"),
        (None, "x"),
    ]
    quality_df = evaluate_quality(
        make_documents(spark, [(*row, None) for row in rows], "lang"), []
    )
    assert to_multiset(quality_df.select(*BASE_METRIC_COLUMNS)) == Counter(
        compute_base_metrics(*row) for row in rows
    )
    assert quality_df.filter("kept = base_failed").isEmpty()


def test_profile_distances_and_filter_decisions(spark):
    rng = random.Random(2)
    clean = [
        (generate_text(rng, lang, rng.randrange(50, 900)), lang)
        for lang in ["en", "de"] * 40
    ]
    clean += [(generate_text(rng, "de", 500), None)]
    sample = words(generate_text(rng, "en", 300))
    low_quality = [
        " | ".join(sample),
        "$$$ ".join(sample),
        " ".join(sample).upper(),
        generate_text(rng, "de", 500),
    ]
    low_quality += [
        " ".join(word for word in sample if word not in STOP_WORDS["en"]),
        " ".join(map(str, range(200))),
        None,
        "the",
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(clean + [(text, "en") for text in low_quality])
    ]
    profiles = fit_language_profiles(
        make_documents(spark, rows, "lang"), common_words=3
    )
    en_profile = next(profile for profile in profiles if profile.lang == "en")
    en_texts = [text or "" for _, text, lang in rows if lang == "en"]
    counts = Counter(word for text in en_texts for word in words(text))
    assert len(profiles) == 2 and set(en_profile.common) == set(STOP_WORDS["en"])
    assert en_profile.words[:3] == pytest.approx(
        [counts[word] / counts.total() for word in en_profile.common]
    )
    assert en_profile.characters == pytest.approx(
        count_character_classes("".join(en_texts)) / len("".join(en_texts))
    )

    quality_df = evaluate_quality(
        make_documents(spark, [*rows, (-1, clean[0][0], "unseen")], "lang"), profiles
    )
    assert not re.search("Exchange|Python", physical_plan(quality_df))
    results = {row.doc_id: row for row in quality_df.collect()}
    assert {doc_id for doc_id, row in results.items() if row.kept} == set(
        range(-1, len(clean))
    )
    for doc_id, text, lang in rows:
        tokens, row = words(text), results[doc_id]
        if len(tokens) < 50:
            assert row.word_distance is row.character_distance is None
        elif lang == "en":
            common_counts = [tokens.count(word) for word in en_profile.common]
            assert row.word_distance == pytest.approx(
                jensen_shannon_distance(
                    [*common_counts, len(tokens) - sum(common_counts)], en_profile.words
                )
            )
            assert row.character_distance == pytest.approx(
                jensen_shannon_distance(
                    count_character_classes(text), en_profile.characters
                )
            )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_fits_separate_profiles_for_hundreds_of_languages(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    # Each synthetic language has its own common words, and the last one has the least text.
    rng = random.Random(3)
    texts = [generate_text(rng, "en", 200 if n < 299 else 150) for n in range(300)]
    rows = [
        (n, re.sub(r"\b(the|of|and)\b", rf"\g<1>{n}", text), f"lang{n}")
        for n, text in enumerate(texts)
    ]
    profiles = fit_language_profiles(
        make_documents(spark, rows, "lang"), common_words=3
    )
    rarest_lang_text = rows[-1][1]
    clean = [
        *rows,
        (300, rarest_lang_text, "unseen"),
        (None, rarest_lang_text, None),
        (None, rarest_lang_text, None),
    ]
    docs_df = make_documents(
        spark,
        [
            *clean,
            (301, rarest_lang_text, "lang0"),
            (302, None, None),
            (303, "", "lang0"),
        ],
        "lang",
    )
    results = evaluate_quality(docs_df, profiles).collect()
    assert Counter(row.doc_id for row in results if row.kept) == Counter(
        doc_id for doc_id, _, _ in clean
    )
    assert len(profiles) == 300
    assert Counter(results) == Counter(
        evaluate_quality(docs_df, list(profiles)).collect()
    )


def test_fits_fallback_profile_when_all_languages_are_null(spark):
    docs_df = make_documents(
        spark, [(1, generate_text(random.Random(4), "en", 100), None)], "lang"
    )
    assert [profile.lang for profile in fit_language_profiles(docs_df)] == [None]


def test_empty_input(spark):
    docs_df = make_documents(spark, [], "lang")
    assert evaluate_quality(docs_df, fit_language_profiles(docs_df)).isEmpty()


def test_filter_decisions_agree_with_labels(spark, medium_dir):
    labelled_df = jobs.document_quality(spark, medium_dir).join(
        jobs.read_table(spark, medium_dir, "labels"), "doc_id"
    )
    confusion_matrix = to_multiset(
        labelled_df.filter("NOT base_failed").select("quality", "kept")
    )
    assert confusion_matrix[1, False] < 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.25 * confusion_matrix[0, False]
