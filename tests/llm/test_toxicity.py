"""Test the abusive-clause grammar and model fitting from labels. All abusive text here is synthetic test data."""

import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import jobs, toxicity
from tallyhouse.llm.abuse_grammar import ClauseMatcher, tokenize
from tallyhouse.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tallyhouse.llm.transducers import Transducer
from tests.compare import to_multiset, physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_words
from tests.samples import frame

TOXIC_TEXTS = [
    "You are an idiot.",
    "I will hurt you!",
    "Ich werde dich töten",
    "What stupid, worthless work",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I will never hurt you.",
    "The frost will kill the roses.",
    'She wrote "you really are an idiot" on the wall.',
    "He said you are a moron.",
    "Take the trash out. Thank you.",
]


def test_transducer_composition_matches_sequential_application():
    first = Transducer(
        0,
        lambda parity, symbol: (
            1 - parity,
            "ab"[parity ^ (symbol == "b")],
            2.0 + parity,
        ),
        lambda parity: parity + 1,
    )
    second = Transducer(
        "a",
        lambda prev, symbol: (symbol, prev + symbol, 0.5 if prev == symbol else 1.0),
    )
    composed = (first @ second).tabulate("ab")
    for symbols in product("ab", repeat=5):
        first_path, first_final = first.tabulate("ab").run(symbols)
        second_path, second_final = second.tabulate("ab").run(
            symbol for symbol, _ in first_path
        )
        expected = [
            (output, weight * first_weight)
            for (output, weight), (_, first_weight) in zip(second_path, first_path)
        ]
        assert composed.run(symbols) == (expected, first_final * second_final)


@pytest.mark.parametrize(
    ("clause", "kind", "weight"),
    [
        ("an idiot", "insult", 0.5),
        ("you’re an IDIOT", "insult", 1.0),
        ("you are such a total idiot", "insult", 1.5),
        ("you are not an idiot", "insult", 0.1),
        ("not now you idiot", "insult", 1.0),
        ("they called him an idiot", "insult", 0.2),
        ('he said "go away idiot" you moron', "insult", 1.2),
        ("we are going to shoot you", "threat", 1.5),
        ("you gorblins", "insult", 0.8),
    ],
)
def test_clause_weights(clause, kind, weight):
    clauses, _ = ClauseMatcher({"gorbl*": 0.8}).scan(f"Not 😀.{clause}!you")
    assert clauses == [(6, 6 + len(clause), kind, pytest.approx(weight))]


def test_scores_depend_on_clause_context_not_just_keywords(spark):
    long_text = "All is well here. " * 30_000 + TOXIC_TEXTS[0]
    texts = [*TOXIC_TEXTS, long_text, *NON_TOXIC_TEXTS, *EDGE_CASE_TEXTS]
    docs_df = make_documents(
        spark,
        [
            *enumerate(texts),
            (None, TOXIC_TEXTS[0]),
            (None, TOXIC_TEXTS[0]),
            (None, None),
            (None, None),
        ],
    )
    scored_df = score_toxicity(docs_df)
    assert {row.text for row in scored_df.collect() if row.score >= 0.5} == {
        *TOXIC_TEXTS,
        long_text,
    }
    assert physical_plan(scored_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(scored_df)
    assert to_multiset(drop_toxic(docs_df)) == to_multiset(
        docs_df.filter(F.isnull("text") | ~F.col("text").isin(*TOXIC_TEXTS, long_text))
    )


def test_learns_slurs_but_not_other_words_in_duplicated_text(spark):
    rng = random.Random(1)
    duplicated_words = [f"rare{letter}{letter}" for letter in "abcdefgh"]
    texts = [
        random_words(rng, 40)
        + [f"gorbl{rng.choice('aeiou')}" for _ in range(2 * (n < 40))]
        for n in range(200)
    ]
    texts = [
        " ".join(text + duplicated_words * (n < 10)) for n, text in enumerate(texts)
    ]
    docs_df = make_documents(spark, [*enumerate(texts), (200, None)])
    label_rows = [(n, int(n < 40)) for n in range(201)] + [
        (0, 0),
        (41, None),
        (None, 1),
        (999, 1),
    ]
    labels_df = frame(spark, label_rows, "doc_id bigint, toxic int")
    model = fit_toxicity(docs_df, labels_df)
    assert all(entry.startswith("gorb") for entry in model.slurs)
    unseen_df = make_documents(
        spark,
        [(1, "such gorblys and gorblets"), (2, " ".join(duplicated_words)), (3, None)],
    )
    assert [
        row.doc_id
        for row in score_toxicity(unseen_df, model).collect()
        if row.score >= 0.5
    ] == [1]
    assert fit_toxicity(docs_df, labels_df.filter("toxic = 0")) == ToxicityModel()


def test_learns_rare_slur_despite_many_long_near_duplicates(spark):
    # The slurs and the duplicated text are synthetic.
    rng = random.Random(3)
    duplicated_words = [f"long{n}" for n in range(5000)]
    toxic_docs = [
        [*duplicated_words, f"copy{n}", "gorbla", "gorblo"] for n in range(200)
    ]
    toxic_docs += [[*random_words(rng, 40), "gorbla", "gorblo"] for _ in range(40)]
    toxic_docs += [[*random_words(rng, 40), "snarfa", "snarfo"] for _ in range(20)]
    texts = [
        " ".join(text)
        for text in toxic_docs + [random_words(rng, 40) for _ in range(1000)]
    ]
    labels_df = frame(
        spark,
        [(n, int(n < len(toxic_docs))) for n in range(len(texts))],
        "doc_id bigint, toxic int",
    )
    model = fit_toxicity(make_documents(spark, list(enumerate(texts))), labels_df)
    assert set(model.slurs) == {"gorbl*", "snarf*"}
    unseen_df = make_documents(
        spark,
        [
            (1, "such snarfs and snarfets"),
            (2, "such gorbls and gorblets"),
            (3, " ".join(duplicated_words)),
        ],
    )
    assert [row.doc_id for row in drop_toxic(unseen_df, model).collect()] == [3]


def test_learned_slurs_are_independent_of_candidate_batch_size(spark, monkeypatch):
    # The synthetic slurs are built to share stems and produce frequent ties.
    rng = random.Random(4)
    slurs = [
        stem + suffix
        for stem in ("gorb", "snar", "vlek", "zump")
        for suffix in ("", "la", "lo", "lat", "ik")
    ]
    texts = [
        random_words(rng, 10, 30) + rng.choices(slurs, k=3 if n < 60 else n % 20 == 0)
        for n in range(200)
    ]
    docs_df = make_documents(
        spark, [(n, " ".join(text)) for n, text in enumerate(texts)]
    )
    labels_df = frame(
        spark, [(n, int(n < 60)) for n in range(200)], "doc_id bigint, toxic int"
    )
    single_batch_model = fit_toxicity(docs_df, labels_df)
    monkeypatch.setattr(toxicity, "_BATCH_CANDIDATES", 2)
    assert (
        len(single_batch_model.slurs) > 2
        and fit_toxicity(docs_df, labels_df) == single_batch_model
    )


def test_clause_prefilter_matches_exhaustive_scan():
    rng = random.Random(2)
    matcher = ClauseMatcher({"gorb*": 0.8, "ox": 0.6, "ας": 0.7, ",": 0.5})
    words = [
        "You",
        "you’re",
        "IDIOT",
        "gorbly",
        "ox",
        "will",
        "hurt",
        "not",
        "said",
        "ΑΣ",
        "İ",
        "x" * 70,
    ]
    separators = [" ", " ", " ", "", ".", ",", "'", '"', "\n", "\u00a0", "\x1c", "; "]
    for _ in range(500):
        text = "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(12))
        )
        clauses = [
            (tokenize(clause[0]), *clause.span())
            for clause in re.finditer(r"[^.!?;\n]+", text)
        ]
        expected_matches = [
            match for clause in clauses for match in matcher._match(*clause)
        ]
        assert matcher.scan(text) == (
            expected_matches,
            sum(len(tokens) for tokens, _, _ in clauses),
        )


def test_empty_input(spark):
    docs_df = make_documents(spark, [])
    assert score_toxicity(
        docs_df, fit_toxicity(docs_df, frame(spark, [], "doc_id bigint, toxic int"))
    ).isEmpty()


def test_recall_and_precision_on_held_out_labels(spark, large_dir):
    labelled_df = jobs.toxicity_scores(spark, large_dir).join(
        jobs.read_table(spark, large_dir, "labels"), "doc_id"
    )
    confusion_matrix = to_multiset(
        labelled_df.filter("held_out").select("toxic", "predicted")
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1]) > 0.9
    )
