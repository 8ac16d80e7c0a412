"""Tests for the multiset hash: agreement with a Python reference implementation, and algebraic properties."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import fingerprints
from tallyhouse.llm.fingerprints import fingerprint
from tests.compare import to_multiset, physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from tests.samples import frame


def reference_fingerprint(text):
    lanes = np.zeros(128, int)
    for paragraph in filter(None, (text or "").split("\n")):
        lanes += [
            2 * int(digit, 16) - 15
            for digit in hashlib.sha512(paragraph.encode()).hexdigest()
        ]
    return "".join(f"{lane % 65536:04x}" for lane in lanes)


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_fingerprints_match_reference_implementation(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "same\n" * 9000, make_paragraphs(range(5000))]),
        (None, "x"),
        (None, "x"),
    ]
    result_df = fingerprints.with_fingerprint(make_documents(spark, rows))
    assert not re.search("Exchange|Python", physical_plan(result_df))
    assert to_multiset(result_df.select("doc_id", "fingerprint")) == Counter(
        (doc_id, reference_fingerprint(text)) for doc_id, text in rows
    )
    assert fingerprints.with_fingerprint(make_documents(spark, [])).isEmpty()


def test_fingerprint_is_order_independent_and_supports_incremental_updates(spark):
    def hash_text(text):
        return fingerprint(F.lit(text))

    updated = fingerprints.delete(
        fingerprints.add_fingerprints(hash_text("a\nb\nc"), hash_text("d\nd")),
        hash_text("b"),
    )
    row = (
        spark.range(1)
        .select(
            hash_text("a\nb\nc"),
            hash_text("c\n\na\nb\n"),
            hash_text("a\nb\nc\nc"),
            updated,
        )
        .first()
    )
    assert row[0] == row[1] != row[2]
    assert row[3] == reference_fingerprint("d\na\nc\nd")


def test_estimates_paragraph_jaccard_similarity(spark):
    pairs = [
        (
            shift,
            make_paragraphs(range(n, n + 12)),
            make_paragraphs(range(n + shift, n + shift + 12)),
        )
        for n in range(0, 1500, 30)
        for shift in (0, 4, 12)
    ]
    pairs_df = frame(
        spark,
        [*pairs, (-1, None, ""), (-2, "", "text")],
        "shift int, one string, other string",
    )
    means_df = pairs_df.groupBy("shift").agg(
        F.avg(fingerprints.estimate_jaccard(fingerprint("one"), fingerprint("other")))
    )
    assert dict(means_df.collect()) == {
        0: 1.0,
        4: pytest.approx(0.5, abs=0.03),
        12: pytest.approx(0, abs=0.04),
        -1: 1.0,
        -2: 0.0,
    }


def test_aggregated_fingerprint_matches_concatenated_texts(spark):
    rows = [(1, "a\nb", "x"), (2, "b", "x"), (3, None, "x"), (4, "c", None)]
    hashed_df = fingerprints.with_fingerprint(make_documents(spark, rows, "source"))
    aggregated_df = fingerprints.aggregate_fingerprints(hashed_df, "source")
    assert dict(aggregated_df.collect()) == {
        "x": reference_fingerprint("a\nb\nb"),
        None: reference_fingerprint("c"),
    }
    assert fingerprints.aggregate_fingerprints(hashed_df).collect() == [
        (reference_fingerprint("a\nb\nb\nc"),)
    ]
