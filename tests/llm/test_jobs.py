"""Test the built-in jobs on the sample corpus against brute-force implementations of their operators."""

import base64
import hashlib
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import jobs
from tallyhouse.llm.__main__ import main
from tallyhouse.llm.tokenizer import resolve_vocabulary_path
from tests.compare import to_multiset, to_tuples
from tests.llm import test_jaccard, test_substrings


@pytest.fixture(scope="module")
def rows(small_dir):
    return sorted(
        to_tuples(
            pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
        )
    )


def encode_documents(rows, eos_id):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(jobs.VOCABULARY))
    return {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, eos_id], "<u4"
        )
        for doc_id, text in rows
    }


def test_repeated_passages(spark, small_dir, rows):
    expected = Counter(
        (
            doc_id,
            n_words,
            n_removed,
            hashlib.sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for doc_id, n_words, n_removed, *remaining_words in test_substrings.brute_force_deduplicate(
            rows, 20
        )
    )
    assert to_multiset(jobs.repeated_passages(spark, small_dir)) == expected


def test_near_duplicate_classes(spark, small_dir, rows):
    assert to_multiset(
        jobs.near_duplicate_classes(spark, small_dir).drop("set_id")
    ) == test_jaccard.reference_clusters(rows, 3, 0.9)


def test_packed_pieces(spark, small_dir, rows):
    ids_by_doc = encode_documents(rows, 2)
    sequence_lengths = Counter()
    for piece in jobs.packed_pieces(spark, small_dir).collect():
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        sequence_lengths[piece.sequence_id] += piece.length
    n_full, remainder = divmod(sum(map(len, ids_by_doc.values())), 4096)
    assert sequence_lengths == Counter(dict(enumerate([4096] * n_full + [remainder])))


def test_stored_tokens(spark, small_dir, rows):
    ids_by_doc = encode_documents(rows, 1)
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = Counter(
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    )
    assert to_multiset(jobs.stored_tokens(spark, small_dir)) == expected


def test_archived_pages_via_cli(spark, small_dir, tmp_path):
    main(
        [
            "archived_pages",
            small_dir,
            str(tmp_path / "listing"),
            "--folder",
            str(tmp_path / "archives"),
        ]
    )
    pages = to_tuples(
        pq.read_table(f"{small_dir}/pages.parquet", columns=["page_id", "html"])
    )
    digests = Counter(
        (page_id, base64.b32encode(hashlib.sha1(html.encode()).digest()).decode())
        for page_id, html in pages
    )
    assert (
        to_multiset(
            spark.read.parquet(str(tmp_path / "listing")).select(
                "page_id", "payload_digest"
            )
        )
        == digests
    )
    assert any(tmp_path.glob("archives/*.warc.zst"))
