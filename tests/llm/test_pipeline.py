"""End-to-end pipeline tests with injected test cases. All texts, including the abusive ones, are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, random_words, words
from tests.samples import build_arrow_table


def run_stages(spark, monkeypatch, data_dir, texts):
    """Run the pipeline and return the input rows of each stage after the first, followed by the final output rows."""
    rows = [
        (n, text, None, ["a", "b", None][n % 3], None, "extra")
        for n, text in enumerate(texts)
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"
    pq.write_table(
        build_arrow_table(rows + rows[10:11], schema), data_dir / "documents.parquet"
    )
    pq.write_table(
        build_arrow_table([], "doc_id bigint, toxic int"), data_dir / "labels.parquet"
    )
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs_df, sf_dir: stage_inputs.append(
            docs_df.collect()
        ) or stage(spark, docs_df, sf_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces = corpus_pipeline.run(spark, str(data_dir)).collect()
    return *stage_inputs[1:], pieces


def test_each_stage_transforms_previous_stage_output(spark, monkeypatch, tmp_path):
    rng = random.Random(1)
    texts = [" ".join(random_words(rng, 300)) for _ in range(60)]
    texts[1] += ". You are an idiot."
    texts[3], texts[4] = texts[2], f"{texts[2]} and more"
    original_text = texts[6]
    texts[6] = " ".join(words(texts[5])[:60]) + f"\n{original_text}"
    non_toxic, deduplicated, trimmed, mixed, pieces = run_stages(
        spark, monkeypatch, tmp_path, texts + EDGE_CASE_TEXTS
    )

    all_ids = set(range(len(texts + EDGE_CASE_TEXTS)))
    assert {row.doc_id for row in non_toxic} == all_ids - {1}
    assert {row.doc_id for row in deduplicated} == all_ids - {1, 3, 4}
    expected = {
        n: original_text if n == 6 else (texts + EDGE_CASE_TEXTS)[n]
        for n in all_ids - {1, 3, 4}
    }
    assert Counter((row.doc_id, row.text) for row in trimmed) == Counter(
        expected.items()
    )
    for rows in (non_toxic, deduplicated, trimmed, mixed):
        assert tuple(rows[0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS

    n_input_words, n_sampled_words = (
        sum(len(words(row.text)) for row in rows) for rows in (trimmed, mixed)
    )
    assert abs(n_sampled_words - 1.5 * n_input_words) < 800
    assert all(
        row.text in expected[row.doc_id] and row.n_chars == len(row.text)
        for row in mixed
    )
    first_pieces = [piece for piece in pieces if piece.start == 0]
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        row.doc_id for row in mixed
    )
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in first_pieces
    )


def test_empty_input(spark, monkeypatch, tmp_path):
    assert run_stages(spark, monkeypatch, tmp_path, []) == ([], [], [], [], [])
