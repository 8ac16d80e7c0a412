"""Preprocessing pipeline that turns raw documents into packed training windows.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the corpus and its labels.
Its output is written as Parquet to the cluster's shared directory and read back by the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import jaccard, jobs, substrings, toxicity
from tallyhouse.sources.scratch import scratch_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with a toxicity score below 0.5. Null and empty texts always pass."""
    return toxicity.drop_toxic(
        docs.select(*DOCUMENT_COLUMNS), jobs.train_toxicity_model(docs, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity over five-word shingles, keeping the smallest id.

    Documents with no words are always kept.
    """
    return jaccard.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), width=5, threshold=0.8
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 20-word windows, keeping the first occurrence.

    Documents that lose all their words are dropped. Those that had no words to begin with are kept.
    """
    deduplicated_df = substrings.remove_repeated_passages(
        docs.select(*DOCUMENT_COLUMNS), window=20
    )
    return _with_char_count(
        deduplicated_df.filter("n_removed = 0 OR n_removed < n_words")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target by repeating, excerpting or dropping documents. Ids are preserved.

    Null counts as its own source, and documents with no words are dropped.
    """
    documents = docs.select(*DOCUMENT_COLUMNS)
    return _with_char_count(jobs.build_default_mixture(documents).excerpts(documents))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into windows that each preserve the mixture proportions."""
    return jobs.pack_with_defaults(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Extra columns are dropped; empty input gives empty output."""
    docs = jobs.read_table(spark, sf_dir)
    for _, stage in STAGES:
        with scratch_scope(spark) as materialize_output:
            docs = materialize_output(stage(spark, docs, sf_dir))
    return docs


def _with_char_count(documents: DataFrame) -> DataFrame:
    return documents.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )
