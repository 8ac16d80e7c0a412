"""Predefined corpus jobs, each called as `job(spark, data_dir)` on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    jaccard,
    mixing,
    packing,
    quality,
    substrings,
    token_files,
    toxicity,
    warc,
)
from tallyhouse.llm.tokenizer import Encoder
from tallyhouse.llm.words import tokenize
from tallyhouse.sources.raw import table_path
from tallyhouse.sources.scratch import create_scratch_dir

VOCABULARY = "word_bpe_49k.json"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Flag the 20% of documents whose labels are held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the labels in `data_dir`, excluding the held-out set."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity(documents, labels.filter(~is_held_out()))


def build_default_mixture(documents: DataFrame) -> mixing.Mixture:
    """Plan a mixture 1.5 times the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs."""
    return mixing.mix_sources(
        documents, mixing.cyclic_weights([3, 1, 2]), volume=1.5, max_epochs=2
    )


def pack_with_defaults(documents: DataFrame) -> DataFrame:
    """Pack documents into 4096-token windows and return each segment with its token ids and their checksum."""
    segments = packing.pack_documents(
        documents, Encoder(VOCABULARY, end_id=2), window=4096
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its number of flagged clauses."""
    documents = read_table(spark, data_dir)
    return toxicity.score_toxicity(
        documents, train_toxicity_model(documents, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("clauses").alias("n_clauses"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the default mixture, with its source's size and target."""
    return build_default_mixture(read_table(spark, data_dir)).usage()


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, deduplicating payloads, and read them back. An invalid record raises an error."""
    folder = folder or f"{create_scratch_dir(spark, 'archives')}/pages"
    warc.write_archives(
        read_table(spark, data_dir, "pages"), folder, min_revisit_bytes=0
    )
    return warc.resolve_revisits(warc.read_archives(spark, folder)).select(
        F.when(F.isnull("error"), F.col("page_id"))
        .otherwise(F.raise_error(F.col("error")))
        .alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word windows that occur earlier, and return per-document word counts and a digest of what remains."""
    deduplicated = substrings.remove_repeated_passages(
        read_table(spark, data_dir).select("doc_id", "text"), window=20
    )
    digest = F.sha2(F.array_join(tokenize(), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using language profiles fitted on the whole corpus."""
    documents = read_table(spark, data_dir)
    return quality.evaluate_quality(documents, quality.fit_language_profiles(documents))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using three-word shingles and a Jaccard threshold of 0.9."""
    duplicates = jaccard.find_near_duplicates(
        read_table(spark, data_dir), width=3, threshold=0.9
    )
    return duplicates.members.select("doc_id", "n_shingles", "component_id", "set_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment after packing with the default settings."""
    return pack_with_defaults(read_table(spark, data_dir)).drop("ids")


def stored_tokens(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all documents to compressed token files, read them back, and return token counts and checksums."""
    folder = folder or f"{create_scratch_dir(spark, 'tokens')}/documents"
    token_files.write_token_files(
        read_table(spark, data_dir), folder, Encoder(VOCABULARY, end_id=1)
    )
    stored = token_files.read_token_files(spark, folder)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
