"""Read a landing directory as numbered text lines, in batch or streaming mode.

Large files are split across tasks. A source system may also deliver part files: a directory whose name ends
in `.csv` is one logical file, made up of its parts in name order, each with the same header. Files and multipart
directories must be moved into the landing directory atomically. Spark ignores names that start with `_` or `.`,
so use those prefixes for uploads in progress.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.fields import line_content
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

# With the default maxFileAge, a stream silently ignores files more than a week older than the newest one.
LANDING_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

_TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}


def list_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the physical `location` and logical `file_path` of each file in a landing directory."""
    uris = spark.read.options(**_TEXT_OPTIONS).text(landing_dir).inputFiles()
    location = _decode_uri(F.col("uri"))
    listing = spark.createDataFrame([(uri,) for uri in uris], "uri string")
    return listing.select(
        location.alias("location"), _file_path(location).alias("file_path")
    )


def read_landing(spark: SparkSession, locations: list[str]) -> DataFrame:
    """Read files or directories into one row per line: `file_path`, `line_no`, `line_text` and `arrived_at`."""
    escaped_paths = [
        re.sub(r"([*?\[\]{}\\])", r"\\\1", location) for location in locations
    ]
    return number_lines(
        _with_file_metadata(spark.read.options(**_TEXT_OPTIONS).text(escaped_paths))
    )


def stream_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream text lines from files as they arrive. Pass each micro-batch through `number_lines`."""
    return _with_file_metadata(
        spark.readStream.options(**_TEXT_OPTIONS | LANDING_STREAM_OPTIONS).text(
            landing_dir
        )
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Derive each line's number within its file from its position in its input split, without sorting the lines.

    `lines` must come directly from the scan, with no shuffle in between. It is materialized once, so
    validation and loading see the same content even if a source file is replaced in the meantime.
    """
    split_keys = ["location", "split_start"]
    indexed_lines = materialize(
        lines.withColumn("row_id", F.monotonically_increasing_id())
    )
    preceding_splits = (
        Window.partitionBy("file_path")
        .orderBy(*split_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lines_before = F.coalesce(F.sum("lines").over(preceding_splits), F.lit(0))
    offsets = (
        indexed_lines.groupBy("file_path", *split_keys)
        .agg(F.min("row_id").alias("first_row_id"), F.count("*").alias("lines"))
        .select(*split_keys, (lines_before + 1 - F.col("first_row_id")).alias("offset"))
    )
    line_no = F.col("row_id") + F.col("offset")
    with_offsets = lookup_join(
        _deduplicate_headers(indexed_lines), offsets, split_keys, "inner"
    )
    return with_offsets.select(
        "file_path", line_no.alias("line_no"), "line_text", "arrived_at"
    )


def _deduplicate_headers(indexed_lines: DataFrame) -> DataFrame:
    """Blank out repeated headers after a file's first part. Mismatched headers become null, marking them invalid."""
    content = line_content(F.col("line_text"))
    part_lines = indexed_lines.filter(
        F.col("location").rlike(r"\.csv/[^/]*\z") & (F.trim(content) != "")
    )
    if part_lines.isEmpty():
        return indexed_lines
    header_ids = part_lines.groupBy("location").agg(F.min("row_id").alias("row_id"))
    headers = lookup_join(
        part_lines, header_ids.select("row_id"), "row_id", "semi"
    ).withColumn("header", F.lower(content))
    file_window = Window.partitionBy("file_path").orderBy("location")
    duplicate_flags = headers.select(
        "row_id",
        (F.col("header") == F.lag("header").over(file_window)).alias("is_repeat"),
    )
    line_text = F.when(F.isnull("is_repeat"), F.col("line_text")).when(
        F.col("is_repeat"), ""
    )
    return lookup_join(
        indexed_lines, materialize(duplicate_flags), "row_id"
    ).withColumn("line_text", line_text)


def _with_file_metadata(lines: DataFrame) -> DataFrame:
    location = _decode_uri(F.col("_metadata.file_path"))
    return lines.select(
        _file_path(location).alias("file_path"),
        location.alias("location"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("arrived_at"),
    )


def _decode_uri(uri: Column) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _file_path(location: Column) -> Column:
    """Return the logical file path by stripping the scheme, host and any part file name."""
    return F.regexp_replace(
        location, r"\A[a-z0-9+.-]+:(?://[^/]*)?|(?<=\.csv)/[^/]*\z", ""
    )
