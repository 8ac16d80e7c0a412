"""Compare resent extracts with the loaded file of the same name, which they never overwrite."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.ingest.extracts import parse_typed_records
from tallyhouse.ingest.load import plan_load
from tallyhouse.ingest.validation import header_error, validate_records
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.sources.raw import RAW_TABLES, RawTable
from tallyhouse.sources.scratch import materialize


def compare_resent(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare the typed records of each skipped file with the loaded file of the same name (`loaded_path`).

    Identical records are matched one-to-one. Unmatched records count as `extra_records` if they are in the
    skipped file and `missing_records` if they are in the loaded file. The `verdict` is faulty, unknown (the
    name was loaded by an earlier run), same, partial (missing records only) or changed.
    """
    plan = plan_load(lines, ledger)
    loaded = plan.filter("status = 'loaded'")
    originals = loaded.select(
        "file_name",
        F.col("file_path").alias("loaded_path"),
        F.col("rows_loaded").alias("kept"),
    )
    skipped = plan.filter("status = 'skipped'").join(originals, "file_name", "left")
    validation_counts = (
        validate_records(lines, skipped.filter(header_error().isNull()))
        .groupBy("file_path")
        .agg(F.count("*").alias("sent"), F.count("reason").alias("faults"))
    )
    is_invalid = header_error().isNotNull() | (F.col("faults") > 0)
    skipped_with_counts = skipped.join(validation_counts, "file_path", "left").fillna(
        0, ["sent", "faults"]
    )
    resent = materialize(skipped_with_counts.withColumn("is_faulty", is_invalid))

    comparable = resent.filter("NOT is_faulty AND loaded_path IS NOT NULL")
    files = union_by_name([comparable, loaded.join(comparable, "file_name", "semi")])
    records = union_by_name(
        parse_typed_records(lines, files, table).select(
            "file_path", _serialize_record(table).alias("record")
        )
        for table in RAW_TABLES
    )
    record_counts = materialize(records.groupBy("file_path", "record").count())
    matches_per_file = (
        lookup_join(
            record_counts,
            comparable.select("file_path", "loaded_path"),
            "file_path",
            "inner",
        )
        .join(
            record_counts.toDF("loaded_path", "record", "loaded_count"),
            ["loaded_path", "record"],
        )
        .groupBy("file_path")
        .agg(F.sum(F.least("count", "loaded_count")).alias("pairs"))
    )

    match_count = F.when(
        ~F.col("is_faulty") & F.isnotnull("loaded_path"), F.coalesce("pairs", F.lit(0))
    )
    extra_count = F.col("sent") - match_count
    missing_count = F.col("kept") - match_count
    verdict = (
        F.when(F.col("is_faulty"), "faulty")
        .when(F.isnull("loaded_path"), "unknown")
        .when(extra_count > 0, "changed")
        .when(missing_count > 0, "partial")
        .otherwise("same")
    )
    return resent.join(matches_per_file, "file_path", "left").select(
        "file_path",
        "loaded_path",
        verdict.alias("verdict"),
        extra_count.alias("extra_records"),
        missing_count.alias("missing_records"),
    )


def _serialize_record(table: RawTable) -> Column:
    """Serialize a typed record to JSON. Adding zero normalizes -0.0 to 0.0."""
    values = [
        (F.col(name) + 0 if type_name == "double" else F.col(name)).alias(name)
        for name, type_name in table.types.items()
    ]
    return F.to_json(F.struct(*values))
