"""Read a full extract with Spark's CSV source, from one file or a directory of part files that each have a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions.fields import null_if_token, split_fields

SURPLUS_FIELDS_COLUMN = "_has_surplus_fields"

_CORRUPT_RECORD_COLUMN = "_ragged_record"
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_UNCLOSED_QUOTE_PATTERN = rf'\A\uFEFF?+(?:(?:{_QUOTED_FIELD_PATTERN}"[^,]*+|[^",][^,]*+)?+,)*+{_QUOTED_FIELD_PATTERN}\z'


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV extract as untrimmed strings, lowercasing column names and converting null tokens to null.

    An extra column, `SURPLUS_FIELDS_COLUMN`, flags records with more fields than the header. A part file with a
    mismatched header fails the read rather than populating the wrong columns. Large files are split across
    tasks unless a quoted value contains a line break. An initial parallel scan checks for this and, if it finds
    one, enables `multiLine`, which reads each file in a single task.
    """
    line = F.col("value")
    multi_line = (
        not spark.read.text(path)
        .filter(line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN))
        .isEmpty()
    )
    options = {
        "header": True,
        "enforceSchema": False,
        "escape": '"',
        "multiLine": multi_line,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    header = spark.read.options(**options).csv(path).columns
    schema = StructType(
        [StructField(name, StringType()) for name in (*header, _CORRUPT_RECORD_COLUMN)]
    )
    positional_cols = [f"field_{position}" for position in range(len(header))]
    records = (
        spark.read.options(**options)
        .schema(schema)
        .csv(path)
        .toDF(*positional_cols, _CORRUPT_RECORD_COLUMN)
    )
    has_surplus_fields = F.array_size(
        split_fields(F.col(_CORRUPT_RECORD_COLUMN))
    ) > len(header)
    return records.select(
        *[
            null_if_token(F.col(column)).alias(name.lower())
            for column, name in zip(positional_cols, header)
        ],
        F.coalesce(has_surplus_fields, F.lit(False)).alias(SURPLUS_FIELDS_COLUMN),
    )
