"""Small corpora for the tests. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "  two\x0bwords\r\n",
    "no break here \x1c",
    "Ünï 😀 é İß",
    "\x00 #",
]

# Column names that the operators use internally, plus one that requires escaping.
COLLIDING_COLUMNS = (
    "chunk shard others row key size words clauses score n_words n_removed fingerprint ids start offset weight "
    "set group identity payload content count turns"
).split() + ["a.`b c"]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, length: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("extra").alias(name) for name in COLLIDING_COLUMNS])


def make_documents(
    spark: SparkSession, rows: Sequence[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame with `doc_id`, `text`, the string `extra_columns` and `COLLIDING_COLUMNS`."""
    schema = ", ".join(
        ["doc_id bigint", "text string", *[f"{name} string" for name in extra_columns]]
    )
    return with_colliding_columns(frame(spark, rows, schema))
