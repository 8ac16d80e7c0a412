"""Spark expressions for order-independent document fingerprints that support incremental paragraph updates.

Each paragraph is hashed to a wide vector, and a fingerprint is the lane-wise sum of those vectors modulo 2**16
(Bellare and Micciancio, 1997). It depends only on the multiset of paragraphs, so paragraphs can be inserted or
deleted by adding or subtracting their fingerprint, without reading the rest of the text.

A paragraph's lane values are small and zero-centred, so the sum is also a random projection, which
`estimate_jaccard` uses to estimate the similarity of two texts. This also means that fingerprints protect against
accidental collisions but not adversarial ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.words import text_or_empty

LANES = 128
MODULUS = 1 << 16

_LANE_DIGITS = 4
_LANES_PER_WORD = 8


def with_fingerprint(documents: DataFrame) -> DataFrame:
    """Add a `fingerprint` column computed from each document's full text. No shuffle is required."""
    return documents.withColumn("fingerprint", fingerprint("text"))


def fingerprint(text: Column | str, separator: str = "\n") -> Column:
    """Hash the multiset of non-empty paragraphs, split on the `separator` regex, to 512 hex digits.

    Duplicate paragraphs count once per occurrence. Null or empty text produces an all-zero fingerprint.
    """
    paragraphs = F.array_remove(F.split(text_or_empty(text), separator), "")
    hashes = F.transform(
        F.transform(paragraphs, lambda paragraph: F.sha2(paragraph, 512)), _digest_words
    )

    def add_paragraph(acc: Column, words: Column) -> Column:
        return F.transform(acc, lambda lane, index: lane + _lane(words, index))

    return F.aggregate(
        hashes, F.array_repeat(F.lit(0).cast("bigint"), LANES), add_paragraph, _to_hex
    )


def add_fingerprints(fingerprint: Column | str, added: Column | str) -> Column:
    """Return the fingerprint after inserting, at any position, the paragraphs whose fingerprint is `added`."""
    return _combine(fingerprint, added, lambda left, right: left + right)


def delete(fingerprint: Column | str, removed: Column | str) -> Column:
    """Return the fingerprint after deleting the paragraphs whose fingerprint is `removed`."""
    return _combine(fingerprint, removed, lambda left, right: left - right)


def estimate_jaccard(
    fingerprint_a: Column | str, fingerprint_b: Column | str
) -> Column:
    """Estimate the Jaccard similarity of two texts' paragraphs from their fingerprints.

    Returns exactly 1 for equal fingerprints. Otherwise, the standard error is about 0.05.
    """

    def accumulate(acc: Column, lanes: Column) -> Column:
        left, right = lanes[0], lanes[1]
        return F.array(acc[0] + left * right, acc[1] + left * left + right * right)

    def to_similarity(acc: Column) -> Column:
        return F.when(acc[1] == 0, 1.0).when(
            acc[1] > 0, F.greatest(acc[0], F.lit(0)) / (acc[1] - acc[0])
        )

    pairs = F.zip_with(
        _from_hex(fingerprint_a),
        _from_hex(fingerprint_b),
        lambda left, right: F.array(left, right),
    )
    return F.aggregate(
        pairs, F.array_repeat(F.lit(0).cast("bigint"), 2), accumulate, to_similarity
    )


def aggregate_fingerprints(df: DataFrame, *group_by: str) -> DataFrame:
    """Combine row fingerprints into one `fingerprint` of all paragraphs in each group, such as a source or shard.

    Lanes are partially aggregated before the shuffle, so groups can be arbitrarily large.
    """
    keys = F.struct(*group_by, F.lit(0).alias("_all")).alias("keys")
    lanes = df.select(
        keys, F.posexplode(_from_hex("fingerprint")).alias("number", "lane")
    )
    lane_sums = lanes.groupBy("keys", "number").agg(F.sum("lane").alias("lane"))
    vectors = lane_sums.groupBy("keys").agg(
        F.sort_array(F.collect_list(F.struct("number", "lane"))).alias("lanes")
    )
    return vectors.select(
        "keys.*", _to_hex(F.col("lanes.lane")).alias("fingerprint")
    ).drop("_all")


def _parse_hex_groups(hex_string: Column | str, width: int) -> Column:
    groups = F.regexp_extract_all(hex_string, F.lit(f".{{{width}}}"), 0)
    return F.transform(groups, lambda group: F.conv(group, 16, 10).cast("bigint"))


def _digest_words(digest: Column) -> Column:
    return _parse_hex_groups(digest, _LANES_PER_WORD)


def _lane(words: Column, index: Column) -> Column:
    """Map the digest's hex digit at `index` to an odd integer from -15 to 15."""
    word = words[F.shiftright(index, 3)]
    digit = F.call_function(
        "shiftright", word, 28 - 4 * (index % _LANES_PER_WORD)
    ).bitwiseAND(15)
    return 2 * digit - 15


def _to_hex(lanes: Column) -> Column:
    # Zero-pad each lane by adding a leading 1 and stripping it after hex conversion.
    prefixed = F.transform(
        lanes, lambda lane: F.hex(lane.bitwiseAND(MODULUS - 1) + MODULUS)
    )
    return F.lower(
        F.array_join(
            F.transform(prefixed, lambda digits: F.substring(digits, 2, _LANE_DIGITS)),
            "",
        )
    )


def _from_hex(fingerprint: Column | str) -> Column:
    """Decode a hex fingerprint into signed integer lanes."""
    sign_bit = MODULUS // 2
    return F.transform(
        _parse_hex_groups(fingerprint, _LANE_DIGITS),
        lambda lane: lane.bitwiseXOR(sign_bit) - sign_bit,
    )


def _combine(
    left: Column | str,
    right: Column | str,
    operation: Callable[[Column, Column], Column],
) -> Column:
    return _to_hex(F.zip_with(_from_hex(left), _from_hex(right), operation))
