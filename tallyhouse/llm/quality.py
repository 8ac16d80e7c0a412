"""Document quality filtering by distance from a language profile, using only native Spark expressions.

Each text is summarized by two histograms: character class counts, and counts of the language's most common
words. Both are compared with the language profile by Jensen-Shannon distance. Tables, symbol-heavy text,
all-caps text and keyword lists diverge from prose in at least one of them.
"""

from __future__ import annotations

import json
import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import null_safe_key, with_columns_evaluated_once
from tallyhouse.llm.words import WORD_PATTERN, text_or_empty, tokenize
from tallyhouse.operators.dedup import top_n_per_key
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import materialize

CHARACTER_CLASSES = ("space", "letter", "capital", "digit", "punctuation", "symbol")

_POSITION_MASK = (1 << 32) - 1
# Up to this many profiles are inlined in the query plan; larger sets are joined. The results are identical.
_MAX_INLINE_REFERENCES = 256


@dataclass(frozen=True)
class LanguageProfile:
    """A language's distributions over character classes and `common` words, with a last bin for all other words."""

    lang: str | None
    characters: tuple[float, ...]
    common: tuple[str, ...]
    words: tuple[float, ...]


class LanguageProfileTable:
    """Profiles in a DataFrame, `rows`, with the fields of `LanguageProfile`. Iterating collects them to the driver."""

    def __init__(self, rows: DataFrame):
        self.rows, self._size = rows, rows.count()

    def __len__(self) -> int:
        return self._size

    def __iter__(self) -> Iterator[LanguageProfile]:
        for row in self.rows.collect():
            yield LanguageProfile(
                row.lang, tuple(row.characters), tuple(row.common), tuple(row.words)
            )


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A text always fails below `min_words` words or above `max_repeat_percent` repeated words.

    Each distance is checked only once a text reaches `guard_characters` or `guard_words`, respectively. The
    distance thresholds apply to long texts; a short text may exceed them by `noise_allowance` times the
    divergence expected from sampling noise.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.24
    max_word_distance: float = 0.25
    guard_characters: int = 200
    guard_words: int = 50
    noise_allowance: float = 1.5


def fit_language_profiles(
    documents: DataFrame, common_words: int = 24
) -> LanguageProfileTable:
    """Fit a profile for each `lang` with at least one word, using all documents.

    Documents with a null language are used only if no document has a language. Word counts are pre-aggregated
    within each task, and only the most common words per language are kept.
    """
    texts = documents.select(null_safe_key("lang").alias("key"), "lang", "text")
    word_counts = materialize(
        texts.select("key", F.explode(tokenize()).alias("text"))
        .groupBy("key", "text")
        .count()
    )
    # Derive in-word character counts from the distinct words, which are far fewer than their occurrences.
    char_counts = _with_character_counts(
        word_counts.withColumn("word_chars", F.length("text"))
    )
    class_sums = [
        F.sum(F.col("characters")[i] * F.col("count"))
        for i in range(1, len(CHARACTER_CLASSES))
    ]
    totals = char_counts.groupBy("key").agg(
        F.array(*class_sums).alias("in_words"), F.sum("count").alias("n_words")
    )
    lengths = texts.groupBy("key", "lang").agg(
        F.sum(F.length("text")).alias("n_characters")
    )
    top_words = top_n_per_key(
        word_counts, ["key"], [F.desc("count"), F.asc("text")], common_words
    )
    vocabularies = top_words.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("position", "text", "count"))).alias(
            "common"
        )
    )

    def remainder_bin(total_col: str, counts_col: str) -> Column:
        return F.array(
            F.aggregate(counts_col, F.col(total_col), lambda acc, count: acc - count)
        )

    def normalize(total_col: str, *count_cols: Column | str) -> Column:
        return F.transform(
            F.concat(*count_cols), lambda count: count / F.col(total_col)
        )

    language_stats = totals.join(lengths, "key").join(vocabularies, "key")
    profiles = materialize(
        language_stats.select(
            "lang",
            normalize(
                "n_characters", remainder_bin("n_characters", "in_words"), "in_words"
            ).alias("characters"),
            F.col("common.text").alias("common"),
            normalize(
                "n_words", "common.count", remainder_bin("n_words", "common.count")
            ).alias("words"),
        )
    )
    return LanguageProfileTable(
        profiles.filter(F.isnotnull("lang"))
    ) or LanguageProfileTable(profiles)


def evaluate_quality(
    documents: DataFrame,
    profiles: LanguageProfileTable | list[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each row's `doc_id`, quality metrics and `kept` flag. Small profile sets need no shuffle.

    The metrics are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier
    line), `n_repeat_words` (words covered by a repeated trigram), `base_failed`, and `character_distance`
    and `word_distance` in [0, 1]. A document whose `lang` is null or has no profile is compared with the
    nearest profile. If the text is below the guard length or there are no profiles, the distance is null and
    its check is skipped. Null and empty texts have zero counts and fail. Duplicate rows get identical results.
    """
    texts = documents.select("doc_id", "lang", text_or_empty().alias("text"))
    if (
        isinstance(profiles, LanguageProfileTable)
        and len(profiles) > _MAX_INLINE_REFERENCES
    ):
        df = _compare_by_join(texts, profiles.rows)
    else:
        df = _compare_inline(texts, list(profiles))
    df = _with_repeat_counts(
        with_columns_evaluated_once(
            df,
            lines=F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        )
    )

    n_words = F.size("words").cast("bigint")
    n_characters = F.col("n_characters")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    character_distance = F.when(
        n_characters >= rules.guard_characters, F.col("nearest.characters")
    )
    word_distance = F.when(n_words >= rules.guard_words, F.col("nearest.words"))

    def exceeds_threshold(
        distance: Column, threshold: float, n_bins: Column, n_samples: Column
    ) -> Column:
        noise = F.try_divide(n_bins - 1, 8 * math.log(2) * n_samples)
        return F.coalesce(
            distance * distance > threshold**2 + rules.noise_allowance * noise,
            F.lit(False),
        )

    is_outlier = exceeds_threshold(
        character_distance,
        rules.max_character_distance,
        F.size("characters"),
        n_characters,
    )
    is_outlier |= exceeds_threshold(
        word_distance, rules.max_word_distance, F.col("nearest.bins"), n_words
    )
    return df.select(
        "doc_id",
        n_words.alias("n_words"),
        F.col("word_chars").cast("bigint"),
        F.regexp_count("unusual", F.lit("[#*$%&|<>]"))
        .cast("bigint")
        .alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines")))
        .cast("bigint")
        .alias("n_dup_lines"),
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~is_outlier).alias("kept"),
        character_distance.alias("character_distance"),
        word_distance.alias("word_distance"),
    )


def jensen_shannon_distance(
    counts: Column, probabilities: Column, total: Column
) -> Column:
    """Return the distance in [0, 1] between a histogram of `total` samples and a distribution; null if `total` is 0."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    observed = F.transform(counts, lambda count: F.try_divide(count, total))
    terms = F.zip_with(
        observed, probabilities, lambda p, q: kl_term(p, q) + kl_term(q, p)
    )
    return F.sqrt(F.abs(F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)) / 2)


def _with_text_stats(texts: DataFrame) -> DataFrame:
    """Add each text's tokenized `words` and character counts."""
    df = with_columns_evaluated_once(
        texts, words=tokenize(), n_characters=F.length("text")
    )
    return _with_character_counts(
        with_columns_evaluated_once(df, word_chars=F.length(F.concat_ws("", "words")))
    )


def _with_character_counts(df: DataFrame) -> DataFrame:
    """Add a count for each of `CHARACTER_CLASSES`. Only the few `unusual` characters are scanned more than once."""
    prefiltered = F.regexp_replace("text", f"[ {string.ascii_lowercase}]+", "")
    df = with_columns_evaluated_once(
        df,
        unusual=F.regexp_replace(
            prefiltered, r"[\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+", ""
        ),
    )

    def count_excluding(pattern: str) -> Column:
        return F.length(F.regexp_replace("unusual", pattern, ""))

    # Sentence and clause delimiters, quotation marks and dashes.
    punctuation = r""".,;:?'"()\p{Pd}\p{Pi}\p{Pf}。、，؟।"""
    class_counts = F.array(
        F.length("text") - F.col("word_chars"),
        F.col("word_chars") - F.length("unusual"),
        count_excluding(r"[^\p{Lu}\p{Lt}]+"),
        count_excluding(r"\P{N}+"),
        count_excluding(f"[^{punctuation}]+"),
        count_excluding(rf"[\p{{Lu}}\p{{Lt}}\p{{N}}{punctuation}]+"),
    )
    return with_columns_evaluated_once(df, characters=class_counts)


def _with_repeat_counts(df: DataFrame) -> DataFrame:
    """Add `n_repeat_words`. Find candidate repeated trigrams by sorting hashes, then verify them by exact match."""
    words = F.col("words")

    def trigram_at(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def find_duplicates(sorted_col: str, key) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return (key(item) == key(F.get(sorted_col, index - 1))) | (
                key(item) == key(F.get(sorted_col, index + 1))
            )

        return F.filter(sorted_col, is_duplicate)

    starts = F.slice(
        F.sequence(F.lit(0), F.size(words)), 1, F.greatest(F.size(words) - 2, F.lit(0))
    )
    packed_hashes = F.transform(
        starts,
        lambda start: F.shiftleft(F.xxhash64(*trigram_at(start)), 32).bitwiseOR(start),
    )
    # Sort in a separate step so that it uses codegen and operates on primitive values.
    df = with_columns_evaluated_once(
        with_columns_evaluated_once(df, tagged=packed_hashes),
        hashed=F.sort_array("tagged"),
    )

    def resolve_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(_POSITION_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", *trigram_at(start)).alias("window"), start.alias("start")
        )

    candidates = F.transform(
        find_duplicates("hashed", lambda packed: F.shiftright(packed, 32)),
        resolve_trigram,
    )
    df = with_columns_evaluated_once(df, suspects=F.sort_array(candidates))
    repeated = find_duplicates("suspects", lambda candidate: candidate["window"])
    covered_positions = F.flatten(
        F.transform(
            repeated, lambda trigram: F.sequence(trigram["start"], trigram["start"] + 2)
        )
    )
    return with_columns_evaluated_once(
        df, n_repeat_words=F.size(F.array_distinct(covered_positions)).cast("bigint")
    )


def _compare_inline(texts: DataFrame, profiles: list[LanguageProfile]) -> DataFrame:
    """Add text stats and distances to the text's language profile, falling back to the `nearest` by word distance."""
    vocabulary = sorted({word for profile in profiles for word in profile.common})
    schema = "array<struct<lang string, characters array<double>, common array<string>, words array<double>>>"
    all_profiles = F.from_json(
        F.lit(json.dumps([vars(profile) for profile in profiles])), schema
    )
    matching_profiles = F.filter(
        all_profiles, lambda profile: profile["lang"].eqNullSafe(F.col("lang"))
    )
    df = with_columns_evaluated_once(
        _with_text_stats(texts),
        own=matching_profiles,
        found=_space_padded_words(lambda word: word.isin(vocabulary)),
    )
    return _with_nearest_profile(
        df, F.when(F.size("own") > 0, F.col("own")).otherwise(all_profiles)
    )


def _compare_by_join(texts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Like `_compare_inline`, for any number of profiles. Only texts without a matching profile are cross joined."""
    profile_lookup = profiles.select(
        "lang", F.struct("characters", "common", "words").alias("reference")
    )

    def with_distances(pairs: DataFrame) -> DataFrame:
        padded_words = _space_padded_words(
            lambda word: F.array_contains("reference.common", word)
        )
        return _with_nearest_profile(
            with_columns_evaluated_once(pairs, found=padded_words), F.array("reference")
        ).drop("reference", "found")

    matched = with_distances(
        _with_text_stats(lookup_join(texts, profile_lookup, "lang", "inner"))
    )
    unmatched = lookup_join(
        texts, profile_lookup.select("lang"), "lang", "anti"
    ).withColumn("digest", F.sha2("text", 256))
    distinct_texts = (
        unmatched.select("digest", "text")
        .distinct()
        .repartition(shuffle_partitions(texts.sparkSession), "digest")
    )
    distances = with_distances(
        _with_text_stats(distinct_texts).crossJoin(profile_lookup.select("reference"))
    )
    nearest = distances.groupBy("digest").agg(F.min("nearest").alias("nearest"))
    return matched.unionByName(
        _with_text_stats(lookup_join(unmatched, nearest, "digest").drop("digest"))
    )


def _space_padded_words(predicate: Callable[[Column], Column]) -> Column:
    """Concatenate matching words, each padded with spaces so it can be counted by the length `replace` removes."""
    return F.concat_ws("  ", F.lit(""), F.filter("words", predicate), F.lit(""))


def _with_nearest_profile(df: DataFrame, profiles: Column) -> DataFrame:
    """Add distances to the `nearest` of `profiles`. `found` must hold the row's occurrences of their common words."""
    n_words = F.size("words")
    padded_words = F.col("found")

    def count_common_words(profile: Column) -> Column:
        search_terms = F.transform(
            profile["common"], lambda word: F.concat(F.lit(" "), word, F.lit(" "))
        )
        byte_length = F.octet_length
        return F.transform(
            search_terms,
            lambda word: (
                byte_length(padded_words) - byte_length(F.replace(padded_words, word))
            )
            / byte_length(word),
        )

    def compute_distances(profile: Column, counts: Column) -> Column:
        n_other_words = F.aggregate(
            counts, n_words.cast("double"), lambda acc, count: acc - count
        )
        return F.struct(
            jensen_shannon_distance(
                F.concat(counts, F.array(n_other_words)), profile["words"], n_words
            ).alias("words"),
            jensen_shannon_distance(
                F.col("characters"), profile["characters"], F.col("n_characters")
            ).alias("characters"),
            F.size(profile["words"]).alias("bins"),
        )

    return with_columns_evaluated_once(
        df,
        nearest=F.array_min(
            F.zip_with(
                profiles, F.transform(profiles, count_common_words), compute_distances
            )
        ),
    )
