"""Score document toxicity from abusive clauses and learn corpus-specific slurs from labelled examples."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.abuse_grammar import (
    STEM_LENGTHS,
    ClauseMatcher,
    entries_for,
    tokenize,
)
from tallyhouse.llm.tasks import ship_package, split_batches, to_contiguous_array
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize, scratch_scope

_BATCH_BYTES = 8 << 20
# Number of candidates collected to the driver per batch. Does not affect which slurs are learned.
_BATCH_CANDIDATES = 512
_MIN_GAIN = 2
_CLAUSE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "weight": pa.float64(),
    }
)
_SCAN_SCHEMA = "clauses array<struct<start bigint, end bigint, kind string, weight double>>, tokens bigint"


@dataclass(frozen=True)
class ToxicityModel:
    """Additional weighted `slurs` and a logistic model that maps clause weights to a score.

    `coefficients` apply to the intercept, log(1 + total clause weight) and log(1 + token count). With the defaults,
    a document is toxic if it contains one targeted insult, one threat or two untargeted slurs.
    """

    slurs: Mapping[str, float] = field(default_factory=dict)
    coefficients: tuple[float, float, float] = (-4.0, 8.0, 0.0)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add the `clauses` matched in each full text and a toxicity `score` from 0 to 1, without a shuffle.

    The score depends only on the text, so duplicate rows get the same score. Null and empty texts have no
    clauses and are scored as clean. All other columns are preserved.
    """
    ship_package(documents.sparkSession)
    scan_col = _scan(model.slurs)
    return documents.withColumns(
        {"score": _score(scan_col, model), "clauses": scan_col["clauses"]}
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel = ToxicityModel(), threshold: float = 0.5
) -> DataFrame:
    """Return the rows with a toxicity score below `threshold`, unchanged."""
    ship_package(documents.sparkSession)
    return documents.filter(_score(_scan(model.slurs), model) < threshold)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> ToxicityModel:
    """Learn slurs and model coefficients from `labels` (`doc_id`, and `toxic` as 0 or 1).

    Samples up to `max_examples` labelled documents using `seed`, then selects slurs from all predictive words
    and stems in the sample. Null labels and labels with no matching document are ignored, and conflicting
    labels resolve to toxic. Returns the default model unless both classes are present.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with scratch_scope(spark):
        doc_labels = (
            labels.dropna(subset=["doc_id", "toxic"])
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
        )
        matched_labels = doc_labels.join(documents.select("doc_id"), "doc_id", "semi")
        sampled_labels = matched_labels.orderBy(
            F.xxhash64("doc_id", F.lit(seed)), "doc_id"
        ).limit(max_examples)
        labelled_docs = documents.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        # Deduplicate so that copies of a text count as a single training example.
        texts = labelled_docs.select(
            "text", (F.col("toxic").cast("int") > 0).alias("toxic")
        )
        distinct_texts = texts.distinct().repartition(
            spark.sparkContext.defaultParallelism
        )
        examples = materialize(
            distinct_texts.withColumn("example", F.monotonically_increasing_id())
        )
        class_counts = dict(examples.groupBy("toxic").count().collect())
        if len(class_counts) < 2:
            return ToxicityModel()
        candidates = materialize(
            _find_slur_candidates(
                examples, class_counts[True] / sum(class_counts.values())
            )
        )
        slurs = _select_slurs(
            examples, materialize(_with_candidate_stats(candidates, examples))
        )
        scanned = examples.select("toxic", _scan(slurs).alias("scan"))
        train_data = np.array(
            sorted(
                scanned.select(
                    F.col("toxic").cast("double"), *_feature_columns(F.col("scan"))
                ).collect()
            )
        )
    return ToxicityModel(
        slurs, _fit_logistic_regression(train_data[:, 1:], train_data[:, 0])
    )


def _scan(slurs: Mapping[str, float]) -> Column:
    @F.arrow_udf(_SCAN_SCHEMA)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = ClauseMatcher(slurs)
        for texts in batches:
            results = [matcher.scan(text.as_py() or "") for text in texts]
            yield pa.array(
                results,
                pa.struct({"clauses": pa.list_(_CLAUSE_TYPE), "tokens": pa.int64()}),
            )

    return scan("text")


def _feature_columns(scan_col: Column) -> list[Column]:
    total_weight = F.aggregate(
        scan_col["clauses"], F.lit(0.0), lambda acc, clause: acc + clause["weight"]
    )
    return [F.lit(1.0), F.log1p(total_weight), F.log1p(scan_col["tokens"])]


def _score(scan_col: Column, model: ToxicityModel) -> Column:
    logit = sum(
        coefficient * feature
        for coefficient, feature in zip(model.coefficients, _feature_columns(scan_col))
    )
    return 1 / (1 + F.exp(-logit))


def _find_slur_candidates(examples: DataFrame, base_rate: float) -> DataFrame:
    """Return each word or stem (`entry`) strongly associated with toxicity and its association score (`clarity`)."""

    def count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_entries = lru_cache(maxsize=1 << 16)(entries_for)
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            counts_by_label = {False: Counter(), True: Counter()}
            for text, toxic in zip(
                batch["text"].to_pylist(), batch["toxic"].to_pylist()
            ):
                counts_by_label[toxic].update(
                    chain.from_iterable(map(get_entries, set(tokenize(text or ""))))
                )
            for toxic, counts in counts_by_label.items():
                freq = np.fromiter(counts.values(), np.int64)
                yield pa.record_batch(
                    {
                        "entry": pa.array(list(counts), pa.string()),
                        "seen": freq,
                        "hits": freq * toxic,
                    }
                )

    partial_counts = examples.mapInArrow(
        count_entries, "entry string, seen bigint, hits bigint"
    )
    totals = partial_counts.groupBy("entry").agg(
        F.sum("seen").alias("seen"), F.sum("hits").alias("hits")
    )
    precision = F.col("hits") / (F.col("seen") + 1)
    candidates = totals.filter((F.col("hits") > 1) & (precision > (1 + base_rate) / 2))
    return candidates.select(
        "entry", (F.col("hits") * F.log(precision / base_rate)).alias("clarity")
    )


def _with_candidate_stats(candidates: DataFrame, examples: DataFrame) -> DataFrame:
    """Add each candidate's `precision`, weighted false positives (`misses`) and matching toxic examples (`found`)."""

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_entries = lru_cache(maxsize=1 << 16)(entries_for)
        for batch in batches:
            for example_id, toxic, text in zip(
                batch["example"], batch["toxic"], batch["text"]
            ):
                words = Counter(tokenize(text.as_py() or ""))
                entry_counts = Counter(
                    chain.from_iterable(
                        get_entries(word) * min(n, 2) for word, n in words.items()
                    )
                )
                yield pa.record_batch(
                    {
                        "example": pa.repeat(example_id, len(entry_counts)),
                        "toxic": pa.repeat(toxic, len(entry_counts)),
                        "entry": pa.array(list(entry_counts), pa.string()),
                        "forms": np.fromiter(entry_counts.values(), np.int32),
                    }
                )

    def weighted_count(condition: Column) -> Column:
        # A stem is stronger evidence when it matches several words in an example.
        # Sum as decimals so the result does not depend on row order.
        return F.sum(
            F.when(condition, F.sqrt("forms")).otherwise(0).cast("decimal(24, 15)")
        ).cast("double")

    occurrences = examples.mapInArrow(
        count_occurrences, "example bigint, toxic boolean, entry string, forms int"
    )
    toxic = F.col("toxic")
    hits = F.col("hits")
    misses = F.col("misses")
    matches = F.collect_list(F.when(toxic, F.struct("example", "forms")))
    grouped = lookup_join(occurrences, candidates, "entry", "inner").groupBy(
        "entry", "clarity"
    )
    totals = grouped.agg(
        weighted_count(toxic).alias("hits"),
        weighted_count(~toxic).alias("misses"),
        matches.alias("found"),
    )
    return (
        totals.filter(hits > misses + 1)
        .withColumn("precision", hits / (hits + misses + 1))
        .drop("hits")
    )


def _select_slurs(examples: DataFrame, candidates: DataFrame) -> dict[str, float]:
    """Greedily select slurs to cover each toxic example twice, weighting each slur by its precision.

    Ordinary words in a frequently copied toxic text also look predictive. They are skipped because the actual
    slurs cover those copies as well as other examples. Ties in gain go to the most specific entry.

    Only the top candidates are collected to the driver. Gains never increase, so the best candidate in a batch is
    also the best overall until it drops below the batch's initial cutoff. All candidates are then re-ranked against
    the remaining coverage.
    """
    toxic_ids = np.sort(
        examples.filter("toxic").select("example").toArrow()["example"].to_numpy()
    )
    matches_needed = np.full(len(toxic_ids), 2)
    slurs = {}
    tiebreakers = [
        F.col("entry").endswith("*"),
        -F.length("entry"),
        -F.col("clarity"),
        F.col("entry"),
    ]
    while True:
        eligible = _with_gain(candidates, toxic_ids, matches_needed, slurs).filter(
            F.col("gain") >= _MIN_GAIN
        )
        batch = (
            eligible.orderBy(F.desc("gain"), *tiebreakers)
            .limit(_BATCH_CANDIDATES)
            .orderBy(*tiebreakers)
            .toArrow()
        )
        if not len(batch):
            return slurs
        top_candidates = _CandidateBatch(batch, toxic_ids)
        cutoff = min((gain, -idx) for idx, gain in enumerate(batch["gain"].to_pylist()))
        is_last_batch = len(batch) < _BATCH_CANDIDATES
        while True:
            gains = top_candidates.gains(matches_needed, slurs)
            best_idx = int(gains.argmax())
            if is_last_batch and gains[best_idx] < _MIN_GAIN:
                return slurs
            if not is_last_batch and (gains[best_idx], -best_idx) < cutoff:
                break
            slurs[top_candidates.entries[best_idx]] = round(
                float(top_candidates.precision[best_idx]), 6
            )
            best_mask = top_candidates.candidate == best_idx
            matches_needed[top_candidates.example[best_mask]] -= top_candidates.forms[
                best_mask
            ]


def _with_gain(
    candidates: DataFrame,
    toxic: np.ndarray,
    matches_needed: np.ndarray,
    slurs: Iterable[str],
) -> DataFrame:
    def add_gain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "gain",
                pa.array(_CandidateBatch(batch, toxic).gains(matches_needed, slurs)),
            )

    return candidates.mapInArrow(
        add_gain, candidates.withColumn("gain", F.lit(None).cast("double")).schema
    )


class _CandidateBatch:
    """An in-memory batch of candidates, where `candidate[i]` matches `forms[i]` words in `toxic[example[i]]`."""

    def __init__(self, batch: pa.RecordBatch | pa.Table, toxic: np.ndarray):
        self.entries = batch["entry"].to_pylist()
        self.precision = batch["precision"].to_numpy()
        self.misses = batch["misses"].to_numpy()
        matches = to_contiguous_array(batch["found"])
        self.candidate = matches.value_parent_indices().to_numpy()
        self.example = np.searchsorted(
            toxic, matches.flatten().field("example").to_numpy()
        )
        self.forms = matches.flatten().field("forms").to_numpy()

    def gains(self, matches_needed: np.ndarray, slurs: Iterable[str]) -> np.ndarray:
        """Return each candidate's marginal gain toward `matches_needed`. Those overlapping `slurs` add no coverage."""
        selected = sorted(slur.rstrip("*") for slur in slurs)

        def overlaps_selected(stem: str) -> bool:
            # No selected stem is a prefix of another, so checking the two neighbours in sort order is enough.
            i = bisect_left(selected, stem)
            return any(
                stem.startswith(other) or other.startswith(stem)
                for other in selected[max(i - 1, 0) : i + 1]
            )

        is_new = np.array(
            [not overlaps_selected(entry.rstrip("*")) for entry in self.entries]
        )
        coverage = np.bincount(
            self.candidate,
            np.clip(matches_needed[self.example], 0, self.forms),
            len(self.entries),
        )
        return (coverage * self.precision * is_new - self.misses / 4).round(9)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior_weight: float = 0.3
) -> tuple[float, float, float]:
    """Fit logistic regression by Newton's method with step halving, L2-regularized toward the default coefficients."""
    prior = np.array(ToxicityModel().coefficients)

    def loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        return (np.logaddexp(0, logits) - labels * logits).sum() + prior_weight / 2 * (
            (coefs - prior) ** 2
        ).sum()

    coefs, step = prior, np.ones(len(prior))
    while np.abs(step).max() > 1e-6:
        probs = np.exp(-np.logaddexp(0, -features @ coefs))
        grad = features.T @ (probs - labels) + prior_weight * (coefs - prior)
        step = np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features
            + prior_weight * np.eye(len(coefs)),
            grad,
        )
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs = coefs - step
    return tuple(coefs.round(6).tolist())
