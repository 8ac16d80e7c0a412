"""Test generic operators against brute-force results, including skewed keys and large-table code paths."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import checks, dedup, intervals, ordering
from tallyhouse.operators.blocks import group_into_blocks
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.cooccurrence import frequent_pairs
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.similarity import one_edit_pairs
from tallyhouse.operators.sketches import frequent_values
from tests.compare import to_multiset, physical_plan
from tests.samples import frame


def largest_partition_share(df):
    sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    ).values()
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed_facts(spark):
    """Return fact rows where one third are identical rows with a hot key and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 1000)
    return spark.range(0, 30_000, numPartitions=64).select(key.alias("key"))


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_shuffled_lookup_matches_plain_join(spark, as_if_large, skewed_facts, how):
    dimension = frame(
        spark,
        [(7, "a"), (7, "b"), (None, "c"), (8, "d"), (-1, "e")],
        "key bigint, name string",
    )
    assert to_multiset(lookup_join(skewed_facts, dimension, "key", how)) == to_multiset(
        skewed_facts.join(dimension, "key", how)
    )


def test_shuffled_lookup_distributes_hot_and_null_keys(
    spark, as_if_large, configure, skewed_facts
):
    configure("spark.sql.shuffle.partitions", "32")
    # Scale the AQE partition size thresholds down to match the small test dataset.
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    skewed_facts = skewed_facts.withColumn("amount", F.rand(1))
    dimension = spark.range(2000).groupBy((F.col("id") % 1000).alias("key")).count()
    assert largest_partition_share(skewed_facts.join(dimension, "key", "left")) > 0.33
    assert largest_partition_share(lookup_join(skewed_facts, dimension, "key")) < 0.1


@pytest.mark.parametrize(("threshold", "is_shuffled"), [("10m", False), ("10k", True)])
def test_lookup_broadcasts_by_measured_size(
    spark, configure, skewed_facts, threshold, is_shuffled
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    keys = spark.range(50_000).toDF("key")
    overestimated_df = keys.join(keys.withColumn("name", F.hash("key")), "key")
    assert (
        "ShuffledHashJoin"
        in physical_plan(lookup_join(skewed_facts, overestimated_df, "key"))
    ) == is_shuffled


def test_frequent_values_stay_within_error_bound_when_sketches_overflow(spark):
    key = (
        F.when(F.col("id") % 10 == 0, -1)
        .when(F.col("id") < 20_000, -2)
        .otherwise(F.col("id"))
    )
    actual = frequent_values(
        spark.range(0, 200_000, numPartitions=16), key, min_share=0.05, max_error=0.02
    )
    shares = {row.value: row.share for row in actual.collect()}
    assert shares == pytest.approx({-1: 0.1, -2: 0.09}, abs=0.02)


def test_latest_per_key_treats_null_date_as_latest_and_breaks_ties_by_value(spark):
    old, new = date(2020, 1, 1), date(2021, 1, 1)
    rows = [(1, "a", new), (1, "z", None), (None, "a", new)]
    rows += [(2, "a", old), (2, None, new), (2, "c", new), (2, "b", new)]
    latest = dedup.latest_per_key(
        frame(spark, rows, "id int, name string, made date"), "id", "made"
    )
    assert to_multiset(latest) == Counter([(1, "z", None), (2, "b", new)])


def test_first_per_key_applies_window_group_limit_before_shuffle(spark, skewed_facts):
    plan = physical_plan(
        dedup.first_per_key(
            skewed_facts.withColumn("age", F.rand()), ["key"], [F.asc("age")]
        )
    )
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


def test_deduplicates_identical_rows_and_drops_conflicting_keys(spark):
    df = frame(
        spark,
        [(1, None), (1, None), (2, "a"), (2, None), (None, "x"), (None, "x")],
        "id int, name string",
    )
    assert to_multiset(dedup.deduplicate_dropping_conflicts(df, "id")) == Counter(
        [(1, None), (None, "x"), (None, "x")]
    )
    assert to_multiset(dedup.conflicting_keys(df, "id")) == Counter([(2,)])


@pytest.mark.parametrize("group_by", [["key"], []])
def test_running_aggregates_match_window_functions(spark, as_if_large, group_by):
    rng = random.Random(2)
    data = [
        (
            rng.choice([None, 1, 1, 1, rng.randrange(50)]),
            n,
            rng.choice([None, -2, 1, 5]),
        )
        for n in range(2000)
    ]
    df = frame(spark, data, "key int, step int, amount int")
    order = [F.desc_nulls_first("amount"), F.asc("step")]
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected = df.select(
        "*",
        F.count("*").over(preceding_window),
        F.coalesce(F.sum("amount").over(preceding_window), F.lit(0)),
        F.max("step").over(preceding_window),
        F.coalesce(F.sum("amount").over(group_window), F.lit(0)),
    )
    actual = ordering.with_running_aggregates(
        df,
        group_by,
        order,
        ahead=ordering.rows_before(),
        so_far=ordering.sum_before("amount"),
        peak=ordering.max_before("step"),
        overall=ordering.group_sum("amount"),
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_global_row_number_uses_multiple_partitions(spark, as_if_large, configure):
    configure("spark.sql.shuffle.partitions", "32")
    numbered = ordering.with_row_number(spark.range(20_000), "number", [F.desc("id")])
    assert numbered.filter("number != 20000 - id").isEmpty()
    assert largest_partition_share(numbered.filter("number > 0")) < 0.2


def test_order_statistics_are_exact(spark, as_if_large):
    rng = random.Random(3)
    data = [
        (
            rng.choice(["hot", "hot", None, "rare"]),
            rng.choice([None, 5, rng.randrange(900)]),
        )
        for _ in range(3000)
    ]
    positions = {
        f"p{percent}": ordering.percentile_position(percent)
        for percent in (1, 50, 99, 100)
    }
    actual = ordering.order_statistics(
        frame(spark, data, "key string, value int"), ["key"], "value", **positions
    )
    assert actual.count() == 3
    for key, size, mean, *percentiles in actual.collect():
        values = sorted(
            value for row_key, value in data if row_key == key and value is not None
        )
        assert (size, mean) == (len(values), pytest.approx(sum(values) / len(values)))
        assert percentiles == [
            values[-(-percent * size // 100) - 1] for percent in (1, 50, 99, 100)
        ]


def test_count_overlaps_matches_pairwise_comparison(spark, as_if_large):
    rng = random.Random(4)
    starts = [date(2020, 1, 1) + timedelta(days=rng.randrange(20)) for _ in range(200)]
    data = [
        (rng.randrange(3), day, rng.choice([None, day, day + timedelta(days=3)]))
        for day in starts
    ]

    def overlaps(left, right):
        return left[0] == right[0] and max(left[1], right[1]) <= min(
            left[2] or date.max, right[2] or date.max
        )

    actual = intervals.count_overlaps(
        frame(spark, data, "key int, start_date date, end_date date"), "key"
    )
    assert to_multiset(actual) == Counter(
        (*row, sum(overlaps(row, other) for other in data) - 1) for row in data
    )


def test_as_of_join_uses_latest_change_on_or_before_date(spark):
    first, second, third = (date(2020, 1, day) for day in (1, 2, 3))
    days = frame(
        spark,
        [(1, first), (1, second), (1, third), (1, None), (None, third)],
        "key int, day date",
    )
    changes = frame(
        spark,
        [(1, second, 10), (1, None, 20), (None, first, 30)],
        "key int, day date, cost int",
    )
    assert to_multiset(intervals.as_of_join(days, changes, "key", "day")) == Counter(
        [
            (1, first, None),
            (1, second, 10),
            (1, third, 10),
            (1, None, None),
            (None, third, None),
        ]
    )


@pytest.mark.parametrize("min_baskets", [1, 2, 3, 5])
def test_frequent_pairs_are_exact_with_large_baskets(spark, min_baskets):
    rng = random.Random(min_baskets)
    sizes = [60, 60, 40, 25, 25, 9, 9, 9, *rng.choices(range(1, 6), k=120)]
    baskets = [rng.choices(range(60), k=size) for size in sizes]
    item_counts = Counter(item for basket in baskets for item in set(basket))
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b], len(baskets))
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]

    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ] + [(None, 1), (-1, None)]
    pairs = frequent_pairs(
        frame(spark, basket_items, "basket int, item int"), min_baskets, block_size=6
    )
    assert to_multiset(pairs) == Counter(expected)


def test_frequent_pairs_avoids_pair_explosion_for_huge_baskets(spark):
    huge_baskets = spark.range(200_000).select(
        F.explode(F.lit([1, 2])).alias("basket"), F.col("id").alias("item")
    )
    basket_items = huge_baskets.union(
        frame(spark, [(3, 10), (3, 20)], "basket int, item bigint")
    )
    assert to_multiset(frequent_pairs(basket_items, 3)) == Counter(
        [(10, 20, 3, 3, 3, 3)]
    )


def test_block_sizes_are_bounded(spark):
    df = spark.range(5000).select(
        F.least(F.col("id") % 100, F.lit(3)).alias("key"), "id"
    )
    sizes = [
        len(row.members) for row in group_into_blocks(df, ["key"], "id", 100).collect()
    ]
    assert sum(sizes) == 5000 and max(sizes) < 150


def test_one_edit_pairs_match_pairwise_comparison(spark, as_if_large):
    rng = random.Random(5)

    def generate_word():
        return "".join(rng.choices("aá😀", k=rng.randrange(4)))

    data = [
        (n, rng.choice([1, 1, 2, None]), generate_word(), generate_word())
        for n in range(200)
    ]
    data += [(n, 1, "aa", "á") for n in range(200, 230)]
    df = frame(spark, data, "id int, born int, given string, family string")
    distance = F.levenshtein("a.given", "b.given") + F.levenshtein(
        "a.family", "b.family"
    )
    all_pairs = (
        df.alias("a")
        .join(df.alias("b"), "born")
        .filter(F.expr("a.id < b.id") & (distance <= 1))
    )
    actual = one_edit_pairs(df, "id", ["born"], ["given", "family"], block_size=4)
    assert to_multiset(actual) == to_multiset(
        all_pairs.select("born", distance, "a.id", F.col("b.id").alias("other"))
    )


def test_connected_components_handles_long_chains_and_large_hubs(spark):
    chain = random.Random(6).sample(range(1000, 3000), 2000)
    edges = [
        *zip(chain, chain[1:]),
        *[(900, leaf) for leaf in range(100, 900)],
        (5, 5),
        (6, 7),
        (7, 6),
    ]
    expected = (
        [(node, 1000) for node in range(1001, 3000)]
        + [(node, 100) for node in range(101, 901)]
        + [(7, 6)]
    )
    assert to_multiset(
        connected_components(frame(spark, edges, "a int, b int"), "a", "b")
    ) == Counter(expected)


def test_each_check_type_counts_its_own_failures(spark):
    data = [
        (1, "a"),
        (1, "x"),
        (1, "x"),
        (2, "y"),
        (2, ""),
        (3, None),
        (None, "a"),
        (None, "a"),
    ]
    df = frame(spark, data, "id int, code string")
    suite = (
        *checks.not_null("id", "code"),
        *checks.unique("id"),
        *checks.accepted_values("code", ["a"]),
    )
    results = checks.run_checks(
        {"bad": (df, suite), "good": (df.filter("id = 1 AND code = 'a'"), suite)}
    )
    assert to_multiset(results) == Counter(
        [
            ("bad", "id", "not_null", 2, False),
            ("bad", "code", "not_null", 1, False),
            ("bad", "id", "unique", 2, False),
            ("bad", "code", "accepted_values", 3, False),
            *[("good", check.column, check.name, 0, True) for check in suite],
        ]
    )
