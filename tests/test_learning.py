"""Test the ML models against brute-force reference implementations and holdout data."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse import sqlspec
from tallyhouse.learning import jobs
from tallyhouse.learning.recommendations import recommend
from tallyhouse.learning.regression import forecast_country_revenue
from tallyhouse.learning.repeat_purchase import score_repeat_purchases
from tallyhouse.learning.segments import segment_buyers
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans.tables import Tables
from tests.compare import to_multiset, query
from tests.samples import frame


def area_under_curve(scores, labels):
    ranks, positives = scores.rank(), labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_segments_are_deterministic_and_have_lower_inertia_than_spend_quintiles(
    spark, medium_dir, configure
):
    segments_df = jobs.customer_segments(spark, medium_dir)
    buyers_pdf = segments_df.toPandas().sort_values("customer_id")
    features = np.log1p(buyers_pdf[["idle_days", "orders", "revenue"]].to_numpy(float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_centroid_distances(labels):
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        return distances[np.arange(len(features)), labels], distances.min(axis=1)

    assert set(buyers_pdf.segment) == set(range(5))
    assigned_distances, nearest_distances = compute_centroid_distances(
        buyers_pdf.segment.to_numpy()
    )
    rfm_scores = query(medium_dir, sqlspec.load_statement("customer_rfm")).sort_by(
        "customer_id"
    )
    assert np.mean(assigned_distances <= nearest_distances) >= 0.97
    assert (
        assigned_distances.sum()
        < 0.8
        * compute_centroid_distances(rfm_scores["monetary_score"].to_numpy() - 1)[
            0
        ].sum()
    )

    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert to_multiset(jobs.customer_segments(spark, medium_dir)) == to_multiset(
        segments_df
    )


@pytest.mark.parametrize(("distinct_points", "segments"), [(120, 5), (3, 3), (1, 1)])
def test_segmentation_handles_identical_spend(spark, distinct_points, segments):
    rows = [(n, date(2014, 1, 1), n % distinct_points, 10.0, 1) for n in range(120)]
    rfm_df = frame(
        spark,
        rows,
        "customer_id int, last_order date, orders int, revenue double, monetary_score int",
    )
    assert (
        segment_buyers(rfm_df, date(2015, 1, 1)).select("segment").distinct().count()
        == segments
    )


def test_segmentation_fully_converges_with_zero_tolerance(spark):
    rows = [(n, date(2014, 1, 1), n, 10.0, 1 + n % 5) for n in range(60)]
    rfm_df = frame(
        spark,
        rows,
        "customer_id int, last_order date, orders int, revenue double, monetary_score int",
    )
    buyers_pdf = segment_buyers(rfm_df, date(2015, 1, 1), settled_share=0).toPandas()
    features = np.log1p(buyers_pdf.orders)
    centroids = features.groupby(buyers_pdf.segment).mean().to_numpy()
    assert (
        np.abs(features.to_numpy()[:, None] - centroids).argmin(axis=1)
        == buyers_pdf.segment
    ).all()


def test_forecast_matches_numpy_least_squares(spark):
    months = np.arange(72)
    revenues = np.random.default_rng(1).integers(0, 3, 60) * (50.0 + months[:60])
    rows = [
        (1, date(2010 + month // 12, month % 12 + 1, 5), value)
        for month, value in enumerate(revenues)
        if value
    ]
    sales_df = frame(
        spark, rows, "customer_id int, order_date date, sales_amount double"
    )
    forecast_df = forecast_country_revenue(
        sales_df,
        frame(spark, [(1, "Peru")], "customer_id int, country string"),
        2010,
        2014,
    )

    design_matrix = np.column_stack([months, np.eye(12)[months % 12]])
    expected = design_matrix[60:] @ np.linalg.lstsq(design_matrix[:60], revenues)[0]
    assert [
        row.forecast for row in forecast_df.orderBy("forecast_month").collect()
    ] == pytest.approx(expected)


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_repeat_purchase_model_is_calibrated_and_beats_recency_baseline_on_holdout(
    spark, request, folder
):
    scored_pdf = jobs.repeat_purchase_model(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    assert scored_pdf.probability.between(0, 1).all()
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.bought_again.mean(), abs=0.03
    )
    assert area_under_curve(
        scored_pdf.probability, scored_pdf.bought_again
    ) > area_under_curve(scored_pdf.last_order, scored_pdf.bought_again)


@pytest.mark.parametrize("history", ["crowded day", "stray dates", "one year"])
def test_repeat_purchase_model_is_robust_to_skew_outliers_and_short_history(
    spark, medium_dir, history
):
    sales_df = Tables(spark, medium_dir).sales
    is_overwritten = F.pmod(F.xxhash64("*"), F.lit(3)) == 0
    order_date = F.when(is_overwritten, F.lit(date(2013, 7, 4))).otherwise(
        F.col("order_date")
    )
    sampled_rows = sales_df.orderBy(F.xxhash64(*sales_df.columns)).limit(1700).collect()
    outliers = [
        (row.customer_id, date(1900, 1, 1) + timedelta(days=n))
        for n, row in enumerate(sampled_rows)
    ]
    histories = {
        "crowded day": sales_df.withColumn("order_date", order_date),
        "stray dates": union_by_name(
            [sales_df, frame(spark, outliers, "customer_id bigint, order_date date")]
        ),
        "one year": sales_df.where("order_date >= '2013-01-01'"),
    }
    scored_pdf = score_repeat_purchases(histories[history], 2014).toPandas()
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.bought_again.mean(), abs=0.1
    )
    assert area_under_curve(
        scored_pdf.probability, scored_pdf.bought_again
    ) > area_under_curve(scored_pdf.last_order, scored_pdf.bought_again)


def test_holdout_year_does_not_leak_into_probabilities(spark, medium_dir):
    sales_df = Tables(spark, medium_dir).sales
    with_holdout, without_holdout = (
        dict(
            score_repeat_purchases(df, 2014)
            .select("customer_id", "probability")
            .collect()
        )
        for df in (sales_df, sales_df.where("year(order_date) < 2014"))
    )
    assert with_holdout == pytest.approx(without_holdout)


def test_repeat_purchase_model_scores_minimal_history(spark):
    rows = [
        (1, date(2013, 2, 1)),
        (2, date(2013, 12, 31)),
        (2, date(2014, 1, 1)),
        (3, date(2014, 5, 5)),
    ]
    scored_df = score_repeat_purchases(
        frame(spark, rows, "customer_id int, order_date date"), 2014
    )
    inactive, recent = scored_df.orderBy("customer_id").collect()
    assert (inactive.bought_again, recent.bought_again, recent.last_order) == (
        False,
        True,
        date(2013, 12, 31),
    )
    # The only customer in the training set made no repeat purchase.
    assert 0 < inactive.probability < 0.5 and 0 < recent.probability < 0.5


def test_other_categories_score_zero_when_every_customer_buys_from_one_category(spark):
    products = [(n, f"P{n}", "Tent", "AB"[n // 3]) for n in range(6)]
    catalogue_df = frame(
        spark,
        products,
        "product_id int, product_number string, product_name string, category string",
    )
    purchases = {1: "01", 2: "12", 3: "34", 4: "45"}
    rows = [
        (customer, f"P{n}") for customer, numbers in purchases.items() for n in numbers
    ]
    recommendations_df = recommend(
        frame(spark, rows, "customer_id int, product_key string"), catalogue_df, 2
    )
    customer_recommendations_df = recommendations_df.where("customer_id = 1").orderBy(
        "position"
    )
    assert customer_recommendations_df.select("product_number", "score").collect() == [
        ("P2", 0.25),
        ("P4", 0.0),
    ]


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_recommendations_match_brute_force_scoring(spark, request, as_if_large, folder):
    tables = Tables(spark, request.getfixturevalue(folder))
    weight = 4.0
    categories = dict(tables.catalogue.select("product_number", "category").collect())
    purchases = defaultdict(set)
    for customer, product in (
        tables.sales.select("customer_id", "product_key")
        .dropna(subset="customer_id")
        .collect()
    ):
        purchases[customer] |= {product} & categories.keys()
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )
    category_totals = Counter(
        categories[product] for product in buyer_counts.elements()
    )

    recommendations = defaultdict(list)
    for row in (
        recommend(tables.sales, tables.catalogue, 5, prior_weight=weight)
        .orderBy("position")
        .collect()
    ):
        recommendations[row.customer_id].append(row)
    for customer, products in purchases.items():
        category_counts = Counter(categories[product] for product in products)
        scores = {
            product: count
            * (
                category_counts[categories[product]]
                / category_totals[categories[product]]
                + weight / buyer_counts.total()
            )
            / (len(products) + weight)
            for product, count in buyer_counts.items()
            if product not in products
        }
        expected_scores = pytest.approx(sorted(scores.values(), reverse=True)[:5])
        assert [row.score for row in recommendations[customer]] == expected_scores
        assert [
            scores[row.product_number] for row in recommendations[customer]
        ] == expected_scores


def test_recommendations_beat_popularity_baseline_on_holdout(spark, large_dir):
    tables = Tables(spark, large_dir)
    train_df = tables.sales.where("year(order_date) < 2014")
    holdout_df = tables.sales.where("year(order_date) = 2014")
    purchases_df = holdout_df.select(
        "customer_id", F.col("product_key").alias("product_number")
    )

    def count_hits(**options):
        return (
            recommend(train_df, tables.catalogue, 5, **options)
            .join(purchases_df, purchases_df.columns, "semi")
            .count()
        )

    assert count_hits() > count_hits(prior_weight=1e12)
