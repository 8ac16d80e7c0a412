"""Top-N recommendations of current products for each customer.

The model assumes a customer first chooses a product group (such as a category) by personal preference,
then a product within it by popularity. Preferences are the customer's purchase history shrunk towards
the overall distribution, with the shrinkage strength estimated from the variation between customers.

Under this model the best recommendations are always the most popular unpurchased products, either in
a group the customer has bought from or in the whole catalogue. Candidates can therefore be generated
from purchases alone, without scoring every customer-product pair.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.dedup import top_n_per_key
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.operators.ordering import (
    group_sum,
    max_before,
    rows_before,
    with_running_aggregates,
)
from tallyhouse.operators.partitioning import repartition_by_key
from tallyhouse.sources.scratch import materialize

_ALL_PRODUCTS = "*"
_SENTINEL_RANK = 2**62


def recommend(
    sales: DataFrame,
    catalogue: DataFrame,
    count: int,
    group_col: str = "category",
    prior_weight: float | None = None,
) -> DataFrame:
    """Recommend up to `count` products per buyer that others have purchased and they have not.

    Returns `customer_id`, `position`, `product_id`, `product_number`, `product_name` and `score`, the
    predicted probability that the product is the customer's next purchase. `prior_weight` is the pseudo-count
    of average-customer purchases added to each customer's history; by default it is estimated from the data.
    """
    customer_products = sales.select(
        "customer_id", F.col("product_key").alias("product_number")
    )
    purchases = materialize(
        repartition_by_key(
            customer_products.filter(F.isnotnull("customer_id")),
            customer_products.columns,
            sales.count(),
        ).distinct()
    )
    rankings = materialize(_rank_by_popularity(purchases, catalogue, group_col))
    ranked_purchases = lookup_join(
        purchases, rankings.select("product_number", "chart", "rank"), "product_number"
    )
    # Customers who have bought no current products fall back to the global ranking.
    ranked_purchases = ranked_purchases.select(
        "customer_id", F.coalesce("chart", F.lit(_ALL_PRODUCTS)).alias("chart"), "rank"
    )
    ranked_purchases = materialize(
        _filter_top_ranked_purchases(
            repartition_by_key(
                ranked_purchases, ["customer_id", "chart"], 2 * purchases.count()
            ),
            count,
        )
    )
    purchase_counts = ranked_purchases.filter("is_first").select(
        "customer_id", "chart", "picks"
    )

    rank_lookup = rankings.select(
        "chart", "rank", "product_id", "chart_share", "popularity"
    )
    candidates = lookup_join(
        _get_top_unpurchased_ranks(ranked_purchases, purchase_counts, count),
        rank_lookup,
        ["chart", "rank"],
        "inner",
    )
    candidates = repartition_by_key(
        candidates, ["customer_id"], purchase_counts.count() * count
    )
    scored = _score_candidates(
        candidates,
        (
            _estimate_prior_weight(purchase_counts)
            if prior_weight is None
            else prior_weight
        ),
    )
    recommendations = top_n_per_key(
        scored,
        ["customer_id"],
        [F.desc("score"), F.desc("popularity"), F.asc("product_id")],
        count,
    )
    product_names = rankings.filter(F.col("chart") == _ALL_PRODUCTS).select(
        "product_id", "product_number", "product_name"
    )
    return lookup_join(
        materialize(recommendations), product_names, "product_id"
    ).select("customer_id", "position", *product_names.columns, "score")


def _rank_by_popularity(
    purchases: DataFrame, catalogue: DataFrame, group_col: str
) -> DataFrame:
    """Rank each sold product by buyer count, both within its group and globally. `chart` identifies the ranking."""
    group_key = F.concat_ws(":", F.lit("shelf"), group_col)
    products = catalogue.select(
        "product_id", "product_number", "product_name", group_key.alias("shelf")
    )
    buyer_counts = purchases.groupBy("product_number").agg(F.count("*").alias("buyers"))
    sold_products = materialize(buyer_counts.join(products, "product_number"))
    total_purchases = sold_products.agg(F.sum("buyers")).first()[0]
    ranked = with_running_aggregates(
        sold_products.withColumn(
            "chart", F.explode(F.array("shelf", F.lit(_ALL_PRODUCTS)))
        ),
        ["chart"],
        [F.desc("buyers"), F.asc("product_id")],
        ahead=rows_before(),
        chart_buyers=group_sum("buyers"),
    )
    return ranked.select(
        "chart",
        (F.col("ahead") + 1).alias("rank"),
        "product_id",
        "product_number",
        "product_name",
        (F.col("buyers") / F.col("chart_buyers")).alias("chart_share"),
        (F.col("buyers") / F.lit(total_purchases).cast("double")).alias("popularity"),
    )


def _score_candidates(candidates: DataFrame, prior_weight: float) -> DataFrame:
    """Compute one `score` per customer and candidate product. Each customer has only a few candidates per group."""
    is_group_ranking = F.col("chart") != _ALL_PRODUCTS
    features = candidates.groupBy("customer_id", "product_id", "popularity").agg(
        F.max(
            F.when(is_group_ranking, F.col("picks") * F.col("chart_share")).otherwise(0)
        ).alias("own_taste"),
        F.max(F.when(~is_group_ranking, F.col("picks"))).alias("all_picks"),
    )
    total_purchases = F.max("all_picks").over(Window.partitionBy("customer_id"))
    customer_weight = F.try_divide(total_purchases, total_purchases + prior_weight)
    blended_score = customer_weight * F.try_divide("own_taste", total_purchases) + (
        1 - customer_weight
    ) * F.col("popularity")
    return features.select(
        "customer_id",
        "product_id",
        "popularity",
        F.coalesce(blended_score, "popularity").alias("score"),
    )


def _estimate_prior_weight(purchase_counts: DataFrame) -> float:
    """Estimate the concentration of a Dirichlet prior over product groups by the method of moments.

    The more often two purchases by one customer share a group, relative to chance, the weaker the prior.
    Returns 0 if every customer buys from a single group, and infinity (popularity-only scoring) if there
    is no evidence of individual preference.
    """
    num_purchases = F.col("picks").cast("double")
    group_counts = purchase_counts.filter(F.col("chart") != _ALL_PRODUCTS)
    same_group_rates = group_counts.groupBy("customer_id").agg(
        F.try_divide(
            F.sum(num_purchases * (num_purchases - 1)),
            F.sum(num_purchases) * (F.sum(num_purchases) - 1),
        ).alias("same_shelf")
    )
    observed_rate = same_group_rates.agg(F.avg("same_shelf")).first()[0]
    group_totals = group_counts.groupBy("chart").agg(F.sum("picks").alias("picks"))
    expected_rate = group_totals.agg(
        F.try_divide(
            F.sum(num_purchases * num_purchases),
            F.sum(num_purchases) * F.sum(num_purchases),
        )
    ).first()[0]
    if observed_rate is None or observed_rate <= expected_rate:
        return math.inf
    return round((1 - observed_rate) / (observed_rate - expected_rate), 6)


def _filter_top_ranked_purchases(ranked_purchases: DataFrame, count: int) -> DataFrame:
    """Keep the purchases that affect the candidates, adding the purchase count (`picks`) per customer and ranking.

    The top `count` unpurchased ranks lie within the first picks + count, so most purchases can be pruned.
    One row per customer and ranking is flagged `is_first` and always kept. Window size is bounded by the
    number of products, regardless of how many sales lines a customer has.
    """
    window = Window.partitionBy("customer_id", "chart").orderBy("rank")
    num_purchases = F.count("rank").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    with_counts = ranked_purchases.withColumns(
        {"picks": num_purchases, "is_first": F.row_number().over(window) == 1}
    )
    return with_counts.filter(
        F.col("is_first") | (F.col("rank") <= F.col("picks") + count)
    )


def _get_top_unpurchased_ranks(
    ranked_purchases: DataFrame, purchase_counts: DataFrame, count: int
) -> DataFrame:
    """Return the top `count` unpurchased ranks per customer and ranking, from the gaps between purchased ranks."""
    partition_cols = ["customer_id", "chart"]
    top_purchases = ranked_purchases.filter(
        F.col("rank") <= F.col("picks") + count
    ).select(*partition_cols, "rank")
    sentinel_rows = purchase_counts.select(
        *partition_cols, F.lit(_SENTINEL_RANK).alias("rank"), "picks"
    )
    gap_bounds = with_running_aggregates(
        union_by_name([top_purchases, sentinel_rows]),
        partition_cols,
        ["rank"],
        previous=max_before("rank"),
        passed=rows_before(),
        chart_picks=group_sum("picks"),
    )
    previous_rank = F.coalesce("previous", F.lit(0))
    last_candidate_rank = F.least(F.col("rank") - 1, F.col("passed") + count)
    return gap_bounds.filter(previous_rank < last_candidate_rank).select(
        "customer_id",
        "chart",
        F.col("chart_picks").alias("picks"),
        F.explode(F.sequence(previous_rank + 1, last_candidate_rank)).alias("rank"),
    )
