"""Predict the probability that each customer makes a repeat purchase within a year.

A logistic regression is trained on customer snapshots at several cut-off dates spread over the available
history. Each cut-off has its own intercept, and scoring uses the median intercept. This keeps a one-off event
or placeholder date that inflated one year's repeat rate from biasing the predictions.
"""

from __future__ import annotations

import math
from datetime import date
from statistics import median

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_literal
from tallyhouse.operators.joins import lookup_join
from tallyhouse.reports.customers import filter_attributable_sales
from tallyhouse.sources.literal import literal_dataframe
from tallyhouse.sources.scratch import materialize

# Quantiles of the historical visit dates to use as training cut-offs.
CUT_OFF_SHARES = (0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8)

_DAYS_PER_YEAR = 365


def score_repeat_purchases(sales: DataFrame, test_year: int) -> DataFrame:
    """Return each existing customer's `probability` of buying in `test_year`, along with the actual outcome.

    Features and training labels use all sales lines before `test_year` and none from that year onward.
    """
    day = F.datediff("order_date", date_literal(date(test_year, 1, 1)))
    visits = materialize(
        filter_attributable_sales(sales)
        .select("customer_id", "order_date", day.alias("day"))
        .distinct()
    )
    history = visits.filter("day < 0")
    day_weights = materialize(_compute_day_weights(history))
    quantiles = F.percentile(
        "day", CUT_OFF_SHARES, F.ceil(F.col("buyers") * F.col("weight"))
    )
    cut_offs = sorted(
        {
            math.ceil(quantile)
            for quantile in day_weights.agg(quantiles).first()[0] or [-1]
        }
    )

    snapshot_array = F.array(*map(_customer_snapshot_at, [*cut_offs, 0]))
    customers = (
        lookup_join(history, day_weights, "day")
        .groupBy("customer_id")
        .agg(snapshot_array.alias("states"))
    )
    snapshots = materialize(
        customers.select("customer_id", F.inline("states")).dropna(subset=["idle_days"])
    )
    probability = _fit(snapshots.filter("cut_off < 0"), cut_offs)
    outcomes = visits.groupBy("customer_id").agg(
        F.max(F.when(F.col("day") < 0, F.col("order_date"))).alias("last_order"),
        F.bool_or(F.year("order_date") == test_year).alias("bought_again"),
    )
    return outcomes.join(
        snapshots.filter("cut_off = 0").select("customer_id", probability),
        "customer_id",
    )


def _compute_day_weights(visits: DataFrame) -> DataFrame:
    """Compute a weight per day, downweighting days with more than twice the rolling median number of buyers."""
    window_counts = F.sort_array(
        F.collect_list("buyers").over(Window.orderBy("day").rowsBetween(-7, 7))
    )
    rolling_median = F.get(window_counts, F.shiftright(F.size(window_counts) - 1, 1))
    daily_buyers = visits.groupBy("day").agg(F.count("*").alias("buyers"))
    return daily_buyers.withColumn(
        "weight", F.least(2 * rolling_median / F.col("buyers"), F.lit(1.0))
    )


def _customer_snapshot_at(cut_off: int) -> Column:
    """Aggregate a customer's features as of `cut_off`, labelled with whether they bought in the following year.

    Weights are normalized per customer, so visits still count for customers who only bought on outlier days.
    """
    days_ago = cut_off - F.col("day")
    weight = F.when(days_ago > 0, F.col("weight"))

    def weighted_visits(lookback_days: float) -> Column:
        return F.sum(weight * (days_ago <= lookback_days).cast("int")) / F.max(weight)

    return F.struct(
        F.lit(cut_off).alias("cut_off"),
        (F.min(days_ago / weight) * F.max(weight)).alias("idle_days"),
        (F.max(days_ago * weight) / F.max(weight)).alias("tenure_days"),
        weighted_visits(math.inf).alias("visits"),
        weighted_visits(_DAYS_PER_YEAR).alias("visits_last_year"),
        weighted_visits(90).alias("visits_last_quarter"),
        F.bool_or(days_ago.between(1 - _DAYS_PER_YEAR, 0)).alias("returned"),
    )


def _features() -> list[Column]:
    recency = F.col("idle_days")
    tenure = F.greatest("tenure_days", "idle_days")
    # Long inactivity is a stronger churn signal for a frequent buyer than for an occasional one.
    missed_visits = recency * F.col("visits") / (tenure - recency + _DAYS_PER_YEAR)
    counts = [
        recency,
        "visits",
        "visits_last_year",
        "visits_last_quarter",
        missed_visits,
    ]
    # Apply a saturating transform to recency and tenure so that outlier dates don't distort the fit.
    durations = [4 * days / (days + _DAYS_PER_YEAR) for days in (recency, tenure)]
    return [*durations, *map(F.log1p, counts)]


def _fit(train: DataFrame, cut_offs: list[int]) -> Column:
    """Fit the model and return the predicted `probability` as a column expression."""
    features, cut_off = _features(), F.col("cut_off")
    indicators = [(cut_off == day).cast("double") for day in cut_offs]
    # For cut-offs with less than a year of follow-up, assume the odds scale with the square root of the
    # observed time, since most repeat purchases happen early.
    offset = F.log(F.least(-cut_off / _DAYS_PER_YEAR, F.lit(1.0))) / 2
    observed = train.select(
        F.array(*features, *indicators).alias("terms"),
        "returned",
        offset.alias("shortfall"),
    )
    # Add one pseudo-observation per outcome and cut-off as a prior, so the model can be fit on any history.
    prior_rows = [
        {"cut_off": day, "returned": outcome}
        for day in cut_offs
        for outcome in (True, False)
    ]
    prior = literal_dataframe(
        train.sparkSession, prior_rows, "cut_off int, returned boolean"
    ).select(
        F.array(*[F.lit(0.0) for _ in features], *indicators), "returned", F.lit(0.0)
    )
    examples = observed.union(prior).withColumns(
        {"features": array_to_vector("terms"), "label": observed.returned.cast("int")}
    )
    model = GeneralizedLinearRegression(
        family="binomial", offsetCol="shortfall", regParam=1e-3, tol=1e-3
    ).fit(examples)
    weights = model.coefficients.toArray().tolist()
    intercept = model.intercept + median(weights[len(features) :])
    log_odds = sum(
        (weight * feature for weight, feature in zip(weights, features)),
        F.lit(intercept),
    )
    return (1 / (1 + F.exp(-log_odds))).alias("probability")
