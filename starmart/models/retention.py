"""Predict which consumers will make a repeat purchase next year."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starmart.reports.buyers import filter_consumer_lines
from starmart.sources.scratch import checkpointed

FEATURES = ("log1p(past_orders)", "log1p(days_since_last)", "log1p(days_since_first)")


def predict_repeat_purchase(sales: DataFrame, year: int) -> DataFrame:
    """Return the purchase probability and actual outcome in `year` for each consumer with an earlier order.

    Trains a logistic regression on the previous year's outcomes, using order count, recency and tenure
    as of that year's start. Scoring uses features as of the start of `year` to avoid data leakage.
    """
    orders = (
        filter_consumer_lines(sales)
        .filter(f"Ano <= {year}")
        .groupBy("ClienteKey", "NumeroPedido")
        .agg(
            F.expr("min(DataPedido) AS first_day"),
            *(
                F.expr(f"max(DataPedido) FILTER (WHERE Ano < {yr}) AS last_before_{yr}")
                for yr in (year - 1, year)
            ),
            *(
                F.expr(f"bool_or(Ano = {yr}) AS bought_in_{yr}")
                for yr in (year - 1, year)
            ),
        )
    )
    snapshot_args = ", ".join(
        f"DATE'{yr}-01-01', last_before_{yr}, bought_in_{yr}" for yr in (year - 1, year)
    )
    consumers = checkpointed(
        orders.selectExpr(
            "ClienteKey",
            "first_day",
            f"stack(2, {snapshot_args}) AS (as_of, last_day, bought)",
        )
        .groupBy("ClienteKey", "as_of")
        .agg(
            F.expr("count(last_day) AS past_orders"),
            F.expr("datediff(as_of, max(last_day)) AS days_since_last"),
            F.expr("datediff(as_of, min(first_day)) AS days_since_first"),
            F.expr("bool_or(bought) AS bought_again"),
        )
        .filter("past_orders > 0")
    )
    probability = _fit_probability(consumers.filter(f"year(as_of) = {year - 1}"))
    return consumers.filter(f"year(as_of) = {year}").select(
        "ClienteKey",
        "past_orders",
        probability.alias("repeat_probability"),
        "bought_again",
    )


def _fit_probability(training_df: DataFrame) -> Column:
    """Fit the model and return a probability column, or the smoothed base rate if either class is missing."""
    row_count, positive_count = training_df.selectExpr(
        "count(*)", "count_if(bought_again)"
    ).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))
    features = [F.expr(feature) for feature in FEATURES]
    labelled = training_df.select(
        array_to_vector(F.array(features)), F.expr("double(bought_again)")
    )
    regression = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-4)
    model = regression.fit(labelled.toDF("features", "label"))
    # Round the weights to six decimals to remove noise from floating-point summation order.
    intercept, *weights = (
        round(float(weight), 6) for weight in (model.intercept, *model.coefficients)
    )
    log_odds = intercept + sum(
        weight * feature for weight, feature in zip(weights, features)
    )
    return 1 / (1 + F.exp(-log_odds))


def evaluate_predictions(predictions: DataFrame) -> Row:
    """Return ROC AUC and the predicted and actual repeat rates, using probabilities rounded to four decimals."""
    score_bins = predictions.groupBy(
        F.expr("bround(repeat_probability, 4) AS level")
    ).agg(
        F.expr("count_if(bought_again) AS bought"),
        F.expr("count_if(NOT bought_again) AS lost"),
    )
    ranked = score_bins.selectExpr(
        "*", "sum(lost) OVER (ORDER BY level) - lost / 2 AS lost_below"
    )
    return ranked.selectExpr(
        "try_divide(sum(bought * lost_below), double(sum(bought)) * sum(lost)) AS auc",
        "sum(level * (bought + lost)) / sum(bought + lost) AS predicted_rate",
        "sum(bought) / sum(bought + lost) AS actual_rate",
    ).first()
