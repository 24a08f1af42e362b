"""Tests that models beat baselines on held-out data and do not leak post-cutoff data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.support import (
    LARGE_DATA_CONF,
    customer,
    bind_test_dates,
    make_order_line,
    make_input_dir,
    product,
    query,
    rows_of,
    settings,
    tuples,
)
from tillwise.jobs import load_reference_sql
from tillwise.plans.models.clusters import rfm_clusters
from tillwise.plans.models.customers import (
    churn_prediction,
    customer_value_prediction,
    repeat_purchase_prediction,
)
from tillwise.plans.models.forecast import revenue_forecast
from tillwise.plans.models.recommendations import product_recommendations
from tillwise.plans.models.regression import fit_glm

MODELS = [
    churn_prediction,
    customer_value_prediction,
    repeat_purchase_prediction,
    rfm_clusters,
    product_recommendations,
    revenue_forecast,
]

BUYER_OUTCOMES_SQL = load_reference_sql(churn_prediction, "buyer_outcomes")


def to_pandas_by_customer(df):
    return df.orderBy("customer_id").toArrow().to_pandas()


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_churn_auc_matches_recency_baseline_and_is_calibrated(spark, medium_dir):
    predictions = to_pandas_by_customer(
        bind_test_dates(churn_prediction)(spark, medium_dir)
    )
    expected = query(medium_dir, BUYER_OUTCOMES_SQL).to_pandas()
    assert predictions[["customer_id", "churned"]].equals(
        expected[["customer_id", "churned"]]
    )
    probability = predictions.churn_probability
    assert (
        area_under_roc(probability, predictions.churned)
        >= area_under_roc(expected.silence, predictions.churned) - 0.02
    )
    assert (
        (probability - predictions.churned) ** 2
    ).mean() < 0.8 * predictions.churned.var(ddof=0)


def test_predicted_value_beats_past_spend_and_mean_baselines(spark, large_dir):
    predictions = to_pandas_by_customer(
        bind_test_dates(customer_value_prediction)(spark, large_dir)
    )
    observed_cols = ["customer_id", "past_spend", "actual_spend"]
    assert predictions[observed_cols].equals(
        query(large_dir, BUYER_OUTCOMES_SQL).to_pandas()[observed_cols]
    )
    predictions = predictions.astype(float)
    rank_correlation = predictions.rank().corr().actual_spend
    assert rank_correlation.predicted_spend > rank_correlation.past_spend
    actual = predictions.actual_spend
    assert (predictions.predicted_spend - actual).abs().mean() < (
        actual.mean() - actual
    ).abs().mean()


def test_repeat_purchase_auc_beats_random_baseline(spark, large_dir):
    predictions = to_pandas_by_customer(
        bind_test_dates(repeat_purchase_prediction)(spark, large_dir)
    )
    reference_sql = load_reference_sql(repeat_purchase_prediction, "repeat_purchases")
    assert predictions.drop(columns="repeat_probability").equals(
        query(large_dir, reference_sql).to_pandas()
    )
    assert area_under_roc(predictions.repeat_probability, predictions.repeated) > 0.65


def test_clusters_are_compact_and_deterministic(spark, medium_dir):
    assignments = to_pandas_by_customer(
        bind_test_dates(rfm_clusters)(spark, medium_dir)
    )
    spend = assignments.total_monetary_value.astype(float).clip(lower=0)
    features = pd.concat(
        [
            np.log1p(spend),
            np.log(assignments.order_frequency),
            assignments.recency_days,
        ],
        axis=1,
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(assignments.cluster_id).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.iloc[:, 0].is_monotonic_decreasing
    )
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == assignments.cluster_id).mean() > 0.97
    assert (
        distances[np.arange(len(assignments)), assignments.cluster_id - 1].sum()
        < 0.33 * features.size
    )
    with settings(spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "7"}):
        assert to_pandas_by_customer(
            bind_test_dates(rfm_clusters)(spark, medium_dir)
        ).equals(assignments)


def get_purchases_by_customer(data_dir, condition):
    sql = f"SELECT customer_id, list(product_id) FROM order_lines WHERE {condition} GROUP BY 1"
    return {
        customer_id: set(products)
        for customer_id, products in tuples(query(data_dir, sql))
    }


def get_recommendations_by_customer(spark, data_dir):
    recommendations = {}
    for customer_id, rank, product_id in rows_of(
        bind_test_dates(product_recommendations)(spark, data_dir)
    ):
        recommendations.setdefault(customer_id, []).append(product_id)
        assert rank == len(recommendations[customer_id])
    return recommendations


def test_recommendation_hit_rate_beats_bestseller_baseline(spark, large_dir):
    past_purchases = get_purchases_by_customer(large_dir, "order_date <= '2024-04-30'")
    holdout_purchases = get_purchases_by_customer(
        large_dir, "order_date > '2024-04-30'"
    )
    buyer_counts = pd.Series(
        [item for items in past_purchases.values() for item in items]
    ).value_counts()
    ranked_items = sorted(
        buyer_counts.index, key=lambda item: (-buyer_counts[item], item)
    )
    bestsellers = {
        customer_id: [
            item for item in ranked_items[: len(items) + 10] if item not in items
        ][:10]
        for customer_id, items in past_purchases.items()
    }

    def count_hits(recommendations):
        return sum(
            not holdout_purchases.get(customer_id, set()).isdisjoint(items)
            for customer_id, items in recommendations.items()
        )

    assert count_hits(
        get_recommendations_by_customer(spark, large_dir)
    ) > 1.1 * count_hits(bestsellers)


def test_recommends_unpurchased_products_up_to_limit(
    spark, awkward_dir, tmp_path, as_if_large
):
    lines = [
        make_order_line(20 * c + p, c, c, p, day="2024-01-01")
        for c in range(1, 14)
        for p in range(c)
    ]
    for data_dir in (awkward_dir, make_input_dir(tmp_path, order_lines=lines)):
        past_purchases = get_purchases_by_customer(
            data_dir, "order_date <= '2024-04-30'"
        )
        recommendations = get_recommendations_by_customer(spark, data_dir)
        for customer_id, items in past_purchases.items():
            candidates = set().union(*past_purchases.values()) - items
            recommended = recommendations.get(customer_id, [])
            assert (
                len(recommended)
                == len(candidates.intersection(recommended))
                == min(10, len(candidates))
            )


def test_forecast_beats_four_week_mean_baseline(spark, large_dir):
    model_rows = rows_of(bind_test_dates(revenue_forecast)(spark, large_dir))
    baseline_rows = rows_of(
        query(
            large_dir, load_reference_sql(revenue_forecast, "four_week_mean_forecast")
        )
    )
    assert [(*key, actual) for *key, _, actual in model_rows] == [
        (*key, actual) for *key, _, actual in baseline_rows
    ]

    def sum_absolute_errors(rows):
        return sum(abs(forecast - float(actual)) for *_, forecast, actual in rows)

    assert sum_absolute_errors(model_rows) < 0.8 * sum_absolute_errors(baseline_rows)


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (churn_prediction, "churned"),
        (customer_value_prediction, "actual_spend"),
        (product_recommendations, "none"),
        (revenue_forecast, "actual_revenue"),
    ],
)
def test_post_cutoff_orders_do_not_affect_predictions(
    spark, small_dir, tmp_path, job, outcome
):
    cutoff = date(2024, 3, 1)
    history_dir = make_input_dir(
        tmp_path,
        products=tuples(query(small_dir, "FROM products")),
        order_lines=tuples(
            query(small_dir, f"FROM order_lines WHERE order_date <= '{cutoff}'")
        ),
    )
    full_df, truncated_df = (
        job(spark, data_dir, cutoff=cutoff) for data_dir in (small_dir, history_dir)
    )
    assert rows_of(full_df.drop(outcome)) == rows_of(truncated_df.drop(outcome))


def test_repeat_prediction_uses_only_first_order_day_of_new_customers(
    spark, small_dir, tmp_path
):
    visible_lines_sql = """
        FROM order_lines
        QUALIFY order_date <= '2024-03-01'
            OR order_date = min(order_date) OVER (PARTITION BY customer_id)
    """
    first_day_dir = make_input_dir(
        tmp_path,
        customers=tuples(query(small_dir, "FROM customers")),
        order_lines=tuples(query(small_dir, visible_lines_sql)),
    )
    predict = bind_test_dates(repeat_purchase_prediction)
    full_df, truncated_df = (
        predict(spark, data_dir) for data_dir in (small_dir, first_day_dir)
    )
    assert rows_of(full_df.drop("repeated")) == rows_of(truncated_df.drop("repeated"))


@pytest.fixture(scope="module")
def uniform_dir(tmp_path_factory):
    """Create data with only two customer profiles, so features are collinear and labels separable."""
    order_dates = [
        ["2023-08-01"],
        ["2023-08-01", "2023-09-01", "2023-12-01", "2024-04-01"],
    ]
    orders = [
        (customer_id, day)
        for customer_id in range(80)
        for day in order_dates[customer_id % 2]
    ] + [(80, "2024-04-01")]
    return make_input_dir(
        tmp_path_factory.mktemp("uniform"),
        customers=[customer(i, country="AB"[i % 2]) for i in range(81)],
        products=[product(1)],
        order_lines=[
            make_order_line(i, i, customer_id, day=day)
            for i, (customer_id, day) in enumerate(orders)
        ],
    )


@pytest.mark.parametrize("job", MODELS)
@pytest.mark.parametrize("folder", ["awkward_dir", "uniform_dir"])
def test_predictions_stay_finite_on_degenerate_data(spark, request, job, folder):
    predictions = (
        bind_test_dates(job)(spark, request.getfixturevalue(folder))
        .toArrow()
        .to_pandas()
    )
    assert not predictions.isna().any(axis=None)
    assert np.isfinite(predictions.select_dtypes(float)).all(axis=None)
    assert all(
        predictions[name].between(0, 1).all()
        for name in predictions.filter(like="probability")
    )


def test_glm_is_stable_when_one_training_row_is_added(spark):
    def fit_and_predict(train_size):
        feature = col("id") / 10
        probability = fit_glm(
            spark.range(train_size), [feature], col("id") >= 15, "binomial"
        )
        return np.array(tuples(spark.range(30).select(probability))).ravel()

    scores_before = fit_and_predict(29)
    scores_after = fit_and_predict(30)
    assert 0.05 < scores_before.min() < 0.35 and 0.65 < scores_before.max() < 0.95
    assert np.abs(scores_before - scores_after).max() < 0.05


def test_weekly_seasonality_strengthens_with_more_history(spark, tmp_path):
    def compute_saturday_lift(history_days):
        dates = [date(2024, 5, 31 - offset) for offset in range(history_days)]
        lines = [
            make_order_line(d.day, 1, quantity=5 if d.weekday() == 5 else 1, day=str(d))
            for d in dates
        ]
        data_dir = make_input_dir(
            tmp_path / str(history_days), products=[product(1)], order_lines=lines
        )
        saturday, sunday = rows_of(bind_test_dates(revenue_forecast)(spark, data_dir))[
            :2
        ]
        return saturday[2] / sunday[2]

    assert (
        2
        < compute_saturday_lift(13)
        < compute_saturday_lift(14)
        < compute_saturday_lift(28)
        < 5
    )
