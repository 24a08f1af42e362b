"""Customer-level churn, spend and repeat purchase predictions."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    exp,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    min_by,
    posexplode,
    when,
    zeroifnull,
)

from tillwise.defaults import date_or_today
from tillwise.functions.dates import days_since
from tillwise.functions.money import money_sum, revenue
from tillwise.functions.segments import DEFAULT_THRESHOLDS
from tillwise.operators.groups import top_n_per_group
from tillwise.operators.joins import lookup_join
from tillwise.operators.shares import repartition_for_size, reading_in_shares
from tillwise.plans.models.regression import fit_glm
from tillwise.schema import ORDER_LINES
from tillwise.sources.tables import Shop, read_shop, read_table
from tillwise.workspace import materialize

# A buyer who is inactive for this many days has exceeded the churn threshold.
HORIZON_DAYS = DEFAULT_THRESHOLDS.churn_days + 1

# The weight of a visit (a day with a purchase) decays by a factor of e over this many days.
_ACTIVITY_DECAY_DAYS = 45
# Number of observations at which a group's own mean and the prior have equal weight.
_VISIT_PRIOR_STRENGTH = 2
_COUNTRY_PRIOR_STRENGTH = 20


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date | None = None,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Predict each buyer's probability of having no order lines in the horizon after ``cutoff``.

    A logistic regression is trained on a snapshot from one horizon earlier, whose labels are
    known by the cutoff. ``churned`` is true if the data has no order lines in the horizon. The
    cutoff defaults to today; set it a full horizon back to backtest against actual outcomes.
    """
    train_df, scoring_df = _build_training_and_scoring_sets(
        spark, data_dir, date_or_today(cutoff), horizon_days
    )
    churned = col("later_visits") == 0
    probability = fit_glm(train_df, _activity_features(), churned, "binomial")
    return scoring_df.select(
        "customer_id", probability.alias("churn_probability"), churned.alias("churned")
    )


def customer_value_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date | None = None,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return each buyer's predicted and actual spend in the horizon after ``cutoff``.

    The prediction is the number of purchase days, from a Poisson regression, times the spend per
    purchase day. The latter is the buyer's own average, shrunk towards the overall geometric mean
    when their history is short. Modeling day counts keeps spend outliers from dominating the fit.
    """
    train_df, scoring_df = _build_training_and_scoring_sets(
        spark, data_dir, date_or_today(cutoff), horizon_days
    )
    predicted_visits = fit_glm(
        train_df, _activity_features(), col("later_visits"), "poisson"
    )
    spend = greatest(col("spend").cast("double"), lit(0.0))
    geometric_mean = expm1(avg(log1p(spend / col("visits"))))
    prior_mean = scoring_df.agg(F.round(geometric_mean, 2)).scalar()
    spend_per_visit = (spend + prior_mean * _VISIT_PRIOR_STRENGTH) / (
        col("visits") + _VISIT_PRIOR_STRENGTH
    )
    return scoring_df.select(
        "customer_id",
        col("spend").alias("past_spend"),
        (least(predicted_visits, lit(horizon_days)) * spend_per_visit).alias(
            "predicted_spend"
        ),
        col("later_spend").alias("actual_spend"),
    )


def repeat_purchase_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date | None = None,
    as_of: date | None = None,
    window_days: int = DEFAULT_THRESHOLDS.active_days,
) -> DataFrame:
    """Predict which first-time buyers place another order within ``window_days``.

    Scores buyers whose first order is after ``cutoff`` and whose window has ended by ``as_of``,
    and trains on those whose window had ended by the cutoff. The logistic regression uses features
    known on the first order date: the country's repeat rate, the time since signup and that day's
    order count. ``as_of`` defaults to today, and the cutoff to 121 days before it.
    """
    as_of = date_or_today(as_of)
    cutoff = cutoff or as_of - timedelta(days=HORIZON_DAYS)
    window = timedelta(days=window_days)
    first_purchases = materialize(
        _label_first_purchases(read_shop(spark, data_dir), window_days)
    )
    train_df = first_purchases.filter(col("first_order_date") <= cutoff - window)
    scoring_df = first_purchases.filter(
        (col("first_order_date") > cutoff) & (col("first_order_date") <= as_of - window)
    )

    count_exprs = [
        count("*").alias("residents"),
        count_if("repeated").alias("repeaters"),
    ]
    country_counts = materialize(train_df.groupBy("country").agg(*count_exprs))
    buyer_count, repeat_count = train_df.agg(*count_exprs).first()
    pseudocount = _COUNTRY_PRIOR_STRENGTH * (repeat_count + 0.5) / (buyer_count + 1)
    repeat_rate = (zeroifnull("repeaters") + pseudocount) / (
        zeroifnull("residents") + _COUNTRY_PRIOR_STRENGTH
    )
    features = [
        log(repeat_rate / (1 - repeat_rate)),
        log1p(F.abs(datediff("first_order_date", "signup_date"))),
        log1p("first_day_orders"),
    ]
    train_df, scoring_df = (
        lookup_join(df, country_counts, "country", "left")
        for df in (train_df, scoring_df)
    )
    probability = fit_glm(train_df, features, col("repeated"), "binomial")
    return scoring_df.select(
        "customer_id",
        "first_order_date",
        probability.alias("repeat_probability"),
        "repeated",
    )


def _build_training_and_scoring_sets(
    spark: SparkSession, data_dir: str, cutoff: date, horizon_days: int
) -> tuple[DataFrame, DataFrame]:
    """Return buyer snapshots one horizon before ``cutoff`` (training) and at it (scoring)."""
    lines = read_table(spark, data_dir, ORDER_LINES)
    row_count = lines.count()
    visit_keys = ["customer_id", "order_date"]
    # Pre-aggregate by day before partitioning by customer to limit skew from frequent buyers.
    daily_spend = (
        repartition_for_size(lines, row_count, *visit_keys)
        .groupBy(*visit_keys)
        .agg(revenue().alias("amount"))
    )
    visits = repartition_for_size(daily_spend, row_count, "customer_id")
    train_cutoff = cutoff - timedelta(days=horizon_days)
    ages = array(
        days_since("order_date", train_cutoff), days_since("order_date", cutoff)
    )
    age = col("age")
    past_age = when(age >= 0, age)
    in_horizon = age.between(-horizon_days, -1)
    # Integer millionths make the sum order-independent; adding 1 keeps the oldest weights nonzero.
    weight = floor(exp(-past_age / _ACTIVITY_DECAY_DAYS) * 1e6) + 1
    snapshots = (
        visits.select("customer_id", "amount", posexplode(ages).alias("view", "age"))
        .groupBy("view", "customer_id")
        .agg(
            F.min(past_age).alias("recency"),
            F.max(past_age).alias("tenure"),
            count(past_age).alias("visits"),
            (F.sum(weight) / 1e6).alias("recent_visits"),
            money_sum(when(age >= 0, col("amount"))).alias("spend"),
            count_if(in_horizon).alias("later_visits"),
            zeroifnull(money_sum(when(in_horizon, col("amount")))).alias("later_spend"),
        )
        .filter(col("visits") > 0)
    )
    with reading_in_shares(spark, row_count):
        snapshots = materialize(snapshots)
    return snapshots.filter(col("view") == 0), snapshots.filter(col("view") == 1)


def _activity_features() -> list[Column]:
    """Return log-scaled recent activity, tenure and expected visits since the last purchase."""
    visit_rate = col("visits") / (col("tenure") + 30)
    return [log("recent_visits"), log1p("tenure"), log1p(col("recency") * visit_rate)]


def _label_first_purchases(shop: Shop, window_days: int) -> DataFrame:
    """Return each buyer's first order date and whether they reordered in the window after it."""
    daily_orders = (
        shop.orders.groupBy("customer_id", "order_id")
        .agg(F.min("order_date").alias("opened"))
        .groupBy("customer_id", "opened")
        .agg(count("*").alias("orders"))
    )
    first_two_dates = top_n_per_group(
        daily_orders, ["customer_id"], ["opened"], 2, "day_no"
    )
    first_purchases = first_two_dates.groupBy("customer_id").agg(
        F.min("opened").alias("first_order_date"),
        min_by("orders", "opened").alias("first_day_orders"),
        datediff(F.max("opened"), F.min("opened"))
        .between(1, window_days)
        .alias("repeated"),
    )
    customers = shop.customers.select("customer_id", "country", "signup_date")
    return customers.join(first_purchases, "customer_id")
