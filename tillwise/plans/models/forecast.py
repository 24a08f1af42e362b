"""Daily revenue forecasting."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, zeroifnull

from tillwise.defaults import date_or_today
from tillwise.functions.dates import days_since
from tillwise.functions.money import money_sum, revenue
from tillwise.operators.joins import lookup_join
from tillwise.sources.tables import read_shop
from tillwise.workspace import materialize

# Half-life of the exponential weights used to estimate a category's current level.
_HALF_LIFE_DAYS = 14
# Weeks of flat pseudo-observations added to dampen weekday seasonality when history is short.
_MOVING_AVERAGE_WEEKS = 1


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date | None = None,
    horizon_days: int = 30
) -> DataFrame:
    """Return each category's forecast and actual revenue for the days after ``cutoff``.

    The forecast is the category's exponentially smoothed level times a weekday seasonal factor.
    The factors are estimated across all categories, because small ones are too noisy to fit
    separately. The cutoff defaults to today; use an earlier one to backtest the forecast.
    """
    shop = read_shop(spark, data_dir)
    cutoff = date_or_today(cutoff)
    end_date = cutoff + timedelta(days=horizon_days)
    lines = shop.orders.filter(col("order_date") <= end_date)
    daily_revenue = materialize(
        lookup_join(lines, shop.products.select("product_id", "category"), "product_id")
        .groupBy("category", col("order_date").alias("day"))
        .agg(revenue().alias("amount"))
    )
    history = daily_revenue.filter(col("day") <= cutoff)
    factors, exposure = _estimate_weekly_seasonality(history, cutoff)

    weight = F.pow(0.5, days_since("day", cutoff) / _HALF_LIFE_DAYS)
    # Sum as decimals so the result does not depend on aggregation order.
    weighted_sum = F.sum((col("amount") * weight).cast("decimal(38,6)")).cast("double")
    forecast_dates = sequence(lit(cutoff + timedelta(days=1)), lit(end_date))
    return (
        history.groupBy("category")
        .agg((weighted_sum / exposure).alias("level"))
        .withColumn("day", explode(forecast_dates))
        .join(daily_revenue, ["category", "day"], "left")
        .select(
            "category",
            col("day").alias("forecast_date"),
            (col("level") * lit(factors)[F.weekday("day")]).alias("forecast_revenue"),
            zeroifnull("amount").alias("actual_revenue"),
        )
    )


def _estimate_weekly_seasonality(
    history: DataFrame, cutoff: date
) -> tuple[list[float], float]:
    """Return smoothed mean revenue per weekday (Monday first) and its decayed sum over history."""
    by_weekday = (
        history.groupBy(F.weekday("day"))
        .agg(money_sum("amount"), F.min("day"))
        .collect()
    )
    start_date = min((min_date for _, _, min_date in by_weekday), default=cutoff)
    weekdays = [
        (cutoff.weekday() - age) % 7 for age in range((cutoff - start_date).days + 1)
    ]

    totals = {weekday: max(float(amount), 0.0) for weekday, amount, _ in by_weekday}
    # Only the ratios matter, so any positive mean works as a fallback when there is no revenue.
    mean = sum(sorted(totals.values())) / len(weekdays) or 1.0
    factors = [
        (totals.get(day, 0.0) + _MOVING_AVERAGE_WEEKS * mean)
        / (weekdays.count(day) + _MOVING_AVERAGE_WEEKS)
        for day in range(7)
    ]
    weights = (
        factors[day] * 0.5 ** (age / _HALF_LIFE_DAYS)
        for age, day in enumerate(weekdays)
    )
    return factors, sum(weights)
