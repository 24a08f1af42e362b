"""Quantile-based buyer rankings, as an alternative to fixed thresholds."""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
    posexplode,
)

from tillwise.functions.money import money_sum, safe_divide
from tillwise.operators.ordering import exact_quantiles, number_rows
from tillwise.plans.retention.rfm import (
    RFM_MEASURES,
    summarize_buyers,
    spend_sort_order,
    customer_rfm_metrics,
)
from tillwise.schema import MONEY
from tillwise.sources.tables import read_shop
from tillwise.workspace import materialize

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_SKETCH_ACCURACY = 2000


def rfm_quintile_scores(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend.

    The score increases by one for each full 20% of buyers that rank strictly lower, so ties get
    the same score. This requires only the four exact quintile boundaries per measure.
    """
    metrics = customer_rfm_metrics(spark, data_dir, as_of=as_of)
    buyers = materialize(metrics.select("customer_id", *RFM_MEASURES))
    measures = {
        "r_score": -col("recency_days"),
        "f_score": col("order_frequency"),
        "m_score": col("total_monetary_value"),
    }
    cutoffs = exact_quantiles(
        buyers, measures, [Fraction(quintile, 5) for quintile in range(1, 5)]
    )
    return buyers.withColumns(
        {
            score: sum(
                ((measure > cutoff).cast("int") for cutoff in cutoffs[score]), lit(1)
            )
            for score, measure in measures.items()
        }
    )


def approx_rfm_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of recency, frequency and spend, as a guide to choosing thresholds."""
    measure_map = create_map(
        lit("recency"),
        "recency_days",
        lit("frequency"),
        "order_frequency",
        lit("spend"),
        "total_monetary_value",
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    stats = (
        customer_rfm_metrics(spark, data_dir, as_of=as_of)
        .select(explode(measure_map).alias("measure", "value"))
        .groupBy("measure")
        .agg(
            count("*").alias("buyers"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            percentile_approx("value", probabilities, _SKETCH_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    # The sketch stores doubles, so rounding can push a very large amount outside the true range.
    clamped_estimate = greatest("lowest", least("highest", "estimate"))
    return stats.select("*", posexplode("estimates").alias("i", "estimate")).select(
        "measure",
        lit(list(percentiles))[col("i")].alias("percentile"),
        "buyers",
        clamped_estimate.cast(MONEY).alias("estimate"),
    )


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend per buyer decile, with top spenders in decile 1, to test the 80/20 rule."""
    spend_col = "total_monetary_value"
    buyers = summarize_buyers(read_shop(spark, data_dir)).select(
        "customer_id", spend_col
    )
    ranked, buyer_count = number_rows(buyers, spend_sort_order(), "position", start=0)
    decile = expr(f"1 + 10 * position div {max(buyer_count, 1)}").cast("int")
    deciles = ranked.groupBy(decile.alias("decile")).agg(
        count("*").alias("buyers"),
        F.min(spend_col).alias("min_spend"),
        F.max(spend_col).alias("max_spend"),
        money_sum(spend_col).alias("total_spend"),
    )
    cumulative_spend = F.sum("total_spend").over(Window.orderBy("decile"))
    grand_total = F.sum("total_spend").over(Window.partitionBy())
    return deciles.withColumn(
        "cumulative_share", safe_divide(cumulative_spend, grand_total)
    )
