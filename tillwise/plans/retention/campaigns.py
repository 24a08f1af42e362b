"""Target lists and metrics for marketing campaigns."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, map_from_arrays

from tillwise.functions.money import money_sum, safe_divide, revenue
from tillwise.functions.segments import (
    AT_RISK,
    CHURNED,
    LOYAL,
    NEW,
    SEGMENTS,
    DEFAULT_THRESHOLDS,
    VIP,
    SegmentThresholds,
    is_vip,
)
from tillwise.operators.groups import first_per_group
from tillwise.operators.joins import lookup_join
from tillwise.operators.offers import top_unpurchased_products
from tillwise.plans.retention.rfm import (
    summarize_buyers,
    spend_sort_order,
    segment_buyers,
)
from tillwise.plans.sales.products import revenue_sort_order, product_sales
from tillwise.sources.csv_files import export_report
from tillwise.sources.tables import Shop, read_shop
from tillwise.workspace import materialize

# Marketing action for each segment.
SEGMENT_ACTIONS = {
    VIP: "loyalty_perks",
    LOYAL: "upsell",
    CHURNED: "win_back",
    AT_RISK: "upsell",
    NEW: "onboarding",
}


def campaign_targets(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    segments: Sequence[str] = SEGMENTS,
    as_of: date | None = None,
    thresholds: SegmentThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Export buyers in ``segments`` with their marketing action, sorted by spend descending."""
    if unknown := set(segments) - set(SEGMENTS):
        raise ValueError(f"Unknown segments {sorted(unknown)}; choose from {SEGMENTS}.")
    actions = map_from_arrays(
        lit(list(SEGMENT_ACTIONS)), lit(list(SEGMENT_ACTIONS.values()))
    )
    targets = (
        segment_buyers(summarize_buyers(read_shop(spark, data_dir)), as_of, thresholds)
        .filter(col("customer_segment").isin(list(segments)))
        .withColumn("action", actions[col("customer_segment")])
    )
    return export_report(targets, spend_sort_order(), output_dir, "campaign_targets")


def segment_category_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    thresholds: SegmentThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return buyer count, revenue and share of segment revenue for each segment and category."""
    shop = read_shop(spark, data_dir)
    segments = segment_buyers(summarize_buyers(shop), as_of, thresholds)
    segment_revenue = F.sum("total_revenue").over(
        Window.partitionBy("customer_segment")
    )
    return (
        _category_spend(shop)
        .join(segments, "customer_id")
        .groupBy("customer_segment", "category")
        .agg(count("*").alias("buyers"), money_sum("spend").alias("total_revenue"))
        .withColumn("segment_share", safe_divide(col("total_revenue"), segment_revenue))
    )


def win_back_offers(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    thresholds: SegmentThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """List buyers inactive for longer than the churn threshold, with a product to offer each.

    This includes VIPs, who are never classified as churned. The offer is the highest-revenue
    product the customer has not purchased in the category they spent the most on.
    """
    shop = read_shop(spark, data_dir)
    top_categories = first_per_group(
        _category_spend(shop), ["customer_id"], [desc("spend"), "category"]
    )
    inactive_buyers = materialize(
        segment_buyers(summarize_buyers(shop), as_of, thresholds)
        .filter(col("recency_days") > thresholds.churn_days)
        .select("customer_id", "recency_days", is_vip(thresholds).alias("is_vip"))
        .join(top_categories.drop("spend"), "customer_id", "left")
        .withColumnRenamed("category", "favorite_category")
    )
    recommendations = top_unpurchased_products(
        product_sales(shop).select(
            col("category").alias("shelf"), "product_id", "total_revenue"
        ),
        revenue_sort_order(),
        shoppers=inactive_buyers.select(
            "customer_id", col("favorite_category").alias("shelf")
        ),
        purchases=shop.orders,
        count=1,
    )
    offers = recommendations.select(
        "customer_id", col("product_id").alias("offer_product_id")
    )
    return inactive_buyers.join(offers, "customer_id", "left")


def _category_spend(shop: Shop) -> DataFrame:
    categorized = lookup_join(
        shop.orders, shop.products.select("product_id", "category"), "product_id"
    )
    return categorized.groupBy("customer_id", "category").agg(revenue().alias("spend"))
