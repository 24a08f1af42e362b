"""Product recommendations based on clusters of customers with similar preferences.

Scoring every customer against every product, or every pair of a customer's products, does not
scale. Clustering customers by preference only requires scans of the purchases, and produces one
ranked list per cluster from which each customer's recommendations are selected.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, ceil, col, desc, lit, zeroifnull

from tillwise.defaults import date_or_today
from tillwise.operators.groups import first_per_group, top_n_per_group
from tillwise.operators.joins import lookup_join, union_by_name
from tillwise.operators.offers import top_unpurchased_products
from tillwise.operators.shares import repartition_for_size
from tillwise.schema import ORDER_LINES
from tillwise.session import run_concurrently
from tillwise.sources.tables import read_table
from tillwise.workspace import materialize

# Smoothing prior: each cluster is scored as if it had this many additional average customers.
_AVG_CLUSTER_SIZE = 20
# Products bought by more than this fraction of customers are a weak signal of preference.
_MASS_MARKET_SHARE = 0.02


def product_recommendations(
    spark: SparkSession, data_dir: str, *, cutoff: date | None = None, count: int = 10
) -> DataFrame:
    """Recommend the top ``count`` products that each buyer had not purchased by ``cutoff``.

    A product's score is its number of buyers in the customer's cluster, excluding the first, plus
    a small global popularity baseline. Small clusters therefore fall back to the bestsellers.
    """
    lines = read_table(spark, data_dir, ORDER_LINES)
    history = lines.filter(col("order_date") <= date_or_today(cutoff))
    keys = ["customer_id", "product_id"]
    purchases = materialize(
        repartition_for_size(history, lines.count(), *keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("lines"))
    )
    popularity = materialize(
        purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    )
    customer_count = purchases.select("customer_id").distinct().count()
    clusters = assign_preference_clusters(purchases, popularity, customer_count)

    baseline = col("buyers") * (_AVG_CLUSTER_SIZE / max(customer_count, 1))
    cluster_scores = _count_cluster_buyers(purchases, clusters, popularity).select(
        col("taste").alias("shelf"),
        "product_id",
        (col("fans") - 1 + baseline).alias("score"),
    )
    global_scores = popularity.select(
        lit(0).alias("shelf"), "product_id", baseline.alias("score")
    )
    sort_order = [desc("score"), asc("product_id")]

    def generate_candidates(
        scores_and_customers: tuple[DataFrame, DataFrame],
    ) -> DataFrame:
        product_scores, customers = scores_and_customers
        return top_unpurchased_products(
            product_scores, sort_order, customers, purchases, count
        )

    # A product missing from the customer's cluster list has only its global score, so the top
    # candidates from the two lists include the top products of the whole catalog.
    cluster_inputs = (cluster_scores, clusters.withColumnRenamed("taste", "shelf"))
    global_inputs = (
        global_scores,
        clusters.select("customer_id", lit(0).alias("shelf")),
    )
    candidate_dfs = run_concurrently(
        spark, generate_candidates, [cluster_inputs, global_inputs]
    )
    candidates = repartition_for_size(
        union_by_name(candidate_dfs),
        len(candidate_dfs) * customer_count * count,
        "customer_id",
    )
    scores = candidates.groupBy(*keys).agg(F.max("score").alias("score"))
    recommendations = top_n_per_group(
        scores, ["customer_id"], sort_order, count, "offer_rank"
    )
    return recommendations.select("customer_id", "offer_rank", "product_id")


def assign_preference_clusters(
    purchases: DataFrame, popularity: DataFrame, customer_count: int
) -> DataFrame:
    """Assign each customer a cluster label (``taste``) with one round of label propagation.

    A customer's initial label is their most purchased product, preferring non-mass-market ones.
    Each product then takes the most common label among its buyers, and each customer is
    relabeled by a weighted vote over the products they purchased.
    """
    row_count = purchases.count()
    with_popularity = lookup_join(
        purchases, popularity, "product_id", expected=row_count
    )
    is_mass_market = col("buyers") > _MASS_MARKET_SHARE * customer_count
    sort_order = [is_mass_market, desc("lines"), desc("buyers"), "product_id"]
    initial_labels = materialize(
        first_per_group(with_popularity, ["customer_id"], sort_order).select(
            "customer_id", col("product_id").alias("taste")
        )
    )
    buyer_counts = _count_cluster_buyers(purchases, initial_labels, popularity)
    # Use integer thousandths so the vote totals do not depend on aggregation order.
    confidence = ceil(1000 * (col("fans") - 1) / col("buyers"))
    product_labels = materialize(
        first_per_group(buyer_counts, ["product_id"], [desc("fans"), "taste"]).select(
            "product_id", "taste", confidence.alias("conviction")
        )
    )
    labeled_purchases = lookup_join(
        purchases, product_labels, "product_id", expected=row_count
    )
    votes = (
        repartition_for_size(
            union_by_name([labeled_purchases, initial_labels]),
            row_count,
            "customer_id",
            "taste",
        )
        .groupBy("customer_id", "taste")
        .agg(zeroifnull(F.sum(col("lines") * col("conviction"))).alias("votes"))
    )
    final_labels = first_per_group(votes, ["customer_id"], [desc("votes"), "taste"])
    return materialize(final_labels.drop("votes"))


def _count_cluster_buyers(
    purchases: DataFrame, clusters: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Count each product's buyers per cluster (``fans``) and overall, keeping ``fans > 1``."""
    row_count = purchases.count()
    buyer_counts = (
        repartition_for_size(
            lookup_join(purchases, clusters, "customer_id", expected=row_count),
            row_count,
            "taste",
            "product_id",
        )
        .groupBy("taste", "product_id")
        .agg(F.count("*").alias("fans"))
        .filter(col("fans") > 1)
    )
    return lookup_join(buyer_counts, popularity, "product_id", keys_from=purchases)
