"""Customer segmentation by clustering instead of fixed thresholds."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from tillwise.defaults import SEED
from tillwise.plans.retention.rfm import RFM_MEASURES, customer_rfm_metrics
from tillwise.workspace import materialize

_POINTS_PER_TASK = 100_000
_MIN_TASKS, _MAX_TASKS = 8, 10_000
# Round well above floating-point summation error to keep results reproducible.
_DECIMALS = 6


def rfm_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    clusters: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Cluster buyers with k-means on recency, log frequency and log spend.

    The features are standardized to give them equal weight. Cluster 1 has the highest spend.
    """
    metrics = customer_rfm_metrics(spark, data_dir, as_of=as_of)
    buyers = materialize(metrics.select("customer_id", *RFM_MEASURES))
    row_count, features = _standardize(
        buyers,
        log1p(greatest(col("total_monetary_value").cast("double"), lit(0.0))),
        log("order_frequency"),
        col("recency_days").cast("double"),
    )
    if row_count == 0:
        return buyers.withColumn("cluster_id", lit(1))

    # K-means initialization samples per partition, so partitioning must depend only on the data.
    num_partitions = min(row_count // _POINTS_PER_TASK + _MIN_TASKS, _MAX_TASKS)
    partitioned = buyers.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    model = KMeans(k=clusters, seed=seed, maxIter=50, tol=0.01).fit(
        partitioned.select(array_to_vector(array(*features)).alias("features"))
    )
    centroids = sorted(
        (c.round(_DECIMALS).tolist() for c in model.clusterCenters()), reverse=True
    )
    distances = [
        struct(
            _squared_distance(features, centroid).alias("distance"), lit(i).alias("id")
        )
        for i, centroid in enumerate(centroids, 1)
    ]
    return buyers.withColumn("cluster_id", array_min(array(*distances))["id"])


def _standardize(df: DataFrame, *features: Column) -> tuple[int, list[Column]]:
    """Return the row count and each feature's z-score, or 0 for a constant feature."""
    moments = [
        array(F.round(avg(feature), _DECIMALS), F.round(stddev_pop(feature), _DECIMALS))
        for feature in features
    ]
    row_count, *stats = df.agg(count("*"), *moments).first()
    return row_count, [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats, strict=True)
    ]


def _squared_distance(features: list[Column], centroid: list[float]) -> Column:
    return sum((x - c) ** 2 for x, c in zip(features, centroid, strict=True))
