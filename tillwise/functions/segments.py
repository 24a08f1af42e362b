"""Customer retention segmentation by recency, frequency and monetary value (RFM)."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, when

VIP = "VIP"
LOYAL = "Loyal"
CHURNED = "Churned"
AT_RISK = "At Risk"
NEW = "New / Low Engagement"

SEGMENTS = (VIP, LOYAL, CHURNED, AT_RISK, NEW)


@dataclass(frozen=True)
class SegmentThresholds:
    """Thresholds for the segmentation rules; see :func:`assign_segment`."""

    vip_orders: int = 5
    vip_spend: Decimal = Decimal(300)
    loyal_orders: int = 3
    active_days: int = 60
    churn_days: int = 120


DEFAULT_THRESHOLDS = SegmentThresholds()


def is_vip(thresholds: SegmentThresholds = DEFAULT_THRESHOLDS) -> Column:
    """Check whether ``order_frequency`` and ``total_monetary_value`` meet both VIP thresholds."""
    is_frequent = col("order_frequency") >= thresholds.vip_orders
    return is_frequent & (col("total_monetary_value") >= thresholds.vip_spend)


def assign_segment(thresholds: SegmentThresholds = DEFAULT_THRESHOLDS) -> Column:
    """Assign a segment from ``recency_days``, ``order_frequency`` and ``total_monetary_value``.

    The first matching rule applies, so VIP status takes precedence regardless of recency.
    """
    recency_days = col("recency_days")
    is_frequent = col("order_frequency") >= thresholds.loyal_orders
    return (
        when(is_vip(thresholds), VIP)
        .when(is_frequent & (recency_days <= thresholds.active_days), LOYAL)
        .when(recency_days > thresholds.churn_days, CHURNED)
        .when(recency_days > thresholds.active_days, AT_RISK)
        .otherwise(NEW)
    )
