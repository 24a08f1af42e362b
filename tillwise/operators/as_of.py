"""As-of (point-in-time) join of events to versioned records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from tillwise.operators.joins import union_by_name
from tillwise.operators.ordering import forward_fill


def as_of_join(
    events_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    time_col: str,
    version_col: str,
) -> DataFrame:
    """Join each event to the latest version of its key at or before the event time.

    Both inputs must have non-null ``key`` and ``time_col`` columns. Ties on time go to the highest
    ``version_col``. Events that precede the first version of their key get nulls.

    Events and versions are unioned and sorted, then the latest version is forward-filled. This
    avoids join fan-out and lets a hot key span as many tasks as it needs.
    """
    value_cols = [name for name in versions_df.columns if name not in (key, time_col)]
    tagged_versions_df = versions_df.select(
        key,
        time_col,
        lit(False).alias("_is_event"),
        col(version_col).alias("_tie"),
        struct(key, *value_cols).alias("_version"),
    )
    tagged_events_df = events_df.withColumns(
        {"_is_event": lit(True), "_tie": xxhash64(*events_df.columns)}
    )
    timeline_df = union_by_name([tagged_versions_df, tagged_events_df])
    filled_df = forward_fill(
        timeline_df, [key, time_col, "_is_event", "_tie"], "_version"
    )
    matched_version = when(col("_version")[key] == col(key), col("_version"))
    return filled_df.filter("_is_event").select(
        *events_df.columns, *(matched_version[name].alias(name) for name in value_cols)
    )
