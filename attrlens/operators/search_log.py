"""Aggregations over the search request log, which may contain duplicate requests."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from attrlens.functions import clock, filters


def extract_filter_usage(requests: DataFrame) -> DataFrame:
    """Select only the columns needed for counting, so that filter strings are not shuffled."""
    return requests.select(
        "request_id", "requested_at", filters.has_filter().alias("has_filter")
    )


def daily_counts(requests: DataFrame) -> DataFrame:
    """Count distinct requests with and without a filter per UTC day, with running totals."""
    day = clock.utc_date("requested_at").alias("request_day")
    counts = (
        extract_filter_usage(requests)
        .distinct()
        .groupBy(day, "has_filter")
        .agg(count("*").alias("n_requests"))
    )
    # Each window partition has at most one row per calendar day, regardless of log size.
    running_window = Window.partitionBy("has_filter").orderBy("request_day")
    return counts.withColumn("running_total", F.sum("n_requests").over(running_window))


def hourly_counts(deduplicated_usage: DataFrame) -> DataFrame:
    """Count requests with and without a filter per UTC hour, from deduplicated `extract_filter_usage` rows."""
    hour = clock.period_start("requested_at", timedelta(hours=1)).alias("hour_start")
    return deduplicated_usage.groupBy(hour, "has_filter").agg(
        count("*").alias("n_requests")
    )


def find_frequent_combinations(
    requests: DataFrame, min_percent: float = 1
) -> DataFrame:
    """Return the filter combinations that account for at least `min_percent` percent of requests.

    Deduplication dominates the cost and is unavoidable. After it, exact counts cost no more than a sketch.
    """
    filter_cols = (
        filters.effective_filter(facet, col(facet)).alias(facet)
        for facet in filters.FACETS
    )
    distinct_requests = requests.select("request_id", *filter_cols).distinct()
    counts = distinct_requests.groupBy(*filters.FACETS).agg(
        count("*").alias("n_requests")
    )
    counts = counts.withColumn("n_total", counts.select(F.sum("n_requests")).scalar())
    return counts.filter(col("n_requests") * 100 >= col("n_total") * min_percent)
