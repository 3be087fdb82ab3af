"""Mitigate data skew by repartitioning expensive rows and by detecting and salting hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    when,
)

from attrlens.session import compute_task_count

_SPLITS_PER_CORE = 3
_SAMPLE_FRACTION = 0.01
# With fewer sampled rows, a key's frequency estimate is unreliable and its group is too small to cause skew.
_MIN_SAMPLED_ROWS = 20


def repartition_evenly(df: DataFrame, *unique_key: str, n_bytes: int = 0) -> DataFrame:
    """Repartition rows evenly across the cluster. Use before work that costs far more per row than the shuffle."""
    return df.repartition(compute_task_count(df.sparkSession, n_bytes), *unique_key)


def ensure_scan_parallelism(scan: DataFrame) -> DataFrame:
    """Repartition a scan by its first column if it has too few splits to keep all cores busy. Large scans aren't shuffled.

    Later filters and semi-joins are pushed below the shuffle, so call this before applying them.
    """
    if (
        scan.rdd.getNumPartitions()
        >= _SPLITS_PER_CORE * scan.sparkSession.sparkContext.defaultParallelism
    ):
        return scan
    return repartition_evenly(scan, scan.columns[0])


def detect_hot_keys(df: DataFrame, *key_cols: str) -> Column | None:
    """Return a predicate for keys that would each fill at least half a task, or None if sampling finds none.

    This threshold allows at most two hot keys per task. Which keys are detected never affects query results.
    """
    key_hash = f"xxhash64({', '.join(key_cols)})"
    counts = (
        df.select(*key_cols)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(expr(key_hash))
        .count()
    )
    skew_threshold = counts.select(F.sum("count")).scalar() / (
        2 * compute_task_count(df.sparkSession)
    )
    hot_keys = counts.filter(
        col("count") >= greatest(skew_threshold, lit(_MIN_SAMPLED_ROWS))
    ).collect()
    return (
        expr(f"{key_hash} IN ({', '.join(f'{row[0]}L' for row in hot_keys)})")
        if hot_keys
        else None
    )


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    unique_key: str,
    is_hot_key: Column | None,
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting hot keys to distribute their rows across all cores."""
    if is_hot_key is None:
        return df.join(lookup, join_keys, "left")
    n_salts = when(
        is_hot_key, df.sparkSession.sparkContext.defaultParallelism * _SPLITS_PER_CORE
    ).otherwise(1)
    df = df.withColumn("_salt", pmod(F.hash(unique_key), n_salts))
    lookup = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return df.join(lookup, [*join_keys, "_salt"], "left").drop("_salt")
