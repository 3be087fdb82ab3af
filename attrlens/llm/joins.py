"""Join helpers that handle skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrlens.operators.partitioning import detect_hot_keys, salted_lookup_join

MAX_BROADCAST_BYTES = 32 << 20


def fits_broadcast(table: DataFrame, row_bytes: int) -> bool:
    """Return whether `table` is small enough to broadcast, assuming at most `row_bytes` per hash table row."""
    return table.count() * row_bytes <= MAX_BROADCAST_BYTES


def lookup_join(
    df: DataFrame, table: DataFrame, key: str, salt_by: str, broadcast: bool = False
) -> DataFrame:
    """Left-join a lookup table with one row per key. Unless it is broadcast, salt hot keys by the `salt_by` column."""
    if broadcast:
        return df.join(F.broadcast(table), key, "left")
    return salted_lookup_join(df, table, [key], salt_by, detect_hot_keys(df, key))
