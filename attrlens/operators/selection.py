"""Key-based filtering of large tables, with shuffle volume that scales with the matching rows, not the table size.

Small key sets are broadcast, which avoids the shuffle entirely. For larger ones, a size-bounded Bloom filter is
broadcast and only the rows that pass it enter the exact join. Adaptive query execution can't do this: by the time it
knows the size of one side, the other is already being shuffled.

`keys` is a single-column DataFrame whose column has the same name as the join key in `df`.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, ifnull, lit, octet_length

from attrlens.operators.bloom import BloomFilter
from attrlens.session import checkpoint_df

MAX_BROADCAST_BYTES = 64 << 20
MAX_IN_LIST_KEYS = 256
_HASH_ENTRY_BYTES = 64
# Above this false positive rate, a Bloom filter isn't selective enough to justify broadcasting it.
_MAX_FALSE_POSITIVE_RATE = 0.5


class SizeEstimate(NamedTuple):
    """Estimated size of a narrow DataFrame when built into a hash table."""

    n_rows: int
    n_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= MAX_BROADCAST_BYTES


def estimate_size(df: DataFrame) -> SizeEstimate:
    """Estimate the hash table size of a DataFrame of string and numeric columns."""
    column_sizes = (
        ifnull(octet_length(name), lit(0)) if dtype == "string" else 8
        for name, dtype in df.dtypes
    )
    n_rows, n_bytes = df.agg(
        count("*"), F.sum(sum(column_sizes, lit(_HASH_ENTRY_BYTES)))
    ).first()
    return SizeEstimate(n_rows, n_bytes or 0)


def adaptive_join(
    df: DataFrame,
    build_df: DataFrame,
    key: str,
    how: str = "inner",
    size_bound: SizeEstimate | None = None,
) -> DataFrame:
    """Inner- or semi-join with a narrow DataFrame, skipping size estimation if `size_bound` fits a broadcast."""
    build_df, bloom = _prepare_build_side(build_df, key, size_bound)
    return (bloom.passed(df) if bloom else df).join(build_df, key, how)


def semi_join_keys(
    df: DataFrame, keys: DataFrame, size_bound: SizeEstimate | None = None
) -> DataFrame:
    """Return the rows whose key is in `keys`."""
    return adaptive_join(df, keys, *keys.columns, "left_semi", size_bound)


def make_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable `semi_join_keys` with key range pruning. The keys are computed and sized only once."""
    keys, bloom = _prepare_build_side(keys, *keys.columns, None)

    def apply_filter(df: DataFrame) -> DataFrame:
        in_range_df = filter_to_key_range(df, keys)
        return (
            (bloom.passed(in_range_df) if bloom else in_range_df)
            .join(keys, keys.columns, "left_semi")
            .select(df.columns)
        )

    return apply_filter


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is not in `keys`. Rows rejected by a Bloom filter bypass the join in a second scan."""
    keys, bloom = _prepare_build_side(keys, *keys.columns, None)
    unmatched_df = (bloom.passed(df) if bloom else df).join(
        keys, keys.columns, "left_anti"
    )
    return unmatched_df.unionByName(bloom.rejected(df)) if bloom else unmatched_df


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, size: SizeEstimate | None = None
) -> DataFrame:
    """Drop rows that a later join with `keys` would drop. Some may remain if the keys are too large to broadcast."""
    size = size or estimate_size(keys)
    if size.fits_broadcast:
        return df.join(broadcast(keys), keys.columns, "left_semi")
    bloom = _build_selective_bloom_filter(keys, *keys.columns, size)
    return bloom.passed(df) if bloom else df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame of string and numeric columns, and add a broadcast hint if it is small enough."""
    df = checkpoint_df(df)
    return broadcast(df) if estimate_size(df).fits_broadcast else df


def filter_to_key_range(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows between the minimum and maximum key, of any type, so that scans can skip files outside that range."""
    (key,) = keys.columns
    return df.filter(
        col(key).between(keys.agg(F.min(key)).scalar(), keys.agg(F.max(key)).scalar())
    )


def listed(keys: DataFrame) -> list | None:
    """Collect the distinct keys, or return None if there are too many for an IN list."""
    values = [row[0] for row in keys.distinct().take(MAX_IN_LIST_KEYS + 1)]
    return values if len(values) <= MAX_IN_LIST_KEYS else None


def filter_by_group_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join on a key shared by many rows. A small key set becomes an IN filter, which enables data skipping."""
    values = listed(keys)
    return (
        semi_join_keys(df, keys.distinct())
        if values is None
        else df.filter(col(*keys.columns).isin(values))
    )


def _prepare_build_side(
    build_df: DataFrame, key: str, size_bound: SizeEstimate | None
) -> tuple[DataFrame, BloomFilter | None]:
    """Return the join's build side with either a broadcast hint or, if selective, a Bloom filter for the probe side."""
    if size_bound and size_bound.fits_broadcast:
        return broadcast(build_df), None
    build_df = checkpoint_df(build_df)
    size = estimate_size(build_df)
    return (
        (broadcast(build_df), None)
        if size.fits_broadcast
        else (build_df, _build_selective_bloom_filter(build_df, key, size))
    )


def _build_selective_bloom_filter(
    build_df: DataFrame, key: str, size: SizeEstimate
) -> BloomFilter | None:
    bloom = BloomFilter.of(build_df, key, size.n_rows)
    return bloom if bloom.false_positive_rate <= _MAX_FALSE_POSITIVE_RATE else None
