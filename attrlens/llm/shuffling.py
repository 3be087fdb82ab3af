"""Seeded, uniform global shuffle of a table of any size into evenly sized shards."""

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from attrlens.llm.columns import sanitize_text

BUCKET_BYTES = 64 << 20
# Per-row memory overhead in a task, excluding the text.
_ROW_OVERHEAD_BYTES = 128
# Spark stores the row number within a partition in the low 33 bits of `monotonically_increasing_id`.
_ROW_NUMBER_MASK = (1 << 33) - 1


def write_shuffled_shards(
    docs_df: DataFrame,
    output_dir: str,
    n_shards: int,
    seed: int = 0,
    key_columns: Sequence[str] = ("doc_id",),
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the rows in random order as Parquet under `<output_dir>/shard=<n>` and return the written table.

    The first pass partitions rows by a seeded hash of `key_columns` into buckets of about `bucket_bytes`. The second
    applies a Fisher-Yates shuffle to each bucket and writes it. The concatenated buckets form a uniform permutation,
    which is split into shards whose row counts differ by at most one. The text crosses the network once. The order
    depends only on the rows and these arguments, so a retried task or another cluster writes the same shards.

    All columns are preserved, and `shard` and `slot` (zero-based, contiguous) are added, replacing existing columns
    with those names. Null texts stay null and long texts are not truncated. Duplicate rows and null keys each get
    their own slot; rows with the same key share a bucket, which spills to disk if needed. An empty table writes no
    shards. The output directory must not already exist.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    n_bytes = (
        docs_df.agg(
            F.sum(octet_length(sanitize_text()).cast("bigint") + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    n_buckets = max(math.ceil(n_bytes / bucket_bytes), 1)

    key_hash = xxhash64(lit(seed).cast("bigint"), *key_columns)
    bucketed_df = docs_df.drop("shard", "slot").select(
        struct("*").alias("row"),
        key_hash.alias("draw"),
        pmod(key_hash, n_buckets).cast("int").alias("bucket"),
    )
    bucket_sizes = dict(bucketed_df.groupBy("bucket").count().collect())
    bucket_offsets = list(
        accumulate(
            (bucket_sizes.get(bucket, 0) for bucket in range(n_buckets)), initial=0
        )
    )

    # Row order after a shuffle is nondeterministic, so sort each bucket before applying the permutation.
    tiebreaker = xxhash64(col("row").cast("string"))
    sorted_df = bucketed_df.repartitionById(n_buckets, "bucket").sortWithinPartitions(
        "draw", tiebreaker
    )
    ranked_df = sorted_df.withColumn(
        "rank", monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK)
    )
    permuted_df = ranked_df.select(
        "row", _global_position(bucket_offsets, seed).alias("position")
    )

    n_rows = max(bucket_offsets[-1], 1)
    permuted_df = permuted_df.withColumn(
        "shard", expr(f"int(position * {n_shards} div {n_rows})")
    )
    slot = expr(
        f"position - (bigint(shard) * {n_rows} + {n_shards - 1}) div {n_shards}"
    )
    shards_df = permuted_df.select(
        "row.*", slot.alias("slot"), "shard"
    ).sortWithinPartitions("shard", "slot")
    shards_df.write.partitionBy("shard").parquet(output_dir)
    return docs_df.sparkSession.read.schema(shards_df.schema).parquet(output_dir)


def fisher_yates_permutation(size: int, seed: int, bucket: int) -> np.ndarray:
    """Return a uniform permutation of 0 to size - 1, using the raw PCG64 stream, which is stable across NumPy versions."""
    random_values = np.random.PCG64([seed % 2**64, bucket]).random_raw(size).tolist()
    permutation = list(range(size))
    for i in range(size - 1, 0, -1):
        j = random_values[i] % (i + 1)
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return np.array(permutation, np.int64)


def _global_position(bucket_offsets: list[int], seed: int) -> Column:
    """Compute each row's global position from `bucket` and `rank`, the only columns sent to the Python worker."""

    @arrow_udf("bigint")
    def lookup_position(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        positions = None
        for buckets, ranks in batches:
            if positions is None:
                bucket = buckets[0].as_py()
                positions = bucket_offsets[bucket] + fisher_yates_permutation(
                    bucket_offsets[bucket + 1] - bucket_offsets[bucket], seed, bucket
                )
            yield pa.array(positions[ranks.to_numpy()])

    return lookup_position("bucket", "rank")
