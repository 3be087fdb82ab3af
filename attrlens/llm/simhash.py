"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and an exact Hamming distance search.

Fingerprints are deduplicated before the search, so any number of exact duplicates costs a single point.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from attrlens.llm import arrays, vantage
from attrlens.llm.columns import select_id_and_text
from attrlens.llm.components import connected_components
from attrlens.llm.joins import lookup_join
from attrlens.llm.span_hashes import xxh64
from attrlens.session import stage_as_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHARD_SIZE = 1 << 16
# Fingerprints sampled per shard for planning. The top-level tree's sample is capped at about `MAX_TOP_SAMPLE`.
_SAMPLES_PER_SHARD = 64
MAX_TOP_SAMPLE = 1 << 19
_SEED = 42
# Small enough that the intermediate arrays for a chunk of text fit in the CPU cache.
_CHUNK_BYTES = 1 << 19
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def compute_fingerprints(
    docs_df: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return `doc_id` and `fingerprint`, the bits set in over half of the text's XXH64 shingle hashes (seed 42).

    ASCII letters are lowercased, and a shingle is `shingle_words` consecutive words joined by spaces. Duplicate
    shingles are counted. A text with fewer words forms a single shingle, and a text with no words has fingerprint zero.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, _CHUNK_BYTES):
            hashes, offsets = hash_shingles(batch["text"], shingle_words)
            bin_offsets = arrays.parent_row_indices(offsets) * 256
            bit_counts = [
                np.bincount(bin_offsets + byte, minlength=256 * len(batch)).reshape(
                    -1, 256
                )
                @ _BYTE_TO_BITS
                for byte in hashes.view(np.uint8).reshape(-1, 8).T
            ]
            bits = np.packbits(
                2 * np.hstack(bit_counts) > np.diff(offsets)[:, None],
                axis=1,
                bitorder="little",
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": bits.view(np.int64).ravel()}
            )

    return select_id_and_text(docs_df).mapInArrow(
        fingerprint_batches, "doc_id bigint, fingerprint bigint"
    )


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and each text's offsets into it.

    Whitespace is normalized to one space after every word, so each shingle is a slice of a shared buffer and does not
    need to be materialized.
    """
    data, offsets = arrays.to_utf8_buffer(
        pc.binary_join_element_wise(pc.ascii_lower(texts.cast(pa.string())), "", " ")
    )
    is_space = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    is_word_end = is_space & ~np.roll(is_space, 1)
    normalized = np.where(is_space, ord(" "), data)[~is_space | is_word_end]
    word_starts = np.append(0, np.flatnonzero(normalized == ord(" ")) + 1)

    word_offsets = np.flatnonzero(is_word_end).searchsorted(offsets)
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingle_offsets = arrays.sizes_to_offsets(n_shingles)
    start_indices = np.arange(shingle_offsets[-1]) + np.repeat(
        (word_offsets - shingle_offsets)[:-1], n_shingles
    )
    stop_indices = start_indices + np.repeat(
        np.minimum(n_words, shingle_words), n_shingles
    )
    return (
        xxh64(
            normalized, word_starts[start_indices], word_starts[stop_indices] - 1, _SEED
        ),
        shingle_offsets,
    )


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the smallest id in the document's connected component.

    Documents are connected if their fingerprints differ by at most `max_distance` bits.

    Each input row produces one output row, including duplicates. Null, empty and blank texts have fingerprint zero and
    are matched like any other. Rows with a null id are matched too, but `component_id` is null only if every id in the
    component is null. Texts are read once and never truncated, and other columns are ignored. An empty table returns
    no rows.
    """
    fingerprints_df = stage_as_parquet(compute_fingerprints(docs_df, shingle_words))
    distinct_df = stage_as_parquet(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )

    def find_spanning_edges(shard: pa.Table) -> pa.Table:
        points = shard["fingerprint"].to_numpy()
        roots = _find_component_roots(
            len(points),
            vantage.find_pairs_within_radius(points.view(np.uint64), max_distance),
        )
        is_non_root = roots != np.arange(len(points))
        return pa.table(
            {"one": points[is_non_root], "other": points[roots[is_non_root]]}
        )

    shards = build_overlapping_shards(distinct_df, max_distance, shard_size)
    edges_df = shards.applyInArrow(find_spanning_edges, "one bigint, other bigint")
    roots_df = connected_components(edges_df).withColumnRenamed("node", "fingerprint")
    members_df = stage_as_parquet(
        distinct_df.join(roots_df, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    min_ids_df = members_df.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components_df = lookup_join(
        members_df, min_ids_df, "root", salt_by="fingerprint"
    ).select("fingerprint", "component_id")
    return lookup_join(
        fingerprints_df, components_df, "fingerprint", salt_by="doc_id"
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each group from `find_near_duplicate_groups`, with all its columns.

    Rows that share an id, including null, are deduplicated to one row, chosen deterministically by content hash.
    """
    groups_df = find_near_duplicate_groups(docs_df, shingle_words, max_distance)
    # Wrapping the id in a struct makes the join null-safe and lets the window reuse the join's shuffle.
    canonical_ids_df = groups_df.filter("doc_id <=> component_id").select(
        struct("doc_id").alias("key")
    )
    canonical_df = docs_df.select(
        struct("doc_id").alias("key"), struct("*").alias("row")
    ).join(canonical_ids_df, "key", "left_semi")
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(col("row").cast("string")))
    )
    return (
        canonical_df.withColumn("place", row_number).filter("place = 1").select("row.*")
    )


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return all unique pairs (`one` < `other`) of `fingerprint` values that differ by at most `max_distance` bits."""

    def find_shard_pairs(shard: pa.Table) -> pa.Table:
        points = np.sort(shard["fingerprint"].to_numpy())
        left, right = map(
            np.concatenate,
            zip(
                *vantage.find_pairs_within_radius(points.view(np.uint64), max_distance)
            ),
        )
        return pa.table({"one": points[left], "other": points[right]})

    distinct_df = stage_as_parquet(
        fingerprints_df.select("fingerprint").dropna().distinct()
    )
    shards = build_overlapping_shards(distinct_df, max_distance, shard_size)
    return shards.applyInArrow(find_shard_pairs, "one bigint, other bigint").distinct()


def build_overlapping_shards(
    distinct_df: DataFrame,
    max_distance: int,
    shard_size: int,
    max_top_sample: int = MAX_TOP_SAMPLE,
) -> GroupedData:
    """Group distinct `fingerprint` values into overlapping shards of at most about `shard_size`.

    Any two fingerprints within `max_distance` share a shard. The top-level tree is planned from a bounded sample. If
    that sample is too sparse to reach the target shard size, each branch is split across several tasks, which all plan
    the same subtree from a denser sample of that branch.
    """

    def plan_tree(sample: pa.Table) -> vantage.ShardTree:
        points = np.sort(sample["fingerprint"].to_numpy()).view(np.uint64)
        return vantage.plan_shards(points, _SAMPLES_PER_SHARD, max_distance)

    def assign_shards(
        tree: vantage.SplitNode | int, rows: pa.Table | pa.RecordBatch
    ) -> pa.RecordBatch:
        shard_ids = [np.empty(0, np.int64)]
        fingerprints = [np.empty(0, np.int64)]
        for shard_id, points in vantage.route_to_shards(
            tree, rows["fingerprint"].to_numpy().view(np.uint64), max_distance
        ):
            shard_ids.append(np.full(len(points), shard_id))
            fingerprints.append(points.view(np.int64))
        return pa.record_batch(
            {
                "shard": np.concatenate(shard_ids),
                "fingerprint": np.concatenate(fingerprints),
            }
        )

    def assign_branch_shards(key: tuple, group: pa.Table) -> pa.Table:
        is_sample = group["is_sample"].to_numpy()
        assignments = pa.table(
            assign_shards(plan_tree(group.filter(is_sample)), group.filter(~is_sample))
        )
        return assignments.append_column("branch", pa.repeat(key[0], len(assignments)))

    def sample_by_hash(df: DataFrame, fraction: float) -> DataFrame:
        return df.filter(pmod(xxhash64("fingerprint"), 1 << 40) < fraction * (1 << 40))

    fingerprints_df = distinct_df.select("fingerprint")
    sample_rate = min(_SAMPLES_PER_SHARD / shard_size, 1)
    n_splits = max(math.ceil(fingerprints_df.count() * sample_rate / max_top_sample), 1)
    top_tree = plan_tree(
        sample_by_hash(fingerprints_df, sample_rate / n_splits).toArrow()
    )
    schema = "shard bigint, fingerprint bigint"
    leaves_df = fingerprints_df.mapInArrow(
        lambda batches: (assign_shards(top_tree, batch) for batch in batches), schema
    )
    if n_splits == 1:
        return leaves_df.groupBy("shard")

    branches_df = leaves_df.withColumnRenamed("shard", "branch")
    splits_df = branches_df.withColumns(
        {"part": pmod(F.hash("fingerprint"), n_splits), "is_sample": lit(False)}
    )
    samples_df = sample_by_hash(branches_df, sample_rate).select(
        "*", explode(sequence(lit(0), lit(n_splits - 1))), lit(True)
    )
    shards_df = (
        splits_df.union(samples_df)
        .groupBy("branch", "part")
        .applyInArrow(assign_branch_shards, f"{schema}, branch bigint")
    )
    return shards_df.groupBy("branch", "shard")


def _find_component_roots(
    n_nodes: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Run union-find within a shard, so it emits at most one edge per fingerprint regardless of the number of pairs."""
    roots = np.arange(n_nodes)
    for left, right in pairs:
        while (is_unmerged := roots[left] != roots[right]).any():
            left = roots[left[is_unmerged]]
            right = roots[right[is_unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(compressed := roots[roots], roots):
                roots = compressed
    return roots
