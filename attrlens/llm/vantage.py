"""Vantage-point trees over 64-bit fingerprints (Yianilos, 1993).

By the triangle inequality, if two fingerprints are within `radius` bits of each other, their distances to any vantage
point differ by at most `radius`. The top levels of the tree use this to partition fingerprints into shards. The lower
levels, built inside each shard's task, use it to prune branches.
"""

import math
from collections.abc import Iterator
from itertools import combinations, count
from typing import NamedTuple

import numpy as np

_LEAF_SIZE = 128
_VANTAGE_TRIALS, _TRIAL_POINTS = 16, 256
# 2^64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SplitNode(NamedTuple):
    """Routes distances up to `cut` + radius to `inner` and those above `cut` to `outer`, so the subtrees overlap."""

    vantage: np.uint64
    cut: int
    inner: "Tree"
    outer: "Tree"


class HashBucketNode(NamedTuple):
    """Fallback when no vantage point splits well at the radius: hash points into buckets, one shard per bucket pair."""

    n_lots: int
    shards: list[int]


ShardTree = SplitNode | HashBucketNode | int


def plan_shards(sample: np.ndarray, samples_per_shard: int, radius: int) -> ShardTree:
    """Build a tree whose leaves are shard ids. The sample affects only shard balance, never which pairs are found."""
    shard_ids = count()

    def build_subtree(points: np.ndarray) -> ShardTree:
        if len(points) <= samples_per_shard:
            return next(shard_ids)
        vantage = _select_vantage_point(points)
        distances = _hamming_distances(points, vantage)
        cumulative_counts = np.cumsum(np.bincount(distances, minlength=65 + radius))
        max_child_sizes = np.maximum(
            cumulative_counts[radius:], len(points) - cumulative_counts[:65]
        )
        cut = int(max_child_sizes.argmin())
        if max_child_sizes[cut] > 0.9 * len(points):
            n_buckets = math.ceil(2 * len(points) / samples_per_shard)
            return HashBucketNode(
                n_buckets, [next(shard_ids) for _ in range(math.comb(n_buckets, 2))]
            )
        return SplitNode(
            vantage,
            cut,
            build_subtree(points[distances <= cut + radius]),
            build_subtree(points[distances > cut]),
        )

    return build_subtree(sample)


def route_to_shards(
    tree: ShardTree, points: np.ndarray, radius: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (shard id, points) pairs. Any two points within the radius share at least one shard."""
    if isinstance(tree, int):
        yield tree, points
    elif isinstance(tree, HashBucketNode):
        bucket_ids = ((points ^ points >> 32) * _HASH_MULTIPLIER >> 32) % tree.n_lots
        buckets = [points[bucket_ids == bucket_id] for bucket_id in range(tree.n_lots)]
        yield from zip(tree.shards, map(np.concatenate, combinations(buckets, 2)))
    elif len(points):
        distances = _hamming_distances(points, tree.vantage)
        yield from route_to_shards(
            tree.inner, points[distances <= tree.cut + radius], radius
        )
        yield from route_to_shards(tree.outer, points[distances > tree.cut], radius)


def find_pairs_within_radius(
    points: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs within the radius, leaf by leaf. Each pair appears once, smaller index first.

    All points traverse the tree as one batch of queries. A branch receives only the queries within its distance bounds.
    """
    all_indices = np.arange(len(points))
    stack = [(all_indices, all_indices)]
    while stack:
        members, queries = stack.pop()
        if len(members) <= _LEAF_SIZE:
            query_indices, member_indices = np.nonzero(
                np.bitwise_count(points[queries, None] ^ points[members]) <= radius
            )
            is_ordered = queries[query_indices] < members[member_indices]
            yield queries[query_indices[is_ordered]], members[
                member_indices[is_ordered]
            ]
            continue
        vantage = _select_vantage_point(points[members])
        distances = _hamming_distances(points[members], vantage)
        query_distances = _hamming_distances(points[queries], vantage)
        for half in np.array_split(np.argsort(distances, kind="stable"), 2):
            lower_bound = distances[half[0]] - radius
            upper_bound = distances[half[-1]] + radius
            stack.append(
                (
                    members[half],
                    queries[
                        (query_distances >= lower_bound)
                        & (query_distances <= upper_bound)
                    ],
                )
            )


def _hamming_distances(points: np.ndarray, vantage: np.ndarray) -> np.ndarray:
    return np.bitwise_count(points ^ vantage).astype(np.int16)


def _select_vantage_point(points: np.ndarray) -> np.uint64:
    """Return the candidate with the highest distance variance, which leaves the fewest points near a split boundary.

    Half of the candidates are random fingerprints. Points in a dense cluster of near-duplicates are roughly
    equidistant from one another, so only a point outside the cluster can separate them.
    """
    sampled_candidates = points[:: max(1, len(points) // _VANTAGE_TRIALS)]
    random_candidates = np.random.PCG64([len(points), int(points[0])]).random_raw(
        _VANTAGE_TRIALS
    )
    candidates = np.concatenate([sampled_candidates, random_candidates])
    trial_points = points[1 :: max(1, len(points) // _TRIAL_POINTS)]
    return candidates[
        _hamming_distances(trial_points, candidates[:, None]).var(axis=1).argmax()
    ]
