"""Test SimHash fingerprints, vantage-point tree search and connected components against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import collect_list

from attrlens.llm import queries, simhash, vantage
from attrlens.llm.components import connected_components
from attrlens.llm.span_hashes import xxh64
from tests.comparison import collect_by_key, read_table_rows
from tests.llm.corpus import sort_rows, make_documents_df, make_edge_case_rows, prose


def reference_shingle_hashes(text: str | None, shingle_size: int = 3) -> list[int]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    return [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + shingle_size]), 42)
        for start in starts
    ]


def reference_fingerprint(text: str | None) -> int:
    hashes = np.array(reference_shingle_hashes(text), np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(rows: list[tuple]) -> list[tuple]:
    """Return the document ID, unsigned fingerprint and component ID for each row."""
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    groups = {fingerprint: {fingerprint} for _, fingerprint in fingerprints}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= 2:
            groups |= dict.fromkeys(merged := groups[left] | groups[right], merged)

    def get_component_id(fingerprint: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in groups[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    return [
        (doc_id, fingerprint, get_component_id(fingerprint))
        for doc_id, fingerprint in fingerprints
    ]


def collect_unsigned_groups(groups_df) -> list[tuple]:
    return sort_rows(
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in groups_df.collect()
    )


def make_clustered_fingerprints() -> np.ndarray:
    """Generate random fingerprints, some with a few neighbours, and one dense cluster holding a third of the total."""
    rng = random.Random(0)
    centers = [rng.getrandbits(64) for _ in range(1200)]
    neighbour_centers = [*centers[:400], *centers[:400], *[centers[0]] * 1100]
    neighbours = [
        center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        for center in neighbour_centers
    ]
    return np.unique(np.array(centers + neighbours, np.uint64))


def reference_pairs(points: np.ndarray, radius: int) -> list[tuple]:
    left_indices, right_indices = np.nonzero(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= radius, 1)
    )
    return list(zip(left_indices.tolist(), right_indices.tolist()))


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
def test_span_hashes_match_xxhash_for_all_lengths(seed):
    data = np.random.default_rng(0).integers(256, size=150, dtype=np.uint8)
    starts, ends = np.triu_indices(len(data) + 1)
    expected = [
        xxhash.xxh64_intdigest(data[start:end].tobytes(), seed)
        for start, end in zip(starts, ends)
    ]
    assert xxh64(data, starts, ends, seed).tolist() == expected


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("aZÄ字😀 \0\b\t\n\v\f\r\x0e\x1f\x85\xa0", max_size=60), min_size=1
    ),
    st.integers(1, 5),
)
def test_shingle_hashes_match_reference(texts, size):
    hashes, offsets = simhash.hash_shingles(pa.array(["sliced off", *texts])[1:], size)
    assert [doc_hashes.tolist() for doc_hashes in np.split(hashes, offsets[1:-1])] == [
        reference_shingle_hashes(text, size) for text in texts
    ]


@pytest.mark.parametrize("radius", [1, 2, 5])
def test_vp_tree_finds_each_pair_once_and_sharding_colocates_pairs(radius):
    points = make_clustered_fingerprints()
    expected = reference_pairs(points, radius)
    assert (
        sorted(
            pair
            for batch in vantage.find_pairs_within_radius(points, radius)
            for pair in zip(*batch)
        )
        == expected
    )

    tree = vantage.plan_shards(points[::8], 64, radius)
    shards = [
        set(members) for _, members in vantage.route_to_shards(tree, points, radius)
    ]
    assert len(shards) > 4 and max(map(len, shards)) < len(points) / 2
    assert all(
        any({points[i], points[j]} <= shard for shard in shards) for i, j in expected
    )


def test_dense_near_duplicate_cluster_is_split_into_bounded_shards():
    bit_masks = np.uint64(1) << np.random.default_rng(0).integers(
        64, size=(1_000_000, 5), dtype=np.uint64
    )
    points = np.unique(np.bitwise_xor.reduce(bit_masks, axis=1))
    tree = vantage.plan_shards(points[:: simhash.SHARD_SIZE // 64], 64, radius=2)
    assert (
        max(len(members) for _, members in vantage.route_to_shards(tree, points, 2))
        < 2 * simhash.SHARD_SIZE
    )


def test_shards_are_bounded_and_colocate_pairs_when_no_vantage_point_splits_the_data():
    points = np.random.PCG64(0).random_raw(2000)
    radius = 18
    tree = vantage.plan_shards(points[::8], 64, radius)
    shards = [
        set(members) for _, members in vantage.route_to_shards(tree, points, radius)
    ]
    pairs = reference_pairs(points, radius)
    assert max(map(len, shards)) < 1.2 * 8 * 64 and len(pairs) > 100
    assert all(
        any({points[i], points[j]} <= shard for shard in shards) for i, j in pairs
    )


def test_shards_are_bounded_and_colocate_pairs_when_top_level_sample_is_too_small(
    spark,
):
    signed = np.sort(make_clustered_fingerprints().view(np.int64))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed.tolist()], "fingerprint bigint"
    )
    grouped = simhash.build_overlapping_shards(
        fingerprints_df, max_distance=2, shard_size=128, max_top_sample=100
    )
    shards = [
        set(row.members)
        for row in grouped.agg(collect_list("fingerprint").alias("members")).collect()
    ]
    assert max(map(len, shards)) < 2 * 128 and set().union(*shards) == set(
        signed.tolist()
    )
    pairs = reference_pairs(signed.view(np.uint64), 2)
    assert all(
        any({signed[i], signed[j]} <= shard for shard in shards) for i, j in pairs
    )


def test_sharded_pair_search_matches_brute_force(spark):
    signed = np.sort(make_clustered_fingerprints().view(np.int64))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in [*signed.tolist() * 2, None]], "fingerprint bigint"
    )
    expected = [
        (signed[i].item(), signed[j].item())
        for i, j in reference_pairs(signed.view(np.uint64), 2)
    ]
    assert sort_rows(
        simhash.find_near_duplicate_pairs(fingerprints_df, shard_size=300)
    ) == sort_rows(expected)


def test_groups_match_brute_force_on_edge_cases_and_incremental_edits(spark):
    words = prose(5, 1500).split()
    rows = make_edge_case_rows()
    for step in range(200):
        words[step * 7] = f"edit{step}"
        rows.append((1000 + step * 37 % 200, " ".join(words), "en", "web", 0))
    expected = reference_groups(rows)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 50
    groups_df = simhash.find_near_duplicate_groups(
        make_documents_df(spark, rows, clashing=True), shard_size=64
    )
    assert collect_unsigned_groups(groups_df) == sort_rows(expected)


def test_shuffled_chain_and_star_graphs_form_two_components(spark):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(100, 300)),
        (77, 77),
    ]
    expected = {node: (-20,) for node in range(-19, 20)} | {
        node: (100,) for node in (*range(101, 300), 900)
    }
    assert (
        collect_by_key(
            connected_components(
                spark.createDataFrame(edges, "one bigint, other bigint")
            )
        )
        == expected
    )


def test_deduplication_keeps_one_document_per_group(odd_docs):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        {row[2] for row in reference_groups(make_edge_case_rows())}
    )


def test_empty_input_returns_no_rows(no_docs):
    assert simhash.drop_near_duplicates(no_docs).isEmpty()


def test_query_groups_every_document(spark, small_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(small_tables, "documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in reference_groups(rows)
    ]
    assert sort_rows(queries.simhash_groups(spark, small_tables)) == sort_rows(expected)
