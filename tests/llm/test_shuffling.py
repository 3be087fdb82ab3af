"""Test that the external shuffle preserves all rows, balances shards, and is uniform and deterministic."""

import zlib
from collections import Counter

import numpy as np
import xxhash

from attrlens.llm import queries
from attrlens.llm.shuffling import fisher_yates_permutation, write_shuffled_shards
from tests.comparison import collect_by_key, read_table_rows
from tests.llm.corpus import sort_rows, make_documents_df


def assert_shards_balanced_and_contiguous(rows: list, n_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert (
        sum(map(len, slots_by_shard)) == len(rows)
        and max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    )


def test_preserves_edge_case_rows_and_columns(odd_docs, tmp_path):
    for n_shards in (5, 50):
        shards_df = write_shuffled_shards(
            odd_docs, str(tmp_path / str(n_shards)), n_shards, bucket_bytes=20_000
        )
        assert sort_rows(shards_df.drop("shard", "slot")) == sort_rows(
            odd_docs.drop("shard", "slot")
        )
        assert_shards_balanced_and_contiguous(shards_df.collect(), n_shards)


def test_order_is_random_and_depends_only_on_seed(spark, tmp_path):
    docs_df = spark.range(2000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'a copy', string(id)) AS text"
    )

    def get_shuffled_ids(dir_name: str, df, seed: int) -> list[int]:
        shards_df = write_shuffled_shards(
            df, str(tmp_path / dir_name), 4, seed, bucket_bytes=30_000
        )
        return [row.doc_id for row in shards_df.orderBy("shard", "slot").collect()]

    first_order = get_shuffled_ids("first", docs_df, 1)
    assert first_order == get_shuffled_ids("again", docs_df.repartition(3), 1)
    for other_order in (range(2000), get_shuffled_ids("other", docs_df, 2)):
        assert abs(np.corrcoef(first_order, other_order)[0, 1]) < 0.1


def test_order_matches_reference_bucketed_shuffle(spark, tmp_path):
    texts = ["long text " * 400_000, *map(str, range(1, 300))]
    buckets, expected = [[] for _ in range(5)], []
    for doc_id in range(300):
        seed_hash = xxhash.xxh64_intdigest((7).to_bytes(8, "little"), 42)
        doc_hash = int.from_bytes(
            xxhash.xxh64_digest(doc_id.to_bytes(8, "little"), seed_hash), signed=True
        )
        buckets[doc_hash % 5].append((doc_hash, doc_id))
    for bucket_id, bucket in enumerate(map(sorted, buckets)):
        positions = list(range(len(bucket)))
        for i, draw in reversed(
            list(
                enumerate(
                    np.random.PCG64([7, bucket_id]).random_raw(len(bucket)).tolist()
                )
            )
        ):
            positions[i], positions[draw % (i + 1)] = (
                positions[draw % (i + 1)],
                positions[i],
            )
        expected += [texts[doc_id] for _, (_, doc_id) in sorted(zip(positions, bucket))]
    shards_df = write_shuffled_shards(
        make_documents_df(spark, list(enumerate(texts))),
        f"{tmp_path}/s",
        4,
        7,
        bucket_bytes=10**6,
    )
    assert [
        row.text for row in shards_df.orderBy("shard", "slot").collect()
    ] == expected


def test_every_permutation_is_equally_likely():
    counts = Counter(
        tuple(fisher_yates_permutation(4, 0, bucket_id)) for bucket_id in range(12_000)
    )
    assert len(counts) == 24 and all(420 < count < 580 for count in counts.values())


def test_empty_input_returns_no_rows(no_docs, tmp_path):
    assert write_shuffled_shards(no_docs, str(tmp_path / "shards"), 3).isEmpty()


def test_query_returns_metadata_for_every_stored_document(spark, small_tables):
    metadata_df = queries.shuffled_shards(spark, small_tables)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(small_tables, "documents")
    }
    expected = {
        doc_id: (len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    }
    assert collect_by_key(metadata_df.drop("shard", "slot")) == expected
    assert_shards_balanced_and_contiguous(metadata_df.collect(), 24)
