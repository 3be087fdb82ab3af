"""Fixity audits of replicated WARC archives using Merkle trees (Merkle, 1987).

A tree is built once per replica, close to the data, and stored as one Parquet table per level:

    root > 4096 file buckets > file > 64 MB span > 256 KB block > record

A node's digest covers its children's keys and digests in sorted order. Ranges are defined by byte offset rather than
record count, so corruption changes only its ancestor nodes, and fan-out is limited to a few thousand children.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    lower,
    pmod,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from attrlens.llm import warc
from attrlens.llm.joins import fits_broadcast
from attrlens.session import checkpoint_df, create_empty_df

N_BUCKETS = 4096
SPAN_BYTES, BLOCK_BYTES = 1 << 26, 1 << 18
# A node at depth d is identified by the first d key columns.
TREE_KEYS = ("bucket", "file_path", "span", "block", "offset")
FINDINGS_SCHEMA = (
    "file_path string, offset bigint, finding string, record_id string, url string, "
    "expected_length bigint, found_length bigint, expected_sha256 string, found_sha256 string"
)
# Object stores limit paths to 1,024 bytes.
_NODE_ROW_BYTES = 1100


@dataclass(frozen=True)
class MerkleTree:
    """A persisted Merkle tree. It can be retained as a snapshot of an archive's state for later audits."""

    spark: SparkSession
    folder: str

    def level(self, depth: int) -> DataFrame:
        return self.spark.read.parquet(self.location(depth))

    def location(self, depth: int) -> str:
        return f"{self.folder}/depth-{depth}"

    def root(self) -> str:
        return self.level(0).first().digest.hex()


def build_tree(
    spark: SparkSession, archive: str, folder: str, split_bytes: int = warc.SPLIT_BYTES
) -> MerkleTree:
    """Hash the WARC files under `archive` and write the tree to a new `folder`. Only digests are shuffled.

    Archives with identical files at identical relative paths have the same root hash, as do all empty or missing ones.
    """
    tree = MerkleTree(spark, folder)
    key_columns = {
        "bucket": pmod(xxhash64("file_path"), N_BUCKETS),
        "span": expr(f"offset div {SPAN_BYTES}"),
        "block": expr(f"offset div {BLOCK_BYTES}"),
    }
    warc.scan_records(spark, archive, split_bytes).withColumns(
        key_columns
    ).write.parquet(tree.location(len(TREE_KEYS)))
    for depth in reversed(range(len(TREE_KEYS))):
        children = sort_array(collect_list(struct(TREE_KEYS[depth], "digest")))
        # The JSON includes the child key's column name, so nodes at different levels never hash the same input.
        digest = unhex(sha2(to_json(children), 256)).alias("digest")
        tree.level(depth + 1).groupBy(*TREE_KEYS[:depth]).agg(digest).write.parquet(
            tree.location(depth)
        )
    return tree


def diff_trees(expected: MerkleTree, found: MerkleTree) -> DataFrame:
    """Return a `FINDINGS_SCHEMA` row for each file and offset where the replicas differ, or no rows if the roots match.

    At each level, only the children of mismatched nodes are compared. The finding is the first of these that applies:

    - `moved`: the records at this offset are intact at a different offset in the other replica's file
    - `unreadable`: the `found_length` bytes at this offset are not a complete record
    - `altered`: both replicas have a record at this offset, but the bytes differ
    - `missing`: the expected record is absent, e.g. due to truncation, an unreadable range or a missing file
    - `unexpected`: `found` has a record that `expected` does not

    Records are identified by offset, so duplicates are audited individually. Missing header fields are null.
    """
    if expected.root() == found.root():
        return create_empty_df(expected.spark, FINDINGS_SCHEMA)
    mismatches = checkpoint_df(_differences(expected.level(1), found.level(1), 1))
    in_mismatched_bucket = expr(
        f"bucket IN ({', '.join(str(row.bucket) for row in mismatches.collect())})"
    )
    for depth in range(2, len(TREE_KEYS) + 1):
        parents = mismatches.select(*TREE_KEYS[: depth - 1])
        parents = (
            broadcast(parents) if fits_broadcast(parents, _NODE_ROW_BYTES) else parents
        )
        children = (
            tree.level(depth)
            .filter(in_mismatched_bucket)
            .join(parents, parents.columns, "left_semi")
            for tree in (expected, found)
        )
        mismatches = checkpoint_df(_differences(*children, depth))
    return _classify_differences(mismatches)


def _differences(expected: DataFrame, found: DataFrame, depth: int) -> DataFrame:
    """Return nodes whose digests differ, with their non-key columns in the `expected` and `found` structs."""
    keys = list(TREE_KEYS[:depth])
    values = struct(*(name for name in expected.columns if name not in keys))
    joined = expected.select(*keys, values.alias("expected")).join(
        found.select(*keys, values.alias("found")), keys, "full"
    )
    return joined.filter("NOT expected.digest <=> found.digest")


def _classify_differences(records: DataFrame) -> DataFrame:
    # A digest that occurs at the same number of mismatched offsets on both sides has only moved.
    deltas = records.selectExpr(
        "file_path",
        "stack(2, expected.digest, 1, found.digest, -1) AS (digest, surplus)",
    )
    net_counts = (
        deltas.dropna()
        .groupBy(struct("file_path", "digest").alias("content"))
        .agg(F.sum("surplus"))
    )
    for side in ("expected", "found"):
        # Replace a null digest with the offset so that a missing file doesn't produce a hot join key.
        digest = coalesce(
            f"{side}.digest", col("offset").cast("string").cast("binary")
        ).alias("digest")
        records = records.withColumn("content", struct("file_path", digest))
        records = records.join(
            net_counts.toDF("content", f"{side}_surplus"), "content", "left"
        )

    is_removed = expr("nvl(expected_surplus, 0) > 0")
    is_added = expr("nvl(found_surplus, 0) < 0")
    finding = (
        when(~is_removed & ~is_added, "moved")
        .when(is_added & ~col("found.intact"), "unreadable")
        .when(is_removed & is_added, "altered")
        .when(is_removed, "missing")
        .otherwise("unexpected")
    )
    reported_record = when(
        is_removed | ~is_added, coalesce("expected", "found")
    ).otherwise(col("found"))
    return records.select(
        "file_path",
        "offset",
        finding.alias("finding"),
        *(reported_record[name].alias(name) for name in ("record_id", "url")),
        *(
            col(f"{side}.length").alias(f"{side}_length")
            for side in ("expected", "found")
        ),
        *(
            lower(F.hex(f"{side}.digest")).alias(f"{side}_sha256")
            for side in ("expected", "found")
        ),
    )
