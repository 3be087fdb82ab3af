"""Tests for WARC round trips and fixity audits of replicas with synthetic corruption."""

import gzip
import hashlib
import json
import random
from base64 import b64encode
from itertools import accumulate, groupby
from pathlib import Path

import pytest
import xxhash

from attrlens.llm import fixity, warc
from tests.comparison import collect_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, sort_rows


def make_warc_record(
    record_id: int, size: int = 3000, compressed: bool = True
) -> bytes:
    header = f"WARC/1.1\r\nWARC-Record-ID: <urn:{record_id}>\r\ncontent-length: {size}\r\n\r\n"
    record = header.encode() + random.Random(record_id).randbytes(size) + b"\r\n\r\n"
    return gzip.compress(record, mtime=0) if compressed else record


def flip_bit(data: bytes, offset: int = 500) -> bytes:
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def write_archive(archive_dir: Path, files: dict[str, list[bytes]]) -> str:
    for name, records in files.items():
        (archive_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (archive_dir / name).write_bytes(b"".join(records))
    return str(archive_dir)


def reference_record_digests(
    files: dict[str, list[bytes]],
) -> list[tuple[str, int, bytes]]:
    return [
        (name, offset, hashlib.sha256(record).digest())
        for name, records in files.items()
        for offset, record in zip(accumulate(map(len, records), initial=0), records)
    ]


ORIGINAL_ARCHIVE = {
    "big.warc.gz": [make_warc_record(record_id) for record_id in range(300)],
    "deep/_plain.warc": [
        make_warc_record(record_id, compressed=False) for record_id in range(4)
    ],
    "cut.warc.gz": [make_warc_record(1), make_warc_record(1), make_warc_record(1)],
    "shifted.warc.gz": [
        make_warc_record(1, 100),
        make_warc_record(2, 200),
        make_warc_record(3, 900),
    ],
    "lost.warc.gz": [make_warc_record(4)],
    "whole.warc.gz": [make_warc_record(5)],
}


@pytest.fixture(scope="module")
def tree_of(spark, tmp_path_factory):
    def build_replica_tree(
        files: dict[str, list[bytes]], split_bytes: int = warc.SPLIT_BYTES
    ) -> fixity.MerkleTree:
        replica_dir = tmp_path_factory.mktemp("replica")
        return fixity.build_tree(
            spark,
            write_archive(replica_dir / "archive", files),
            str(replica_dir / "tree"),
            split_bytes,
        )

    return build_replica_tree


@pytest.fixture(scope="module")
def original(tree_of) -> fixity.MerkleTree:
    return tree_of(ORIGINAL_ARCHIVE)


def test_edge_case_pages_round_trip_through_warc(spark, tmp_path):
    rows = [
        (page_id, f"https://example.org/{page_id}\r\n", html, 0)
        for page_id, html in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(None, None, "\r\n\r\nWARC/1.1", 0)] * 2
    pages_df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string, text int"
    ).coalesce(1)
    warc.write_warc(
        pages_df, str(tmp_path / "archive"), "2024-01-31T00:00:00Z", file_bytes=1000
    )
    records = sorted(warc.scan_records(spark, str(tmp_path / "archive")).collect())
    assert len({row.file_path for row in records}) > 2
    for row, (page_id, _, html, _) in zip(records, rows, strict=True):
        record_bytes = (tmp_path / "archive" / row.file_path).read_bytes()[
            row.offset : row.offset + row.length
        ]
        assert row.intact and row.digest == hashlib.sha256(record_bytes).digest()
        assert row.url == (
            "" if page_id is None else f"https://example.org/{page_id}%0D%0A"
        )
        assert (
            gzip.decompress(record_bytes).partition(b"\r\n\r\n")[2]
            == f"{html or ''}\r\n\r\n".encode()
        )


@pytest.mark.parametrize("split_bytes", [97, 3000, 10**9])
def test_scan_covers_every_byte_once_for_any_split_size(spark, tmp_path, split_bytes):
    def make_segments(compressed: bool) -> list[bytes]:
        first, large, last = (
            make_warc_record(record_id, size, compressed)
            for record_id, size in enumerate((10, 30_000, 0))
        )
        return [b"junk\x1f\x8b\x08WARC/", first, b"\0" * 9000, large, last, first[:-9]]

    files = {
        "a.warc.gz": make_segments(True),
        "b.WARC": make_segments(False),
        "empty.warc": [b""],
    }
    records_df = warc.scan_records(
        spark, write_archive(tmp_path, files | {"notes.txt": [b"x"]}), split_bytes
    )
    assert sort_rows(
        records_df.select("file_path", "offset", "length", "intact")
    ) == sort_rows(
        (name, offset, len(segment), index in (1, 3, 4))
        for name, segments in files.items()
        for index, (offset, segment) in enumerate(
            zip(accumulate(map(len, segments), initial=0), segments)
        )
    )


@pytest.mark.parametrize("split_bytes", [150, 2500])
def test_nested_archive_is_treated_as_payload_for_any_split_size(
    spark, tmp_path, split_bytes
):
    def make_records(compressed: bool) -> list[bytes]:
        payload = b"".join(
            make_warc_record(record_id, 300, compressed) for record_id in range(20)
        )
        outer = b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
            len(payload),
            payload,
        )
        outer = gzip.compress(outer, compresslevel=0) if compressed else outer
        return [outer, make_warc_record(1, 50, compressed), b"junk", outer, outer]

    files = {"a.warc.gz": make_records(True), "b.warc": make_records(False)}
    records_df = warc.scan_records(spark, write_archive(tmp_path, files), split_bytes)
    assert sort_rows(records_df.select("file_path", "offset", "digest")) == sort_rows(
        reference_record_digests(files)
    )


def test_root_hash_matches_reference_merkle_tree(original):
    def hash_subtree(leaves: list[tuple], depth: int) -> bytes:
        if depth == len(fixity.TREE_KEYS):
            return leaves[0][-1]
        children = [
            {
                fixity.TREE_KEYS[depth]: key,
                "digest": b64encode(hash_subtree(list(group), depth + 1)).decode(),
            }
            for key, group in groupby(leaves, lambda leaf: leaf[depth])
        ]
        return hashlib.sha256(
            json.dumps(children, separators=(",", ":")).encode()
        ).digest()

    leaves = [
        (
            xxhash.xxh64_intdigest(name.encode(), 42) % 4096,
            name,
            offset >> 26,
            offset >> 18,
            offset,
            sha256,
        )
        for name, offset, sha256 in reference_record_digests(ORIGINAL_ARCHIVE)
    ]
    assert original.root() == hash_subtree(sorted(leaves), 0).hex()


def test_diff_matches_record_by_record_comparison(original, tree_of):
    records = [
        flip_bit(record, 9 * i) if i % 17 == 3 else record
        for i, record in enumerate(ORIGINAL_ARCHIVE["big.warc.gz"])
    ]
    replica = ORIGINAL_ARCHIVE | {"big.warc.gz": records}
    findings_df = fixity.diff_trees(original, tree_of(replica)).selectExpr(
        "file_path", "offset", "unhex(found_sha256)"
    )
    assert sort_rows(findings_df) == sort_rows(
        set(reference_record_digests(replica))
        - set(reference_record_digests(ORIGINAL_ARCHIVE))
    )


def test_identical_replicas_have_same_root_hash(original, tree_of):
    replica_tree = tree_of(ORIGINAL_ARCHIVE, split_bytes=50_000)
    assert (
        replica_tree.root() == original.root()
        and fixity.diff_trees(original, replica_tree).isEmpty()
    )


def test_diff_locates_each_corruption_type(original, tree_of):
    files = {
        name: list(records)
        for name, records in ORIGINAL_ARCHIVE.items()
        if name != "lost.warc.gz"
    }
    files["big.warc.gz"][200] = flip_bit(files["big.warc.gz"][200])
    files["deep/_plain.warc"][2] = flip_bit(files["deep/_plain.warc"][2])
    files["cut.warc.gz"][1:] = [files["cut.warc.gz"][1][:50]]
    files |= {
        "shifted.warc.gz": ORIGINAL_ARCHIVE["shifted.warc.gz"][1:],
        "new.warc.gz": [make_warc_record(6)],
    }

    def locate_record(
        name: str, index: int, archive: dict = ORIGINAL_ARCHIVE
    ) -> tuple[str, int]:
        return name, sum(map(len, archive[name][:index]))

    findings_df = fixity.diff_trees(original, tree_of(files))
    assert (
        findings_df.schema.simpleString()
        == fixity.diff_trees(original, original).schema.simpleString()
    )
    assert collect_by_key(
        findings_df.select("file_path", "offset", "finding", "record_id"), 2
    ) == {
        locate_record("big.warc.gz", 200): ("unreadable", "<urn:200>"),
        locate_record("deep/_plain.warc", 2): ("altered", "<urn:2>"),
        locate_record("cut.warc.gz", 1): ("unreadable", "<urn:1>"),
        locate_record("cut.warc.gz", 2): ("missing", "<urn:1>"),
        locate_record("shifted.warc.gz", 0): ("missing", "<urn:1>"),
        locate_record("shifted.warc.gz", 1): ("moved", "<urn:2>"),
        locate_record("shifted.warc.gz", 2): ("moved", "<urn:3>"),
        locate_record("shifted.warc.gz", 1, files): ("moved", "<urn:3>"),
        ("lost.warc.gz", 0): ("missing", "<urn:4>"),
        ("new.warc.gz", 0): ("unexpected", "<urn:6>"),
    }


def test_diff_compares_only_children_of_mismatched_nodes(
    original, tree_of, monkeypatch
):
    corrupted_tree = tree_of(
        ORIGINAL_ARCHIVE
        | {"big.warc.gz": [flip_bit(b"".join(ORIGINAL_ARCHIVE["big.warc.gz"]))]}
    )
    node_counts = []
    real_differences = fixity._differences

    def spy_differences(expected, found, depth):
        node_counts.append(expected.count())
        return real_differences(expected, found, depth)

    monkeypatch.setattr(fixity, "_differences", spy_differences)
    assert fixity.diff_trees(original, corrupted_tree).count() == 1
    assert node_counts[:4] == [6, 1, 1, 4] and node_counts[4] < 90


def test_empty_and_missing_archives_have_no_diff(spark, tree_of, tmp_path):
    warc.write_warc(
        spark.createDataFrame([], "page_id bigint, url string, html string"),
        f"{tmp_path}/none",
        "",
    )
    assert fixity.diff_trees(
        fixity.build_tree(spark, f"{tmp_path}/none", f"{tmp_path}/tree"), tree_of({})
    ).isEmpty()
