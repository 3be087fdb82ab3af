"""Tests for table commits, catalog exports, folder readers and the shared directory."""

import csv
import io
import random
from collections import defaultdict
from unittest.mock import Mock

import pytest

from attrlens import session
from attrlens.operators import batches, prediction_files
from attrlens.plans import publish, watch
from attrlens.sources import commits, csv_pieces, folders
from attrlens.sources.commits import Table
from tests.comparison import collect_by_key
from tests.faults import SimulatedCrash, stopping_before
from tests.made_up import HEADER

SCHEMA = "name string, value int"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    initial_df = spark.createDataFrame(
        [("a", 0), ("a", 1), ("A", 2), (None, 3)], SCHEMA
    )
    return Table(
        spark, str(tmp_path / "table"), SCHEMA, key=("name",), start=initial_df
    )


def values(df) -> list[int]:
    return sorted(row.value for row in df.collect())


def test_table_supports_append_upsert_and_overwrite(spark, table):
    table.add(spark.createDataFrame([("a", 4), ("b", 5)], SCHEMA))
    snapshot_df = table.read()
    table.put(
        spark.createDataFrame([("a", 6), ("a", 7), (None, 8)], SCHEMA), tag="second"
    )
    table.add(spark.createDataFrame([("a", 9)], SCHEMA))
    assert (
        values(snapshot_df) == values(table.read(before="second")) == [0, 1, 2, 3, 4, 5]
    )
    assert values(table.read()) == [2, 5, 6, 7, 8, 9]
    table.compact()
    assert values(table.read()) == [2, 5, 6, 7, 8, 9] and len(table.superseded()) == 3
    table.replace(spark.createDataFrame([], SCHEMA))
    assert values(table.read()) == []


def test_writes_are_atomic_and_idempotent_per_tag(spark, table):
    with stopping_before("table"), pytest.raises(SimulatedCrash):
        table.replace(spark.createDataFrame([("x", 4)], SCHEMA), tag="once")
    assert values(table.read()) == [0, 1, 2, 3]
    for value in (5, 6):
        assert values(
            table.add(spark.createDataFrame([("x", value)], SCHEMA), tag="once")
        ) == [5]
    assert values(table.read()) == [0, 1, 2, 3, 5]


def test_small_table_auto_compacts_appends(workspace, monkeypatch):
    monkeypatch.setattr(commits, "MAX_UNMERGED_COMMITS", 2)
    for batch in "abca":
        workspace.ledger.add(
            workspace.rows("batch string", {"batch": batch}), tag=batch
        )
    assert (
        sorted(collect_by_key(workspace.ledger.read())) == ["a", "b", "c"]
        and len(workspace.ledger.superseded()) == 2
    )


def test_rejects_path_traversal_in_tag(table):
    with pytest.raises(ValueError, match="tag"):
        table.add(table.start, tag="../elsewhere")


def test_refresh_overwrites_catalog_and_metrics_and_reports_skipped_files(
    workspace, tmp_path
):
    input_dir = tmp_path / "delivered"
    input_dir.mkdir()
    (input_dir / "predictions_a.csv").write_text(f"{HEADER}\na.png,1,0,0,2,0\n")
    (input_dir / "predictions_b.csv").write_text("lunettes,image_name\n1,b.png\n")
    (input_dir / "predictions_c.csv").write_text("c.png,1\n")
    assert collect_by_key(
        publish.refresh_catalog(workspace, str(input_dir)).select(
            "image_name", "lunettes"
        )
    ) == {"a.png": (0,), "b.png": (1,)}
    assert collect_by_key(workspace.table("unloadable_files").read()) == {
        "predictions_c.csv": ("no_name_column",)
    }
    assert collect_by_key(workspace.catalog_metrics.read(), 2)["length", "long"] == (1,)

    publish.refresh_catalog(workspace, str(tmp_path / "absent"))
    assert workspace.catalog.read().isEmpty()
    assert (
        list(collect_by_key(workspace.catalog_metrics.read(), 2).values()) == [(0,)] * 4
    )


def test_cluster_requires_configured_shared_dir(spark):
    assert session.new_scratch_path(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
            "sparkContext.master": "yarn",
        }
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(cluster_spark)


def test_folder_listing_includes_hidden_empty_and_special_character_files(
    spark, workspace, tmp_path
):
    image_sizes = {
        "s1_a.png": 1,
        "_DSC1.png": 2,
        ".b.png": 3,
        "s1_empty.png": 0,
        "_new/s1_c.png": 4,
        "a:[b]*%41.JPG": 5,
    }
    for path, size in (
        image_sizes | {"_a.csv": 1, ".b.csv": 1, "empty.csv": 0, "sub/c.csv": 1}
    ).items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_bytes(b"\n" * size)
    inventory_df = batches.build_inventory(
        folders.read_raw_images(spark, str(tmp_path))
    )
    assert dict(inventory_df.select("file_path", "n_bytes").collect()) == image_sizes
    assert watch.poll_folder(workspace, str(tmp_path)).first().n_files == 3


@pytest.mark.parametrize("ending", ["\nbroken.png", "\na,b\nc,d\ne.png"])
def test_line_numbering_and_validation_span_all_chunks_of_a_file(
    spark, tmp_path, monkeypatch, ending
):
    image_names = [
        f"{number}{ending}" if number % 3 else f"{number}.png" for number in range(60)
    ]
    text = "\n \nbarbe,image_name\n" + "".join(
        f'1,"{name}"\r\n' for name in image_names
    )
    (tmp_path / "predictions_long.csv").write_text(text)
    (tmp_path / "predictions_ragged.csv").write_text(f"{text}1,a.png,1\n")
    monkeypatch.setattr(csv_pieces, "PIECE_BYTES", 50)
    chunks_df = folders.prediction_files(spark, str(tmp_path))
    assert chunks_df.count() > 20
    parsed_df = prediction_files.prediction_rows(chunks_df)
    assert sorted(parsed_df.select("line_no", "image_name").collect()) == list(
        enumerate(image_names, start=1)
    )
    assert collect_by_key(
        prediction_files.validate_prediction_files(chunks_df).select("status", "n_rows")
    ) == {"loaded": (60,), "ragged": (None,)}


@pytest.mark.parametrize("piece_bytes", [2, 30])
def test_chunks_preserve_record_boundaries_at_any_split_offset(
    spark, tmp_path, monkeypatch, piece_bytes
):
    def generate_field() -> str:
        return "".join(rng.choices('a,"\n', k=rng.randrange(9)))

    rng = random.Random(piece_bytes)
    expected = {}
    actual = defaultdict(list)
    for name in (f"predictions_{number}.csv" for number in range(300)):
        expected[name] = [
            [generate_field() for _ in range(rng.randint(1, 3))]
            for _ in range(rng.randrange(13))
        ]
        with (tmp_path / name).open("w", newline="") as stream:
            csv.writer(stream).writerows([["image_name"], *expected[name]])
    monkeypatch.setattr(csv_pieces, "PIECE_BYTES", piece_bytes)
    for chunk in sorted(
        folders.prediction_files(spark, str(tmp_path)).collect(),
        key=lambda chunk: chunk.piece_no,
    ):
        header, *records = csv.reader(
            io.StringIO((chunk.header_text or "") + chunk.file_text, newline="")
        )
        assert header == ["image_name"]
        actual[chunk.file_name] += records
    assert actual == expected
