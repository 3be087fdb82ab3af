"""End-to-end CLI tests, from ingesting a folder of raw files to searching the catalog."""

from pathlib import Path

import pytest

from attrlens import cli
from tests.comparison import collect_by_key, read_table_rows


@pytest.fixture
def data_folder(small_tables, tmp_path) -> str:
    folder = tmp_path / "data"
    for row in read_table_rows(small_tables, "annotation_files") + read_table_rows(
        small_tables, "raw_images"
    ):
        path = folder / row["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(row.get("file_bytes") or (row.get("file_text") or "").encode())
    return str(folder)


@pytest.fixture
def command(spark, data_folder):
    """Return a CLI runner. The workspace is nested in the data folder to check that no job reads it as input."""
    return lambda *args: cli.run(
        spark,
        cli.build_parser().parse_args(
            ["--workspace", f"{data_folder}/workspace", *args]
        ),
    )


def test_watchers_detect_new_files(command, data_folder):
    assert command("watch-annotations", data_folder).first().action == "initialise"
    assert "s8" not in collect_by_key(
        command("watch-batches", data_folder, "--handled", "s8")
    )
    Path(data_folder, "new_1.csv").write_text("hair,1")
    Path(data_folder, "new_1.png").write_text("content does not matter")
    assert command("watch-annotations", data_folder).first().new_files == 1
    assert command("watch-annotations", f"{data_folder}/absent").isEmpty()
    assert list(collect_by_key(command("watch-batches", data_folder))) == ["new"]


def test_requests_stay_pending_until_model_exists_and_are_served_once(
    command, data_folder
):
    command("watch-annotations", data_folder)
    requested_batches = collect_by_key(
        command("watch-batches", data_folder, "--handled", "s8")
    )
    assert command("serve-requests", data_folder).isEmpty()

    Path(data_folder, "new_1.csv").write_text("hair,1")
    command("watch-annotations", data_folder)
    reported_files = {
        row.file_name
        for row in command("serve-requests", data_folder, "--epochs", "1").collect()
    }
    assert reported_files and reported_files <= {
        f"predictions_{batch}.csv" for batch in requested_batches
    }
    assert command("serve-requests", data_folder).isEmpty()
    assert len(list(Path(data_folder, "workspace", "registry").iterdir())) == 1


def test_stream_all_ingests_raw_files(command, data_folder):
    command("stream-all", data_folder, "--epochs", "1")
    assert collect_by_key(command("refresh"), 2)["total", "all"] > (0,)


def test_publishes_refreshes_and_streams_catalog(
    command, data_folder, small_tables, tmp_path
):
    predictions_dir = str(tmp_path / "predictions")
    stats = collect_by_key(
        command("--tables", small_tables, "publish", data_folder, predictions_dir), 2
    )
    assert (
        stats["total", "all"] > (0,)
        and collect_by_key(command("refresh", "--from-folder", predictions_dir), 2)
        == stats
    )
    command("stream-catalog", predictions_dir)
    first, second = command("search", "--limit", "2").collect()
    assert command("search", "--after", first.cursor).first().id == second.id


def test_stores_named_query_result(command, small_tables):
    assert (
        collect_by_key(
            command("--tables", small_tables, "query", "latest_model_versions")
        )["face_attributes"][0]
        == 10
    )
