"""Tests for raw file ingestion at scale: paginated listings, change tracking and CSV files read in splits."""

import io
import os
import random
import re
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from attrlens.functions import csv_text
from attrlens.operators import prediction_files
from attrlens.sources import csv_pieces, folders, task_files
from attrlens.streaming import watchers
from tests.comparison import collect_by_key


def test_listing_memory_is_bounded_for_flat_folder(tmp_path, monkeypatch):
    def measure_peak_bytes(n_files: int) -> int:
        for file_no in range(n_files):
            (tmp_path / f"{file_no}.csv").touch()
        tracemalloc.start()
        page_stats = [
            (len(page), pa.total_allocated_bytes())
            for page in task_files.iter_listing_pages(f"file:{tmp_path}", [""])
        ]
        python_peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert [size for size, _ in page_stats] == [200] * (n_files // 200)
        return (
            python_peak
            + max(arrow_bytes for _, arrow_bytes in page_stats)
            - pa.total_allocated_bytes()
        )

    monkeypatch.setattr(task_files, "PAGE_ENTRIES", 200)
    measure_peak_bytes(200)
    assert 1.5 * measure_peak_bytes(600) > measure_peak_bytes(18_000)


def test_batch_watcher_detects_batches_without_opening_files(
    spark, workspace, tmp_path, monkeypatch
):
    monkeypatch.setattr(task_files, "open_file", None)
    (tmp_path / "sub").mkdir()
    for paths in (["a_1.png", "sub/b_1.png", "c_1.txt"], ["a_2.png", "d_1.JPG"]):
        for path in paths:
            (tmp_path / path).touch()
        watchers.announce_batches(
            workspace,
            folders.list_top_level_images(spark, str(tmp_path), workspace.inbox("in")),
        )
    assert sorted(collect_by_key(workspace.scoring_requests.read())) == ["a", "d"]


def test_prediction_file_size_check_does_not_read_content(
    spark, tmp_path, plan_of, monkeypatch
):
    (tmp_path / "predictions_a.csv").write_text("image_name\na.png\n")
    files_df = folders.prediction_files(spark, str(tmp_path))
    plans, original_first = [], type(files_df).first
    monkeypatch.setattr(
        type(files_df),
        "first",
        lambda df: plans.append(plan_of(df)) or original_first(df),
    )
    assert (
        prediction_files.prediction_rows(files_df).count()
        == prediction_files.validate_prediction_files(files_df).count()
        == 1
    )
    assert plans and not any("content(" in plan for plan in plans)


@settings(deadline=None, max_examples=2000)
@given(st.text('a,"""\n\n\r ', max_size=40), st.integers(1, 12))
def test_composed_quote_state_transitions_match_single_pass(text, step):
    stream = io.BytesIO(text.encode())
    in_quotes = False
    for start in range(0, len(text), step):
        in_quotes = csv_pieces.compute_transition(stream, start, start + step)[
            in_quotes
        ]
    assert (
        in_quotes
        == csv_pieces.compute_transition(stream, 0, len(text) + 1).from_outside
    )


@pytest.mark.parametrize("piece_bytes", [1, 7, 23])
def test_csv_records_are_independent_of_split_boundaries(
    spark, tmp_path, monkeypatch, piece_bytes
):
    rng = random.Random(piece_bytes)
    tokens = ["a", ",", '"', '""', ',"', '",', '"\n', '\n"', "\n", "\r\n", "\r", " é"]
    texts = {
        f"predictions_{file_no}.csv": "".join(rng.choices(tokens, k=file_no % 50))
        for file_no in range(400)
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    expected_df = spark.createDataFrame(texts.items(), ["name", "text"]).select(
        "name", csv_text.split_records("text")
    )

    monkeypatch.setattr(csv_pieces, "PIECE_BYTES", piece_bytes)
    splits = prediction_files.inspect_files(
        folders.prediction_files(spark, str(tmp_path))
    ).collect()
    records_by_file = {}
    for split in sorted(splits, key=lambda split: split.piece_no):
        records = records_by_file.setdefault(split.file_name, split.lines[:1])
        assert split.lines[:1] == records[:1] and split.n_before == len(records[1:])
        records += split.lines[1:]
    assert len(splits) > 1.5 * len(texts) and records_by_file == dict(
        expected_df.collect()
    )


def test_large_quoted_field_stays_intact_and_unclosed_quote_does_not_merge_splits(
    spark, tmp_path, monkeypatch
):
    long_name = 'b.png,0\n""' * 300_000
    lines = "plain.png,1\n" * 50_000
    (tmp_path / "predictions_long.csv").write_text(
        f'image_name,barbe\na.png,1\n"{long_name}",1\nc.png,1\n'
    )
    (tmp_path / "predictions_stray.csv").write_text(
        f'image_name,barbe\n"stray.png,1\n{lines}'
    )
    monkeypatch.setattr(csv_pieces, "PIECE_BYTES", 100_000)
    files_df = folders.prediction_files(spark, str(tmp_path))
    assert collect_by_key(files_df.groupBy("file_name").count()) == {
        "predictions_long.csv": (2,),
        "predictions_stray.csv": (7,),
    }
    counts = collect_by_key(
        prediction_files.prediction_rows(files_df).groupBy("image_name").count()
    )
    unique_names = "a.png", long_name.replace('""', '"'), "c.png", "stray.png,1"
    assert counts == dict.fromkeys(unique_names, (1,)) | {"plain.png": (50_000,)}
