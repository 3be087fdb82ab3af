"""Tests comparing the scoring queries with a double-precision reference forward pass."""

import csv
import os
from collections import Counter

import numpy as np
import pytest

from attrlens.operators import models
from attrlens.queries import catalog, scoring, watching
from attrlens.sources.tables import Tables
from attrlens.sources.workspace import Workspace
from tests import made_up, plain
from tests.comparison import collect_by_key, run_sql, read_table_rows


@pytest.fixture(scope="module")
def logits(small_tables) -> dict[str, np.ndarray]:
    """Return reference logits for every decodable prepared image.

    Images of a non-standard size are blank, so resizing does not change their colour.
    """
    layers = plain.registered_model(small_tables, "10")
    prepared = plain.load_prepared_pixels(small_tables)
    return {
        name: plain.compute_logits(layers, plain.area_resize(pixels))
        for name, pixels in prepared.items()
        if pixels is not None
    }


@pytest.fixture(scope="module")
def predictions(logits) -> dict[str, tuple]:
    return {
        name: plain.to_published_values(logits[name])
        for name in sorted(logits)
        if plain.is_image(name)
    }


@pytest.fixture(scope="module")
def all_predictions(small_tables, predictions) -> dict[str, tuple]:
    """Return the expected predictions after the pending raw images have also been prepared."""
    layers = plain.registered_model(small_tables, "10")
    prepared = plain.load_prepared_pixels(small_tables)
    new_predictions = {}
    for row in sorted(
        read_table_rows(small_tables, "raw_images"), key=lambda row: row["file_path"]
    ):
        name = row["file_path"].split("/")[-1]
        pixels = plain.normalized(row["file_bytes"])
        if plain.is_image(name) and name not in prepared and pixels is not None:
            new_predictions.setdefault(
                name, plain.to_published_values(plain.compute_logits(layers, pixels))
            )
    return predictions | new_predictions


@pytest.fixture
def stocked(spark, small_tables) -> Workspace:
    return Tables(spark, small_tables).workspace(
        "labels", "prepared", "registry", "weights"
    )


def test_score_image_logits(spark, small_tables, logits):
    actual = collect_by_key(scoring.score_image_logits(spark, small_tables))
    assert actual == {
        name: (10, pytest.approx(list(values), abs=1e-4))
        for name, values in logits.items()
    }


def test_predict_batch(spark, small_tables, predictions):
    batch_images = [name for name in predictions if name.startswith("s8")]
    expected = {
        name: (*predictions[name], line_no)
        for line_no, name in enumerate(batch_images, start=1)
    }
    assert (
        expected
        and collect_by_key(scoring.predict_batch(spark, small_tables)) == expected
    )


def test_rescore_all_batches(spark, small_tables, predictions):
    expected = {
        name: (plain.batch(name), 10, *values) for name, values in predictions.items()
    }
    assert collect_by_key(scoring.rescore_all_batches(spark, small_tables)) == expected


def test_backfill_missing_predictions(spark, small_tables, predictions):
    already_scored = {
        row["image_name"] for row in read_table_rows(small_tables, "prediction_rows")
    }
    expected = {
        name: (plain.batch(name), *values)
        for name, values in predictions.items()
        if name not in already_scored
    }
    assert (
        expected
        and collect_by_key(scoring.backfill_missing_predictions(spark, small_tables))
        == expected
    )


def test_evaluate_latest_model(spark, small_tables, logits):
    confusion_counts = Counter()
    for filename, (_, targets) in plain.load_examples(small_tables).items():
        confusion_counts.update(
            zip(plain.HEADS, targets, plain.decode_classes(logits[f"{filename}.png"]))
        )
    assert collect_by_key(scoring.evaluate_latest_model(spark, small_tables), 3) == {
        cell: (count,) for cell, count in confusion_counts.items()
    }


def test_compare_model_versions(spark, small_tables):
    def compute_correct_mask(version: str) -> np.ndarray:
        layers = plain.registered_model(small_tables, version)
        examples = plain.load_examples(small_tables).values()
        return np.array(
            [
                np.equal(
                    plain.decode_classes(plain.compute_logits(layers, pixels)), targets
                )
                for pixels, targets in examples
            ]
        ).T

    assert collect_by_key(scoring.compare_model_versions(spark, small_tables)) == {
        head: (
            10,
            9,
            len(new),
            new.sum(),
            old.sum(),
            (new & ~old).sum(),
            (old & ~new).sum(),
        )
        for head, new, old in zip(
            plain.HEADS, compute_correct_mask("10"), compute_correct_mask("9")
        )
    }


def test_small_batches_are_fully_sampled(spark, small_tables, logits):
    batch_sizes = Counter(map(plain.batch, plain.load_prepared_pixels(small_tables)))
    batch_stats = collect_by_key(scoring.sampled_batch_scoring(spark, small_tables))
    assert batch_stats.keys() == batch_sizes.keys()
    for batch, row in batch_stats.items():
        flags = [
            values[:3] > 0
            for name, values in logits.items()
            if plain.batch(name) == batch
        ]
        assert row == pytest.approx(
            (
                batch_sizes[batch],
                batch_sizes[batch],
                *(np.mean(flags, axis=0) if flags else [None] * 3),
            )
        )


def test_large_batches_are_scored_on_sample_only(spark, small_tables):
    for n_images, n_sampled, *positive_rates in collect_by_key(
        scoring.sampled_batch_scoring(spark, small_tables, per_batch=2)
    ).values():
        assert n_sampled == min(n_images, 2)
        assert set(positive_rates) <= {0, 0.5, 1, None}


def test_stream_score_arrivals(spark, small_tables):
    layers = plain.registered_model(small_tables, "10")
    expected = {}
    for row in read_table_rows(small_tables, "raw_images"):
        path, pixels = row["file_path"], plain.normalized(row["file_bytes"])
        if (
            "/" not in path
            and plain.is_image(path)
            and plain.batch(path) != "(none)"
            and pixels is not None
        ):
            expected[path] = (
                plain.batch(path),
                *plain.to_published_values(plain.compute_logits(layers, pixels)),
            )
    drift_by_batch = {
        batch: plain.has_drifted(
            small_tables, [row[1:4] for row in expected.values() if row[0] == batch]
        )
        for batch, *_ in expected.values()
    }
    assert collect_by_key(scoring.stream_score_arrivals(spark, small_tables)) == {
        path: (*row, drift_by_batch[row[0]]) for path, row in expected.items()
    }


def test_score_requested_batches(spark, small_tables, all_predictions):
    expected = {}
    for batch in run_sql(small_tables, watching.NEW_BATCHES_SQL)["batch"].to_pylist():
        flags = [
            values[:3]
            for name, values in all_predictions.items()
            if plain.batch(name) == batch
        ]
        expected[f"predictions_{batch}.csv"] = (
            len(flags),
            plain.has_drifted(small_tables, flags) if flags else None,
        )
    drift_df = watching.score_requested_batches(spark, small_tables)
    assert (
        expected
        and collect_by_key(drift_df.select("file_name", "n_current", "dataset_drift"))
        == expected
    )


def test_score_and_publish_catalog(spark, small_tables, all_predictions, tmp_path):
    lines_by_file = {
        f"predictions_{plain.batch(name)}.csv": [made_up.HEADER]
        for name in all_predictions
    }
    for name, values in all_predictions.items():
        fields = '"{}"'.format(name.replace('"', '""')), *map(str, values)
        lines_by_file[f"predictions_{plain.batch(name)}.csv"].append(",".join(fields))
    existing_files = read_table_rows(small_tables, "prediction_files")
    files = [
        tuple(row.values())
        for row in existing_files
        if row["file_name"] not in lines_by_file
    ]
    files += [
        (file_name, made_up.timestamp_at(10**8), "\n".join(lines))
        for file_name, lines in lines_by_file.items()
    ]
    expected = run_sql(
        made_up.write_tables(tmp_path, {"prediction_files": files}),
        catalog.REFRESHED_CATALOG_SQL,
    )
    assert collect_by_key(scoring.score_and_publish_catalog(spark, small_tables)) == {
        name: (file_name, name in all_predictions, *values)
        for name, _, file_name, *values in map(dict.values, expected.to_pylist())
    }


def test_preprocess_predict_drift(spark, small_tables, predictions, all_predictions):
    new_images = all_predictions.keys() - predictions.keys()
    flags = [
        values[:3] for name, values in all_predictions.items() if name.startswith("s8")
    ]
    report_df = scoring.preprocess_predict_drift(spark, small_tables)
    assert collect_by_key(
        report_df.select(
            "feature", "n_new_images", "n_current", "current_ones", "dataset_drift"
        )
    ) == {
        feature: (
            len(new_images),
            len(flags),
            n_positive,
            plain.has_drifted(small_tables, flags),
        )
        for feature, n_positive in zip(plain.HEADS, np.sum(flags, axis=0))
    }


def test_load_latest_model_returns_none_for_incomplete_weights(spark, small_tables):
    tables = Tables(spark, small_tables)
    weights_df = tables["model_weights"].filter(
        "NOT (layer_name = 'conv2' AND unit_no = 3)"
    )
    assert models.load_latest_model(tables["model_versions"], weights_df) is None


@pytest.mark.parametrize(
    "query",
    [
        scoring.score_image_logits,
        scoring.predict_batch,
        scoring.rescore_all_batches,
        scoring.backfill_missing_predictions,
        scoring.evaluate_latest_model,
        scoring.compare_model_versions,
        scoring.sampled_batch_scoring,
        scoring.stream_score_arrivals,
        scoring.score_and_publish_catalog,
    ],
)
def test_returns_no_rows_without_model(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
