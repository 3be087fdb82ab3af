"""Tests for dataset splitting, training, resuming, refitting and calibration."""

import math
import re
import uuid
from collections import defaultdict

import numpy as np
import pytest

from attrlens import session
from attrlens.operators import models, refitting
from attrlens.queries import quality
from attrlens.sources.workspace import Workspace
from tests import plain
from tests.comparison import collect_by_key, read_table_rows


def names(spark, count: int):
    return spark.range(count).selectExpr(
        "format_string('s%d_%06d', id % 3, id) AS filename"
    )


def get_train_filenames(split_df) -> set[str]:
    return {row.filename for row in split_df.filter("subset = 'train'").collect()}


def load_saved_parameters(workspace: Workspace) -> np.ndarray:
    return models.load_latest_model(
        workspace.registry.read(), workspace.weights.read()
    ).parameters


def load_logged_examples(tables_dir: str) -> dict[tuple, list]:
    targets = plain.load_complete_targets(tables_dir)
    examples_by_epoch = defaultdict(dict)
    for row in read_table_rows(tables_dir, "training_logits"):
        finite_logits = [
            value
            for value in row["logits"] or []
            if value is not None and math.isfinite(value)
        ]
        if row["filename"] in targets and len(finite_logits) == 11 == len(
            row["logits"]
        ):
            examples_by_epoch[row["run_id"], row["epoch_no"]][row["filename"]] = (
                np.array(finite_logits),
                targets[row["filename"]],
            )
    return {
        epoch: list(examples.values())
        for epoch, examples in sorted(examples_by_epoch.items())
    }


@pytest.mark.parametrize(
    ("n_executors", "n_cores", "n_shards", "expected"),
    [
        (1, 8, 4, 2),
        (1, 2, 4, 1),
        (3, 4, 4, 2),
        (3, 2, 4, 1),
        (50, 1, 4, 1),
        (50, 4, 4, 4),
        (3, 4, 64, 1),
    ],
)
def test_cores_per_task_does_not_exceed_executor_cores(
    spark, monkeypatch, n_executors, n_cores, n_shards, expected
):
    monkeypatch.setattr(session, "_executor_count", lambda _: n_executors)
    monkeypatch.setattr(
        type(spark.sparkContext), "defaultParallelism", n_executors * n_cores
    )
    assert session.compute_cores_per_task(spark, n_shards) == expected


def test_approx_loss_quantiles_are_within_rank_error_tolerance(spark, medium_tables):
    examples_by_epoch = load_logged_examples(medium_tables)
    estimates = collect_by_key(quality.approx_loss_quantiles(spark, medium_tables), 2)
    assert estimates.keys() == examples_by_epoch.keys()
    for epoch, (count, *quantiles) in estimates.items():
        losses = sorted(
            plain.multitask_loss(*example) for example in examples_by_epoch[epoch]
        )
        assert count == len(losses)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count) + 1, count)
            assert (
                losses[min_rank - 1] - 1e-9 <= estimate <= losses[max_rank - 1] + 1e-9
            )
