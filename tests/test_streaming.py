"""Streaming results match a single-batch run for any micro-batch split, and across crashes and restarts."""

import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from attrlens.functions.filters import FACETS
from attrlens.operators.catalog import decoded
from attrlens.plans import publish
from attrlens.queries import catalog, search
from attrlens.sources import folders
from attrlens.streaming import monitors
from tests import made_up
from tests.comparison import collect_by_key


def backdate_file(path: str | Path) -> None:
    os.utime(path, (time.time() - 30 * 24 * 3600,) * 2)


def test_rewritten_prediction_file_updates_catalog_and_metrics_incrementally(
    spark, workspace, tmp_path, monkeypatch
):
    input_dir = tmp_path / "delivered"
    input_dir.mkdir()

    def write_and_sync(csv_rows: str) -> None:
        (input_dir / "predictions_s8.csv").write_text(f"{made_up.HEADER}\n{csv_rows}")
        monitors.sync_prediction_files(
            workspace,
            folders.prediction_files(spark, str(input_dir), workspace.inbox("in")),
        )

    write_and_sync("a.png,1,0,0,2,0\n")
    monkeypatch.setattr(
        publish,
        "publish_metrics",
        lambda *_: pytest.fail("The catalog was counted anew"),
    )
    write_and_sync("a.png,0,0,0,1,0\nb.png,0,1,0,1,0\n")
    assert collect_by_key(workspace.catalog.read().select("image_name", "barbe")) == {
        "a.png": (0,),
        "b.png": (0,),
    }
    assert collect_by_key(workspace.catalog_metrics.read().drop("metric")) == {
        item: (count,)
        for item, count in dict(
            all=2, beard=0, mustache=1, glasses=0, short=2, blond=2
        ).items()
    }
