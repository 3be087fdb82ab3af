"""Image jobs run on workers that don't have the package installed."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import attrlens

# Only the driver has the package on sys.path. The first job is streaming, so its tasks launch from another thread.
DRIVER_SCRIPT = """
import sys
from importlib.util import find_spec

package_folder, tables = sys.argv[1:]
sys.path.append(package_folder)

from pyspark.sql import SparkSession
from attrlens.queries import pictures, scoring, training

settings = {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2"}
spark = SparkSession.builder.master("local[2]").config(map=settings).getOrCreate()
print("installed", spark.sparkContext.parallelize([0], 1).map(lambda _: bool(find_spec("attrlens"))).first())
for query in (
    pictures.stream_preprocess_images,
    pictures.normalize_images,
    scoring.predict_batch,
    training.train_and_score_holdout,
):
    print("rows", len(query(spark, tables).collect()) > 0)
print("archives", len(spark.sparkContext.listFiles))
"""


def test_cropping_scoring_and_training_run_without_package_installed_on_workers(
    small_tables, tmp_path
):
    command = (
        sys.executable,
        "-c",
        DRIVER_SCRIPT,
        str(Path(attrlens.__file__).parents[1]),
        small_tables,
    )
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600
    )
    if result.stdout.startswith("installed True"):
        pytest.skip("The package is installed for the workers too")
    assert result.stdout.splitlines() == [
        "installed False",
        *["rows True"] * 4,
        "archives 1",
    ], result.stderr[-3000:]
