"""A baseline for the network: one MLlib logistic model per head, on coarse pixels."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from attrlens.functions import decisions
from attrlens.heads import Head
from attrlens.kernels.network import SIDE, standardize
from attrlens.operators.pictures import has_input_size, map_images

# An iteration is a job of its own and takes a microsecond per example, so tiny tasks would be all overhead.
_EXAMPLES_PER_TASK, _MIN_TASKS = 10_000, 4


def extract_grid_features(files: DataFrame, grid: int = 8) -> DataFrame:
    """The pictures of the network's size, with `features`: the mean colours of a grid of cells."""
    cell_means = np.eye(grid, dtype=np.float32).repeat(SIDE // grid, axis=1) * (
        grid / SIDE
    )

    def describe(picture: np.ndarray) -> tuple | None:
        return (
            ((cell_means @ standardize(picture) @ cell_means.T).ravel(),)
            if has_input_size(picture)
            else None
        )

    described = map_images(files, describe, features=pa.list_(pa.float32())).drop(
        "readable", "problem"
    )
    return described.filter(col("features").isNotNull()).withColumn(
        "features", array_to_vector("features")
    )


def fit_head(
    examples: DataFrame,
    n_examples: int,
    head: Head,
    max_iterations: int = 15,
    regularization: float = 0.02,
) -> LogisticRegressionModel:
    """Fit to `features` and `targets`."""
    columns = {"predictionCol": head.name, "rawPredictionCol": "", "probabilityCol": ""}
    estimator = LogisticRegression(
        maxIter=max_iterations, regParam=regularization, **columns
    )
    labelled = examples.select("features", decisions.target_class(head).alias("label"))
    return estimator.fit(
        labelled.coalesce(max(_MIN_TASKS, n_examples // _EXAMPLES_PER_TASK))
    )


def predict_heads(
    examples: DataFrame, models: Iterable[LogisticRegressionModel]
) -> DataFrame:
    """Add one class column per model, named after its head."""
    for model in models:
        head = model.getPredictionCol()
        examples = model.transform(examples).withColumn(head, col(head).cast("int"))
    return examples
