"""Fine-tune only the output layers of a model, using full-batch gradient descent."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from attrlens.heads import HEADS
from attrlens.kernels.adam import Adam
from attrlens.kernels.network import OUTPUT_LAYERS, by_layer, loss_and_slopes
from attrlens.operators.scoring import run_networks

_N_TRAINABLE_PARAMETERS = sum(layer.size for layer in OUTPUT_LAYERS)
# Each task's partial sums take 6 KB. Above this many tasks, they are aggregated on the executors before collection.
MAX_COLLECTED_PARTIAL_SUMS = 1024


class RefitResult(NamedTuple):
    parameters: np.ndarray
    n_examples: int
    losses: list[float]


def refit_output_layers(
    files: DataFrame,
    parameters: np.ndarray,
    n_steps: int = 20,
    learning_rate: float = 0.001,
) -> RefitResult | None:
    """Fit the output layers to labelled image files, or return None if there are no examples.

    `losses` starts with the loss before the first step. The other layers are frozen, so each image needs only one
    forward pass through them and only the resulting activations are cached.
    """
    activations = run_networks(
        files,
        {"hidden": parameters},
        resize=False,
        layers=[layer.source for layer in OUTPUT_LAYERS],
    )
    examples = (
        activations.filter(col("hidden").isNotNull())
        .select("targets", "hidden")
        .persist()
    )
    try:
        n_partitions = examples.rdd.getNumPartitions()
        optimizer = Adam(
            parameters[-_N_TRAINABLE_PARAMETERS:].astype(np.float64), learning_rate
        )
        losses = []
        for step_no in range(n_steps + 1):
            n_examples, loss, *gradient = _sum_loss_and_gradient(
                examples, optimizer.parameters, n_partitions
            )
            if not n_examples:
                return None
            losses.append(float(loss / n_examples))
            if step_no < n_steps:
                optimizer.step(np.array(gradient) / n_examples)
    finally:
        examples.unpersist()
    return RefitResult(
        np.concatenate(
            [
                parameters[:-_N_TRAINABLE_PARAMETERS],
                optimizer.parameters.astype(np.float32),
            ]
        ),
        int(n_examples),
        losses,
    )


def _sum_loss_and_gradient(
    examples: DataFrame, trainable_parameters: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Return the example count, the summed loss and its gradient as one flat vector."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 + len(trainable_parameters))
        layers = by_layer(trainable_parameters, OUTPUT_LAYERS).values()
        gradients = by_layer(sums[2:], OUTPUT_LAYERS).values()
        for batch in filter(len, batches):
            activations = (
                batch["hidden"]
                .flatten()
                .to_numpy()
                .astype(np.float64)
                .reshape(len(batch), len(HEADS), -1)
            )
            logits = np.hstack(
                [
                    activations[:, i] @ weights.T + biases
                    for i, (weights, biases) in enumerate(layers)
                ]
            )
            loss, logit_grads = loss_and_slopes(
                logits, batch["targets"].flatten().to_numpy().reshape(len(batch), -1)
            )
            sums[:2] += len(batch), loss
            for i, (head, (weight_grads, bias_grads)) in enumerate(
                zip(HEADS, gradients)
            ):
                weight_grads += logit_grads[:, head.span].T @ activations[:, i]
                bias_grads += logit_grads[:, head.span].sum(axis=0)
        yield pa.record_batch(
            {"place": np.arange(len(sums), dtype=np.int16), "value": sums}
        )

    partial_sums = examples.mapInArrow(
        compute_partial_sums, "place smallint, value double"
    )
    if n_partitions > MAX_COLLECTED_PARTIAL_SUMS:
        partial_sums = partial_sums.groupBy("place").agg(F.sum("value").alias("value"))
    collected = partial_sums.toArrow()
    return np.bincount(
        collected["place"].to_numpy(),
        collected["value"].to_numpy(),
        minlength=2 + len(trainable_parameters),
    )
