"""Batch inference over a DataFrame of images. Models are broadcast, since their size is fixed at 9 MB."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, least, lit

from attrlens.functions import decisions, names
from attrlens.heads import HEADS
from attrlens.kernels import pixels
from attrlens.kernels.network import OUTPUT_LAYERS, SIDE, Network
from attrlens.operators.models import Model
from attrlens.operators.partitioning import ensure_scan_parallelism
from attrlens.operators.pictures import has_input_size
from attrlens.operators.sampling import sample_per_group
from attrlens.operators.selection import semi_join_keys
from attrlens.shipping import ensure_package_shipped

# A flat weight vector, or a loader that tasks call to read one from storage.
Weights = np.ndarray | Callable[[], np.ndarray]
PIXEL_BYTES = SIDE * SIDE * 3
_BLOCK_ROWS = 256
_LOGIT_LAYERS = tuple(layer.name for layer in OUTPUT_LAYERS)


def run_networks(
    images: DataFrame,
    weights_by_column: Mapping[str, Weights | None],
    resize: bool = True,
    layers: Sequence[str] = _LOGIT_LAYERS,
) -> DataFrame:
    """Replace `pixels` or `file_bytes` with one array column per network, holding the outputs of the given layers.

    The output is null for images that can't be decoded and, if `resize` is False, for images that don't match the
    input size. Returns an empty DataFrame if any network's weights are None.
    """
    input_col = "pixels" if "pixels" in images.columns else "file_bytes"
    template_df = images.drop(input_col).withColumns(
        dict.fromkeys(weights_by_column, lit(None).cast("array<float>"))
    )
    if any(weights is None for weights in weights_by_column.values()):
        return template_df.limit(0)
    loaders = {
        column: loader
        for column, loader in weights_by_column.items()
        if callable(loader)
    }
    broadcast_weights = (
        None
        if loaders.keys() == weights_by_column.keys()
        else images.sparkSession.sparkContext.broadcast(weights_by_column)
    )

    def preprocess_image(data: bytes | None) -> np.ndarray | None:
        if input_col == "pixels":
            return None if data is None else pixels_to_array(data)
        image = pixels.decode(data)
        if image is None or not (resize or has_input_size(image)):
            return None
        return pixels.resize_bilinear(image, SIDE, SIDE)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_weights = broadcast_weights.value if broadcast_weights else loaders
        networks = {
            column: Network(weights() if callable(weights) else weights)
            for column, weights in task_weights.items()
        }
        for block in (
            batch[i : i + _BLOCK_ROWS]
            for batch in batches
            for i in range(0, len(batch), _BLOCK_ROWS)
        ):
            inputs = [preprocess_image(data) for data in block[input_col].to_pylist()]
            valid_inputs = [image for image in inputs if image is not None]
            valid_mask = np.array([image is not None for image in inputs])
            for column, network in networks.items():
                outputs = (
                    network.activations(valid_inputs)
                    if valid_inputs
                    else dict.fromkeys(layers, np.empty((0, 0), np.float32))
                )
                block = block.append_column(
                    column,
                    _to_list_array(
                        np.hstack([outputs[layer] for layer in layers]), valid_mask
                    ),
                )
                del outputs
            yield block.drop_columns(input_col)

    return ensure_package_shipped(images).mapInArrow(
        predict_batches, template_df.schema
    )


def pixels_to_array(pixel_bytes: bytes) -> np.ndarray:
    """Convert a `pixels` value of the network's input size to a NumPy array."""
    return np.frombuffer(pixel_bytes, np.uint8).reshape(SIDE, SIDE, 3)


def _to_list_array(matrix: np.ndarray, valid_mask: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], valid_mask.cumsum()]) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), matrix.ravel(), mask=pa.array(~valid_mask)
    )


def score(images: DataFrame, model: Model | None, resize: bool = True) -> DataFrame:
    """Add `logits` (null if an image can't be scored) and `model_version`. Returns no rows if `model` is None."""
    scored_df = run_networks(images, {"logits": model and model.parameters}, resize)
    return scored_df.withColumn(
        "model_version", lit(model and model.version).cast("bigint")
    )


def predictions(scored_df: DataFrame) -> DataFrame:
    """Replace `logits` with the five published prediction columns, dropping rows with null logits."""
    return (
        scored_df.filter(col("logits").isNotNull())
        .withColumns(decisions.prediction_columns())
        .drop("logits")
    )


def estimate_flag_shares(
    prepared_df: DataFrame,
    model: Model | None,
    samples_per_batch: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Estimate each flag's positive rate per batch. Sampling is by name, so only sampled images are decoded."""
    batch = names.batch_label("image_name").alias("batch")
    image_batches = prepared_df.select("image_name", batch)
    sampled_keys = sample_per_group(
        image_batches, "batch", "image_name", samples_per_batch, seed
    ).select("image_name")
    sampled_files = semi_join_keys(
        ensure_scan_parallelism(prepared_df), sampled_keys
    ).select(batch, "file_bytes")
    share_exprs = (
        avg(decisions.predicted_class(head)).alias(f"share_{head.name}")
        for head in HEADS
        if head.is_flag
    )
    shares = score(sampled_files, model).groupBy("batch").agg(*share_exprs)
    batch_sizes = image_batches.groupBy("batch").agg(count("*").alias("n_images"))
    return batch_sizes.withColumn(
        "n_sampled", least("n_images", lit(samples_per_batch))
    ).join(shares, "batch", "left")
