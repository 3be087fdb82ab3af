"""Query the model registry and convert network weights to and from a table with one row per unit."""

import logging
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, min_by

from attrlens import schemas
from attrlens.kernels import network

MODEL_NAME = "face_attributes"
_TOTAL_UNITS = sum(layer.n_units for layer in network.LAYERS)
_log = logging.getLogger(__name__)


class Model(NamedTuple):
    """A registered model version and its weights as a flat vector."""

    version: int
    parameters: np.ndarray


def get_numeric_versions(registry: DataFrame) -> DataFrame:
    """Keep registry entries with a numeric version and add the parsed value as `number`."""
    numeric = registry.filter(col("model_version").rlike(r"^[0-9]{1,18}\z"))
    return numeric.withColumn("number", col("model_version").try_cast("bigint"))


def get_latest_versions(registry: DataFrame) -> DataFrame:
    """Return each model's highest version, compared numerically so that 10 ranks above 9."""
    latest_entry = expr(
        "min(struct(-number AS rank, model_version, model_uri, run_id)) AS top"
    )
    latest = (
        get_numeric_versions(registry)
        .groupBy("model_name")
        .agg(latest_entry, F.count("*").alias("n_versions"))
    )
    return latest.selectExpr(
        "model_name",
        "-top.rank AS model_version",
        "top.model_uri",
        "top.run_id",
        "n_versions",
    )


def get_latest_entries(
    registry: DataFrame, count: int, model_name: str = MODEL_NAME
) -> list[Row]:
    """Return `number` and `model_uri` for a model's latest `count` versions, newest first."""
    entries = get_numeric_versions(registry).filter(col("model_name") == model_name)
    versions = entries.groupBy("number").agg(
        min_by("model_uri", "model_version").alias("model_uri")
    )
    return versions.orderBy(desc("number")).take(count)


def get_highest_version(registry: DataFrame, model_name: str = MODEL_NAME) -> int:
    """Return the model's highest version number, or 0 if it has none."""
    return max(
        (entry.number for entry in get_latest_entries(registry, 1, model_name)),
        default=0,
    )


def load_latest_models(
    registry: DataFrame, weights: DataFrame, count: int, model_name: str = MODEL_NAME
) -> list[Model | None]:
    """Load a model's latest `count` versions, newest first, with None for any that don't exist or lack weights."""
    models = [None] * count
    for index, entry in enumerate(get_latest_entries(registry, count, model_name)):
        if (parameters := load_parameters(weights, entry.model_uri)) is not None:
            models[index] = Model(entry.number, parameters)
    return models


def load_latest_model(
    registry: DataFrame, weights: DataFrame, model_name: str = MODEL_NAME
) -> Model | None:
    """Load the latest model for scoring. If it lacks weights, return None rather than fall back to an older version."""
    (model,) = load_latest_models(registry, weights, 1, model_name)
    if model is None:
        _log.warning(
            "Nothing will be scored: %s has no version, or its newest one lacks weights.",
            model_name,
        )
    return model


def load_parameters(weights: DataFrame, model_uri: str) -> np.ndarray | None:
    """Load a model's parameter vector, or return None if any unit is missing.

    Only rows that match the network architecture are collected, so the transfer is bounded by the network's size (9 MB).
    """
    matches_architecture = " OR ".join(
        f"(layer_name = '{layer.name}' AND unit_no < {layer.n_units} AND size(weights) = {layer.n_inputs})"
        for layer in network.LAYERS
    )
    units = (
        weights.filter(col("model_uri") == model_uri)
        .filter("unit_no >= 0")
        .filter(matches_architecture)
        .toArrow()
    )
    unit_keys = list(zip(units["layer_name"].to_pylist(), units["unit_no"].to_pylist()))
    if len(set(unit_keys)) < _TOTAL_UNITS or any(
        chunk.values.null_count for chunk in units["weights"].chunks
    ):
        return None
    parameters = np.empty(network.N_PARAMETERS, np.float32)
    layers = network.by_layer(parameters)
    for (layer_name, unit_no), bias, unit_weights in zip(
        unit_keys, units["bias"].to_pylist(), units["weights"]
    ):
        layer_weights, layer_biases = layers[layer_name]
        layer_weights[unit_no], layer_biases[unit_no] = (
            unit_weights.values.to_numpy(),
            bias,
        )
    return parameters


def parameters_to_weight_rows(
    spark: SparkSession, parameters: np.ndarray, model_uri: str
) -> DataFrame:
    """Convert a parameter vector to one row per unit. This is the inverse of `load_parameters`."""
    units = [
        {
            "model_uri": model_uri,
            "layer_name": layer_name,
            "unit_no": np.int32(unit_no),
            "bias": bias,
            "weights": unit_weights,
        }
        for layer_name, (weights, biases) in network.by_layer(
            parameters.astype(np.float32)
        ).items()
        for unit_no, (unit_weights, bias) in enumerate(zip(weights, biases))
    ]
    return spark.createDataFrame(pa.Table.from_pylist(units), schemas.MODEL_WEIGHTS)
