"""Quality classifier using regularised quadratic discriminant analysis (Friedman, 1989) on surface features."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr

from attrlens.llm import arrays
from attrlens.llm.columns import select_id_and_text, sanitize_text
from attrlens.llm.joins import fits_broadcast
from attrlens.llm.surface_features import FEATURES, extract_surface_features

THRESHOLD = 0.3
POOLING = 0.01
SHRINKAGE = 0.1
_MIN_VARIANCE = 1e-4
_LABEL_ROW_BYTES = 48


@dataclass(frozen=True, eq=False)
class GaussianDensity:
    """Multivariate Gaussian. `whitening` is the inverse Cholesky factor of the covariance, computed at fit time."""

    mean: np.ndarray
    whitening: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to an additive constant shared by all classes."""
        squared_distances = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return (
            self.log_prior
            + np.log(np.diag(self.whitening)).sum()
            - squared_distances / 2
        )


@dataclass(frozen=True, eq=False)
class QualityModel:
    poor: GaussianDensity
    good: GaussianDensity

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1, computed as the sigmoid of the difference in log densities."""
        return (
            1
            + np.tanh(
                (self.good.log_density(features) - self.poor.log_density(features)) / 2
            )
        ) / 2

    def score(self, text: Column) -> Column:
        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            scores = [
                self.probability(extract_surface_features(texts[rows]))
                for rows in arrays.slice_by_bytes(texts)
            ]
            return pa.array(np.concatenate(scores))

        return quality_score(text)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> QualityModel:
    """Fit on all documents labelled 0 or 1 in `labels` (`doc_id`, `quality`). Only moments are collected.

    Each class covariance is shrunk towards the pooled covariance with weight `pooling`, and towards its diagonal with
    weight `shrinkage`. Classes with few examples are pooled more heavily, so the covariance is always invertible.

    Other label values, null ids and labels with no matching document are ignored. Label rows are deduplicated, but
    document rows are not. If either class has no examples, every text scores the smoothed positive rate.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    texts = select_id_and_text(docs)
    if fits_broadcast(valid_labels, _LABEL_ROW_BYTES):
        examples = _with_features(texts.join(broadcast(valid_labels), "doc_id"))
    else:
        examples = _with_features(texts).join(valid_labels, "doc_id")

    n_features = len(FEATURES)
    sums = expr(f"array({', '.join(f'sum(features[{i}])' for i in range(n_features))})")
    products = (
        f"sum(features[{min(i, j)}] * features[{max(i, j)}])"
        for i in range(n_features)
        for j in range(n_features)
    )
    moments = (
        examples.groupBy("quality")
        .agg(F.count("*"), sums, expr(f"array({', '.join(products)})"))
        .collect()
    )

    counts = np.zeros(2)
    means = np.zeros((2, n_features))
    covariances = np.zeros((2, n_features, n_features))
    for quality, count, feature_sums, product_sums in moments:
        label = int(quality)
        counts[label] = count
        if len(moments) == 2:
            means[label] = np.array(feature_sums) / count
            covariances[label] = np.reshape(
                product_sums, (n_features, n_features)
            ) / count - np.outer(means[label], means[label])
    pooled_covariance = np.tensordot(counts / max(counts.sum(), 1), covariances, 1)

    def build_density(label: int) -> GaussianDensity:
        class_weight = (1 - pooling) * counts[label] / (counts[label] + 1)
        covariance = (
            class_weight * covariances[label] + (1 - class_weight) * pooled_covariance
        )
        covariance = (1 - shrinkage) * covariance + np.diag(
            shrinkage * np.diag(pooled_covariance) + _MIN_VARIANCE
        )
        log_prior = np.log((counts[label] + 1) / (counts.sum() + 2))
        return GaussianDensity(
            means[label], np.linalg.inv(np.linalg.cholesky(covariance)), log_prior
        )

    return QualityModel(build_density(0), build_density(1))


def with_quality_scores(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if `score >= threshold`) columns, in a single pass with no shuffle.

    The score depends only on the full text, so duplicate rows get the same score. Null text is scored as an empty
    string. Existing columns with these names are overwritten, and empty input returns no rows.
    """
    scored = docs.withColumn("score", model.score(sanitize_text()))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to the rows that `with_quality_scores` predicts as 1, leaving their columns unchanged."""
    return docs.filter(model.score(sanitize_text()) >= threshold)


def _with_features(df: DataFrame) -> DataFrame:
    """Replace the `text` column with a `features` array column."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            features = arrays.unflatten_lists(
                extract_surface_features(batch["text"]).ravel(),
                np.arange(len(batch) + 1) * len(FEATURES),
            )
            yield batch.drop_columns("text").append_column("features", features)

    return df.mapInArrow(
        featurize_batches, f"{df.drop('text').schema.toDDL()}, features array<double>"
    )
