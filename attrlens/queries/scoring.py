"""Queries that score images with the latest registered model."""

from pyspark.sql import DataFrame, SparkSession

from attrlens.functions import names
from attrlens.functions.filters import FACETS
from attrlens.heads import PREDICTION_VALUES
from attrlens.operators import catalog, drift, evaluation, examples, models, scoring
from attrlens.operators.partitioning import (
    detect_hot_keys,
    salted_lookup_join,
    ensure_scan_parallelism,
)
from attrlens.plans import flows, predict
from attrlens.sources.tables import Tables
from attrlens.streaming import ingest


def predict_batch(
    spark: SparkSession, tables_dir: str, prefix: str = predict.DEFAULT_PREFIX
) -> DataFrame:
    """Score the preprocessed images matching `prefix` and write their prediction file."""
    return predict.predict_prefix(
        Tables(spark, tables_dir).workspace("prepared", "registry", "weights"), prefix
    )


def rescore_all_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all preprocessed images and overwrite every batch's predictions."""
    predictions = predict.rescore(
        Tables(spark, tables_dir).workspace("prepared", "registry", "weights")
    )
    return predictions.select(
        "image_name", "batch", "model_version", *PREDICTION_VALUES
    )


def backfill_missing_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score only preprocessed images that have no prediction, such as late-arriving files in existing batches."""
    new_predictions = predict.backfill(
        Tables(spark, tables_dir).workspace(
            "prepared", "registry", "weights", "predictions"
        )
    )
    return new_predictions.select("image_name", "batch", *PREDICTION_VALUES)


def preprocess_predict_drift(
    spark: SparkSession, tables_dir: str, prefix: str = predict.DEFAULT_PREFIX
) -> DataFrame:
    """Run the on-demand pipeline for one prefix: preprocess pending images, score them and check for drift."""
    tables = Tables(spark, tables_dir)
    workspace = tables.workspace("labels", "prepared", "registry", "weights")
    report = flows.score_prefix(workspace, tables["raw_images"], prefix)
    count_columns = ("n_new_images", "n_baseline", "n_current", "current_ones")
    return report.select(
        "feature", *count_columns, "method", "score", "drifted", "dataset_drift"
    )


def score_and_publish_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full pipeline on all images: preprocess, score, rewrite the prediction files and refresh the catalog."""
    tables = Tables(spark, tables_dir)
    workspace = tables.workspace("prepared", "registry", "weights")
    published_catalog = flows.score_and_publish(
        workspace, tables.location("raw_images"), tables.location("prediction_files")
    )
    return catalog.decoded(published_catalog).select(
        "image_name", "file_name", "rescored", *FACETS
    )


def stream_score_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preprocess, score and drift-check batches from an image stream, including late-arriving files."""
    tables = Tables(spark, tables_dir)
    workspace = tables.workspace("labels", "registry", "weights")
    ingest.score_arrivals(workspace, tables.stream("raw_images"))
    predictions = workspace.predictions.read().withColumn(
        "batch", names.extract_batch_id("image_name")
    )
    drift_results = drift.verdicts(workspace.drift_reports.read())
    with_drift = salted_lookup_join(
        predictions,
        drift_results,
        ["file_name"],
        "image_name",
        detect_hot_keys(predictions, "file_name"),
    )
    return with_drift.select("image_name", "batch", *PREDICTION_VALUES, "dataset_drift")


def score_image_logits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 11 logits for each readable preprocessed image."""
    tables = Tables(spark, tables_dir)
    scored = scoring.score(
        ensure_scan_parallelism(tables["prepared_images"]), _load_latest_model(tables)
    ).filter("logits IS NOT NULL")
    return scored.selectExpr(
        "image_name", "model_version", "CAST(logits AS array<double>) AS logits"
    )


def sampled_batch_scoring(
    spark: SparkSession, tables_dir: str, per_batch: int = 256
) -> DataFrame:
    """Estimate each batch's positive rate per flag from a random sample of its images, as an early drift signal."""
    tables = Tables(spark, tables_dir)
    return scoring.estimate_flag_shares(
        tables["prepared_images"], _load_latest_model(tables), per_batch
    )


def evaluate_latest_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all labelled images and return each head's confusion matrix."""
    tables = Tables(spark, tables_dir)
    labelled_files = examples.labelled_files(
        tables["label_sheet"], tables["prepared_images"]
    )
    return evaluation.confusion_matrices(
        scoring.score(labelled_files, _load_latest_model(tables), resize=False)
    )


def compare_model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the latest model by comparing it with the previous version on the same labelled images."""
    tables = Tables(spark, tables_dir)
    labelled_files = examples.labelled_files(
        tables["label_sheet"], tables["prepared_images"]
    )
    return evaluation.compare_models(
        labelled_files,
        *models.load_latest_models(tables["model_versions"], tables["model_weights"], 2)
    )


def latest_model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest version of each registered model."""
    return models.get_latest_versions(Tables(spark, tables_dir)["model_versions"])


LATEST_VERSIONS_SQL = """
SELECT model_name, entry.model_version::BIGINT AS model_version, model_uri, run_id,
       count(*) OVER (PARTITION BY model_name) AS n_versions
FROM (SELECT * FROM model_versions WHERE regexp_full_match(model_version, '[0-9]{1,18}')) entry
QUALIFY row_number() OVER (
    PARTITION BY model_name ORDER BY entry.model_version::BIGINT DESC, entry.model_version) = 1"""


def _load_latest_model(tables: Tables) -> models.Model | None:
    return models.load_latest_model(tables["model_versions"], tables["model_weights"])
