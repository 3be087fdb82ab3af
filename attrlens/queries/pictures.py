"""Queries for raw and preprocessed images."""

from pyspark.sql import DataFrame, SparkSession

from attrlens.operators import batches, pictures, preparation
from attrlens.operators.partitioning import ensure_scan_parallelism
from attrlens.plans import preprocess
from attrlens.queries import shared_sql as sql
from attrlens.sources.tables import Tables
from attrlens.sources.workspace import Workspace
from attrlens.streaming import ingest

_IMAGES_CTE = f"""pictures AS (
    SELECT *, string_split(file_path, '/')[-1] AS image_name FROM raw_images WHERE {sql.is_image("file_path")})"""


def preprocess_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crop and resize unprocessed raw images; status is 1 (added), -1 (skipped) or 0 (failed)."""
    return _run_preprocessing(spark, tables_dir).drop("outcome", "problem")


def preprocess_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run preprocessing and count the processed, skipped, unreadable and blank files per batch."""
    return preparation.outcome_counts(_run_preprocessing(spark, tables_dir))


def _run_preprocessing(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = Tables(spark, tables_dir)
    return preprocess.preprocess(
        tables.workspace("prepared"), tables.location("raw_images")
    )


def preprocess_png_bulk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the preprocessed images from all PNG files, skipping none and leaving blank images unchanged."""
    rebuilt_images = preprocess.rebuild_from_png(
        Workspace.scratch(spark), Tables(spark, tables_dir).location("raw_images")
    )
    return rebuilt_images.select(
        "image_name", "file_path", "cropped", "height", "width", "pixels_md5"
    )


def stream_preprocess_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crop and resize streaming images and add them to the prepared store, deduplicating by image name."""
    tables = Tables(spark, tables_dir)
    workspace = tables.workspace("prepared")
    ingest.prepare_arrivals(workspace, tables.stream("raw_images", delivery_bytes=None))
    return (
        workspace.prepared.read()
        .filter("file_path IS NOT NULL")
        .select("image_name", "file_path", "pixels_md5")
    )


def decode_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode image files, store their RGB pixels, and flag unreadable files."""
    decoded_images = preprocess.store_decoded(
        Workspace.scratch(spark), Tables(spark, tables_dir).location("raw_images")
    )
    return decoded_images.drop("pixels", "problem")


def foreground_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect the bounding box of the largest object in each readable raw image."""
    files = batches.filter_image_files(Tables(spark, tables_dir)["raw_images"]).select(
        "file_path", "file_bytes"
    )
    return pictures.detect_foreground_boxes(ensure_scan_parallelism(files))


def normalize_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crop each raw image to its largest object, resize it to 64x64, and store the pixels by batch."""
    normalized_images = preprocess.store_normalized(
        Workspace.scratch(spark), Tables(spark, tables_dir).location("raw_images")
    )
    return normalized_images.select(
        "file_path", "pixels_md5", "mean_red", "mean_green", "mean_blue"
    )


def image_input_tensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store preprocessed images as standardised model input tensors and return a summary of each."""
    prepared_images = ensure_scan_parallelism(
        Tables(spark, tables_dir)["prepared_images"]
    )
    return preprocess.store_tensors(Workspace.scratch(spark), prepared_images).drop(
        "tensor"
    )


def list_image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List all image files with their stem, suffix, batch and size."""
    return batches.build_inventory(Tables(spark, tables_dir)["raw_images"])


IMAGE_INVENTORY_SQL = f"""WITH {_IMAGES_CTE}
SELECT file_path, image_name, array_to_string(string_split(image_name, '.')[:-2], '.') AS stem,
       '.' || lower(string_split(image_name, '.')[-1]) AS suffix, {sql.extract_batch("image_name")} AS batch,
       file_path = image_name AS top_level, coalesce(octet_length(file_bytes), 0) AS n_bytes
FROM pictures"""


def cap_image_files(
    spark: SparkSession, tables_dir: str, max_files: int = 100
) -> DataFrame:
    """Select the first `max_files` PNG files, ordered by path, for a trial preprocessing run."""
    return batches.get_first_png_files(
        Tables(spark, tables_dir)["raw_images"], max_files
    )


FIRST_PNG_FILES_SQL = """
SELECT file_path, row_number() OVER (ORDER BY file_path) AS file_no
FROM raw_images WHERE lower(file_path) LIKE '%.png' QUALIFY file_no <= 100"""


def select_batch_images(
    spark: SparkSession, tables_dir: str, prefix: str = "s1"
) -> DataFrame:
    """List the images matching `prefix` in scoring order, and flag those that belong to another batch."""
    return batches.assign_scoring_order(
        Tables(spark, tables_dir)["prepared_images"], prefix
    )


SCORING_ORDER_SQL = f"""
SELECT image_name, row_number() OVER (ORDER BY image_name) AS file_no, {sql.extract_batch("image_name")} AS batch,
       starts_with(image_name, 's1_') AS same_batch
FROM prepared_images WHERE starts_with(image_name, 's1') AND {sql.is_image("image_name")}"""


def pending_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the raw images pending preprocessing, without decoding them."""
    tables = Tables(spark, tables_dir)
    return batches.find_pending_names(tables["raw_images"], tables["prepared_images"])


PENDING_IMAGES_SQL = f"""WITH {_IMAGES_CTE}
SELECT image_name, min(file_path) AS file_path, count(*) AS n_files, {sql.to_utc("min(modified_at)")} AS waiting_since
FROM pictures ANTI JOIN prepared_images USING (image_name) GROUP BY image_name"""


def batch_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each batch's images at every pipeline stage: raw, preprocessed, labelled and scored."""
    tables = Tables(spark, tables_dir)
    return batches.summarize_progress(
        tables["raw_images"],
        tables["prepared_images"],
        tables["label_sheet"],
        tables["prediction_rows"],
    )


BATCH_PROGRESS_SQL = f"""WITH {_IMAGES_CTE},
names AS (
    SELECT image_name, list(stage) AS stages
    FROM (SELECT image_name, 'raw' AS stage FROM pictures
          UNION SELECT image_name, 'prepared' FROM prepared_images
          UNION SELECT filename || '.png', 'labelled' FROM label_sheet
          UNION SELECT image_name, 'predicted' FROM prediction_rows WHERE image_name IS NOT NULL)
    GROUP BY image_name)
SELECT {sql.batch_label("image_name")} AS batch,
       count(*) FILTER ('raw' IN stages) AS n_raw, count(*) FILTER ('prepared' IN stages) AS n_prepared,
       count(*) FILTER ('labelled' IN stages) AS n_labelled, count(*) FILTER ('predicted' IN stages) AS n_predicted,
       count(*) FILTER ('raw' IN stages AND 'prepared' NOT IN stages) AS n_unprepared,
       count(*) FILTER ('prepared' IN stages AND 'predicted' NOT IN stages) AS n_unscored
FROM names GROUP BY ALL"""
