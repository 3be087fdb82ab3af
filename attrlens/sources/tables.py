"""The input tables of an image dataset, stored as Parquet in one folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from attrlens import schemas
from attrlens.session import new_scratch_path
from attrlens.sources import filesystem
from attrlens.sources.streams import read_parquet_stream
from attrlens.sources.workspace import Workspace

INPUT_SCHEMAS = {
    "annotation_files": schemas.ANNOTATION_FILES,
    "code_book": schemas.CODE_BOOK,
    "folder_polls": schemas.FOLDER_POLLS,
    "label_sheet": schemas.LABEL_SHEET,
    "model_versions": schemas.MODEL_VERSIONS,
    "model_weights": schemas.MODEL_WEIGHTS,
    "prediction_files": schemas.PREDICTION_FILES,
    "prediction_rows": schemas.PREDICTION_ROWS,
    "prepared_images": schemas.PREPARED_IMAGES,
    "raw_images": schemas.RAW_IMAGES,
    "search_requests": schemas.SEARCH_REQUESTS,
    "training_logits": schemas.TRAINING_LOGITS,
}
# Maps each workspace table to the input table that seeds it.
SEED_TABLES = {
    "labels": "label_sheet",
    "prepared": "prepared_images",
    "registry": "model_versions",
    "weights": "model_weights",
    "predictions": "prediction_rows",
}
MAX_MICRO_BATCH_BYTES = 1 << 40


@dataclass(frozen=True)
class Tables:
    """Reader for the input tables. Each is at `<folder>/<name>.parquet`, as a single file or a folder of files."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.location(name))

    def workspace(self, *seeded_tables: str, root: str | None = None) -> Workspace:
        """Return a workspace, by default a new one, with the given tables seeded from their input tables."""
        seed_dfs = {name: self[SEED_TABLES[name]] for name in seeded_tables}
        return Workspace(self.spark, root or new_scratch_path(self.spark), **seed_dfs)

    def stream(
        self, name: str, delivery_bytes: int | None = MAX_MICRO_BATCH_BYTES
    ) -> DataFrame:
        """Read the table's existing and future files as a stream.

        A backlog is split into micro-batches by file modification time. Jobs that order rows by their content pass
        `delivery_bytes=None`, so that all available rows are ordered within one micro-batch.
        """
        path = self.location(name)
        if filesystem.is_file(self.spark, path):
            # The file stream source accepts a folder or a glob pattern, but not a single file.
            path = f"{self.folder}/{{{name}.parquet}}"
        options = {"maxBytesPerTrigger": delivery_bytes} if delivery_bytes else {}
        return read_parquet_stream(self.spark, path, INPUT_SCHEMAS[name], **options)
