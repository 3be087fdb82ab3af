"""The root folder where jobs store their tables, exports, models and streaming checkpoints."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, inline

from attrlens import schemas
from attrlens.functions.names import LABEL_BASE_NAME
from attrlens.functions.records import nested_literal
from attrlens.session import new_scratch_path
from attrlens.sources.catalog_store import CatalogStore
from attrlens.sources.commits import CounterTable, SmallTable, Table
from attrlens.sources.folders import Inbox
from attrlens.sources.picture_store import ImageStore


class Workspace:
    """Tables and paths under one root. The keyword arguments are seed data, read in place and never modified."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        labels: DataFrame | None = None,
        prepared: DataFrame | None = None,
        registry: DataFrame | None = None,
        weights: DataFrame | None = None,
        predictions: DataFrame | None = None,
    ):
        self.spark, self.root = spark, root.rstrip("/")

        self.labels = self.table(
            "labels", schemas.LABEL_SHEET, key=("filename",), start=labels
        )
        self.label_csv = self.path(f"{LABEL_BASE_NAME}.csv")
        self.prepared = ImageStore(
            spark,
            self.path("prepared"),
            schemas.PREPARED_STORE,
            ("image_name",),
            prepared,
        )

        self.runs = self._small("runs", schemas.RUNS, "run_id")
        self.metrics = self._small(
            "metrics", schemas.EPOCH_METRICS, "run_id", "epoch_no", "subset"
        )
        self.registry = self.table("registry", schemas.MODEL_VERSIONS, start=registry)
        self.weights = self.table("weights", schemas.MODEL_WEIGHTS, start=weights)

        self.predictions = self.table(
            "predictions",
            schemas.PREDICTION_STORE,
            key=("file_name",),
            start=predictions,
        )
        self.exports = self.path("exports")
        self.awaiting_scores = self.table("awaiting_scores", "image_name string")
        self.unscored_pictures = self.table(
            "unscored_pictures", schemas.UNSCORED_IMAGES, key=("image_name",)
        )
        self.file_lines = self.table(
            "file_lines", schemas.PREDICTION_ROWS, key=("file_name",), start=predictions
        )
        self.catalog = CatalogStore(
            spark, self.path("catalog"), schemas.CATALOG_STORE, ("image_name",)
        )
        self.catalog_metrics = self.table("catalog_metrics", schemas.CATALOG_METRICS)
        self.batch_metrics = self._counters(
            "batch_metrics", schemas.BATCH_METRICS, "batch"
        )
        self.drift_reports = self.table(
            "drift_reports", schemas.DRIFT_REPORTS, key=("file_name",)
        )

        self.ledger = self._small("ledger", "batch string")
        self.scoring_requests = self._small(
            "scoring_requests", schemas.SCORING_REQUESTS
        )
        self.folder_counts = self.table("folder_counts", schemas.FOLDER_POLLS)
        self.poll_decisions = self.table("poll_decisions", schemas.POLL_DECISIONS)
        self.retraining_requests = self._small(
            "retraining_requests", schemas.POLL_DECISIONS
        )
        self.trained_count = self.table("trained_count", "n_files bigint")
        self.last_training = self.table("last_training", schemas.TRAINING_SUMMARY)

        self.seen_searches = self.table("seen_searches", schemas.SEEN_SEARCHES)
        self.hourly_searches = self._counters(
            "hourly_searches", schemas.HOURLY_SEARCHES, "hour_start", "has_filter"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the session's shared scratch folder."""
        return cls(spark, new_scratch_path(spark))

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def table(self, name: str, schema: str | None = None, **table_options) -> Table:
        """Return a table by name. If no schema is given, as for job reports, it is inferred from the table's files."""
        return Table(self.spark, self.path(name), schema, **table_options)

    def prediction_csv(self, prefix: str) -> str:
        return f"{self.exports}/predictions_{prefix}.csv"

    def inbox(self, name: str, poll_interval: str | None = None) -> Inbox:
        """Return the config for streaming one folder, with its ledger stored in this workspace."""
        return Inbox(self.path("inbox", name), poll_interval)

    def rows(self, schema: str, *records: dict) -> DataFrame:
        """Build a single-partition DataFrame from a few metadata records, without starting a Python worker."""
        return self.spark.sql("SELECT 1").select(
            inline(nested_literal(list(records), f"array<struct<{schema}>>"))
        )

    def record_run(
        self, kind: str, parameters: dict, summary: dict, run_id: str | None = None
    ) -> None:
        """Log a job's parameters and summary metrics to the runs table. Idempotent per run ID."""
        run_id = run_id or uuid.uuid4().hex
        run = {
            "run_id": run_id,
            "kind": kind,
            "parameters": {name: str(value) for name, value in parameters.items()},
            "summary": {
                name: None if value is None else float(value)
                for name, value in summary.items()
            },
        }
        self.runs.add(
            self.rows(schemas.RUNS, run).withColumn("recorded_at", current_timestamp()),
            tag=run_id,
        )

    def _small(self, name: str, schema: str, *key_columns: str) -> SmallTable:
        return SmallTable(self.spark, self.path(name), schema, key_columns)

    def _counters(self, name: str, schema: str, *key_columns: str) -> CounterTable:
        return CounterTable(self.spark, self.path(name), schema, key_columns)
