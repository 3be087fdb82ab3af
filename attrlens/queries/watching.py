"""File arrival queries: detect new image batches and changes in annotation file counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from attrlens.operators import drift, watching
from attrlens.plans import flows, watch
from attrlens.queries import shared_sql as sql
from attrlens.sources.tables import Tables
from attrlens.sources.workspace import Workspace
from attrlens.streaming import watchers

# Batches that were processed before the watcher was set up.
PROCESSED_BATCHES = "s7,s8,s1,s9,s4,s3,s6,s2,s5"

_FILE_DETECTIONS_CTE = f"""sightings AS (
    SELECT batch, {sql.to_utc("modified_at")} AS arrived_at,
           min({sql.next_poll_time("modified_at", 5)}) OVER (PARTITION BY batch) AS detected_at
    FROM (SELECT *, {sql.extract_batch("file_path")} AS batch FROM raw_images)
    WHERE batch IS NOT NULL AND file_path NOT LIKE '%/%' AND {sql.is_image("file_path")})"""

_ACTION_CASE_BRANCHES = """WHEN previous_count IS NULL THEN 'initialise' WHEN n_files > previous_count THEN 'retrain'
            WHEN n_files < previous_count THEN 'lower' ELSE 'stable' END AS action,
       CASE WHEN action = 'retrain' THEN n_files - previous_count ELSE 0 END AS new_files"""


def watch_new_batches(
    spark: SparkSession, tables_dir: str, handled: str = PROCESSED_BATCHES
) -> DataFrame:
    """Find image batches not yet in the ledger, request scoring once for each, and update the ledger."""
    workspace = Workspace.scratch(spark)
    watch.seed_ledger(workspace, handled)
    return watch.request_new_batches(workspace, Tables(spark, tables_dir)["raw_images"])


NEW_BATCHES_SQL = f"""WITH {_FILE_DETECTIONS_CTE}
SELECT batch, detected_at, count(*) AS n_files_seen FROM sightings
WHERE arrived_at <= detected_at AND NOT list_contains(string_split('{PROCESSED_BATCHES}', ','), batch) GROUP BY ALL"""


def score_requested_batches(
    spark: SparkSession, tables_dir: str, handled: str = PROCESSED_BATCHES
) -> DataFrame:
    """Poll for new batches, preprocess, score and drift-check them in one pass, and return each one's drift result."""
    tables = Tables(spark, tables_dir)
    workspace = tables.workspace("labels", "prepared", "registry", "weights")
    watch.seed_ledger(workspace, handled)
    watch.request_new_batches(workspace, tables["raw_images"])
    return drift.verdicts(flows.score_requested(workspace, tables["raw_images"]))


def stream_new_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream incoming image files and emit one scoring request per batch, when it is first seen."""
    workspace = Workspace.scratch(spark)
    watchers.announce_batches(workspace, Tables(spark, tables_dir).stream("raw_images"))
    return (
        workspace.scoring_requests.read()
        .groupBy("batch")
        .agg(count("*").alias("n_announcements"))
    )


ANNOUNCEMENTS_SQL = f"WITH {_FILE_DETECTIONS_CTE} SELECT DISTINCT batch, 1::BIGINT AS n_announcements FROM sightings"


def late_image_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the images per batch that arrived after the batch was detected and therefore did not trigger scoring."""
    return watching.find_late_arrivals(Tables(spark, tables_dir)["raw_images"])


LATE_ARRIVALS_SQL = f"""WITH {_FILE_DETECTIONS_CTE}
SELECT batch, detected_at, count(*) AS n_files, count(*) FILTER (arrived_at > detected_at) AS n_late,
       count(*) FILTER (arrived_at > detected_at + INTERVAL 24 HOUR) AS n_over_a_day, max(arrived_at) AS last_arrival
FROM sightings GROUP BY batch, detected_at"""


def count_annotation_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the annotation files visible to the retraining watcher at each ten-minute poll."""
    return watching.count_annotations_by_poll(
        Tables(spark, tables_dir)["annotation_files"]
    )


ANNOTATION_COUNTS_SQL = f"""
SELECT *, (sum(new_files) OVER (ORDER BY polled_at))::BIGINT AS n_files
FROM (SELECT {sql.next_poll_time("modified_at", 10)} AS polled_at, count(*) AS new_files FROM annotation_files
      WHERE file_path NOT LIKE '%/%' AND file_path LIKE '%.csv' AND file_path <> 'csv_global.csv' GROUP BY ALL)"""


def watch_annotation_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide for each folder poll whether the annotation count should trigger retraining."""
    return watch.request_retraining(
        Workspace.scratch(spark), Tables(spark, tables_dir)["folder_polls"]
    )


POLL_DECISIONS_SQL = f"""
SELECT poll_id, folder, {sql.to_utc("polled_at")} AS polled_at, n_files, previous_count, CASE {_ACTION_CASE_BRANCHES}
FROM (SELECT *, lag(n_files) OVER (PARTITION BY folder ORDER BY polled_at, poll_id) AS previous_count
      FROM (SELECT DISTINCT * FROM folder_polls WHERE n_files IS NOT NULL))"""


def stream_annotation_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream folder file counts, request retraining on every increase, and mark out-of-order polls as late."""
    workspace = Workspace.scratch(spark)
    watchers.watch_folder_counts(
        workspace, Tables(spark, tables_dir).stream("folder_polls", delivery_bytes=None)
    )
    return workspace.poll_decisions.read().drop("polled_at")


STREAMED_DECISIONS_SQL = f"""WITH
polls AS (
    SELECT *, polled_at < max(polled_at) OVER (PARTITION BY folder ORDER BY poll_id) AS is_late
    FROM (SELECT DISTINCT * FROM folder_polls WHERE n_files IS NOT NULL))
SELECT poll_id, folder, n_files, previous_count, CASE WHEN is_late THEN 'late' {_ACTION_CASE_BRANCHES}
FROM (SELECT *, lag(CASE WHEN NOT is_late THEN n_files END IGNORE NULLS)
                OVER (PARTITION BY folder ORDER BY poll_id) AS previous_count
      FROM polls)"""
