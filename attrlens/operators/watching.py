"""Change detection for the two polling watchers: new image batches and increases in annotation file counts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    unix_seconds,
    when,
)

from attrlens.functions import clock, names
from attrlens.operators.ordering import with_preceding_max, with_running_totals
from attrlens.operators.partitioning import detect_hot_keys

BATCH_POLL_INTERVAL = timedelta(minutes=5)
ANNOTATION_POLL_INTERVAL = timedelta(minutes=10)
BY_TIME = ("polled_at", "poll_id")
BY_ARRIVAL = ("poll_id",)
_POLL_COLUMNS = ("polled_at", "poll_id", "n_files")


def find_first_batch_polls(
    files: DataFrame, poll_interval: timedelta = BATCH_POLL_INTERVAL
) -> DataFrame:
    """Return the first poll that detects each batch, and the number of its files present at that poll."""
    return (
        _count_arrivals_by_poll(files, poll_interval)
        .groupBy("batch")
        .agg(
            F.min("polled_at").alias("detected_at"),
            min_by("n_files", "polled_at").alias("n_files_seen"),
        )
    )


def find_late_arrivals(
    files: DataFrame, poll_interval: timedelta = BATCH_POLL_INTERVAL
) -> DataFrame:
    """Count the files that arrived after each batch was first detected. `poll_interval` must divide a day evenly."""
    # Each window partition has one row per poll, regardless of the number of files in the batch.
    polls = _count_arrivals_by_poll(files, poll_interval).withColumn(
        "detected_at", F.min("polled_at").over(Window.partitionBy("batch"))
    )
    delay = unix_seconds("polled_at") - unix_seconds("detected_at")
    thresholds = {"n_late": 0, "n_over_a_day": timedelta(days=1).total_seconds()}
    return polls.groupBy("batch", "detected_at").agg(
        F.sum("n_files").alias("n_files"),
        *(
            F.sum(when(delay > threshold, col("n_files")).otherwise(0)).alias(name)
            for name, threshold in thresholds.items()
        ),
        F.max("last_arrival").alias("last_arrival"),
    )


def count_annotations_by_poll(
    files: DataFrame, poll_interval: timedelta = ANNOTATION_POLL_INTERVAL
) -> DataFrame:
    """Return the polls that detect new annotation files, with the running file count."""
    poll_time = clock.next_poll_time("modified_at", poll_interval).alias("polled_at")
    polls = (
        files.filter(names.is_annotation_file("file_path"))
        .groupBy(poll_time)
        .agg(count("*").alias("new_files"))
    )
    return with_running_totals(polls, ["polled_at"], n_files="new_files")


def evaluate_polls(
    polls: DataFrame, state_df: DataFrame, order_by: Sequence[str] = BY_TIME
) -> DataFrame:
    """Compare each distinct poll that has a count with its folder's last accepted poll, starting from `state_df`.

    A poll is accepted unless it is `late`, meaning older than a poll processed before it. The last accepted poll is
    therefore the preceding poll with the latest timestamp, so no folder needs to be processed sequentially.
    """
    valid_polls = polls.filter(isnotnull("n_files")).select("folder", *_POLL_COLUMNS)
    df = valid_polls.distinct().withColumn("is_new", lit(True))
    df = df.unionByName(
        state_df.withColumn("is_new", lit(False)), allowMissingColumns=True
    )
    poll = struct(*_POLL_COLUMNS)
    count_delta = col("n_files") - col("previous.n_files")
    df = with_preceding_max(
        df,
        "folder",
        ["is_new", *order_by],
        poll,
        "previous",
        detect_hot_keys(valid_polls, "folder"),
    )
    action = (
        when(isnull("previous"), "initialise")
        .when(poll <= col("previous"), "late")
        .when(count_delta > 0, "retrain")
        .when(count_delta < 0, "lower")
        .otherwise("stable")
    )
    return df.filter("is_new").select(
        "poll_id",
        "folder",
        "polled_at",
        "n_files",
        col("previous.n_files").alias("previous_count"),
        action.alias("action"),
        when(action == "retrain", count_delta).otherwise(0).alias("new_files"),
    )


def update_poll_state(state_df: DataFrame, poll_decisions: DataFrame) -> DataFrame:
    """Return each folder's last accepted poll. A manually seeded count has no timestamp, so any poll supersedes it."""
    polls = poll_decisions.select("folder", *_POLL_COLUMNS).unionByName(
        state_df, allowMissingColumns=True
    )
    return (
        polls.groupBy("folder")
        .agg(F.max(struct(*_POLL_COLUMNS)).alias("last"))
        .select("folder", "last.*")
    )


def _count_arrivals_by_poll(files: DataFrame, poll_interval: timedelta) -> DataFrame:
    batch = names.extract_batch_id("file_path").alias("batch")
    poll_time = clock.next_poll_time("modified_at", poll_interval).alias("polled_at")
    batch_images = files.filter(names.is_batch_image("file_path"))
    return batch_images.groupBy(batch, poll_time).agg(
        count("*").alias("n_files"), F.max("modified_at").alias("last_arrival")
    )
