"""Streaming jobs that request scoring for new image batches and retraining when folders grow."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from attrlens.operators import watching
from attrlens.plans import watch
from attrlens.sources.workspace import Workspace
from attrlens.streaming.runner import for_each_delivery


def announce_batches(
    workspace: Workspace, files: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each image batch to `scoring_requests` when its first image arrives.

    The requests table serves as the deduplication state. Streaming deduplication would cause skew by sending all files
    of a large batch to one task.
    """

    def process_batch(batch_df: DataFrame, _batch_tag: str) -> None:
        watch.request_new_batches(workspace, batch_df)

    return for_each_delivery(
        workspace,
        "batches",
        files.select("file_path", "modified_at"),
        process_batch,
        trigger_interval,
    )


def watch_folder_counts(
    workspace: Workspace, polls: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append a retraining decision to `poll_decisions` for each poll, in arrival order."""

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        watch.request_retraining(workspace, batch_df, watching.BY_ARRIVAL, batch_tag)

    return for_each_delivery(
        workspace, "folder_counts", polls, process_batch, trigger_interval
    )
