"""The two watchers as batch jobs. Each writes its requests before updating its state, so no request is lost."""

import time
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from attrlens import schemas
from attrlens.functions import names
from attrlens.operators import watching
from attrlens.operators.selection import filter_to_key_range
from attrlens.session import checkpoint_df
from attrlens.sources import filesystem, folders
from attrlens.sources.workspace import Workspace


def seed_ledger(workspace: Workspace, batches: str) -> None:
    """Mark a comma-separated list of batches as processed."""
    if entries := [
        {"batch": batch} for batch in sorted(set(batches.split(",")) - {""})
    ]:
        seed_df = workspace.rows("batch string", *entries)
        workspace.ledger.add(
            seed_df.join(workspace.ledger.read(), "batch", "left_anti")
        )


def request_new_batches(workspace: Workspace, files: DataFrame) -> DataFrame:
    """Record one scoring request for each batch not yet in the ledger, then add the batch to the ledger."""
    new_batches = checkpoint_df(
        watching.find_first_batch_polls(files).join(
            workspace.ledger.read(), "batch", "left_anti"
        )
    )
    if not new_batches.isEmpty():
        workspace.scoring_requests.add(
            new_batches.join(workspace.scoring_requests.read(), "batch", "left_anti")
        )
        workspace.ledger.add(new_batches.select("batch"))
    return new_batches


def seed_counts(workspace: Workspace, counts: dict[str, int]) -> None:
    """Set the stored file counts of the given folders. Seeding 0 makes the first positive count trigger retraining."""
    entries = ({"folder": folder, "n_files": count} for folder, count in counts.items())
    seed_df = workspace.rows(schemas.FOLDER_POLLS, *entries)
    unchanged_df = _apply_pending_decisions(workspace).join(
        seed_df, "folder", "left_anti"
    )
    workspace.folder_counts.replace(seed_df.unionByName(unchanged_df))


def poll_folder(workspace: Workspace, folder: str) -> DataFrame:
    """Count a folder's current annotation files and evaluate that poll. A missing folder leaves the state unchanged."""
    spark, n_files = workspace.spark, None
    if filesystem.exists(spark, folder):
        n_files = (
            folders.list_top_level_files(spark, folder)
            .filter(names.is_annotation_file("file_path"))
            .count()
        )
    poll = {
        "poll_id": time.time_ns(),
        "folder": folder,
        "polled_at": datetime.now(UTC).isoformat(),
        "n_files": n_files,
    }
    return request_retraining(workspace, workspace.rows(schemas.FOLDER_POLLS, poll))


def request_retraining(
    workspace: Workspace,
    polls: DataFrame,
    order_by: Sequence[str] = watching.BY_TIME,
    tag: str | None = None,
) -> DataFrame:
    """Evaluate unprocessed polls, record a retraining request for each count increase, and store the latest counts."""
    state_df = _apply_pending_decisions(workspace)
    new_polls = polls.join(
        filter_to_key_range(workspace.poll_decisions.read(), polls.select("poll_id")),
        "poll_id",
        "left_anti",
    )
    poll_decisions = workspace.poll_decisions.add(
        watching.evaluate_polls(new_polls, state_df, order_by), tag
    )
    _apply_pending_decisions(workspace)
    return poll_decisions


def _apply_pending_decisions(workspace: Workspace) -> DataFrame:
    """Idempotently apply the last stored decisions, even if their run was interrupted. Returns the folder counts."""
    tag, poll_decisions = workspace.poll_decisions.last_write()
    if tag and not workspace.folder_counts.has(tag):
        workspace.retraining_requests.add(
            poll_decisions.filter(col("action") == "retrain"), tag
        )
        workspace.folder_counts.replace(
            watching.update_poll_state(workspace.folder_counts.read(), poll_decisions),
            tag,
        )
    return workspace.folder_counts.read()
