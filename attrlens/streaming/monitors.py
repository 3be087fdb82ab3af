"""Streaming jobs that maintain the catalog and its monitoring metrics. Late-arriving rows are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from attrlens.operators import catalog, drift, search_log
from attrlens.operators.partitioning import ensure_scan_parallelism
from attrlens.plans import publish
from attrlens.sources.workspace import Workspace
from attrlens.streaming.runner import for_each_delivery


def maintain_catalog(
    workspace: Workspace,
    predictions: DataFrame,
    count_batches: bool = True,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into `catalog` in one commit, and add the resulting deltas to `batch_metrics`.

    The counts are sums of deltas, so they match the catalog only if this stream built all of it.
    """

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        changes = publish.merge_into_catalog(
            workspace, batch_df, whole_files=False, tag=batch_tag
        )
        if count_batches:
            workspace.batch_metrics.add(
                catalog.compute_batch_metric_deltas(changes), batch_tag
            )

    return for_each_delivery(
        workspace, "catalog", predictions, process_batch, trigger_interval
    )


def sync_prediction_files(
    workspace: Workspace, files: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Incrementally update `catalog` and `catalog_metrics` to match a full refresh, writing only the changes.

    Rewritten and deleted files are reprocessed. An image that is no longer listed in a file falls back to its next most
    recent file, or is deleted from the catalog. A missing catalog is bootstrapped from the existing predictions.
    """

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        publish.replace_and_publish(
            workspace, ensure_scan_parallelism(batch_df), batch_tag
        )

    if (
        workspace.file_lines.start is not None
        and not workspace.catalog_metrics.version()
    ):
        publish.replace_catalog(workspace, workspace.file_lines.read())
    return for_each_delivery(
        workspace, "prediction_files", files, process_batch, trigger_interval
    )


def track_drift(
    workspace: Workspace, predictions: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the drift report of each file in a micro-batch. The streaming state is four counters per file."""
    baseline = drift.flag_baseline(workspace.labels.read())

    def process_batch(updated_counts: DataFrame, batch_tag: str) -> None:
        # Spark commits aggregation state only when the output is consumed, so a replayed micro-batch must be rewritten.
        workspace.drift_reports.put(drift.reports(updated_counts, baseline))

    counts = drift.flag_counts(predictions, "file_name")
    return for_each_delivery(
        workspace,
        "drift",
        counts,
        process_batch,
        trigger_interval,
        output_mode="update",
    )


def count_searches(
    workspace: Workspace, requests: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Deduplicate each micro-batch of requests and add the new ones to the counts in `hourly_searches`.

    Duplicates can arrive arbitrarily late, so no watermark could bound a state store. Seen requests are stored in a
    table instead. A duplicate has the original's timestamp, so only the micro-batch's time range of that table is read.
    """

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        min_ts, max_ts = batch_df.agg(
            unix_micros(F.min("requested_at")), unix_micros(F.max("requested_at"))
        ).first()
        in_range = col("requested_at").between(
            timestamp_micros(lit(min_ts)), timestamp_micros(lit(max_ts))
        )
        new_df = batch_df.distinct().join(
            workspace.seen_searches.read().filter(in_range), "request_id", "left_anti"
        )
        workspace.hourly_searches.add(
            search_log.hourly_counts(workspace.seen_searches.add(new_df, batch_tag)),
            batch_tag,
        )

    return for_each_delivery(
        workspace,
        "searches",
        search_log.extract_filter_usage(requests),
        process_batch,
        trigger_interval,
    )
