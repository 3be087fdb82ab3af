"""Jobs that maintain the prediction store and the searchable catalog, and export data from them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from attrlens.functions import names
from attrlens.operators import catalog, prediction_files, search
from attrlens.operators.ordering import MAX_TOP_K_ROWS
from attrlens.operators.partitioning import ensure_scan_parallelism
from attrlens.operators.selection import filter_by_group_keys, filter_to_key_range
from attrlens.session import (
    LARGE_ROW_PARQUET_OPTIONS,
    checkpoint_df,
    run_concurrently,
    stage_as_parquet,
)
from attrlens.sources import exports, folders
from attrlens.sources.workspace import Workspace


def refresh_catalog(workspace: Workspace, input_folder: str | None = None) -> DataFrame:
    """Rebuild the catalog and its metrics from a folder of prediction files or, by default, the prediction store."""
    if input_folder is None:
        return replace_catalog(workspace, workspace.predictions.read())
    return refresh_from_files(
        workspace,
        ensure_scan_parallelism(
            folders.prediction_files(workspace.spark, input_folder)
        ),
    )


def refresh_from_files(workspace: Workspace, files: DataFrame) -> DataFrame:
    """Rebuild the catalog and its metrics, reading each file once. Skipped files are recorded in `unloadable_files`."""
    inspected_files = stage_as_parquet(prediction_files.inspect_files(files))
    _, stored_catalog = run_concurrently(
        workspace.spark,
        lambda: _report_unloadable_files(workspace, inspected_files),
        lambda: replace_catalog(
            workspace, prediction_files.parse_inspected_files(inspected_files)
        ),
    )
    return stored_catalog


def replace_catalog(workspace: Workspace, predictions: DataFrame) -> DataFrame:
    """Overwrite the catalog with one built from `predictions`, stored in sort order, and publish its metrics."""
    stored_catalog = workspace.catalog.replace(catalog.build_catalog(predictions))
    publish_metrics(workspace, stored_catalog, _catalog_tag(workspace))
    return stored_catalog


def publish_metrics(
    workspace: Workspace, current: DataFrame, tag: str | None = None
) -> DataFrame:
    """Overwrite the whole metrics table, so that no stale entries remain."""
    return workspace.catalog_metrics.replace(catalog.metrics(current), tag)


def merge_into_catalog(
    workspace: Workspace,
    incoming_df: DataFrame,
    whole_files: bool,
    tag: str | None = None,
) -> DataFrame:
    """Upsert prediction rows into the stored catalog, writing only the incoming image names. Returns the changes.

    A batch's image names sort together, so only stored rows within the key range of the incoming names are read.
    """
    existing_df = filter_to_key_range(
        workspace.catalog.read(), incoming_df.select("image_name")
    )
    return workspace.catalog.put(
        catalog.compute_changes(existing_df, incoming_df, whole_files), tag
    )


def merge_files(
    workspace: Workspace, files: DataFrame, tag: str | None = None
) -> DataFrame:
    """Merge incoming prediction files into the stored catalog. Returns the changes."""
    incoming_df = checkpoint_df(prediction_files.prediction_rows(files))
    return merge_into_catalog(workspace, incoming_df, whole_files=True, tag=tag)


def replace_files(
    workspace: Workspace, files: DataFrame, tag: str | None = None
) -> DataFrame:
    """Replace the previous version of each file and update the catalog. Returns the revisions.

    An image whose row came from a replaced version falls back to its next most recent line in any file, or is deleted
    from the catalog. Unloadable and deleted files are treated as empty, so the result matches a full refresh. Lines
    from other files are read only if rows were retracted, and only those of the affected images are shuffled.
    """
    latest_files = prediction_files.get_latest_file_versions(
        stage_as_parquet(
            files.filter(names.is_prediction_file("file_name")),
            **LARGE_ROW_PARQUET_OPTIONS,
        )
    )
    file_names = latest_files.select("file_name").distinct()
    # Add a placeholder row with no image for each file, so that an empty file also replaces its previous version.
    lines = prediction_files.prediction_rows(latest_files).unionByName(
        file_names, allowMissingColumns=True
    )
    candidates = workspace.file_lines.put(lines.sortWithinPartitions("image_name"), tag)

    retracted_keys = checkpoint_df(
        filter_by_group_keys(workspace.catalog.read(), file_names).select("image_name")
    )
    existing_df = workspace.catalog.rows_with(
        candidates.select("image_name").union(retracted_keys).distinct()
    )
    if not retracted_keys.isEmpty():
        candidates = candidates.unionByName(
            workspace.file_lines.rows_with(retracted_keys)
        )
    return workspace.catalog.put(
        catalog.compute_revisions(existing_df, retracted_keys, candidates), tag
    )


def replace_and_publish(
    workspace: Workspace, files: DataFrame, tag: str | None = None
) -> None:
    """Run `replace_files` and incrementally update the stored metrics.

    Metrics are tagged with the catalog version they describe, and are fully recomputed only if none match it.
    """
    metrics_up_to_date = workspace.catalog_metrics.has(_catalog_tag(workspace))
    changes = replace_files(workspace, files, tag)
    if metrics_up_to_date:
        updated_metrics = catalog.apply_metric_changes(
            workspace.catalog_metrics.read(), changes
        )
        workspace.catalog_metrics.replace(updated_metrics, _catalog_tag(workspace))
    else:
        publish_metrics(workspace, workspace.catalog.read(), _catalog_tag(workspace))


def upsert_files(workspace: Workspace, files: DataFrame) -> DataFrame:
    """Upsert incoming files into the stored catalog, and return the full catalog with each row's `outcome`."""
    previous_df = workspace.catalog.read()
    changes = merge_files(workspace, files).drop("before")
    return changes.unionByName(
        previous_df.join(changes, "image_name", "left_anti").withColumn(
            "outcome", lit("kept")
        )
    )


def load_files(workspace: Workspace, files: DataFrame) -> DataFrame:
    """Load incoming files into the prediction store, replacing previous versions, and return a summary of the store."""
    previous_df = workspace.predictions.read()
    loaded_df = workspace.predictions.put(prediction_files.prediction_rows(files))
    return catalog.summarize_files(previous_df, loaded_df, workspace.predictions.read())


def validate_files(workspace: Workspace, files: DataFrame) -> DataFrame:
    """Record the files that can't be loaded in `unloadable_files`, and return every file's validation status."""
    validation_results = checkpoint_df(
        prediction_files.validate_prediction_files(files)
    )
    _report_unloadable_files(workspace, validation_results)
    return validation_results


def search_catalog(workspace: Workspace, request: search.Search) -> DataFrame:
    """Return a page of the stored catalog, skipping files before its cursor or deep offset and most files after it."""
    if (
        request.page_bounds()[1] > MAX_TOP_K_ROWS
        and (file_counts := workspace.catalog.tallies()) is not None
    ):
        start_key, rebased_request = search.skip_to_offset(file_counts, request)
        return search.get_page_from_prefixes(
            workspace.catalog.stretches(start_key, or_equals=True), rebased_request
        )
    return search.get_page_from_prefixes(
        workspace.catalog.stretches(request.last_seen()), request
    )


def export_documents(workspace: Workspace, current: DataFrame) -> DataFrame:
    """Write one JSON document per catalog row, and return the documents read back from the export."""
    return exports.write_json(
        search.build_result_documents(current), f"{workspace.exports}/documents.json"
    )


def export_pictures(
    workspace: Workspace, results: DataFrame, raw_files: DataFrame
) -> DataFrame:
    """Store search results with their raw bytes, and return for each result whether its file was found."""
    results = checkpoint_df(results.select("image_name"))
    exported_df = workspace.table("result_pictures").replace(
        search.join_raw_files(results, raw_files)
    )
    joined_df = results.join(exported_df, "image_name", "left")
    return joined_df.select(
        "image_name", isnotnull("n_bytes").alias("file_found"), "n_bytes", "file_md5"
    )


def _catalog_tag(workspace: Workspace) -> str:
    return f"catalog-{workspace.catalog.version()}"


def _report_unloadable_files(
    workspace: Workspace, validation_results: DataFrame
) -> None:
    unloadable_files = validation_results.filter(
        col("status") != prediction_files.LOADED
    ).select("file_name", "status")
    workspace.table("unloadable_files").replace(unloadable_files.distinct())
