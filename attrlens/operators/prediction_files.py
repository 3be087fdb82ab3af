"""Parse and validate incoming prediction files, resolving columns from each file's own header.

A multi-file CSV scan binds columns by position and would silently swap reordered ones. Here each file, or file
chunk with its header, is one row, so validation and line numbering need no shuffle. Lines are repartitioned
before parsing only if at least one row is large.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    octet_length,
    size,
    unix_micros,
    when,
)

from attrlens.functions import csv_text, names
from attrlens.functions.records import with_pushdown_barrier
from attrlens.heads import HEADS, PREDICTION_VALUES
from attrlens.operators.catalog import LOAD_ORDER
from attrlens.operators.partitioning import repartition_evenly
from attrlens.operators.selection import broadcast_if_small

LOADED = "loaded"
LARGE_FILE_BYTES = 1 << 20
_COLUMNS = ("image_name", *PREDICTION_VALUES)


def get_latest_file_versions(files: DataFrame) -> DataFrame:
    """Keep the rows of each file's latest version, by `poll_no` if that column exists and by `modified_at` otherwise."""
    versions = files.withColumn(
        "copy",
        col("poll_no") if "poll_no" in files.columns else unix_micros("modified_at"),
    )
    latest = versions.groupBy("file_name").agg(F.max("copy").alias("copy"))
    return versions.join(broadcast_if_small(latest), latest.columns, "left_semi").drop(
        "copy"
    )


def inspect_files(files: DataFrame) -> DataFrame:
    """Split files into `lines` and assign a `status`: ignored, empty, no_name_column, ragged or loaded.

    All chunks of a file share one status, and `n_before` counts the data lines in the preceding chunks.
    """
    chunks = _with_file_status(files)
    if "piece_no" not in files.columns:
        return chunks.withColumn("n_before", lit(0))
    file_window = Window.partitionBy(*LOAD_ORDER)
    n_lines = col("n_lines")
    summaries = (
        chunks.filter("n_pieces > 1")
        .withColumn("n_lines", F.expr("greatest(size(lines) - 1, 0)"))
        .select(
            *LOAD_ORDER,
            "piece_no",
            # Chunks share a header, so their statuses can differ only by `ragged`, which sorts last.
            F.max("status").over(file_window).alias("file_status"),
            (F.sum(n_lines).over(file_window.orderBy("piece_no")) - n_lines).alias(
                "n_before"
            ),
        )
    )
    joined = chunks.join(
        broadcast_if_small(summaries), [*LOAD_ORDER, "piece_no"], "left"
    ).fillna({"n_before": 0})
    return joined.withColumn("status", coalesce("file_status", "status"))


def prediction_rows(files: DataFrame) -> DataFrame:
    """Parse the data lines of loadable files into typed rows."""
    prediction_files = _with_file_size(
        files.filter(names.is_prediction_file("file_name"))
    )
    return _select_data_rows(
        _parse_lines(inspect_files(prediction_files), prediction_files)
    )


def parse_inspected_files(inspected: DataFrame) -> DataFrame:
    """Like `prediction_rows`, for files already processed by `inspect_files`."""
    return _select_data_rows(_parse_lines(inspected, inspected))


def validate_prediction_files(files: DataFrame) -> DataFrame:
    """Return each file's status and, for loadable files, the counts of rows, missing columns and invalid rows."""
    in_range = " AND ".join(
        f"{head.published_as} BETWEEN 0 AND {head.n_classes - 1}" for head in HEADS
    )
    metric_exprs = {
        "n_rows": "count(line_no)",
        "n_missing_columns": "max(n_missing_columns)",
        "n_bad_rows": f"count(line_no) - count_if(image_name IS NOT NULL AND {in_range})",
    }
    aggregations = (
        F.expr(f"if(status = '{LOADED}', {expr}, NULL) AS {name}")
        for name, expr in metric_exprs.items()
    )
    return (
        _parse_lines(inspect_files(files), _with_file_size(files))
        .groupBy("file_name", "status")
        .agg(*aggregations)
    )


def _with_file_size(files: DataFrame) -> DataFrame:
    """Add `n_bytes` if missing. Files read from a plain directory get it from the listing, which avoids opening them."""
    return (
        files
        if "n_bytes" in files.columns
        else files.withColumn("n_bytes", octet_length("file_text"))
    )


def _select_data_rows(lines: DataFrame) -> DataFrame:
    return lines.filter("line_no IS NOT NULL").select(
        "file_name", "line_no", "modified_at", *_COLUMNS
    )


def _with_file_status(files: DataFrame) -> DataFrame:
    """Add each file's `lines`, `status` and `places`: the header index of each expected column, or -1 if absent."""
    is_prediction_file = names.is_prediction_file("file_name")
    status = (
        when(~is_prediction_file, "ignored")
        .when(isnull("header"), "empty")
        .when(~array_contains("header", "image_name"), "no_name_column")
        .when(csv_text.max_field_count("lines") > size("header"), "ragged")
        .otherwise(LOADED)
    )
    column_indices = ", ".join(
        f"int(array_position(header, '{name}') - 1)" for name in _COLUMNS
    )
    records = csv_text.split_records("file_text")
    if "header_text" in files.columns:
        records = concat(csv_text.split_records("ifnull(header_text, '')"), records)
    lines = with_pushdown_barrier(when(is_prediction_file, records)).alias("lines")
    split_files = (
        _with_file_size(files).select("*", lines).drop("file_text", "header_text")
    )
    split_files = split_files.withColumn(
        "header", csv_text.split_fields("get(lines, 0)")
    )
    return split_files.withColumns(
        {"status": status, "places": F.expr(f"array({column_indices})")}
    ).drop("header")


def _parse_lines(inspected: DataFrame, file_sizes: DataFrame) -> DataFrame:
    """Return one typed row per data line of each loadable file, and one row with a null `line_no` for any other file."""
    data_lines_expr = f"if(status = '{LOADED}', slice(lines, 2, size(lines)), NULL)"
    lines = inspected.selectExpr(
        "*", f"posexplode_outer({data_lines_expr}) AS (place, line)"
    ).drop("lines")
    max_bytes, total_bytes = file_sizes.agg(F.max("n_bytes"), F.sum("n_bytes")).first()
    if (max_bytes or 0) > LARGE_FILE_BYTES:
        lines = repartition_evenly(lines, "file_name", "place", n_bytes=total_bytes)
    raw_rows = lines.withColumn(
        "fields", with_pushdown_barrier(csv_text.split_fields("line"))
    ).selectExpr(
        "file_name",
        "modified_at",
        "status",
        "n_before + place + 1L AS line_no",
        "bigint(size(places) - size(array_remove(places, -1))) AS n_missing_columns",
        *(
            f"nullif(get(fields, places[{i}]), '') AS {name}"
            for i, name in enumerate(_COLUMNS)
        ),
    )
    return raw_rows.withColumns(
        {name: csv_text.parse_exact_int(name) for name in PREDICTION_VALUES}
    )
