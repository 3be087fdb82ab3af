"""Read folders of files as DataFrames with one row per file.

A path that ends in `.parquet` is a *packed* folder: the same rows stored as Parquet, which is much cheaper to read
than many small files. A *loose* folder is listed and read on the executors, and no file is skipped because of its
name, size or age. A file that can't be opened has null content. A missing folder is treated as empty.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    make_valid_utf8,
    posexplode,
    regexp_extract,
    row_number,
    substring_index,
    when,
)

from attrlens import schemas
from attrlens.functions import csv_text, names
from attrlens.session import checkpoint_df, create_empty_df, compute_task_count
from attrlens.sources import csv_pieces, filesystem, ledger, task_files
from attrlens.sources.streams import read_parquet_stream

# An export whose name exceeds the file name limit is stored under a shortened name, with the original in this file.
NAME_FILE = "_NAME"
_MAX_NAME_BYTES, _SHORT_NAME_BYTES = 255, 128
_SOURCE_FILE_EXPRS = ("file_path", "unix_micros(modified_at) AS file_micros", "length")
_SPLIT_COLUMNS = ("piece_no", "n_pieces", "n_bytes", "header_text", "poll_no")
_EXPORT_DIR_REGEX = r"^[^/]+\.csv(/commit=[^/]+)?\z"
# Capture groups: export name, optional commit directory, and part or marker file.
_EXPORT_FILE_REGEX = r"^([^/]+\.csv)/(commit=[^/]+/)?(part-[^/]*|_[A-Z]+)\z"
# Predicates that select which ledger entries a stream emits.
_FIRST_SEEN = "sign > 0 AND NOT known"
_APPEARED = "sign > 0"
_CHANGED = "sign > 0 OR gone"


class Inbox(NamedTuple):
    """Configuration for reading a folder as a stream.

    A loose folder's listing is compared with the ledger at `location`, once at startup and then at the interval
    `every`. New files and files whose modification time or size has changed are emitted. Each stream needs its own
    ledger.
    """

    location: str
    every: str | None = None


def is_parquet_path(folder: str) -> bool:
    return folder.rstrip("/").endswith(".parquet")


def to_storage_name(name: str) -> str:
    """Return the name a CSV export is stored under, truncated and suffixed with a hash if it is too long."""
    if len(encoded_name := name.encode()) <= _MAX_NAME_BYTES:
        return name
    return f"{encoded_name[:_SHORT_NAME_BYTES].decode(errors='ignore')}~{hashlib.sha256(encoded_name).hexdigest()}.csv"


def list_top_level_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `file_path` of each top-level file, without opening it or fetching its metadata."""
    if is_parquet_path(folder) and filesystem.exists(spark, folder):
        return (
            spark.read.schema("file_path string")
            .parquet(folder)
            .filter(names.is_top_level("file_path"))
        )
    return task_files.list_file_names(spark, folder)


def annotation_files(
    spark: SparkSession, folder: str, stream_config: Inbox | None = None
) -> DataFrame:
    """Read annotation files as `file_path`, `modified_at` and `file_text`.

    In a loose folder, only top-level CSV files are opened. When streaming, a file restored with its previous
    modification time is emitted again, so a micro-batch may contain duplicate rows.
    """

    def list_files() -> DataFrame:
        return _select_file_metadata(
            task_files.list_files(
                spark, folder, wanted=col("file_path").endswith(".csv")
            )
        )

    return _read_files(
        spark, folder, schemas.ANNOTATION_FILES, list_files, stream_config, _APPEARED
    )


def prediction_files(
    spark: SparkSession, folder: str, stream_config: Inbox | None = None
) -> DataFrame:
    """Read the folder's top-level files and CSV exports as `file_name`, `modified_at` and `file_text`.

    In a loose folder, an export's part files and a large file's splits become `n_pieces` rows with the same name,
    ordered by `piece_no` and sized by `n_bytes`. A split that doesn't start with the header carries it in
    `header_text`. When streaming, `poll_no` orders the versions of a file, and a deleted file is emitted with null text.
    """

    def list_files() -> DataFrame:
        return _resolve_csv_exports(
            task_files.list_files(
                spark, folder, nested=col("file_path").rlike(_EXPORT_DIR_REGEX)
            ),
            root,
        )

    root = filesystem.qualify_path(spark, folder)
    return _read_files(
        spark,
        folder,
        schemas.PREDICTION_FILES,
        list_files,
        stream_config,
        _CHANGED,
        partial(_split_csv_files, root=root),
    )


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each `record` after a CSV file's header. Large files are read in parallel, even with multiline fields."""
    root, _, name = filesystem.qualify_path(spark, path).rpartition("/")
    _, length = task_files.stat_file(f"{root}/{name}")
    file_df = spark.sql(
        "SELECT :name AS file_path, bigint(:length) AS length",
        {"name": name, "length": length},
    )
    splits_df = _read_content_lazily(csv_pieces.cut(file_df, root), root)
    records = posexplode(
        csv_text.split_records("make_valid_utf8(string(content))")
    ).alias("place", "record")
    return (
        splits_df.select("start", records)
        .filter("start > 0 OR place > 0")
        .select("record")
    )


def read_prepared_images(spark: SparkSession, folder: str) -> DataFrame:
    """Read a flat folder of externally preprocessed images as `image_name` and `file_bytes`."""

    def list_files() -> DataFrame:
        return _select_file_metadata(
            task_files.list_files(spark, folder, wanted=names.is_image("file_path"))
        )

    return _read_files(spark, folder, schemas.PREPARED_IMAGES, list_files, None)


def read_raw_images(
    spark: SparkSession,
    folder: str,
    stream_config: Inbox | None = None,
    exclude_paths: tuple[str, ...] = (),
) -> DataFrame:
    """Read images from the folder recursively, skipping anything under `exclude_paths`, such as earlier output."""

    def list_files() -> DataFrame:
        return _select_file_metadata(
            task_files.list_files(
                spark, folder, True, exclude_paths, names.is_image("file_path")
            )
        )

    return _read_files(spark, folder, schemas.RAW_IMAGES, list_files, stream_config)


def list_top_level_images(
    spark: SparkSession, folder: str, stream_config: Inbox | None = None
) -> DataFrame:
    """Return `file_path` and `modified_at` of the top-level images, without opening files or listing subfolders."""
    is_image = names.is_image("file_path")

    def list_files() -> DataFrame:
        return _select_file_metadata(
            task_files.list_files(spark, folder, wanted=is_image)
        )

    if is_parquet_path(folder):
        files = read_raw_images(spark, folder, stream_config).filter(
            names.is_top_level("file_path") & is_image
        )
    else:
        files = (
            _stream_file_changes(
                spark, list_files, stream_config, _as_single_split
            ).filter(_FIRST_SEEN)
            if stream_config
            else list_files()
        )
    return files.select("file_path", "modified_at")


def _read_files(
    spark: SparkSession,
    folder: str,
    schema: str,
    list_fn: Callable[[], DataFrame],
    stream_config: Inbox | None,
    change_filter: str = _FIRST_SEEN,
    split_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read a packed or loose folder in batch or streaming mode.

    `list_fn` returns each row's `name` and `modified_at`, along with its source file. With a `split_fn`, rows are
    numbered, so the stream can distinguish versions of a file and track every change.
    """
    if not stream_config and not filesystem.exists(spark, folder):
        return create_empty_df(spark, schema)
    if is_parquet_path(folder):
        return (
            read_parquet_stream(spark, folder, schema)
            if stream_config
            else spark.read.schema(schema).parquet(folder)
        )

    root = filesystem.qualify_path(spark, folder)
    split_files = split_fn or _as_single_split
    if stream_config:
        changes_df = _stream_file_changes(
            spark, list_fn, stream_config, split_files
        ).filter(change_filter)
        files = _read_content_streaming(
            changes_df if split_fn else changes_df.drop("poll_no"), root
        )
    else:
        files = _read_content_lazily(split_files(list_fn()), root)
    column_exprs = {
        **dict.fromkeys(("file_path", "file_name", "image_name"), col("name")),
        "modified_at": col("modified_at"),
        "file_bytes": col("content"),
        "file_text": make_valid_utf8(col("content").cast("string")),
    }
    split_columns = (name for name in _SPLIT_COLUMNS if name in files.columns)
    return files.select(
        *(
            column_exprs[name].alias(name)
            for name in create_empty_df(spark, schema).columns
        ),
        *split_columns,
    )


def _select_file_metadata(listing_df: DataFrame) -> DataFrame:
    return listing_df.selectExpr(
        "file_path AS name", "modified_at", *_SOURCE_FILE_EXPRS
    )


def _resolve_csv_exports(listing_df: DataFrame, root: str) -> DataFrame:
    """Return the top-level files and, under each export's name, the `n_parts` files of its latest successful commit."""

    @arrow_udf("string")
    def read_original_name(paths: pa.Array) -> pa.Array:
        return pa.array(
            [path and _read(f"{root}/{path}") for path in paths.to_pylist()],
            pa.string(),
        )

    export, commit, part = (
        regexp_extract("file_path", _EXPORT_FILE_REGEX, group) for group in (1, 2, 3)
    )
    file_window = Window.partitionBy("name")
    is_top_level = names.is_top_level("file_path")
    candidates_df = listing_df.filter(is_top_level | (export != "")).withColumn(
        "name", substring_index("file_path", "/", 1)
    )
    candidates_df = candidates_df.withColumns(
        {
            "current": F.max(when(part == "_SUCCESS", commit)).over(file_window),
            "name_file": F.max(when(part == NAME_FILE, col("file_path"))).over(
                file_window
            ),
        }
    )
    parts_df = candidates_df.filter(
        is_top_level | (commit == col("current")) & part.startswith("part-")
    ).select(
        coalesce(read_original_name("name_file"), "name").alias("name"),
        F.max("modified_at").over(file_window).alias("modified_at"),
        count("*").over(file_window).alias("n_parts"),
        *map(expr, _SOURCE_FILE_EXPRS),
    )
    return checkpoint_df(parts_df)


def _as_single_split(files: DataFrame) -> DataFrame:
    return files.selectExpr("*", "0L AS start", "length AS stop")


def _split_csv_files(files: DataFrame, root: str) -> DataFrame:
    file_window = Window.partitionBy("name")
    return (
        csv_pieces.cut(files, root)
        .withColumns(
            {
                "piece_no": row_number().over(
                    file_window.orderBy("file_path", "start")
                ),
                "n_pieces": count("*").over(file_window),
                "n_bytes": col("stop") - col("start"),
                "header_text": make_valid_utf8(col("header").cast("string")),
            }
        )
        .drop("header")
    )


def _stream_file_changes(
    spark: SparkSession,
    list_fn: Callable[[], DataFrame],
    stream_config: Inbox,
    split_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Poll the folder, record its changes in the ledger and return the ledger as a stream."""

    def poll(*_) -> None:
        ledger.record_changes(list_fn(), stream_config.location, split_fn)

    poll()
    if stream_config.every:
        rate_stream = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )
        poll_writer = rate_stream.writeStream.foreachBatch(poll).trigger(
            processingTime=stream_config.every
        )
        poll_writer.start(checkpointLocation=f"{stream_config.location}-polls")
    return read_parquet_stream(
        spark, stream_config.location, spark.read.parquet(stream_config.location).schema
    )


def _read_content_lazily(splits_df: DataFrame, root: str) -> DataFrame:
    """Add `content` as a UDF column, so files are opened only if the column is used and they pass the filters."""

    @arrow_udf("binary")
    def read_content(paths: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        byte_ranges = zip(paths.to_pylist(), starts.to_pylist(), stops.to_pylist())
        return pa.array(
            [_read(f"{root}/{path}", start, stop) for path, start, stop in byte_ranges],
            pa.binary(),
        )

    n_tasks = compute_task_count(
        splits_df.sparkSession, splits_df.agg(expr("sum(stop - start)")).first()[0] or 0
    )
    repartitioned_df = splits_df.repartition(n_tasks, "file_path", "start")
    return repartitioned_df.withColumn(
        "content", read_content("file_path", "start", "stop")
    )


def _read_content_streaming(splits_df: DataFrame, root: str) -> DataFrame:
    """Add `content` to a stream. The micro-batch size isn't known in advance, so files are yielded one at a time.

    An entry whose file has changed since it was listed is skipped, as a later entry supersedes it. This avoids
    emitting the same content twice.
    """

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, split in enumerate(
                batch.drop_columns("modified_at").to_pylist()
            ):
                path = f"{root}/{split['file_path']}"
                if split["gone"] or task_files.stat_file(path) == (
                    split["file_micros"],
                    split["length"],
                ):
                    content = (
                        None
                        if split["gone"]
                        else _read(path, split["start"], split["stop"])
                    )
                    yield batch[index : index + 1].append_column(
                        "content", pa.array([content], pa.binary())
                    )

    repartitioned_df = splits_df.repartition(
        compute_task_count(splits_df.sparkSession), "file_path", "start"
    )
    return repartitioned_df.mapInArrow(
        read_splits, f"{splits_df.schema.toDDL()}, content binary"
    )


def _read(path: str, start: int = 0, stop: int | None = None) -> bytes | None:
    try:
        return task_files.read_bytes(path, start, stop)
    except (FileNotFoundError, PermissionError):
        return None
