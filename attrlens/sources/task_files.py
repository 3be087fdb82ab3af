"""List, read and write individual files from executor tasks, on local, HDFS, S3, GCS or Azure storage.

Spark's built-in file sources skip empty files and names that start with `_` or `.`, and generate their own output
file names. These helpers list every file and write to an exact name. Paths must be fully qualified.
"""

import io
import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from functools import reduce
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull

from attrlens.session import (
    checkpoint_df,
    create_empty_df,
    new_scratch_path,
    compute_task_count,
)
from attrlens.sources import filesystem

PAGE_ENTRIES = 10_000
_ENTRY_SCHEMA = (
    "file_path string, is_folder boolean, modified_at timestamp, length bigint"
)
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_folder": pa.bool_(),
        "modified_at": pa.timestamp("us", "UTC"),
        "length": pa.int64(),
    }
)
_BUFFER_BYTES = 4 << 20
_IN_PROGRESS_SUFFIX = ".unfinished"


def list_files(
    spark: SparkSession,
    folder: str,
    nested: bool | Column = False,
    leave_out: tuple[str, ...] = (),
    wanted: bool | Column = True,
) -> DataFrame:
    """Return a snapshot of the relative `file_path`, `modified_at` and `length` of the files matching `wanted`.

    A missing folder is treated as empty. Subfolders are traversed if they match `nested` and aren't in `leave_out`,
    with each level distributed across tasks. A single folder can only be listed sequentially, so its entries are
    paginated. Where metadata takes a stat call per file, as on mounted storage, those calls are also distributed.
    """
    root = filesystem.qualify_path(spark, folder)
    excluded_paths = [
        filesystem.qualify_path(spark, location).removeprefix(f"{root}/")
        for location in leave_out
    ]
    should_traverse = col("is_folder") & nested
    is_matching_file = ~col("is_folder") & wanted
    level_df = _list_top_level(spark, root)
    file_dfs = []
    while True:
        level_df = checkpoint_df(
            level_df.filter(~col("file_path").isin(excluded_paths))
        )
        n_subfolders, n_missing_metadata = level_df.agg(
            count_if(should_traverse), count_if(is_matching_file & isnull("length"))
        ).first()
        file_dfs.append(
            _add_file_metadata(
                level_df.filter(is_matching_file), root, n_missing_metadata
            )
            if n_missing_metadata
            else level_df.filter(is_matching_file)
        )
        if not n_subfolders:
            return reduce(DataFrame.union, file_dfs).drop("is_folder")
        level_df = _list_subfolders(
            level_df.filter(should_traverse).repartition(
                min(n_subfolders, compute_task_count(spark))
            ),
            root,
        )


def list_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `file_path` of each top-level file. This needs no per-file stat call, so prefer it for counting."""
    return (
        _list_top_level(spark, filesystem.qualify_path(spark, folder))
        .filter("NOT is_folder")
        .select("file_path")
    )


def iter_listing_pages(
    root: str, subfolders: Iterable[str]
) -> Iterator[pa.RecordBatch]:
    """Yield pages of the subfolders' direct entries. Mounted folders are listed lazily, remote ones all at once."""
    file_system, base_path = resolve_filesystem(root)

    def list_mounted(subfolder: str) -> Iterator[tuple]:
        with suppress(FileNotFoundError), os.scandir(
            f"{base_path}/{subfolder}"
        ) as entries:
            for entry in entries:
                yield posixpath.join(subfolder, entry.name), entry.is_dir(), None, None

    def list_remote(subfolder: str) -> Iterator[tuple]:
        for info in file_system.get_file_info(
            fs.FileSelector(
                f"{base_path}/{subfolder}".rstrip("/"), allow_not_found=True
            )
        ):
            stat = _stat_from_file_info(root, info)
            yield posixpath.join(subfolder, info.base_name), not stat, *(
                stat or (None, None)
            )

    return _to_record_batches(
        entry
        for subfolder in subfolders
        for entry in (list_mounted if is_mounted(root) else list_remote)(subfolder)
    )


def is_mounted(location: str) -> bool:
    return location.startswith("file:")


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a PyArrow file system and the path within it."""
    scheme, host, path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(.*)", location, re.DOTALL
    ).groups("")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}{quote(path)}"
    )


def stat_file(location: str) -> tuple[int, int] | None:
    """Return a file's modification time in microseconds and its size, or None if there is no such file."""
    file_system, path = resolve_filesystem(location)
    return _stat_from_file_info(location, file_system.get_file_info(path))


def is_file(location: str) -> bool:
    return stat_file(location) is not None


def open_file(location: str) -> io.BufferedReader:
    """Open a seekable stream of the file's raw bytes."""
    file_system, path = resolve_filesystem(location)
    return io.BufferedReader(file_system.open_input_file(path), _BUFFER_BYTES)


def read_bytes(location: str, start: int = 0, stop: int | None = None) -> bytes:
    with open_file(location) as stream:
        stream.seek(start)
        return stream.read(-1 if stop is None else stop - start)


def iter_parquet_rows(folder: str) -> Iterator[tuple]:
    """Yield the rows of a Parquet partition written by Spark. A missing partition yields nothing."""
    file_system, path = resolve_filesystem(folder)
    for info in file_system.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        if info.base_name.startswith("part-"):
            with parquet.ParquetFile(info.path, filesystem=file_system) as part_file:
                yield from zip(*part_file.read(use_threads=False).to_pydict().values())


@contextmanager
def new_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so a failed task leaves no partial file at `location`."""
    file_system, path = resolve_filesystem(location)
    folder = posixpath.dirname(path)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}{_IN_PROGRESS_SUFFIX}"
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
        file_system.move(temp_path, path)
    except Exception:
        file_system.delete_file(temp_path)
        raise


def _list_top_level(spark: SparkSession, root: str) -> DataFrame:
    """List the direct entries of `root`.

    Remote storage is paginated by the Hadoop client, which is only available on the driver. Each page is staged to
    Parquet as it arrives.
    """
    if is_mounted(root):
        return _list_subfolders(spark.sql("SELECT '' AS file_path"), root)
    staging_path = new_scratch_path(spark)
    entries = (
        filesystem.iter_entries(spark, root) if filesystem.exists(spark, root) else ()
    )
    for page in _to_record_batches(
        (name, is_folder, seconds * 10**6, length)
        for name, is_folder, seconds, length in entries
    ):
        spark.createDataFrame(pa.table(page), _ENTRY_SCHEMA).write.mode(
            "append"
        ).parquet(staging_path)
    return (
        spark.read.schema(_ENTRY_SCHEMA).parquet(staging_path)
        if filesystem.exists(spark, staging_path)
        else create_empty_df(spark, _ENTRY_SCHEMA)
    )


def _list_subfolders(subfolders_df: DataFrame, root: str) -> DataFrame:
    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return iter_listing_pages(
            root, (path for batch in batches for path in batch["file_path"].to_pylist())
        )

    return subfolders_df.mapInArrow(list_entries, _ENTRY_SCHEMA)


def _add_file_metadata(files_df: DataFrame, root: str, n_files: int) -> DataFrame:
    """Add modification times and sizes, dropping entries that aren't regular files or were deleted since listing."""

    def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_filesystem(root)
        for paths in (batch["file_path"].to_pylist() for batch in batches):
            stats = (
                _stat_from_file_info(root, info)
                for info in file_system.get_file_info(
                    [f"{base_path}/{path}" for path in paths]
                )
            )
            yield from _to_record_batches(
                (path, False, *stat) for path, stat in zip(paths, stats) if stat
            )

    n_tasks = min(
        -(-n_files // PAGE_ENTRIES), compute_task_count(files_df.sparkSession)
    )
    return checkpoint_df(
        files_df.select("file_path")
        .repartition(n_tasks)
        .mapInArrow(stat_files, _ENTRY_SCHEMA)
    )


def _to_record_batches(entries: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    for page in batched(
        (entry for entry in entries if not entry[0].endswith(_IN_PROGRESS_SUFFIX)),
        PAGE_ENTRIES,
    ):
        yield pa.record_batch(list(zip(*page)), schema=_ENTRY_ARROW_SCHEMA)


def _stat_from_file_info(location: str, info: fs.FileInfo) -> tuple[int, int] | None:
    """Return (modification time, size). Remote times are truncated, as storage clients agree only to the second."""
    resolution_micros = 1 if is_mounted(location) else 10**6
    return (
        (info.mtime_ns // (1000 * resolution_micros) * resolution_micros, info.size)
        if info.is_file
        else None
    )
