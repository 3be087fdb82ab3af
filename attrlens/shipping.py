"""Ship this package to the executors so it does not have to be installed on them.

Most task code is serialized with its closure. Objects pickled by reference, such as cached functions, are imported
from the archive added here, so their caches persist for the lifetime of the Python worker.
"""

import hashlib
import io
import threading
import zipfile
from collections.abc import Iterator
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame

from attrlens.session import new_scratch_path
from attrlens.sources import filesystem

_SHIPPING_LOCK = threading.Lock()


def ensure_package_shipped(df: DataFrame) -> DataFrame:
    """Make the package importable by Python UDFs on the executors and return `df` unchanged.

    The archive is added once per application. It is stored in the shared directory so later executors can fetch it.
    """
    spark, (archive_name, archive_bytes) = df.sparkSession, _build_package_archive()
    with _SHIPPING_LOCK:
        if not any(
            added_file.endswith(archive_name)
            for added_file in spark.sparkContext.listFiles
        ):
            archive_path = filesystem.qualify_path(
                spark, f"{new_scratch_path(spark)}/{archive_name}"
            )
            filesystem.write_bytes(spark, archive_path, archive_bytes)
            spark.sparkContext.addPyFile(archive_path)
    return df


@cache
def _build_package_archive() -> tuple[str, bytes]:
    """Zip the package sources and return the archive's content-hashed file name and its bytes."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, source in sorted(
            _iter_source_files(resources.files(__package__), __package__)
        ):
            archive.writestr(zipfile.ZipInfo(path), source, zipfile.ZIP_DEFLATED)
    return (
        f"{__package__}-{hashlib.sha256(buffer.getvalue()).hexdigest()[:16]}.zip",
        buffer.getvalue(),
    )


def _iter_source_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
