"""Write and scan WARC files (ISO 28500), either uncompressed or with one gzip member per record."""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import batched, chain
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, greatest, lit, sequence

from attrlens.llm import arrays
from attrlens.llm.columns import sanitize_text
from attrlens.session import checkpoint_df, stage_as_parquet
from attrlens.sources import filesystem, task_files

TARGET_FILE_BYTES = 1 << 30
SPLIT_BYTES = 64 << 20
RECORD_SCHEMA = "file_path string, offset bigint, length bigint, intact boolean, record_id string, url string, digest binary"
_RECORD_ARROW_TYPES = {
    "file_path": pa.string(),
    "offset": pa.int64(),
    "length": pa.int64(),
    "intact": pa.bool_(),
    "record_id": pa.string(),
    "url": pa.string(),
    "digest": pa.binary(),
}
_PLAIN_START = b"WARC/"
_GZIP_START = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/[0-9]+\.[0-9]+\r\n")
_GZIP_WBITS = 31
_MAX_HEADER_BYTES = 1 << 20
# Deflate data can expand about 1000x, so keep reads small to bound memory usage.
_READ_BYTES = 1 << 13
_RECORDS_PER_BATCH = 10_000


class _Record(NamedTuple):
    length: int
    header: bytes


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: str,
    file_bytes: int = TARGET_FILE_BYTES,
    level: int = 1,
) -> None:
    """Write `page_id`, `url` and `html` as `resource` records in `.warc.gz` files, without a shuffle.

    `captured_at` is the record timestamp, e.g. 2024-01-31T00:00:00Z. Every row, including duplicates, produces one
    record with its untruncated text. Null text is written as empty, and line breaks in URLs are percent-encoded. Other
    columns are ignored, and empty input writes nothing. The output directory must not already exist.
    """
    spark = pages.sparkSession
    if filesystem.exists(spark, output_dir):
        raise FileExistsError(output_dir)
    root = filesystem.qualify_path(spark, output_dir)

    def build_gzip_member(page: dict) -> bytes:
        body = page["text"].encode()
        url = page["url"].replace("\r", "%0D").replace("\n", "%0A")
        fields = {
            "WARC-Type": "resource",
            "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url}#{page["page_id"]}').urn}>",
            "WARC-Date": captured_at,
            "WARC-Target-URI": url,
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(body),
        }
        header = "\r\n".join(
            ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
        )
        return zlib.compress(
            header.encode() + _BLANK_LINE + body + _BLANK_LINE, level, _GZIP_WBITS
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            build_gzip_member(page)
            for batch in arrays.split_batches(batches)
            for page in batch.to_pylist()
        )
        for file_index, first_member in enumerate(members):
            file_name = (
                f"{TaskContext.get().partitionId():08d}-{file_index:05d}.warc.gz"
            )
            with task_files.new_file(f"{root}/{file_name}") as stream:
                for member in chain([first_member], members):
                    stream.write(member)
                    if stream.tell() >= file_bytes:
                        break
            yield pa.record_batch({"file_name": [file_name]})

    sanitized_pages = pages.select(
        "page_id",
        sanitize_text("url").alias("url"),
        sanitize_text("html").alias("text"),
    )
    sanitized_pages.mapInArrow(write_partition, "file_name string").write.format(
        "noop"
    ).mode("append").save()


def scan_records(
    spark: SparkSession, input_dir: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Scan all `.warc` and `.warc.gz` files under `input_dir` into `RECORD_SCHEMA` rows.

    `digest` is the SHA-256 of the bytes as stored. Every byte belongs to a row: a corrupt range extending to the next
    valid record becomes a row with `intact` set to false, as does an empty file. Files are read in splits of
    `split_bytes` and records are streamed, so neither has a size limit. The result matches a sequential scan regardless
    of the split size. A missing directory returns no rows.
    """
    root = filesystem.qualify_path(spark, input_dir)
    files = task_files.list_files(spark, root, nested=True).filter(
        col("file_path").rlike(r"(?i)\.warc(\.gz)?\z")
    )
    split_offsets = sequence(
        lit(0), greatest(col("length") - 1, lit(0)), lit(split_bytes)
    )
    splits = files.select(
        "file_path", "length", explode(split_offsets).alias("split")
    ).withColumn("start", col("split"))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(_RECORD_ARROW_TYPES | {"split": pa.int64()})
        for path, size, split_offset, start in (
            split.values() for batch in batches for split in batch.to_pylist()
        ):
            with task_files.open_file(f"{root}/{path}") as stream:
                rows = _SplitScanner(stream, size, path.lower().endswith(".gz")).rows(
                    start, split_offset + split_bytes
                )
                for chunk in batched(rows, _RECORDS_PER_BATCH):
                    yield pa.record_batch(
                        [
                            [path] * len(chunk),
                            *zip(*chunk),
                            [split_offset] * len(chunk),
                        ],
                        schema=schema,
                    )

    def scan_splits(pending_splits: DataFrame) -> DataFrame:
        n_splits, n_bytes = pending_splits.agg(
            count("*"), expr(f"sum(least(length - split, {split_bytes}L))")
        ).first()
        n_tasks = max(
            (n_bytes or 0) // split_bytes,
            min(n_splits, spark.sparkContext.defaultParallelism),
            1,
        )
        return (
            pending_splits.select(splits.columns)
            .repartition(n_tasks)
            .mapInArrow(scan_partition, f"{RECORD_SCHEMA}, split bigint")
        )

    records = scan_splits(splits)
    if not splits.filter("split > 0").isEmpty():
        while not (
            misaligned := checkpoint_df(
                _find_misaligned_splits(
                    splits, records := stage_as_parquet(records), split_bytes
                )
            )
        ).isEmpty():
            records = records.join(
                misaligned, ["file_path", "split"], "left_anti"
            ).unionByName(scan_splits(misaligned))
    return records.select(*_RECORD_ARROW_TYPES)


def _find_misaligned_splits(
    splits: DataFrame, records: DataFrame, split_bytes: int
) -> DataFrame:
    """Return the splits whose records don't begin where the preceding ones end, with that offset as the new `start`.

    Each split has to infer its first record boundary, and can get it wrong when it starts inside a record whose
    payload is itself an archive.
    """
    spans = records.groupBy("file_path", "split").agg(
        *map(expr, ("min(offset) first", "max(offset + length) end"))
    )
    preceding_window = (
        Window.partitionBy("file_path")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_starts = splits.join(spans, ["file_path", "split"], "left").withColumn(
        "start", F.max("end").over(preceding_window)
    )
    return expected_starts.filter(
        f"split > 0 AND NOT first <=> if(start < least(split + {split_bytes}L, length), start, NULL)"
    )


class _SplitScanner:
    """Reads the records that start within a split, plus any corrupt bytes that follow them."""

    def __init__(self, stream: BinaryIO, size: int, compressed: bool):
        self.stream, self.size = stream, size
        self.marker, self.record_at = (
            (_GZIP_START, self._gzip_record)
            if compressed
            else (_PLAIN_START, self._record)
        )

    def rows(self, start: int, stop: int) -> Iterator[tuple]:
        """Yield the split's rows, beginning with the first record at or after `start`."""
        if not self.size:
            yield 0, 0, False, None, None, self._digest(0, 0)
        offset = self._next_record(start, stop) if start else 0
        while offset < self.size:
            record = self.record_at(offset)
            if record and offset >= stop:
                return
            length, header = record or (
                self._next_record(offset + 1, self.size) - offset,
                b"",
            )
            header_values = _get_header_field(
                header, b"WARC-Record-ID"
            ), _get_header_field(header, b"WARC-Target-URI")
            yield offset, length, bool(record), *header_values, self._digest(
                offset, length
            )
            offset += length

    def _read(self, offset: int, size: int) -> bytes:
        self.stream.seek(min(offset, self.size))
        return self.stream.read(size)

    def _digest(self, offset: int, length: int) -> bytes:
        digest = hashlib.sha256()
        for chunk_start in range(offset, offset + length, _READ_BYTES):
            digest.update(
                self._read(chunk_start, min(_READ_BYTES, offset + length - chunk_start))
            )
        return digest.digest()

    def _next_record(self, start: int, stop: int) -> int:
        """Return the first offset in [`start`, `stop`) where a complete record begins, or the file size if none."""
        for chunk_start in range(start, min(stop, self.size), _READ_BYTES):
            data = self._read(
                chunk_start, min(_READ_BYTES, stop - chunk_start) + len(self.marker) - 1
            )
            for match in re.finditer(self.marker, data):
                if self.record_at(chunk_start + match.start()):
                    return chunk_start + match.start()
        return self.size

    def _gzip_record(self, offset: int) -> _Record | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        head = b""
        length = 0
        while not decompressor.eof and (
            data := self._read(offset + length, _READ_BYTES)
        ):
            try:
                decompressed = decompressor.decompress(data)
            except zlib.error:
                return None
            if len(head) < _MAX_HEADER_BYTES and _BLANK_LINE not in head:
                head += decompressed
            length += len(data) - len(decompressor.unused_data)
        is_valid = decompressor.eof and _VERSION_LINE.match(head)
        return _Record(length, head.partition(_BLANK_LINE)[0]) if is_valid else None

    def _record(self, offset: int) -> _Record | None:
        head = self._read(offset, _READ_BYTES)
        if not _VERSION_LINE.match(head):
            return None
        header = (
            head if _BLANK_LINE in head else self._read(offset, _MAX_HEADER_BYTES)
        ).partition(_BLANK_LINE)[0]
        if not re.fullmatch(
            r"[0-9]{1,18}",
            content_length := _get_header_field(header, b"Content-Length") or "",
        ):
            return None
        length = len(header) + int(content_length) + 2 * len(_BLANK_LINE)
        is_terminated = (
            self._read(offset + length - len(_BLANK_LINE), len(_BLANK_LINE))
            == _BLANK_LINE
        )
        return _Record(length, header) if is_terminated else None


def _get_header_field(header: bytes, name: bytes) -> str | None:
    match = re.search(rb"\r\n" + name + rb":([^\r\n]*)", header, re.IGNORECASE)
    return match and match[1].strip().decode(errors="replace")
