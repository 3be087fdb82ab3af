"""Store a corpus as a flat array of token ids, in files with Elias-Fano encoded document boundaries.

A directory contains `*.tok` files and `manifest`, a Parquet table listing each file with its global token offset.
The manifest is written last, and files it does not list are ignored. The file layout (little-endian) is:

    header       64 bytes, see `_HEADER_FORMAT`
    token ids    2- or 4-byte unsigned integers, which a loader can memory-map directly
    boundaries   `EliasFano`: the start offset of each document, then the end offset of the last one
    document ids `EliasFano`: each id minus the file's first document id
"""

import struct
from collections.abc import Iterator
from pathlib import Path
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from attrlens.llm import arrays
from attrlens.llm.columns import select_id_and_text
from attrlens.llm.elias_fano import EliasFano
from attrlens.llm.word_encoder import WordEncoder
from attrlens.operators.ordering import with_running_totals
from attrlens.session import stage_as_parquet
from attrlens.sources import filesystem, task_files

# Soft limit: a file is closed after the first batch of documents that brings it to at least this many tokens.
TOKENS_PER_FILE = 1 << 25
_MAGIC = b"EFTOKEN1"
# Fields: magic, bytes per token id, document count, count of documents with a null id (stored first), token count,
# first document id, and the byte sizes of the two Elias-Fano sections.
_HEADER_FORMAT = "<8sQQQQqQQ"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_TOKENS_PER_READ = 1 << 21


class _EncodedDocuments(NamedTuple):
    doc_ids: pa.Array
    sizes: np.ndarray
    ids: np.ndarray


def write_token_files(
    docs_df: DataFrame,
    tokenizer_file: str,
    output_dir: str,
    eos_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Encode each text in full with a `tokenizers` model, append `eos_id`, and write the token ids in `doc_id` order.

    Texts are range-partitioned by `doc_id` in a single shuffle. Each task encodes and writes its own partition, and a
    retried task rewrites the same files. The output directory must not already exist.

    A null or empty text encodes as just `eos_id`. Every row is a document: null ids sort first, and rows with the same
    id are ordered by text. An empty table produces an empty manifest. Other columns are ignored.
    """
    spark = docs_df.sparkSession
    if filesystem.exists(spark, output_dir):
        raise FileExistsError(output_dir)
    root = filesystem.qualify_path(spark, output_dir)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(
        eos_id, *WordEncoder(tokenizer_json).tokenizer.get_vocab().values()
    )
    token_dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
    # Python workers keep broadcast values between tasks, so the encoder and its word cache are reused.
    worker_cache = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[_EncodedDocuments]:
        if "encoder" not in worker_cache.value:
            worker_cache.value["encoder"] = WordEncoder(
                worker_cache.value["definition"]
            )
        for batch in arrays.split_batches(batches, 2 * arrays.SLICE_BYTES):
            token_ids, offsets = worker_cache.value["encoder"].encode(batch["text"])
            doc_ids = pa.concat_arrays([batch["doc_id"]])
            yield _EncodedDocuments(
                doc_ids,
                np.diff(offsets) + 1,
                np.insert(token_ids.astype(token_dtype), offsets[1:], eos_id),
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_index, chunks in enumerate(
            _group_into_files(encode_batches(batches), tokens_per_file)
        ):
            file_name = f"{TaskContext.get().partitionId():08d}-{file_index:05d}.tok"
            with task_files.new_file(f"{root}/{file_name}") as stream:
                n_documents, n_tokens = _write_file(stream, chunks)
            yield pa.record_batch(
                {
                    "file_name": [file_name],
                    "n_documents": [n_documents],
                    "n_tokens": [n_tokens],
                }
            )

    sorted_df = (
        select_id_and_text(docs_df)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    files_df = stage_as_parquet(
        sorted_df.mapInArrow(
            write_partition, "file_name string, n_documents bigint, n_tokens bigint"
        )
    )
    offsets_df = with_running_totals(files_df, ["file_name"], end="n_tokens")
    offsets_df.select(
        *files_df.columns, (col("end") - col("n_tokens")).alias("start")
    ).write.parquet(f"{root}/manifest")


def read_token_files(
    spark: SparkSession, input_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Return `doc_id`, `start` (the global token offset) and `ids` for every document.

    `ids` is an array or, with `as_bytes`, packed little-endian 32-bit integers, which are cheaper to transfer.
    """
    root = filesystem.qualify_path(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with task_files.open_file(f"{root}/{entry['file_name']}") as stream:
                token_file = TokenFile(stream)
                starts = token_file.starts(np.arange(len(token_file) + 1))
                for doc_slice in arrays.slice_by_offsets(starts, _TOKENS_PER_READ):
                    token_ids = token_file.ids(doc_slice.start, doc_slice.stop).astype(
                        "<i4"
                    )
                    offsets = (
                        starts[doc_slice.start : doc_slice.stop + 1]
                        - starts[doc_slice.start]
                    )
                    packed_ids = arrays.from_utf8_buffer(
                        token_ids, 4 * offsets, pa.large_binary()
                    ).cast(pa.binary())
                    yield pa.record_batch(
                        {
                            "doc_id": token_file.doc_ids(
                                doc_slice.start, doc_slice.stop
                            ),
                            "start": entry["start"] + starts[doc_slice],
                            "ids": (
                                packed_ids
                                if as_bytes
                                else arrays.unflatten_lists(token_ids, offsets)
                            ),
                        }
                    )

    manifest_df = spark.read.parquet(f"{root}/manifest")
    schema = (
        f"doc_id bigint, start bigint, ids {'binary' if as_bytes else 'array<int>'}"
    )
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_partition, schema
    )


class TokenFile:
    """Random-access reader for the documents in one token file. Only the header and the two indexes are kept in memory."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        header = struct.unpack(_HEADER_FORMAT, self._read(0, _HEADER_BYTES))
        (
            magic,
            bytes_per_token,
            self._size,
            self._n_unnamed,
            n_tokens,
            self._first_id,
            boundary_bytes,
            doc_id_bytes,
        ) = header
        if magic != _MAGIC:
            raise ValueError("Not a token file")
        self._id_type = np.dtype(f"<u{bytes_per_token}")
        index_data = self._read(
            _HEADER_BYTES + bytes_per_token * n_tokens, boundary_bytes + doc_id_bytes
        )
        self._boundaries = EliasFano.from_bytes(index_data[:boundary_bytes])
        self._names = EliasFano.from_bytes(index_data[boundary_bytes:])

    def __len__(self) -> int:
        return self._size

    def starts(self, doc_indices: np.ndarray) -> np.ndarray:
        """Return each document's token offset within the file. Index `len(self)` gives the end of the last document."""
        return self._boundaries.select(doc_indices).astype(np.int64)

    def ids(self, start_doc: int, stop_doc: int) -> np.ndarray:
        """Return the concatenated token ids of the documents in the range [`start_doc`, `stop_doc`)."""
        start_byte, end_byte = (
            self.starts([start_doc, stop_doc]) * self._id_type.itemsize
        ).tolist()
        return np.frombuffer(
            self._read(_HEADER_BYTES + start_byte, end_byte - start_byte), self._id_type
        )

    def doc_ids(self, start_doc: int, stop_doc: int) -> pa.Array:
        non_null_indices = (
            np.arange(max(start_doc, self._n_unnamed), stop_doc) - self._n_unnamed
        )
        doc_ids = pa.array(
            self._names.select(non_null_indices).view(np.int64) + self._first_id
        )
        return pa.concat_arrays(
            [
                pa.nulls(stop_doc - start_doc - len(non_null_indices), pa.int64()),
                doc_ids,
            ]
        )

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        if len(data := self._stream.read(size)) < size:
            raise ValueError("The token file is cut short")
        return data


def _group_into_files(
    chunks: Iterator[_EncodedDocuments], tokens_per_file: int
) -> Iterator[list[_EncodedDocuments]]:
    buffer, n_tokens = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_tokens += len(chunk.ids)
        if n_tokens >= tokens_per_file:
            yield buffer
            buffer, n_tokens = [], 0
    if buffer:
        yield buffer


def _write_file(stream: BinaryIO, chunks: list[_EncodedDocuments]) -> tuple[int, int]:
    """Write one token file and return its document count and token count."""
    doc_ids = pa.concat_arrays([chunk.doc_ids for chunk in chunks])
    non_null_ids = doc_ids.drop_null().to_numpy()
    first_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    offsets = arrays.sizes_to_offsets(np.concatenate([chunk.sizes for chunk in chunks]))
    boundary_index = EliasFano.of(offsets).to_bytes()
    doc_id_index = EliasFano.of((non_null_ids - first_id).view(np.uint64)).to_bytes()

    counts = len(doc_ids), doc_ids.null_count, offsets[-1]
    stream.write(
        struct.pack(
            _HEADER_FORMAT,
            _MAGIC,
            chunks[0].ids.itemsize,
            *counts,
            first_id,
            len(boundary_index),
            len(doc_id_index),
        )
    )
    for chunk in chunks:
        stream.write(chunk.ids.tobytes())
    stream.write(boundary_index + doc_id_index)
    return len(doc_ids), int(offsets[-1])
