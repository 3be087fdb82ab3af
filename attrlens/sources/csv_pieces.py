"""Divide CSV files of any size into splits that parse exactly as they do within the whole file.

Whether a newline is inside a quoted field can depend on any earlier byte, but each chunk of the file needs only one
bit of state: whether a quoted field is open at its start. Tasks compute each chunk's state transition for both cases,
and a prefix scan over these transitions, one row per chunk, resolves the actual starting state of each.

As in `csv_text.split_records`, a quote opens a field only at the start of that field, and only if the next unpaired
quote is at the end of a field.
"""

import re
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    last,
    lead,
    when,
    zeroifnull,
)

from attrlens.functions.csv_text import QUOTED_CONTENT
from attrlens.session import BYTES_PER_TASK, checkpoint_df, compute_task_count
from attrlens.sources import task_files

PIECE_BYTES = BYTES_PER_TASK
_OPENED = rf'(?<![^,\n])"{QUOTED_CONTENT}'
_FIELD_END = r"(?=,|\r?\n|\Z)"
_RESOLVED_QUOTE_REGEX = rf'{_OPENED}"{_FIELD_END}|(?!{_OPENED}\Z)"'
# These two patterns stop before a quoted field that is still open at the end of the input.
_RECORDS_PATTERN = re.compile(rf'(?:[^"]++|{_RESOLVED_QUOTE_REGEX})*+'.encode())
_RECORD_REMAINDER_PATTERN = re.compile(
    rf'(?:[^"\n]++|{_RESOLVED_QUOTE_REGEX})*+\n'.encode()
)
_UNPAIRED_QUOTE_PATTERN = re.compile(
    rf'{QUOTED_CONTENT}"(?P<closes>{_FIELD_END})?'.encode()
)
_BLANK_LINE_PATTERN = re.compile(rb" *\r?\n")
_TRANSITION_SCHEMA = "from_outside boolean, from_inside boolean, closes boolean, first bigint, resumed bigint, header binary"
_TRANSITION_ARROW_TYPES = *[pa.bool_()] * 3, pa.int64(), pa.int64(), pa.binary()


class QuoteStateTransition(NamedTuple):
    """How the lines that start within a chunk change the quote state. If there are none, the state is unchanged."""

    # Whether a quoted field is open after the lines, when starting outside and inside a quoted field respectively.
    from_outside: bool = False
    from_inside: bool = True
    # Whether the first unpaired quote can close a field; None if there is no unpaired quote.
    closes: bool | None = None
    # Byte offsets of the first line, and of the first record if that line continues a quoted field.
    first: int | None = None
    resumed: int | None = None
    # Set only for a file's first chunk: the bytes up to the end of the header.
    header: bytes | None = None


def cut(files_df: DataFrame, root: str) -> DataFrame:
    """Divide files (`file_path`, `length`) into record-aligned splits from `start` to `stop`.

    Every split except a file's first carries the file's `header`. A split exceeds `PIECE_BYTES` only to complete a
    record. Files that fit in one split are not opened here.
    """
    is_large = col("length") > PIECE_BYTES
    small_files_df = files_df.filter(~is_large).selectExpr(
        "*", "0L AS start", "length AS stop", "CAST(NULL AS binary) AS header"
    )
    if not (n_bytes := files_df.filter(is_large).agg(F.sum("length")).first()[0]):
        return small_files_df

    def scan_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            byte_ranges = zip(
                *(batch[name].to_pylist() for name in ("file_path", "low", "high"))
            )
            transition_columns = zip(
                *(
                    _read_transition(f"{root}/{path}", low, high)
                    for path, low, high in byte_ranges
                )
            )
            columns = batch.columns + list(
                map(pa.array, transition_columns, _TRANSITION_ARROW_TYPES)
            )
            yield pa.record_batch(
                columns, [*batch.schema.names, *QuoteStateTransition._fields]
            )

    chunk_offsets = expr(f"explode(sequence(0L, length - 1, {PIECE_BYTES}L))")
    chunks_df = (
        files_df.filter(is_large)
        .withColumn("low", chunk_offsets)
        .withColumn("high", col("low") + PIECE_BYTES)
    )
    repartitioned_df = chunks_df.repartition(
        compute_task_count(files_df.sparkSession, n_bytes)
    )
    splits_df = _align_to_record_boundaries(
        repartitioned_df.mapInArrow(
            scan_chunks, f"{repartitioned_df.schema.toDDL()}, {_TRANSITION_SCHEMA}"
        )
    )
    return small_files_df.unionByName(
        checkpoint_df(splits_df.select(small_files_df.columns))
    )


def compute_transition(stream: BinaryIO, low: int, high: int) -> QuoteStateTransition:
    """Compute the quote state transition of the lines that start in the byte range [`low`, `high`)."""
    header = None if low else _read_header(stream)
    stream.seek(max(low - 1, 0))
    if low and not stream.readline(high - low).endswith(b"\n"):
        return QuoteStateTransition()
    first_offset = stream.tell()
    lines = stream.read(high - stream.tell())
    lines += b"" if lines.endswith(b"\n") else stream.readline()
    from_outside = _has_unclosed_quote(lines)
    unpaired_quote = _UNPAIRED_QUOTE_PATTERN.match(lines)
    if not unpaired_quote:
        return QuoteStateTransition(first=first_offset, header=header)
    if unpaired_quote["closes"] is None:
        return QuoteStateTransition(
            from_outside, from_outside, False, first_offset, None, header
        )
    remainder = _RECORD_REMAINDER_PATTERN.match(lines, unpaired_quote.end())
    resume_offset = remainder and first_offset + remainder.end()
    return QuoteStateTransition(
        from_outside,
        _has_unclosed_quote(lines, unpaired_quote.end()),
        True,
        first_offset,
        resume_offset,
        header,
    )


def _align_to_record_boundaries(chunks_df: DataFrame) -> DataFrame:
    """Start a split at the first record boundary of each chunk that has one.

    A transition preserves the quote state, flips it or sets it to a constant. A chunk's starting state is therefore
    the last value that was set, toggled once for each flip since.
    """
    offset_window = Window.partitionBy("file_path").orderBy("low")
    preceding_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    reverse_window = Window.partitionBy("file_path").orderBy(desc("low"))
    flip_counts_df = chunks_df.withColumn(
        "n_flips",
        count_if(expr("from_outside AND NOT from_inside")).over(preceding_window),
    )
    last_set_state = last(
        expr("if(from_outside = from_inside, int(from_inside) + n_flips, NULL)"), True
    ).over(preceding_window)
    is_quote_open = (zeroifnull(last_set_state) + col("n_flips")) % 2 == 1
    in_quoted_field = is_quote_open & last("closes", True).over(reverse_window)
    start = when(in_quoted_field, col("resumed")).otherwise(col("first"))
    splits_df = flip_counts_df.withColumns(
        {"start": start, "header": F.first("header").over(offset_window)}
    )
    splits_df = splits_df.filter(
        "low = 0 OR start >= length(header) AND start < length"
    )
    stop = coalesce(lead("start").over(offset_window), "length")
    return splits_df.withColumns(
        {"stop": stop, "header": when(col("low") > 0, col("header"))}
    )


def _read_transition(path: str, low: int, high: int) -> QuoteStateTransition:
    """Compute the transition of one chunk of a file. A file that can't be opened remains a single split."""
    try:
        with task_files.open_file(path) as stream:
            return compute_transition(stream, low, high)
    except (FileNotFoundError, PermissionError):
        return QuoteStateTransition(first=0)


def _has_unclosed_quote(lines: bytes, start: int = 0) -> bool:
    return _RECORDS_PATTERN.match(lines, start).end() < len(lines)


def _read_header(stream: BinaryIO) -> bytes:
    """Read the header, scanning line by line so that a stray quote doesn't load the rest of the file into memory."""
    stream.seek(0)
    is_quote_open = _has_unclosed_quote(
        next((line for line in stream if not _BLANK_LINE_PATTERN.fullmatch(line)), b"")
    )
    header_end = stream.tell()
    while is_quote_open and (
        unpaired_quote := next(
            filter(None, map(_UNPAIRED_QUOTE_PATTERN.match, stream)), None
        )
    ):
        if unpaired_quote["closes"] is None:
            break
        header_end = stream.tell()
        is_quote_open = _has_unclosed_quote(unpaired_quote.string, unpaired_quote.end())
    stream.seek(0)
    return stream.read(header_end)
