"""Vectorised splitting of texts into runs of one byte class, such as words. `byte_mask` has a flag per byte value."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from attrlens.llm import arrays

NON_WHITESPACE_BYTES = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])


def split(
    texts: pa.Array, byte_mask: np.ndarray = NON_WHITESPACE_BYTES
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return a flat, dictionary-encoded array of runs and each text's offsets into it."""
    data, offsets = arrays.to_utf8_buffer(texts)
    starts, ends = find_run_boundaries(data, offsets, byte_mask)
    return extract_spans(data, starts, ends).dictionary_encode(), starts.searchsorted(
        offsets
    )


def find_run_boundaries(
    data: np.ndarray, offsets: np.ndarray, byte_mask: np.ndarray = NON_WHITESPACE_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run. Runs never cross text boundaries."""
    in_run = byte_mask[data]
    continues_run = np.zeros(len(data) + 1, bool)
    continues_run[1:-1] = in_run[1:] & in_run[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(in_run & ~continues_run[:-1]),
        np.flatnonzero(in_run & ~continues_run[1:]) + 1,
    )


def extract_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the strings between `starts` and `ends`, which must be in ascending order."""
    return extract_spans_with_gaps(data, starts, ends).take(
        np.arange(0, 2 * len(starts), 2)
    )


def extract_spans_with_gaps(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return a zero-copy array that alternates each span with the gap that follows it."""
    return arrays.from_utf8_buffer(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )


def iter_string_chunks(
    strings: pa.Array, max_bytes: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield batches of about `max_bytes` with their row indices, splitting longer strings at character boundaries."""
    data, offsets = arrays.to_utf8_buffer(strings)
    chunk_offsets = arrays.sizes_to_offsets(-(-np.diff(offsets) // max_bytes))
    row_indices = arrays.parent_row_indices(chunk_offsets)
    chunk_starts = (
        offsets[row_indices]
        + (np.arange(len(row_indices)) - chunk_offsets[row_indices]) * max_bytes
    )
    while (is_continuation_byte := data[chunk_starts] & 0xC0 == 0x80).any():
        chunk_starts -= is_continuation_byte
    chunks = arrays.from_utf8_buffer(data, np.append(chunk_starts, len(data)))
    return (
        (chunks[batch_slice], row_indices[batch_slice])
        for batch_slice in arrays.slice_by_bytes(chunks, max_bytes)
    )


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start


def distinct_pairs(
    row_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (row index, 32-bit value) pairs and return them in ascending order."""
    keys = np.sort(row_indices.astype(np.int64) << 32 | values)
    keys = keys[run_start_mask(keys)]
    return keys >> 32, keys & 0xFFFFFFFF


def members(
    offsets: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each value in the selected rows, return its index into `row_indices` and its flat index. Rows may repeat."""
    selected_offsets = arrays.sizes_to_offsets(
        offsets[row_indices + 1] - offsets[row_indices]
    )
    parent_indices = arrays.parent_row_indices(selected_offsets)
    return (
        parent_indices,
        np.arange(selected_offsets[-1])
        + (offsets[row_indices] - selected_offsets[:-1])[parent_indices],
    )
