"""Vectorized XXH64 over many spans of one byte array, following the xxHash specification."""

import numpy as np
import xxhash

# The five XXH64 primes.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
# Spans of at least this size amortize the overhead of one library call each.
_LONG_SPAN_BYTES = 64
_STRIPE_BYTES = 32


def xxh64(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned hash of each `data[start:end]`. Short spans are grouped by size and hashed in bulk."""
    sizes = np.minimum(ends - starts, _LONG_SPAN_BYTES).astype(np.uint8)
    *spans_by_size, long_spans = np.split(
        sizes.argsort(kind="stable"),
        np.bincount(sizes, minlength=_LONG_SPAN_BYTES + 1).cumsum()[:-1],
    )
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
    hashes = np.empty(len(starts), np.uint64)
    byte_view = memoryview(data)
    for size, span_indices in enumerate(spans_by_size):
        if len(span_indices):
            hashes[span_indices] = _hash_fixed_length_spans(
                uint64_view, starts[span_indices], size, seed
            )
    bounds = zip(starts[long_spans].tolist(), ends[long_spans].tolist())
    hashes[long_spans] = np.array(
        [xxhash.xxh64_intdigest(byte_view[start:end], seed) for start, end in bounds],
        np.uint64,
    )
    return hashes


def _hash_fixed_length_spans(
    uint64_view: np.ndarray, starts: np.ndarray, size: int, seed: int
) -> np.ndarray:
    def init_accumulator(seed_offset: int) -> np.ndarray:
        return np.full(len(starts), (seed + seed_offset) % 2**64, np.uint64)

    state = init_accumulator(_P5)
    n_striped_bytes = size - size % _STRIPE_BYTES
    if n_striped_bytes:
        lanes = [
            init_accumulator(seed_offset) for seed_offset in (_P1 + _P2, _P2, 0, -_P1)
        ]
        for i in range(n_striped_bytes // 8):
            lanes[i % 4] = _xxh64_round(
                lanes[i % 4] + uint64_view[starts + 8 * i] * _P2
            )
        state = sum(map(_rotate_left, lanes, (1, 7, 12, 18)))
        for lane in lanes:
            state = (state ^ _xxh64_round(lane * _P2)) * _P1 + _P4
    state += size
    for offset in range(n_striped_bytes, size - 7, 8):
        state = (
            _rotate_left(state ^ _xxh64_round(uint64_view[starts + offset] * _P2), 27)
            * _P1
            + _P4
        )
    if size % 8 >= 4:
        state = (
            _rotate_left(
                state ^ (uint64_view[starts + (size - size % 8)] & 0xFFFFFFFF) * _P1, 23
            )
            * _P2
            + _P3
        )
    for offset in range(size - size % 4, size):
        state = (
            _rotate_left(state ^ (uint64_view[starts + offset] & 0xFF) * _P5, 11) * _P1
        )
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _xxh64_round(values: np.ndarray) -> np.ndarray:
    return _rotate_left(values, 31) * _P1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
