"""PNG decoder and encoder for RGB pixel arrays, following ISO/IEC 15948.

Spark's image source only decodes files, not binary columns, so images stored as bytes are decoded here.
"""

import struct
import zlib
from functools import cache

import numpy as np
from numpy.lib.stride_tricks import as_strided

from attrlens.kernels.bands import split_row_bands

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Color type -> (samples per pixel, bit depths allowed by the standard).
_COLOR_TYPES = {
    0: (1, (1, 2, 4, 8, 16)),
    2: (3, (8, 16)),
    3: (1, (1, 2, 4, 8)),
    4: (2, (8, 16)),
    6: (4, (8, 16)),
}
_PALETTE = 3
# Interlace method -> (first column, first row, column step, row step) for each pass.
_INTERLACE_PASSES = {
    0: ((0, 0, 1, 1),),
    1: (
        (0, 0, 8, 8),
        (4, 0, 8, 8),
        (0, 4, 4, 8),
        (2, 0, 4, 4),
        (0, 2, 2, 4),
        (1, 0, 2, 2),
        (0, 1, 1, 2),
    ),
}
_NONE, _SUB, _UP, _AVERAGE, _PAETH = range(5)
# The difference between two bytes ranges from -255 to 255.
_N_DIFFERENCES = 511
# A band's diagonal buffer grows quadratically with its height, so narrower images don't get taller bands.
_MIN_BAND_WIDTH = 1024
# Deflate cannot exceed this ratio, so a header that implies a higher one is corrupt.
_MAX_COMPRESSION_RATIO = 1032


def decode(data: bytes) -> np.ndarray:
    """Decode a PNG to a (height, width, 3) uint8 array, dropping alpha and expanding grayscale and palettes to RGB."""
    chunks = _read_chunks(data)
    width, height, bit_depth, color_type, _, _, interlace = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    n_samples, allowed_depths = _COLOR_TYPES[color_type]
    decompressor = zlib.decompressobj()
    compressed = chunks[b"IDAT"]
    if (
        bit_depth not in allowed_depths
        or not 0
        < width * height * n_samples * bit_depth
        <= 8 * _MAX_COMPRESSION_RATIO * len(compressed)
    ):
        raise ValueError("invalid PNG header")

    def to_colors(samples: np.ndarray) -> np.ndarray:
        if color_type == _PALETTE:
            return (
                np.frombuffer(chunks[b"PLTE"], np.uint8)
                .reshape(-1, 3)
                .take(samples[:, :, 0], axis=0)
            )
        return (
            samples[:, :, :3]
            if n_samples >= 3
            else samples[:, :, :1] * np.uint8(255 // (2 ** min(bit_depth, 8) - 1))
        )

    pixels = np.empty((height, width, 3), np.uint8)
    for left, top, column_step, row_step in _INTERLACE_PASSES[interlace]:
        pass_pixels = pixels[top::row_step, left::column_step]
        n_rows, n_columns, _ = pass_pixels.shape
        scanline_bytes = 1 + (n_columns * n_samples * bit_depth + 7) // 8
        rows = np.zeros((1, scanline_bytes - 1), np.uint8)
        for band in (
            split_row_bands(n_rows, max(n_columns, _MIN_BAND_WIDTH))
            if pass_pixels.size
            else ()
        ):
            n_scanlines = band.stop - band.start
            scanlines = np.frombuffer(
                decompressor.decompress(compressed, n_scanlines * scanline_bytes),
                np.uint8,
            )
            compressed = decompressor.unconsumed_tail
            rows = _unfilter(
                scanlines.reshape(n_scanlines, scanline_bytes),
                rows[-1],
                max(1, n_samples * bit_depth // 8),
            )
            pass_pixels[band] = to_colors(
                _unpack_samples(rows, bit_depth)[:, : n_columns * n_samples].reshape(
                    n_scanlines, n_columns, -1
                )
            )
    return pixels


def encode(pixels: np.ndarray) -> bytes:
    """Encode pixels as a lossless 8-bit RGB PNG."""
    height, width, _ = pixels.shape
    scanlines = np.zeros((height, 1 + width * 3), np.uint8)
    scanlines[:, 1:] = pixels.reshape(height, -1)
    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return (
        SIGNATURE
        + _encode_chunk(b"IHDR", header)
        + _encode_chunk(b"IDAT", zlib.compress(scanlines, 1))
        + _encode_chunk(b"IEND", b"")
    )


def _encode_chunk(kind: bytes, payload: bytes) -> bytes:
    return (
        len(payload).to_bytes(4)
        + kind
        + payload
        + zlib.crc32(kind + payload).to_bytes(4)
    )


def _read_chunks(data: bytes) -> dict[bytes, bytearray]:
    """Return the concatenated payload of each critical chunk type. Raises if the file is truncated or corrupt."""
    chunks, offset = {}, len(SIGNATURE)
    while b"IEND" not in chunks:
        length, kind = struct.unpack_from(">I4s", data, offset)
        end = offset + 8 + length
        (checksum,) = struct.unpack_from(">I", data, end)
        if kind[:1].isupper():
            if checksum != zlib.crc32(data[offset + 4 : end]):
                raise ValueError("damaged PNG chunk")
            chunks.setdefault(kind, bytearray()).extend(data[offset + 8 : end])
        offset = end + 4
    return chunks


def _unfilter(
    scanlines: np.ndarray, previous_row: np.ndarray, bytes_per_pixel: int
) -> np.ndarray:
    """Reverse the scanline filters. The first byte of each scanline is its filter type."""
    filter_types = scanlines[:, 0]
    rows = scanlines[:, 1:]
    if filter_types.max() > _PAETH:
        raise ValueError("unknown PNG row filter")
    if not filter_types.any():
        return rows
    rows = np.concatenate([previous_row[None], rows])
    pixels = rows.reshape(len(rows), -1, bytes_per_pixel)
    sub_rows = np.flatnonzero(filter_types == _SUB) + 1
    pixels[sub_rows] = pixels[sub_rows].cumsum(axis=1, dtype=np.uint8)
    average_or_paeth_rows = np.flatnonzero(filter_types >= _AVERAGE) + 1
    first, last = (
        average_or_paeth_rows[[0, -1]].tolist()
        if len(average_or_paeth_rows)
        else (0, 0)
    )
    for y, filter_type in enumerate(filter_types.tolist(), start=1):
        if y == first:
            _unfilter_by_diagonals(
                pixels[first - 1 : last + 1], filter_types[first - 1 : last]
            )
        elif filter_type == _UP and not first < y < last:
            rows[y] += rows[y - 1]
    return rows[1:]


def _unfilter_by_diagonals(pixels: np.ndarray, filter_types: np.ndarray) -> None:
    """Reverse the Up, Average and Paeth filters in place.

    The first row must already be unfiltered, and `filter_types` covers the remaining rows. A pixel depends only on
    its left, upper and upper-left neighbors, so each anti-diagonal can be processed in one vectorized step.
    """
    height, width, bytes_per_pixel = pixels.shape
    # Each row starts one diagonal after the previous row. The padding to the left of the image stays zero.
    diagonals = np.zeros((height + width, height * bytes_per_pixel), np.int32)
    diagonal_stride, item_stride = diagonals.strides
    image_view = as_strided(
        diagonals[1:],
        pixels.shape,
        (diagonal_stride + item_stride * bytes_per_pixel, diagonal_stride, item_stride),
    )
    image_view[:] = pixels
    byte_filters = filter_types.astype(np.int32).repeat(bytes_per_pixel)
    predictors = _build_predictor_table()
    table_centers = byte_filters * _N_DIFFERENCES**2 + _N_DIFFERENCES**2 // 2
    uses_previous_row = (byte_filters >= _UP).astype(np.int32)
    current_rows = diagonals[:, bytes_per_pixel:]
    previous_rows = diagonals[:, :-bytes_per_pixel]
    for current, left, up, upper_left in zip(
        current_rows[2:], current_rows[1:], previous_rows[1:], previous_rows
    ):
        current += (
            upper_left
            + predictors.take(
                table_centers + (left - upper_left) * _N_DIFFERENCES + (up - upper_left)
            )
        ) * uses_previous_row
        current &= 255
    pixels[:] = image_view


@cache
def _build_predictor_table() -> np.ndarray:
    """Build a flat predictor lookup table indexed by (filter type, left, up), relative to the upper-left byte."""
    left, up = np.mgrid[-255:256, -255:256]
    table = np.zeros((_PAETH + 1, *left.shape), np.int32)
    nearest = np.argmin([abs(up), abs(left), abs(left + up)], axis=0)
    table[_UP], table[_AVERAGE], table[_PAETH] = (
        up,
        (left + up) >> 1,
        np.choose(nearest, [left, up, 0]),
    )
    return table.ravel()


def _unpack_samples(rows: np.ndarray, bit_depth: int) -> np.ndarray:
    """Return one byte per sample: the high byte of a 16-bit sample, or the unscaled value of a bit-packed one."""
    if bit_depth >= 8:
        return rows[:, :: bit_depth // 8]
    shifts = np.arange(8 - bit_depth, -1, -bit_depth).astype(np.uint8)
    return ((rows[:, :, None] >> shifts) & (2**bit_depth - 1)).reshape(len(rows), -1)
