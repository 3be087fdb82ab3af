"""Image decoding, largest-object detection and resizing, using height x width x 3 uint8 RGB arrays."""

import struct
import zlib
from typing import NamedTuple

import numpy as np

from attrlens.kernels import jpeg, png
from attrlens.kernels.bands import split_row_bands

# Decode failure reasons: not a complete PNG or JPEG, an unsupported JPEG mode, or too large for the task's memory.
DAMAGED = "damaged"
UNSUPPORTED = "unsupported"
OUT_OF_MEMORY = "out_of_memory"
# RGB-to-greyscale weights in thousandths, and the highest rounded grey level that counts as foreground.
GREY_WEIGHTS = np.array([299, 587, 114], np.float32)
FOREGROUND_THRESHOLD = 240
# Up to this many pixels, a mean is either an exact rounding tie or at least 2^-15 from one (twice the float32 error).
_EXACT_IN_FLOAT32 = 1 << 14


class BoundingBox(NamedTuple):
    """An object's leftmost column, top row, width, height and contour area."""

    x: int
    y: int
    w: int
    h: int
    area: float


def read(data: bytes | None) -> np.ndarray | str:
    """Decode a complete PNG or JPEG of any size, detected by its signature. Return the pixels or a failure reason."""
    for codec in (png, jpeg):
        if data and data.startswith(codec.SIGNATURE):
            try:
                return codec.decode(data)
            except NotImplementedError:
                return UNSUPPORTED
            except MemoryError:
                return OUT_OF_MEMORY
            except (ValueError, LookupError, struct.error, zlib.error):
                break
    return DAMAGED


def decode(data: bytes | None) -> np.ndarray | None:
    """Decode an image like `read`, but return None on failure."""
    return None if isinstance(result := read(data), str) else result


def find_largest_object(
    pixels: np.ndarray, threshold: int = FOREGROUND_THRESHOLD
) -> BoundingBox | None:
    """Return the bounding box of the 8-connected dark region with the largest contour area, or None if there is none.

    The contour passes through the centres of the outer border pixels. With holes filled, it encloses a stack of
    trapezoids, one per pair of overlapping horizontal runs, so its area can be computed without contour tracing.
    """
    height, width, _ = pixels.shape
    stride = width + 2
    boundaries = np.concatenate(
        [
            _find_run_boundaries(pixels[band], threshold) + band.start * stride
            for band in split_row_bands(height, width)
        ]
    )
    if not len(boundaries):
        return None
    starts, ends = _fill_holes(boundaries[0::2], boundaries[1::2], stride)

    upper, lower = _find_adjacent_runs(starts, ends, stride, reach=1)
    component_ids = _connected_components(len(starts), upper, lower)
    start_above = starts[upper] + stride
    end_above = ends[upper] + stride
    overlap = np.minimum(end_above, ends[lower]) - np.maximum(
        start_above, starts[lower]
    )
    trapezoid_areas = (
        overlap
        - 0.5 * (start_above == starts[lower])
        - 0.5 * (end_above == ends[lower])
    ) * (overlap > 0)
    areas = np.bincount(component_ids[upper], trapezoid_areas, minlength=1)
    largest_id = areas.argmax()
    starts = starts[component_ids == largest_id]
    ends = ends[component_ids == largest_id]
    left = int((starts % stride).min())
    top = int(starts[0] // stride)
    return BoundingBox(
        left,
        top,
        int((ends % stride).max()) - left,
        int(starts[-1] // stride) + 1 - top,
        float(areas[largest_id]),
    )


def _find_run_boundaries(pixels: np.ndarray, threshold: int) -> np.ndarray:
    """Return the start and end offsets of horizontal foreground runs, with rows flattened and padded by two pixels."""
    height, width, _ = pixels.shape
    mask = np.zeros((height, width + 2), bool)
    grey = pixels.reshape(-1, 3).astype(np.float32) @ GREY_WEIGHTS
    mask[:, 1:-1] = (grey < threshold * 1000 + 500).reshape(height, width)
    flat_mask = mask.ravel()
    return np.flatnonzero(flat_mask[1:] != flat_mask[:-1])


def _fill_holes(
    starts: np.ndarray, ends: np.ndarray, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the runs on both sides of every gap that is not 4-connected to the outer background."""
    gap_starts = np.concatenate([[-2 * stride], ends])
    gap_ends = np.concatenate([starts, [ends[-1] + 2 * stride]])
    is_exterior = (
        _connected_components(
            len(gap_starts), *_find_adjacent_runs(gap_starts, gap_ends, stride, reach=0)
        )
        == 0
    )
    return starts[is_exterior[:-1]], ends[is_exterior[1:]]


def _find_adjacent_runs(
    starts: np.ndarray, ends: np.ndarray, stride: int, reach: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (upper, lower) indices of adjacent runs in consecutive rows. `reach=1` includes diagonal neighbours."""
    first_lower = ends.searchsorted(starts + (stride - reach), side="right")
    counts = starts.searchsorted(ends + (stride + reach)) - first_lower
    upper = np.arange(len(starts)).repeat(counts)
    return (
        upper,
        np.arange(len(upper)) + (first_lower + counts - counts.cumsum())[upper],
    )


def _connected_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component, using hooking and pointer jumping."""
    roots = np.arange(n_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        for _ in range(n_nodes.bit_length()):
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return roots


def crop_and_resize(
    pixels: np.ndarray, box: BoundingBox, width: int, height: int
) -> np.ndarray:
    """Crop to the bounding box and resize to the given size using exact area averaging, rounding half up."""
    crop = pixels[box.y : box.y + box.h, box.x : box.x + box.w]
    area = box.w * box.h
    dtype = np.float32 if area <= _EXACT_IN_FLOAT32 else np.float64
    return _resample(
        crop,
        _area_weights(box.h, height).astype(dtype),
        _area_weights(box.w, width).astype(dtype),
        area,
    )


def resize_bilinear(pixels: np.ndarray, width: int, height: int) -> np.ndarray:
    """Resize with a triangle filter, which widens when downsampling so that every source pixel contributes."""
    if pixels.shape[:2] == (height, width):
        return pixels
    return _resample(
        pixels,
        _triangle_weights(pixels.shape[0], height),
        _triangle_weights(pixels.shape[1], width),
        1,
    )


def _area_weights(source_size: int, target_size: int) -> np.ndarray:
    """Return the overlap of each target and source pixel, as whole numbers that sum to `source_size` in every row."""
    edges = np.sort(
        np.concatenate(
            [
                np.arange(source_size + 1) * target_size,
                np.arange(1, target_size) * source_size,
            ]
        )
    )
    flat_indices = edges[:-1] // source_size * source_size + edges[:-1] // target_size
    return np.bincount(flat_indices, edges[1:] - edges[:-1]).reshape(
        target_size, source_size
    )


def _triangle_weights(source_size: int, target_size: int) -> np.ndarray:
    scale = source_size / target_size
    distance = np.abs(
        np.subtract.outer(
            (np.arange(target_size) + 0.5) * scale, np.arange(source_size) + 0.5
        )
    )
    weights = np.maximum(1 - distance / max(scale, 1), 0)
    return weights / weights.sum(axis=1, keepdims=True)


def _resample(
    pixels: np.ndarray,
    row_weights: np.ndarray,
    column_weights: np.ndarray,
    divisor: int,
) -> np.ndarray:
    sums = 0
    column_weights_t = column_weights.T.copy()
    for band in split_row_bands(*pixels.shape[:2]):
        sums += (
            row_weights[:, band]
            @ pixels[band].transpose(2, 0, 1).astype(row_weights.dtype, order="C")
            @ column_weights_t
        )
    sums /= divisor
    sums += 0.5
    resized = np.empty((len(row_weights), len(column_weights), 3), np.uint8)
    resized[:, :, 0], resized[:, :, 1], resized[:, :, 2] = sums.astype(np.uint8)
    return resized
