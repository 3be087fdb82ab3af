"""Naive reference implementations of computations that SQL cannot express. They share no code with the library."""

import hashlib
import math
import re
import struct
import zlib
from functools import cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tests.comparison import read_table_rows

HEADS = {
    "barbe": (0, 1),
    "moustache": (1, 2),
    "lunettes": (2, 3),
    "taille": (3, 6),
    "couleur": (6, 11),
}
_CLOCKWISE_OFFSETS = [
    (0, -1),
    (-1, -1),
    (-1, 0),
    (-1, 1),
    (0, 1),
    (1, 1),
    (1, 0),
    (1, -1),
]


def is_image(path: str) -> bool:
    return path.lower().endswith((".png", ".jpg", ".jpeg"))


def batch(name: str) -> str:
    prefix_match = re.match("([a-zA-Z0-9]+)_", name)
    return prefix_match[1] if prefix_match else "(none)"


def digest(pixels: np.ndarray) -> str:
    return hashlib.md5(pixels.astype(np.uint8).tobytes()).hexdigest()


def predict_png_byte(
    filter_type: int,
    line: list[int],
    prev_line: list[int] | None,
    x: int,
    bytes_per_pixel: int,
) -> int:
    left = line[x - bytes_per_pixel] if x >= bytes_per_pixel else 0
    up = prev_line[x] if prev_line else 0
    if filter_type < 4:
        return (0, left, up, (left + up) // 2)[filter_type]
    upper_left = (
        prev_line[x - bytes_per_pixel] if prev_line and x >= bytes_per_pixel else 0
    )
    return min(
        (left, up, upper_left), key=lambda value: abs(left + up - upper_left - value)
    )


@cache
def decode(data: bytes | None) -> np.ndarray | None:
    """Decode a non-interlaced 8-bit PNG to RGB. Return None if the data is missing, truncated or not a PNG."""
    if not data or not data.startswith(b"\x89PNG") or data[-8:-4] != b"IEND":
        return None
    chunks, offset = {}, 8
    while offset < len(data):
        length, type_code = struct.unpack(">I4s", data[offset : offset + 8])
        chunks[type_code] = (
            chunks.get(type_code, b"") + data[offset + 8 : offset + 8 + length]
        )
        offset += length + 12
    width, height, _, color_type = struct.unpack(">IIBB", chunks[b"IHDR"][:10])
    n_channels = {0: 1, 2: 3, 3: 1, 6: 4}[color_type]
    lines = [None]
    for type_code, *line in (
        np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8)
        .reshape(height, -1)
        .tolist()
    ):
        for x in range(len(line) if type_code else 0):
            line[x] = (
                line[x] + predict_png_byte(type_code, line, lines[-1], x, n_channels)
            ) % 256
        lines.append(line)
    samples = np.array(lines[1:], np.uint8).reshape(height, width, n_channels)
    if color_type == 3:
        return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[samples[:, :, 0]]
    return samples[:, :, [0, 0, 0] if n_channels == 1 else [0, 1, 2]]


def find_largest_object(pixels: np.ndarray) -> tuple | None:
    """Return the largest object's bounding box and area, using flood fill, contour tracing and the shoelace formula."""
    foreground = set(
        map(tuple, np.argwhere(pixels.astype(int) @ [299, 587, 114] < 240500).tolist())
    )
    largest = None
    for start in sorted(foreground):
        if start in foreground:
            foreground.remove(start)
            region = [start]
            for y, x in region:
                neighbors = {
                    (y + dy, x + dx) for dy, dx in _CLOCKWISE_OFFSETS
                } & foreground
                foreground -= neighbors
                region += neighbors
            ys, xs = zip(*region)
            area = _contour_area(set(region), start)
            if largest is None or area > largest[4]:
                largest = (
                    min(xs),
                    min(ys),
                    max(xs) - min(xs) + 1,
                    max(ys) - min(ys) + 1,
                    area,
                )
    return largest


def _contour_area(region: set, start: tuple) -> float:
    visited_edges, (y, x), backtrack, twice_area = set(), start, 0, 0
    while len(region) > 1:
        candidates = ((backtrack + turn) % 8 for turn in range(1, 9))
        direction = next(
            d
            for d in candidates
            if (y + _CLOCKWISE_OFFSETS[d][0], x + _CLOCKWISE_OFFSETS[d][1]) in region
        )
        if (y, x, direction) in visited_edges:
            break
        visited_edges.add((y, x, direction))
        dy, dx = _CLOCKWISE_OFFSETS[direction]
        twice_area += x * dy - y * dx
        y, x, backtrack = y + dy, x + dx, (direction + 4) % 8
    return abs(twice_area) / 2


def area_resize(crop: np.ndarray, width: int = 64, height: int = 64) -> np.ndarray:
    """Resize with area interpolation by upsampling each axis to a common multiple and averaging blocks."""
    h, w, _ = crop.shape
    rows = (
        crop.astype(np.int64)
        .repeat(height, axis=0)
        .reshape(height, h, w, 3)
        .sum(axis=1)
    )
    sums = rows.repeat(width, axis=1).reshape(height, width, w, 3).sum(axis=2)
    return ((2 * sums + w * h) // (2 * w * h)).astype(np.uint8)


@cache
def box_of(data: bytes | None) -> tuple | None:
    return None if decode(data) is None else find_largest_object(decode(data))


@cache
def normalized(data: bytes | None) -> np.ndarray | None:
    if box_of(data) is None:
        return None
    x, y, w, h, _ = box_of(data)
    return area_resize(decode(data)[y : y + h, x : x + w])


def build_model_layers(weight_rows: list[dict], model_uri: str) -> dict:
    units = sorted(
        (row for row in weight_rows if row["model_uri"] == model_uri),
        key=lambda row: row["unit_no"],
    )
    return {
        name: tuple(
            np.array([row[column] for row in units if row["layer_name"] == name])
            for column in ("weights", "bias")
        )
        for name in {row["layer_name"] for row in units}
    }


@cache
def registered_model(tables_dir: str, version: str) -> dict:
    registry = {
        (row["model_name"], row["model_version"]): row
        for row in read_table_rows(tables_dir, "model_versions")
    }
    return build_model_layers(
        read_table_rows(tables_dir, "model_weights"),
        registry["face_attributes", version]["model_uri"],
    )


def compute_hidden_activations(
    layers: dict, pixels: np.ndarray
) -> dict[str, np.ndarray]:
    def dense_relu(name: str, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(inputs @ layers[name][0].T + layers[name][1], 0)

    feature_maps = (pixels / 255 - [0.485, 0.456, 0.406]) / [0.229, 0.224, 0.225]
    for name in ("conv1", "conv2", "conv3"):
        size = len(feature_maps)
        windows = sliding_window_view(
            np.pad(feature_maps, ((1, 1), (1, 1), (0, 0))), (3, 3), axis=(0, 1)
        )
        feature_maps = dense_relu(name, windows.reshape(size, size, -1))
        if name != "conv1":
            feature_maps = feature_maps.reshape(size // 2, 2, size // 2, 2, -1).max(
                axis=(1, 3)
            )
    common = dense_relu("common", feature_maps.transpose(2, 0, 1).ravel())
    hair = dense_relu("cheveux", common)
    return {
        head: dense_relu(
            f"{head}_hidden", hair if head in ("taille", "couleur") else common
        )
        for head in HEADS
    }


def compute_logits(layers: dict, pixels: np.ndarray) -> np.ndarray:
    hidden = compute_hidden_activations(layers, pixels)
    return np.concatenate(
        [
            layers[f"{head}_out"][0] @ hidden[head] + layers[f"{head}_out"][1]
            for head in HEADS
        ]
    )


def decode_classes(values) -> list[int]:
    """Return the class index for each of the five heads, given eleven logits or eleven labels."""
    return [
        int(values[start] > 0 if stop == start + 1 else np.argmax(values[start:stop]))
        for start, stop in HEADS.values()
    ]


def to_published_values(logits) -> tuple[int, ...]:
    beard, moustache, glasses, length, color = decode_classes(logits)
    return beard, moustache, glasses, 2 - length, color


def head_loss(logits, target: int) -> float:
    logits = [0.0, *logits] if len(logits) == 1 else logits
    return (
        max(logits)
        - logits[target]
        + math.log(sum(math.exp(logit - max(logits)) for logit in logits))
    )


def multitask_loss(logits, targets: list[int]) -> float:
    return sum(
        head_loss(logits[start:stop], target)
        for (start, stop), target in zip(HEADS.values(), targets)
    )


def load_complete_targets(tables_dir: str) -> dict[str, list[int]]:
    rows = (list(row.values()) for row in read_table_rows(tables_dir, "label_sheet"))
    return {
        filename: decode_classes(labels)
        for filename, *labels in rows
        if set(labels) <= {0, 1}
    }


def load_prepared_pixels(tables_dir: str) -> dict[str, np.ndarray | None]:
    return {
        row["image_name"]: decode(row["file_bytes"])
        for row in read_table_rows(tables_dir, "prepared_images")
    }


def load_examples(tables_dir: str) -> dict[str, tuple[np.ndarray, list[int]]]:
    prepared = load_prepared_pixels(tables_dir)
    examples = {
        name: (prepared.get(f"{name}.png"), targets)
        for name, targets in load_complete_targets(tables_dir).items()
    }
    return {
        name: example
        for name, example in examples.items()
        if np.shape(example[0]) == (64, 64, 3)
    }


def has_drifted(tables_dir: str, current_rows: list[tuple]) -> bool:
    """Return whether a z-test detects drift in at least two of three flags, with a small label sheet as reference."""
    flags = (
        [row["barbe"], row["moustache"], row["lunette"]]
        for row in read_table_rows(tables_dir, "label_sheet")
    )
    n_drifted = 0
    for reference, current in zip(
        np.transpose([row for row in flags if None not in row]) != 0,
        np.transpose(current_rows),
    ):
        std_error = math.sqrt(
            np.var([*reference, *current]) * (1 / len(reference) + 1 / len(current))
        )
        n_drifted += (
            std_error > 0
            and math.erfc(
                abs(reference.mean() - current.mean()) / std_error / math.sqrt(2)
            )
            < 0.05
        )
    return n_drifted >= 2
