"""Image processing operators for a `file_bytes` column.

Each operator decodes an image once and runs all its steps in a single pass, in the task that reads the bytes. A bad
file affects only its own row. `pixels` columns hold RGB bytes in row-major order, starting from the top.
"""

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from attrlens.kernels import network, pixels, png
from attrlens.kernels.network import SIDE
from attrlens.shipping import ensure_package_shipped

# Keep output batches small: they are copied several times during serialization, and the worker retains that memory.
_FLUSH_BYTES = 1 << 20
# Maximum size of a single column value.
_MAX_VALUE_BYTES = (1 << 31) - (1 << 25)
_FLOAT_LIST_TYPE = pa.list_(pa.float32())


def map_images(
    files: DataFrame,
    image_fn: Callable[[np.ndarray], tuple | None],
    **output_types: pa.DataType,
) -> DataFrame:
    """Replace `file_bytes` with `readable`, `problem` and the output columns that `image_fn` computes from the pixels.

    The output columns are null if `image_fn` returns None or the file is unreadable, in which case `problem` gives the reason.
    """
    schema = pa.schema({"readable": pa.bool_(), "problem": pa.string(), **output_types})
    null_values = (None,) * len(output_types)

    def process_file(data: bytes | None) -> tuple:
        if isinstance(image := pixels.read(data), str):
            return False, image, *null_values
        try:
            values = image_fn(image) or null_values
            if _total_bytes(values) <= _MAX_VALUE_BYTES:
                return True, None, *values
        except MemoryError:
            pass
        return False, pixels.OUT_OF_MEMORY, *null_values

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns("file_bytes")
            rows = []
            n_bytes = 0
            for end, data in enumerate(batch["file_bytes"], start=1):
                rows.append(process_file(data.as_py()))
                n_bytes += _total_bytes(rows[-1])
                if n_bytes >= _FLUSH_BYTES or end == len(batch):
                    columns = passthrough[end - len(rows) : end].columns + list(
                        map(pa.array, zip(*rows), schema.types)
                    )
                    yield pa.RecordBatch.from_arrays(
                        columns, passthrough.schema.names + schema.names
                    )
                    rows, n_bytes = [], 0

    return ensure_package_shipped(files).mapInArrow(
        process_batches,
        StructType([*files.drop("file_bytes").schema, *from_arrow_schema(schema)]),
    )


def decode(files: DataFrame) -> DataFrame:
    """Decode each image and add `height`, `width`, `pixels` and `pixels_md5`."""

    def extract_pixels(image: np.ndarray) -> tuple:
        return *image.shape[:2], image.tobytes(), _digest(image)

    output_types = {
        "height": pa.int32(),
        "width": pa.int32(),
        "pixels": pa.binary(),
        "pixels_md5": pa.string(),
    }
    return map_images(files, extract_pixels, **output_types)


def detect_foreground_boxes(
    files: DataFrame, threshold: int = pixels.FOREGROUND_THRESHOLD
) -> DataFrame:
    """Return readable images with the `x`, `y`, `w`, `h` and `area` of their largest object, or nulls for blank images."""
    box_types = {**dict.fromkeys("xywh", pa.int32()), "area": pa.float64()}
    return _filter_readable(
        map_images(
            files,
            lambda image: pixels.find_largest_object(image, threshold),
            **box_types,
        )
    )


def normalize(files: DataFrame, width: int = SIDE, height: int = SIDE) -> DataFrame:
    """Crop images to their largest object and resize, adding `pixels`, its MD5 and channel means. Drop blank or unreadable images."""

    def normalize_image(image: np.ndarray) -> tuple | None:
        if not (box := pixels.find_largest_object(image)):
            return None
        resized = pixels.crop_and_resize(image, box, width, height)
        return (
            resized.tobytes(),
            _digest(resized),
            *(resized[:, :, channel].mean() for channel in range(3)),
        )

    mean_types = dict.fromkeys(("mean_red", "mean_green", "mean_blue"), pa.float64())
    normalized = map_images(
        files, normalize_image, pixels=pa.binary(), pixels_md5=pa.string(), **mean_types
    )
    return _filter_readable(normalized).where(col("pixels").isNotNull())


def prepare_images(
    files: DataFrame, width: int = SIDE, height: int = SIDE, keep_blank: bool = False
) -> DataFrame:
    """Crop and resize like `normalize`, but keep every row and encode the result as PNG in `file_bytes` for storage.

    Blank images get null bytes, or are encoded at their original size if `keep_blank` is set.
    """

    def crop_and_encode(image: np.ndarray) -> tuple | None:
        if box := pixels.find_largest_object(image):
            image = pixels.crop_and_resize(image, box, width, height)
        return (
            (bool(box), *image.shape[:2], _digest(image), png.encode(image))
            if box or keep_blank
            else None
        )

    size_types = dict.fromkeys(("height", "width"), pa.int32())
    return map_images(
        files,
        crop_and_encode,
        cropped=pa.bool_(),
        **size_types,
        pixels_md5=pa.string(),
        file_bytes=pa.binary(),
    )


def with_training_pixels(files: DataFrame) -> DataFrame:
    """Add `pixels`, which is null unless the image is readable and matches the network's input size."""
    decoded = map_images(
        files,
        lambda image: (image.tobytes(),) if has_input_size(image) else None,
        pixels=pa.binary(),
    )
    return decoded.drop("readable", "problem")


def build_input_tensors(files: DataFrame) -> DataFrame:
    """Convert readable images to standardised input tensors, with each tensor's norm and middle row as a summary."""

    def build_tensor(image: np.ndarray) -> tuple:
        tensor_float64 = network.standardize(
            pixels.resize_bilinear(image, SIDE, SIDE), np.float64
        )
        tensor = tensor_float64.astype(np.float32)
        return (
            not has_input_size(image),
            np.linalg.norm(tensor_float64),
            tensor[:, SIDE // 2].ravel(),
            tensor.ravel(),
        )

    output_types = {
        "resized": pa.bool_(),
        "tensor_norm": pa.float64(),
        "middle_row": _FLOAT_LIST_TYPE,
        "tensor": _FLOAT_LIST_TYPE,
    }
    return _filter_readable(map_images(files, build_tensor, **output_types))


def has_input_size(image: np.ndarray) -> bool:
    """Return whether the image matches the network's input size."""
    return image.shape[:2] == (SIDE, SIDE)


def _total_bytes(values: tuple) -> int:
    return sum(
        memoryview(value).nbytes
        for value in values
        if isinstance(value, bytes | np.ndarray)
    )


def _digest(image: np.ndarray) -> str:
    return hashlib.md5(image, usedforsecurity=False).hexdigest()


def _filter_readable(images: DataFrame) -> DataFrame:
    return images.where("readable").drop("readable", "problem")
