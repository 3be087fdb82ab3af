"""Decode JPEG bytes to RGB pixels. Supports the 8-bit sequential and progressive Huffman modes of ITU-T T.81."""

import re
import struct
from dataclasses import dataclass
from itertools import batched, product

import numpy as np

from attrlens.kernels.bands import split_row_bands

SIGNATURE = b"\xff\xd8\xff"

# Marker codes.
_SEQUENTIAL, _PROGRESSIVE = (0xC0, 0xC1), 0xC2
_HUFFMAN = 0xC4
_END = 0xD9
_SCAN = 0xDA
_QUANTIZATION = 0xDB
_RESTART_INTERVAL = 0xDD
_ADOBE = 0xEE
# Lossless, hierarchical and arithmetic-coded frames.
_UNSUPPORTED_SOF_MARKERS = (0xC3, 0xC5, 0xC6, 0xC7, 0xC9, 0xCA, 0xCB, 0xCD, 0xCE, 0xCF)
# Huffman tables for the AC coefficients have this bit set in their ID.
_AC_TABLE = 0x10
_MARKER = re.compile(rb"\xff([^\x00\xd0-\xd7\xff])")
_RESTART = re.compile(rb"\xff[\xd0-\xd7]")
# Conversion matrix from zero-centred Y, Cb and Cr, with one row each for red, green and blue.
_YCC_TO_RGB = np.array(
    [[1, 0, 1.402], [1, -0.344136, -0.714136], [1, 1.772, 0]], np.float32
)


@dataclass
class _Component:
    """A colour component: its sampling factors, size in blocks, and per-block DCT coefficients in zigzag order."""

    across: int
    down: int
    table_no: int
    size: tuple[int, int] = (0, 0)
    blocks: np.ndarray | None = None


def decode(data: bytes) -> np.ndarray:
    """Decode a JPEG to a height x width x 3 uint8 array.

    Truncated or corrupt files raise an exception. Unsupported modes raise NotImplementedError.
    """
    quant_tables = {}
    huffman_tables = {}
    components = {}
    restart_interval = 0
    color_transform = None
    progressive = False
    size = None
    n_scans = 0
    position = 2
    while (marker_match := _MARKER.search(data, position)) and marker_match[1][
        0
    ] != _END:
        marker = marker_match[1][0]
        position = (
            marker_match.end() + struct.unpack_from(">H", data, marker_match.end())[0]
        )
        payload = data[marker_match.end() + 2 : position]
        if marker in (*_SEQUENTIAL, _PROGRESSIVE):
            progressive = marker == _PROGRESSIVE
            size, components = _parse_frame_header(payload, len(data))
        elif marker in _UNSUPPORTED_SOF_MARKERS:
            raise NotImplementedError("not a Huffman-coded cosine-transform JPEG")
        elif marker == _QUANTIZATION:
            while payload:
                table = np.frombuffer(
                    payload, ">u2" if payload[0] >> 4 else "u1", 64, 1
                )
                quant_tables[payload[0] & 15], payload = (
                    table.astype(np.float32),
                    payload[1 + table.nbytes :],
                )
        elif marker == _HUFFMAN:
            while payload:
                end = 17 + sum(payload[1:17])
                huffman_tables[payload[0]], payload = (
                    _build_huffman_table(payload[1:17], payload[17:end]),
                    payload[end:],
                )
        elif marker == _RESTART_INTERVAL:
            restart_interval = int.from_bytes(payload)
        elif marker == _ADOBE and payload.startswith(b"Adobe"):
            color_transform = payload[11]
        elif marker == _SCAN and (next_match := _MARKER.search(data, position)):
            _read_scan(
                payload,
                data[position : next_match.start()],
                components,
                huffman_tables,
                restart_interval,
                progressive,
            )
            position = next_match.start()
            n_scans = n_scans + 1
    if not marker_match or not n_scans:
        raise ValueError("incomplete JPEG")
    return _to_rgb(components, quant_tables, size, color_transform)


def _parse_frame_header(
    payload: bytes, file_bytes: int
) -> tuple[tuple[int, int], dict[int, _Component]]:
    precision, height, width, n_components = struct.unpack_from(">BHHB", payload)
    components = {
        component_id: _Component(factors >> 4, factors & 15, table_id)
        for component_id, factors, table_id in batched(payload[6:], 3)
    }
    sampling_factors = np.array(
        [(component.down, component.across) for component in components.values()]
    )
    if precision == 12:
        raise NotImplementedError("12-bit JPEG")
    # Each 64-pixel block takes at least one bit, so a header declaring more blocks than the file has bits is corrupt.
    if (
        precision != 8
        or n_components not in (1, 3, 4)
        or not 0 < height * width <= 64 * 8 * file_bytes
        or not sampling_factors.all()
    ):
        raise ValueError("invalid JPEG frame")
    size = np.array([height, width])
    max_factors = sampling_factors.max(axis=0)
    for component, factors in zip(components.values(), sampling_factors):
        component.size = tuple(-(-size * factors // (8 * max_factors)))
        component.blocks = np.zeros(
            (*(-(-size // (8 * max_factors)) * factors), 64), np.int16
        )
    return (height, width), components


def _build_huffman_table(counts: bytes, symbols: bytes) -> list[tuple[int, int]]:
    """Build a lookup table that maps the next 16 bits to a code length and symbol."""
    lengths = [
        length for length, count in enumerate(counts, start=1) for _ in range(count)
    ]
    table = []
    for length, symbol in zip(lengths, symbols, strict=True):
        table += [(length, symbol)] * (1 << (16 - length))
    return table


def _read_scan(
    header: bytes,
    scan_data: bytes,
    components: dict,
    huffman_tables: dict,
    restart_interval: int,
    progressive: bool,
) -> None:
    """Decode one scan, updating the components' coefficient blocks in place."""
    scan_components = [
        (components[component_id], selector)
        for component_id, selector in batched(header[1:-3], 2)
    ]
    spectral_start, spectral_end, approximation_bits = (
        header[-3:] if progressive else (0, 63, 0)
    )
    is_refinement = approximation_bits >> 4
    shift = approximation_bits & 15
    first_component = scan_components[0][0]
    if len(scan_components) == 1:
        mcu_grid = first_component.size
        sampling_factors = [(1, 1)]
    else:
        mcu_grid = (
            first_component.blocks.shape[0] // first_component.down,
            first_component.blocks.shape[1] // first_component.across,
        )
        sampling_factors = [
            (component.down, component.across) for component, _ in scan_components
        ]
    segments = _RESTART.split(scan_data)
    restart_interval = restart_interval or mcu_grid[0] * mcu_grid[1]
    for mcu_index, (row, column) in enumerate(np.ndindex(*mcu_grid)):
        if mcu_index % restart_interval == 0:
            reader = _CoefficientReader(segments[mcu_index // restart_interval])
            dc_predictors = [0] * len(scan_components)
        for component_index, (component, selector) in enumerate(scan_components):
            v_factor, h_factor = sampling_factors[component_index]
            for y, x in product(range(v_factor), range(h_factor)):
                block = memoryview(
                    component.blocks[row * v_factor + y, column * h_factor + x]
                )
                if spectral_start == 0 and is_refinement:
                    block[0] |= reader.bits(1) << shift
                elif spectral_start == 0:
                    dc_predictors[component_index] += reader.signed(
                        reader.symbol(huffman_tables[selector >> 4])
                    )
                    block[0] = dc_predictors[component_index] << shift
                if spectral_end:
                    decode_ac = (
                        reader.refine_band if is_refinement else reader.read_band
                    )
                    decode_ac(
                        block,
                        huffman_tables[_AC_TABLE | (selector & 15)],
                        max(spectral_start, 1),
                        spectral_end,
                        shift,
                    )


class _CoefficientReader:
    """Reads coefficients from the entropy-coded segment between two restart markers."""

    def __init__(self, segment: bytes):
        self.data = segment.replace(b"\xff\x00", b"\xff") + b"\xff\xff"
        self.position = 0
        self.empty_bands = 0

    def _peek(self) -> int:
        data, byte_offset = self.data, self.position >> 3
        window = (
            (data[byte_offset] << 16)
            | (data[byte_offset + 1] << 8)
            | data[byte_offset + 2]
        )
        return (window >> (8 - self.position % 8)) & 0xFFFF

    def bits(self, count: int) -> int:
        value = self._peek() >> (16 - count) if count else 0
        self.position += count
        return value

    def signed(self, count: int) -> int:
        value = self.bits(count)
        return value if 2 * value >= (1 << count) else value + 1 - (1 << count)

    def symbol(self, table: list) -> int:
        length, symbol = table[self._peek()]
        self.position += length
        return symbol

    def read_band(
        self, block: memoryview, table: list, at: int, spectral_end: int, shift: int
    ) -> None:
        """Decode the AC coefficients from index `at` to `spectral_end` in a sequential or first progressive scan."""
        while at <= spectral_end and not self.empty_bands:
            zero_run, size = divmod(self.symbol(table), 16)
            if size:
                block[at + zero_run] = self.signed(size) << shift
            elif zero_run < 15:
                self.empty_bands = (1 << zero_run) + self.bits(zero_run)
            at += zero_run + 1
        self.empty_bands = max(self.empty_bands - 1, 0)

    def refine_band(
        self, block: memoryview, table: list, at: int, spectral_end: int, shift: int
    ) -> None:
        """Refine the AC coefficients by one bit: correct nonzero ones, and set newly nonzero ones to +/-(1 << shift)."""
        step = 1 << shift
        while at <= spectral_end:
            zero_run, size = (
                (64, 0) if self.empty_bands else divmod(self.symbol(table), 16)
            )
            value = self.signed(size) * step
            if not size and zero_run < 15:
                zero_run, self.empty_bands = 64, (1 << zero_run) + self.bits(zero_run)
            while at <= spectral_end and zero_run >= 0:
                if block[at]:
                    block[at] += self.bits(1) * (step if block[at] > 0 else -step)
                else:
                    block[at] = 0 if zero_run else value
                    zero_run -= 1
                at += 1
        self.empty_bands = max(self.empty_bands - 1, 0)


def _to_rgb(
    components: dict,
    quant_tables: dict,
    size: tuple[int, int],
    color_transform: int | None,
) -> np.ndarray:
    """Dequantize, apply the inverse DCT, upsample subsampled planes, and convert greyscale, YCbCr or CMYK to RGB."""
    dct_matrix = np.cos(np.outer(np.arange(8), np.arange(1, 16, 2)) * np.pi / 16) / 2
    dct_matrix[0] /= np.sqrt(2)
    zigzag = sorted(
        np.ndindex(8, 8), key=lambda at: (sum(at), at[0] if sum(at) % 2 else at[1])
    )
    basis = np.array(
        [np.outer(dct_matrix[y], dct_matrix[x]).ravel() for y, x in zigzag], np.float32
    )
    max_v_factor = max(component.down for component in components.values())
    max_h_factor = max(component.across for component in components.values())
    if color_transform is None:
        color_transform = len(components) == 3 and bytes(components) != b"RGB"

    def reconstruct_plane(component: _Component, band: slice) -> np.ndarray:
        rows = np.arange(band.start, band.stop) * component.down // max_v_factor
        columns = np.arange(size[1]) * component.across // max_h_factor
        blocks = component.blocks[rows[0] // 8 : rows[-1] // 8 + 1]
        tiles = (blocks.astype(np.float32) * quant_tables[component.table_no]) @ basis
        samples = (
            tiles.reshape(len(blocks), -1, 8, 8)
            .swapaxes(1, 2)
            .reshape(len(blocks) * 8, -1)
        )
        return samples[np.ix_(rows - rows[0] // 8 * 8, columns)]

    pixels = np.empty((*size, 3), np.uint8)
    is_ycc = len(components) > 1 and color_transform
    for band in split_row_bands(*size):
        planes = [
            reconstruct_plane(component, band) for component in components.values()
        ]
        samples = np.stack(planes * 3 if len(planes) == 1 else planes, axis=2).clip(
            -128, 127
        )
        colors = (
            (samples[:, :, :3] @ _YCC_TO_RGB.T if is_ycc else samples[:, :, :3]) + 128
        ).clip(0, 255)
        if len(planes) == 4:
            colors = (
                (255 - colors if is_ycc else colors) * (samples[:, :, 3:] + 128) / 255
            )
        pixels[band] = np.rint(colors)
    return pixels
