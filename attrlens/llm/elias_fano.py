"""Elias-Fano encoding of sorted integers with random access (Elias, 1974; Vigna, 2013).

Each value takes about 2 + log2(max / count) bits and is split in two. The low bits are bit-packed contiguously. The
high part h of the i-th value sets bit h + i of a second bit vector, so finding the i-th set bit (*select*) recovers h.
The position of every 256th set bit is sampled, and select scans forward from the preceding sample.
"""

from dataclasses import dataclass

import numpy as np

_SAMPLE_STEP = 256
_WORD = np.dtype("<u8")
_ONE = np.uint64(1)


@dataclass(frozen=True, eq=False)
class EliasFano:
    size: int
    low_width: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of unsigned integers. Duplicates are allowed."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("The values must not fall")
        low_width = max(
            (int(values.max(initial=0)) // max(len(values), 1)).bit_length() - 1, 0
        )
        value_bytes = values.astype(_WORD).view(np.uint8).reshape(-1, 8)
        low_bits = np.unpackbits(
            value_bytes, axis=1, count=low_width, bitorder="little"
        )
        positions = (values >> low_width) + np.arange(len(values), dtype=np.uint64)
        high_bits = np.zeros(int(positions.max(initial=0)) + 1, bool)
        high_bits[positions] = True
        return cls(
            len(values),
            low_width,
            _pack_words(low_bits.ravel()),
            _pack_words(high_bits),
            positions[::_SAMPLE_STEP],
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        words = np.frombuffer(data, _WORD)
        size, low_width, n_lows, n_highs = words[:4].tolist()
        return cls(size, low_width, *np.split(words[4:], [n_lows, n_lows + n_highs]))

    def to_bytes(self) -> bytes:
        """Serialise as little-endian 64-bit words: size, low width, both vector lengths, both vectors, samples."""
        header = np.array(
            [self.size, self.low_width, len(self.lows), len(self.highs)], _WORD
        )
        return np.concatenate(
            [header, self.lows, self.highs, self.samples], dtype=_WORD
        ).tobytes()

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at `indices` without decoding the rest of the sequence."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.size)).any():
            raise IndexError(f"There are {self.size} values")
        word, shift = np.divmod(indices.astype(np.uint64) * self.low_width, 64)
        low_parts = (
            self.lows[word] >> shift | self.lows[word + 1] << 1 << 63 - shift
        ) & (1 << self.low_width) - 1
        return (
            self._set_bit_places(indices) - indices.astype(np.uint64)
        ) << self.low_width | low_parts

    def _set_bit_places(self, indices: np.ndarray) -> np.ndarray:
        word, shift = np.divmod(self.samples[indices // _SAMPLE_STEP], 64)
        bits = self.highs[word] >> shift << shift
        to_skip = indices % _SAMPLE_STEP
        active = np.arange(len(indices))
        while len(active := active[to_skip[active] >= np.bitwise_count(bits[active])]):
            to_skip[active] -= np.bitwise_count(bits[active])
            word[active] += 1
            bits[active] = self.highs[word[active]]

        bit_offset = np.zeros(len(indices), np.uint64)
        for half_width in (32, 16, 8, 4, 2, 1):
            lower_popcount = np.bitwise_count(
                bits >> bit_offset & (_ONE << half_width) - 1
            )
            in_upper_half = to_skip >= lower_popcount
            to_skip[in_upper_half] -= lower_popcount[in_upper_half]
            bit_offset[in_upper_half] += half_width
        return word * 64 + bit_offset


def _pack_words(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, with trailing padding so that any field can be read from two adjacent words."""
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, 16 - len(packed) % 8)).view(_WORD)
