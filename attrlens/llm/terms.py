"""Hash words to 64-bit integers, ignoring case, punctuation, whitespace and Unicode normalization form."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from attrlens.llm import arrays

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pN\pM]"
# Scripts without spaces between words. Each character is treated as a word.
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_FIRST_THREE_BYTE_LEAD = 0xE0
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
# The odd multipliers of SplitMix64.
_HASH_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offsets into it. A word is a run of letters and digits."""
    data, offsets = arrays.to_utf8_buffer(_normalize_texts(texts))
    boundaries = np.flatnonzero(np.diff(_IS_WORD_BYTE[data], prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    sizes = ends - starts

    # A word of up to 16 bytes is determined by its size and its first and last eight bytes, which can be read in bulk.
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
    hashes = (
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) * _HASH_MULTIPLIERS[0]
    idx_over_8 = np.flatnonzero(sizes > 8)
    prefix_hashes = hashes[idx_over_8]
    hashes[idx_over_8] = (
        prefix_hashes ^ prefix_hashes >> 31 ^ uint64_view[ends[idx_over_8] - 8]
    ) * _HASH_MULTIPLIERS[1] + sizes[idx_over_8].astype(np.uint64)
    idx_over_16 = idx_over_8[sizes[idx_over_8] > 16]
    byte_view = memoryview(data)
    spans = zip(starts[idx_over_16].tolist(), ends[idx_over_16].tolist())
    hashes[idx_over_16] = np.array(
        [xxhash.xxh3_64_intdigest(byte_view[start:end]) for start, end in spans],
        np.uint64,
    )
    return hashes.view(np.int64), np.searchsorted(starts, offsets)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Apply NFKC normalization, lowercase, replace non-ASCII separators with spaces and append a trailing space."""
    texts = pc.replace_substring(
        pc.utf8_lower(pc.utf8_normalize(texts.cast(pa.string()), "NFKC")), "ß", "ss"
    )
    texts = pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR_PATTERN, " ")
    if arrays.to_utf8_buffer(texts)[0].max(initial=0) >= _FIRST_THREE_BYTE_LEAD:
        texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    return pc.binary_join_element_wise(texts, "", " ")
