"""Surface-level text features, transformed to be approximately normally distributed within a class of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from attrlens.llm import arrays
from attrlens.llm.terms import hash_words

FEATURES = (
    "log_words",
    "log_word_size",
    "log_line_words",
    "capitals",
    "digits",
    "stops",
    "exclamations",
    "symbols",
    "commonest_word",
    "doubled_words",
    "repeated_triples",
    "repeated_lines",
)
_LETTER, _CAPITAL, _DIGIT, _STOP, _EXCLAMATION, _SYMBOL, _OTHER = _KINDS = range(7)
_CHARACTER_CLASSES = {
    _LETTER: b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0xC0, 0x100)),
    _CAPITAL: b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    _DIGIT: b"0123456789",
    _STOP: b".,;:",
    _EXCLAMATION: b"!?",
    _SYMBOL: b"#$%&*+/<=>@[\\]^_`{|}~",
}
_BYTE_TO_CLASS = np.array(
    [
        next((k for k, chars in _CHARACTER_CLASSES.items() if byte in chars), _OTHER)
        for byte in range(256)
    ]
)
# Additive smoothing: count a few extra plain words per text so that very short texts do not get extreme ratios.
_PRIOR_WORDS, _PRIOR_WORD_SIZE = 10, 5


def extract_surface_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text: log-transformed sizes and square roots of ratios. All values are finite."""
    data, offsets = arrays.to_utf8_buffer(texts)
    bin_indices = (
        np.repeat(np.arange(len(texts)) * len(_KINDS), np.diff(offsets))
        + _BYTE_TO_CLASS[data]
    )
    class_counts = np.bincount(bin_indices, minlength=len(texts) * len(_KINDS)).reshape(
        -1, len(_KINDS)
    )
    n_alphanumeric = (
        class_counts[:, [_LETTER, _CAPITAL, _DIGIT]].sum(axis=1)
        + _PRIOR_WORDS * _PRIOR_WORD_SIZE
    )
    n_characters = (
        class_counts[:, :_OTHER].sum(axis=1) + _PRIOR_WORDS * _PRIOR_WORD_SIZE
    )

    word_hashes, word_offsets = hash_words(texts)
    n_words = np.diff(word_offsets) + _PRIOR_WORDS
    word_rows = arrays.parent_row_indices(word_offsets)
    is_doubled = (word_hashes[1:] == word_hashes[:-1]) & (
        word_rows[1:] == word_rows[:-1]
    )
    n_doubled = np.bincount(word_rows[1:][is_doubled], minlength=len(texts))
    is_same_text = word_rows[2:] == word_rows[:-2]
    trigram_hashes = (
        word_hashes[:-2] * 1_000_003 + word_hashes[1:-1]
    ) * 1_000_003 + word_hashes[2:]
    _, top_word_count = _count_repeats(word_rows, word_hashes >> 32, len(texts))
    n_repeated_trigrams, _ = _count_repeats(
        word_rows[2:][is_same_text], trigram_hashes[is_same_text] >> 32, len(texts)
    )

    lines = pc.split_pattern(texts, "\n")
    is_non_blank = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    line_rows = pc.list_parent_indices(lines).filter(is_non_blank).to_numpy()
    line_codes = (
        lines.flatten()
        .filter(is_non_blank)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    n_lines = np.bincount(line_rows, minlength=len(texts)) + 1
    n_repeated_lines, _ = _count_repeats(line_rows, line_codes, len(texts))

    sizes = [n_words, n_alphanumeric / n_words, n_words / n_lines]
    ratios = [
        class_counts[:, char_class] / n_characters
        for char_class in (_CAPITAL, _DIGIT, _STOP, _EXCLAMATION, _SYMBOL)
    ]
    ratios += [
        top_word_count / n_words,
        n_doubled / n_words,
        n_repeated_trigrams / n_words,
        n_repeated_lines / n_lines,
    ]
    return np.vstack([np.log(sizes), np.sqrt(ratios)]).T


def _count_repeats(
    row_indices: np.ndarray, values: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per row, the number of 32-bit values that duplicate an earlier one and the count of the most frequent value."""
    keys, counts = np.unique(
        row_indices << 32 | values & 0xFFFFFFFF, return_counts=True
    )
    max_counts = np.zeros(n_rows, np.int64)
    np.maximum.at(max_counts, keys >> 32, counts)
    return np.bincount(keys >> 32, counts - 1, n_rows), max_counts
