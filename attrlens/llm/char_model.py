"""A character-level language model of words, using interpolated 5-grams counted over a whole corpus.

Each letter is encoded as a 16-bit *symbol*, and any other character as the end-of-word symbol, 0. A *context* packs
the last four symbols of the current word into one integer, which is 0 between words.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from attrlens.llm import arrays, runs
from attrlens.llm.columns import sanitize_text

CONTEXT_SYMBOLS = 4
# N-grams are counted in a fixed-size hash table, so the model takes 16 MB regardless of corpus size.
TABLE_BITS = 22
# Pseudo-count given to the estimate from the next shorter context.
SMOOTHING = 8.0
# Text is read in large slices because each distinct word is processed once per slice. The distinct words are then
# expanded into n-grams in smaller chunks.
SLAB_BYTES, SPELLED_BYTES = 6 << 20, 1 << 17
# Lookup table of the bytes that can be part of a UTF-8 encoded letter.
IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])
_ALPHABET_SIZE = 1000
_SYMBOL_BITS = 16
_N_LETTERS = (1 << _SYMBOL_BITS) - 1
# The odd multipliers of SplitMix64.
_HASH_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


@dataclass(frozen=True, eq=False)
class CharModel:
    counts: np.ndarray

    def costs(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's negative log probability given its context. End-of-word symbols between words cost 0."""
        probs = np.full(len(symbols), 1 / _ALPHABET_SIZE)
        capped_counts = np.inf
        for buckets in _ngram_table_indices(contexts, symbols):
            context_counts, ngram_counts = map(self.counts.take, buckets)
            # An n-gram cannot be more frequent than its parts, so this cap removes most hash collision overcounting.
            capped_counts = np.minimum(
                np.minimum(ngram_counts, context_counts), capped_counts
            )
            probs = (capped_counts + SMOOTHING * probs) / (context_counts + SMOOTHING)
        return np.where(contexts | symbols, -np.log(probs), 0)


def fit(docs: DataFrame) -> CharModel:
    """Fit the model by counting the n-grams of every word, skipping words with the same letter three times in a row.

    Each task pre-aggregates into its own table, and only non-zero buckets are shuffled. Null texts are ignored,
    duplicate rows are counted each time, and an empty corpus gives a uniform distribution over letters.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << TABLE_BITS, np.int64)
        for batch in arrays.split_batches(batches, SLAB_BYTES):
            _accumulate_counts(table, batch["text"])
        yield pa.record_batch(
            {"cell": np.flatnonzero(table), "count": table[table > 0]}
        )

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_ngrams, "cell bigint, count bigint"
    )
    buckets, totals = partial_counts.groupBy("cell").sum("count").toArrow().columns
    counts = np.zeros(1 << TABLE_BITS, np.float32)
    counts[buckets.to_numpy()] = totals.to_numpy()
    return CharModel(counts)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Remove invisible format characters, apply NFKC normalization and convert to lowercase."""
    is_non_ascii = pc.invert(pc.string_is_ascii(texts))
    stripped = pc.replace_substring_regex(
        texts.filter(is_non_ascii), r"\p{Cf}", ""
    ).to_pylist()
    # Arrow's built-in normalization does not compose accents with their base letters.
    normalized = pa.array(
        [unicodedata.normalize("NFKC", text).lower() for text in stripped], texts.type
    )
    return pc.replace_with_mask(pc.ascii_lower(texts), is_non_ascii, normalized)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and their offsets."""
    code_points = np.frombuffer(
        arrays.to_utf8_buffer(texts)[0].tobytes().decode().encode("utf-32-le"), np.int32
    )
    return code_points, arrays.sizes_to_offsets(pc.utf8_length(texts).to_numpy())


def from_code_points(code_points: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from code points and offsets. Inverse of `to_code_points`."""
    data = np.frombuffer(
        code_points.astype(np.int32).tobytes().decode("utf-32-le").encode(), np.uint8
    )
    return arrays.from_utf8_buffer(
        data, np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))[offsets]
    )


def encode_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map code points to symbols, with 0 for non-letters. Combining marks count as letters."""
    table = np.bincount(code_points).astype(np.uint64)
    for code_point in np.flatnonzero(table).tolist():
        table[code_point] = (
            1 + code_point % _N_LETTERS
            if unicodedata.category(chr(code_point))[0] in "LM"
            else 0
        )
    return table[code_points]


def after(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Advance each context by one symbol, resetting it to 0 at the end of a word."""
    return (contexts << _SYMBOL_BITS | symbols) * (symbols > 0)


def extract_char_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the symbol, context and text index of every letter and every end of a word."""
    code_points, offsets = to_code_points(texts)
    symbols = np.insert(encode_symbols(code_points), offsets[1:], 0)
    contexts = np.zeros_like(symbols)
    for _ in range(CONTEXT_SYMBOLS):
        contexts[1:] = after(contexts, symbols)[:-1]
    positions = np.flatnonzero(contexts | symbols)
    return (
        symbols[positions],
        contexts[positions],
        arrays.parent_row_indices(offsets + np.arange(len(offsets)))[positions],
    )


def hash_pair(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit hash of each pair of integers. The high bits are the best mixed."""
    left = left * _HASH_MULTIPLIERS[0]
    return ((left ^ left >> 31) + right) * _HASH_MULTIPLIERS[1]


def _accumulate_counts(table: np.ndarray, texts: pa.Array) -> None:
    words, _ = runs.split(pc.ascii_lower(texts), IS_WORD_BYTE)
    vocabulary = normalize_texts(words.dictionary)
    word_counts = np.bincount(words.indices.to_numpy())
    for chunk, word_ids in runs.iter_string_chunks(vocabulary, SPELLED_BYTES):
        symbols, contexts, row_indices = extract_char_ngrams(chunk)
        word_counts[
            word_ids[
                row_indices[
                    (symbols > 0)
                    & (contexts & 0xFFFFFFFF == symbols << _SYMBOL_BITS | symbols)
                ]
            ]
        ] = 0
        weights = word_counts[word_ids][row_indices]
        for context_buckets, ngram_buckets in _ngram_table_indices(contexts, symbols):
            np.add.at(table, context_buckets, weights)
            np.add.at(table, ngram_buckets, weights)


def _ngram_table_indices(
    contexts: np.ndarray, symbols: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets of the context and of the context plus symbol, for each context length from 0 up.

    The two buckets are close together for CPU cache locality.
    """
    for length in range(CONTEXT_SYMBOLS + 1):
        context_buckets = (
            hash_pair(contexts & (1 << length * _SYMBOL_BITS) - 1, length)
            >> 64 - TABLE_BITS
        )
        yield context_buckets.view(np.int64), (
            context_buckets + symbols + 1 & (1 << TABLE_BITS) - 1
        ).view(np.int64)
