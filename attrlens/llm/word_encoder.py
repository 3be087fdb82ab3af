"""Encode text with a `tokenizers` model, caching token ids per word when the model allows it."""

import re
from itertools import batched
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from attrlens.llm import arrays

MAX_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 1024
_PLAIN_WORD_PATTERN = "^[a-z]+$"
_PROBE_TEXT = "It's a\ttest,\r\n\nof 12  words\x0bAND\x0cmore é "


class WordEncoder:
    """Produces the same token ids as `tokenizers`, without added special tokens, truncation or padding.

    If the model splits on whitespace and discards it, a text's encoding is the concatenation of its words' encodings.
    Token ids are then cached per word, up to `memory_bytes`. Any other model encodes whole texts.
    """

    def __init__(self, definition: str, memory_bytes: int = MAX_CACHE_BYTES):
        self.tokenizer = Tokenizer.from_str(definition)
        self.memory_bytes = memory_bytes
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = pa.array([], pa.string())
        self.word_ids = pa.array([], pa.list_(pa.int32()))
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        per_word_ids = [
            token_id for word in _PROBE_TEXT.split() for token_id in self._ids(word)
        ]
        self.by_words = self._ids(_PROBE_TEXT) == per_word_ids and all(
            token.split() == [token] for token in added_tokens
        )
        # Normalization and pre-tokenization cost more than the merges, and are often no-ops for lowercase words.
        is_preprocessing_noop = self._merged(ascii_lowercase) == self._ids(
            ascii_lowercase
        )
        self.skips_splitting = is_preprocessing_noop and not any(
            re.match(_PLAIN_WORD_PATTERN, token.lower()) for token in added_tokens
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts, and each text's offsets into them."""
        if not self.by_words:
            return arrays.flatten_lists(
                pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))
            )
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids, offsets = arrays.flatten_lists(
            self._remembered(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return ids, offsets[words.offsets.to_numpy()]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _merged(self, word: str) -> list[int]:
        return [token.id for token in self.tokenizer.model.tokenize(word)]

    def _remembered(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding and caching any misses.

        A full cache evicts its newer half, since the older half holds the most frequent words.
        """
        while self.words.nbytes + self.word_ids.nbytes > self.memory_bytes:
            n_retained = len(self.words) // 2
            self.words, self.word_ids = (
                self.words[:n_retained],
                self.word_ids[:n_retained],
            )
        # Look up the cached words in the input, rather than the reverse, to build the hash table on the smaller side.
        input_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        is_plain = (
            pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & self.skips_splitting
        )
        is_miss = cache_indices < 0
        for mask, encode in (
            (is_miss & is_plain, self._merge_words),
            (is_miss & ~is_plain, self._encode_words),
        ):
            new_words = words.filter(mask)
            word_strings = new_words.to_numpy(zero_copy_only=False)
            cache_indices[mask] = len(self.words) + np.arange(len(new_words))
            self.words = pa.concat_arrays([self.words, new_words])
            self.word_ids = pa.concat_arrays(
                [self.word_ids, *map(encode, batched(word_strings, _WORDS_PER_CALL))]
            )
        return self.word_ids.take(cache_indices)

    def _merge_words(self, words: tuple[str, ...]) -> pa.ListArray:
        return pa.array(list(map(self._merged, words)), pa.list_(pa.int32()))

    def _encode_words(self, words: tuple[str, ...]) -> pa.ListArray:
        """Encode a batch of words in one tokenizer call, mapping tokens back to words by their start offsets."""
        encoding = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        word_starts = arrays.sizes_to_offsets([len(word) + 1 for word in words])
        offsets = np.searchsorted([start for start, _ in encoding.offsets], word_starts)
        return arrays.unflatten_lists(np.array(encoding.ids, np.int32), offsets)
