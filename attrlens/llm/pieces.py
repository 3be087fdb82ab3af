"""SentencePiece BPE model wrapper with the vocabulary metadata needed to encode a text in chunks."""

import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from attrlens.llm import arrays

SPACE_MARK = "▁"
# Appending these bytes to a serialised model sets `normalizer_spec.add_dummy_prefix` to false.
_NO_LEADING_SPACE = b"\x1a\x02\x18\x00"
# Input that normalisers typically change: repeated spaces, a tab, a ligature, a full-width letter, a combining accent.
_PROBE_TEXT = " Aa  b\tﬁ Ａé "
_ESCAPED_BYTES = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True, eq=False)
class PieceModel:
    """A SentencePiece BPE model and its vocabulary lookup tables.

    `spellings` holds the text of each token id, with plain spaces; it is empty for byte and control tokens.

    `joins[256 * a + b]` is true if byte b can follow byte a within a piece. No merge crosses a position where it
    is false, so the segments between such positions (*pre-tokens*) can be encoded independently.
    """

    serialized: bytes
    spellings: list[str]
    decoded: list[bytes]
    scores: np.ndarray
    joins: np.ndarray

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a lossless model: it must have byte fallback and apply no normalisation beyond a leading space."""
        serialized = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=serialized)
        ids = range(processor.vocab_size())
        if (
            processor.normalize(_PROBE_TEXT)
            != f" {_PROBE_TEXT}".replace(" ", SPACE_MARK)
            or sum(map(processor.is_byte, ids)) != 256
        ):
            raise ValueError(f"{path} normalises its input or has no byte fallback")

        token_texts = [""] * len(ids)
        token_bytes = [b""] * len(ids)
        for token_id, piece in enumerate(processor.id_to_piece(list(ids))):
            if processor.is_byte(token_id):
                token_bytes[token_id] = bytes([int(piece[1:-1], 16)])
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                token_bytes[token_id] = processor.decode([token_id]).encode()
            else:
                token_texts[token_id] = piece.replace(SPACE_MARK, " ")
                token_bytes[token_id] = token_texts[token_id].encode()

        can_merge = np.zeros((256, 256), bool)
        can_merge[:, 0x80:0xC0] = True
        data, offsets = arrays.to_utf8_buffer(pa.array(token_texts))
        same_piece = np.diff(arrays.parent_row_indices(offsets)) == 0
        can_merge[data[:-1][same_piece], data[1:][same_piece]] = True
        return cls(
            serialized,
            token_texts,
            token_bytes,
            np.array([processor.get_score(i) for i in ids]),
            can_merge.ravel(),
        )

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialized + _NO_LEADING_SPACE)

    @staticmethod
    def normalized(texts: pa.Array) -> pa.Array:
        """Normalise full texts for BPE merging. The encoding methods expect these texts or substrings of them."""
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        return pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token boundaries over all byte offsets, including both ends."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joins[data[:-1].astype(np.uint16) << 8 | data[1:]]
        return is_boundary

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of pre-tokens and each text's offsets into it."""
        data, offsets = arrays.to_utf8_buffer(texts)
        is_boundary = self.cuts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return arrays.from_utf8_buffer(data, boundaries), np.searchsorted(
            boundaries, offsets
        )

    def merge(self, texts: list[str]) -> list[list[int]]:
        """Apply the model's BPE merges to each text and return the token ids."""
        return self._library.encode(texts, num_threads=1) if texts else []

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the same token ids as `merge`, encoding each distinct pre-token only once."""
        pre_tokens, offsets = self.pre_tokens(texts)
        dict_array = pre_tokens.dictionary_encode()
        pre_token_ids = pa.array(
            self.merge(dict_array.dictionary.to_pylist()), pa.list_(pa.int32())
        )
        ids, id_offsets = arrays.flatten_lists(pre_token_ids.take(dict_array.indices))
        return arrays.unflatten_lists(ids, id_offsets[offsets])

    @cached_property
    def _decoding_table(self) -> pa.Array:
        """Bytes for each token id, followed by a start-of-text variant of each with the leading space removed."""
        first_token_bytes = [
            text.removeprefix(" ").encode() if text else raw
            for text, raw in zip(self.spellings, self.decoded)
        ]
        return pa.array(self.decoded + first_token_bytes, pa.large_binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode token ids into full texts. Control ids and nulls are skipped; invalid UTF-8 bytes become U+FFFD."""
        is_valid = id_lists.flatten().is_valid().to_numpy(zero_copy_only=False)
        ids = id_lists.flatten().fill_null(0).to_numpy()
        offsets = arrays.sizes_to_offsets(id_lists.value_lengths().to_numpy())
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.decoded):
            raise ValueError(f"Ids must lie between 0 and {len(self.decoded) - 1}")
        has_bytes = (
            is_valid
            & pc.binary_length(self._decoding_table).to_numpy().astype(bool)[ids]
        )
        ids = ids[has_bytes]
        offsets = offsets - np.searchsorted(np.flatnonzero(~has_bytes), offsets)
        ids[offsets[:-1][np.diff(offsets) > 0]] += len(self.decoded)
        data, byte_offsets = arrays.to_utf8_buffer(self._decoding_table.take(ids))
        texts = arrays.from_utf8_buffer(data, byte_offsets[offsets], pa.large_binary())
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [_ESCAPED_BYTES.sub("�", text) for text in escaped], pa.string()
            )
