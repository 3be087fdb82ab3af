"""Exact token counting with a fast path that skips merges for pre-tokens known to encode as a single token."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from attrlens.llm import arrays
from attrlens.llm.columns import select_id_and_text
from attrlens.llm.pieces import PieceModel


def find_whole_tokens(model: PieceModel) -> list[str]:
    """Return the vocabulary strings that encode as a single token, verified by running the merges on each one.

    Vocabulary membership is not sufficient: an earlier merge can consume characters needed to build the piece.
    """
    vocab_strings = [spelling for spelling in model.spellings if spelling]
    return [
        string
        for string, token_ids in zip(vocab_strings, model.merge(vocab_strings))
        if len(token_ids) == 1
    ]


def count_tokens(docs_df: DataFrame, model: PieceModel) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `n_whole` (tokens counted by the fast path) in one pass with no shuffle.

    Texts are split at boundaries that no piece can span. A pre-token returned by `find_whole_tokens` counts as one
    token, and the rest are deduplicated before merging. Counts match the SentencePiece library, excluding BOS and EOS.

    Each input row produces one output row, including duplicates and null ids. A null or empty text has zero bytes and
    zero tokens, texts are never truncated, and other columns are ignored. An empty table returns no rows.
    """
    whole_tokens = pa.array(find_whole_tokens(model), pa.large_string())

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            pre_tokens, offsets = model.pre_tokens(model.normalized(batch["text"]))
            is_whole = pc.is_in(pre_tokens, whole_tokens).to_numpy(zero_copy_only=False)
            to_merge = pre_tokens.filter(~is_whole).dictionary_encode()
            merged_counts = pa.array(
                map(len, model.merge(to_merge.dictionary.to_pylist())), pa.int64()
            )
            token_counts = is_whole.astype("int64")
            token_counts[~is_whole] = merged_counts.take(to_merge.indices).to_numpy()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": arrays.row_sums(token_counts, offsets),
                    "n_whole": arrays.row_sums(is_whole, offsets),
                }
            )

    return select_id_and_text(docs_df).mapInArrow(
        count_batch_tokens,
        "doc_id bigint, n_bytes bigint, n_tokens bigint, n_whole bigint",
    )
