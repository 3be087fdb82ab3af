"""Latent semantic analysis of TF-IDF passages using distributed randomised SVD (Halko, Martinsson and Tropp, 2011)."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from attrlens.llm import arrays, runs
from attrlens.llm.terms import hash_words
from attrlens.session import LARGE_ROW_PARQUET_OPTIONS, stage_as_parquet

PASSAGE_WORDS = 32
RANK = 128
# The vocabulary holds this many of the most frequent corpus words, in addition to every query word.
CONTEXT_TERMS = 8192
# Minimum weight of a query passage during fitting, relative to a corpus passage.
_MIN_QUERY_WEIGHT = 20
# Words are counted in hash buckets, so any vocabulary size needs only one pass and bounded memory.
_TABLE_BITS = 22
_OVERSAMPLING, _POWER_STEPS = 16, 1
_PASSAGES_PER_PACK = 8192
_TERMS_PER_BLOCK = 128
_ROWS_IN_CACHE = 256
_ROWS_PER_SUM = 8
# Each task emits a fixed-size partial product, so the task count scales with cores rather than input size.
_TASKS_PER_CORE = 2
_PACK_SCHEMA = "n_passages bigint, words binary, places binary"
_PACK_WRITE_OPTIONS = LARGE_ROW_PARQUET_OPTIONS | {
    "parquet.block.size": 16 << 20,
    "parquet.enable.dictionary": "false",
}
_PAD_WORD = 0


@dataclass(frozen=True, eq=False)
class LatentSpace:
    """A fitted latent semantic space.

    `vectors` has one row per term: its singular vector entries scaled by its `idf`. Both arrays end with an extra
    zero entry for out-of-vocabulary words.
    """

    terms: pa.Array
    idf: np.ndarray
    vectors: np.ndarray

    def numbers(self, words: np.ndarray) -> np.ndarray:
        return _term_indices(self.terms, words)

    def project(self, passages: np.ndarray) -> np.ndarray:
        """Project each row of term indices to a latent vector. Concatenating passages sums their vectors."""
        return _sum_rows(self.vectors, passages)


def build_corpus_passages(texts: DataFrame) -> DataFrame:
    """Split texts into passages and stage them in packs, so that counting and fitting needn't tokenise again."""

    def split_into_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            yield from _pack_passages(*hash_words(batch["text"]))

    return stage_as_parquet(
        texts.select("text").mapInArrow(split_into_passages, _PACK_SCHEMA),
        **_PACK_WRITE_OPTIONS
    )


def select_context_terms(corpus: DataFrame) -> np.ndarray:
    """Return the most frequent words, by exact count, in the output of `build_corpus_passages`."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            words, counts = zip(
                *(
                    (words, np.bincount(indices.ravel()))
                    for words, indices in _unpack_passages(batch)
                )
            )
            encoded = pc.dictionary_encode(np.concatenate(words))
            sums = np.bincount(encoded.indices.to_numpy(), np.concatenate(counts))
            yield pa.record_batch(
                {"word": encoded.dictionary, "count": sums.astype(np.int64)}
            )

    partial_counts = corpus.mapInArrow(count_words, "word bigint, count bigint").filter(
        col("word") != _PAD_WORD
    )
    word_counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    return (
        word_counts.orderBy(desc("count"), "word")
        .limit(CONTEXT_TERMS)
        .toArrow()["word"]
        .to_numpy()
    )


def compute_idf(corpus: DataFrame, vocabularies: Iterable[np.ndarray]) -> np.ndarray:
    """Compute smoothed IDF over all corpus passages, indexed by hash bucket, for the words in `vocabularies`."""
    pad_bucket = 1 << _TABLE_BITS
    in_vocabulary = np.zeros(pad_bucket + 1, bool)
    for vocabulary in vocabularies:
        in_vocabulary[_hash_buckets(vocabulary)] = True

    def count_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the passages containing each word. The padding bucket stores the total number of passages."""
        counts = np.zeros(pad_bucket + 1, np.int64)
        for words, indices in (
            pack for batch in batches for pack in _unpack_passages(batch)
        ):
            passages = np.sort(
                np.where(words == _PAD_WORD, pad_bucket, _hash_buckets(words)).take(
                    indices
                )
            )
            np.add.at(
                counts,
                passages[
                    (np.diff(passages, prepend=-1) != 0) & in_vocabulary[passages]
                ],
                1,
            )
            counts[pad_bucket] += len(passages)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "n_passages": counts[counts > 0]}
        )

    partial_counts = corpus.mapInArrow(count_passages, "cell bigint, n_passages bigint")
    totals = partial_counts.groupBy("cell").sum("n_passages").toArrow()
    frequencies = np.zeros(pad_bucket + 1)
    frequencies[totals[0].to_numpy()] = totals[1].to_numpy()
    return np.log(
        (frequencies[pad_bucket] + 2) / (frequencies[:pad_bucket] + 1)
    ).astype(np.float32)


def fit_space(
    weights: np.ndarray,
    corpus: DataFrame,
    context: np.ndarray,
    queries: list[np.ndarray],
    rank: int = RANK,
    seed: int = 0,
) -> LatentSpace:
    """Fit the top right singular vectors of the L2-normalised TF-IDF matrix of all corpus and query passages.

    The queries get at least as much total weight as the corpus, so that even a few of them are well represented.
    `weights` is the output of `compute_idf` for the query words and the terms from `select_context_terms`.
    """
    terms = pa.array(np.unique(np.concatenate([context, *queries])))
    idf = np.append(weights[_hash_buckets(terms.to_numpy())], np.float32(0))

    spark = corpus.sparkSession
    n_passages = corpus.agg(F.sum("n_passages")).first()[0] or 0
    packs = _pack_passages(
        np.concatenate(queries),
        arrays.sizes_to_offsets([len(query) for query in queries]),
    )
    query_passages = spark.createDataFrame(pa.Table.from_batches(packs))
    passages = corpus.withColumn(
        "weight", lit(1 / max(n_passages, _MIN_QUERY_WEIGHT * len(queries)))
    )
    passages = passages.union(
        query_passages.withColumn("weight", lit(1 / len(queries)))
    )
    passages = passages.coalesce(
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )

    width = min(rank + _OVERSAMPLING, len(terms))
    product = np.random.default_rng(seed).standard_normal((len(idf), width), np.float32)
    for _ in range(_POWER_STEPS + 1):
        basis = np.linalg.qr(product).Q
        product = _gram_product(passages, terms, idf, basis)
    top_eigenvectors = np.linalg.eigh(basis.T @ product).eigenvectors[:, ::-1][:, :rank]
    return LatentSpace(terms, idf, idf[:, None] * (basis @ top_eigenvectors))


def to_padded_matrix(
    values: np.ndarray, offsets: np.ndarray, width: int, pad_value: int, gap: int = 0
):
    """Reshape each text's values into rows of `width`, padding its last row, with `gap` padding rows around each text.

    Returns the matrix and the offset of each text's first row.
    """
    sizes = np.diff(offsets)
    row_offsets = arrays.sizes_to_offsets(-(-sizes // width) + gap) + gap
    padded = np.full(row_offsets[-1] * width, pad_value, values.dtype)
    padded[
        np.arange(len(values))
        + np.repeat(row_offsets[:-1] * width - offsets[:-1], sizes)
    ] = values
    return padded.reshape(-1, width), row_offsets


def _pack_passages(words: np.ndarray, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode passages into `_PACK_SCHEMA` rows: distinct words, plus each passage's sorted word indices."""
    passages, _ = to_padded_matrix(words, offsets, PASSAGE_WORDS, _PAD_WORD)
    for start in range(0, len(passages), _PASSAGES_PER_PACK):
        encoded = pc.dictionary_encode(
            passages[start : start + _PASSAGES_PER_PACK].ravel()
        )
        dictionary = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().reshape(-1, PASSAGE_WORDS)
        indices = np.sort(indices).astype(np.min_scalar_type(len(dictionary)))
        yield pa.record_batch(
            {
                "n_passages": [len(indices)],
                "words": [bytes(dictionary)],
                "places": [bytes(indices)],
            }
        )


def _unpack_passages(packs: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for words, indices in zip(packs["words"], packs["places"]):
        words = np.frombuffer(words.as_py(), np.int64)
        yield words, np.frombuffer(
            indices.as_py(), np.min_scalar_type(len(words))
        ).reshape(-1, PASSAGE_WORDS)


def _term_indices(terms: pa.Array, words: np.ndarray) -> np.ndarray:
    """Return each word's index in `terms`, or `len(terms)` for out-of-vocabulary words."""
    return pc.index_in(words, terms).fill_null(len(terms)).to_numpy()


def _sum_rows(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(indices), table.shape[1]), table.dtype)
    for start in range(0, len(indices), _ROWS_IN_CACHE):
        chunk = sums[start : start + _ROWS_IN_CACHE]
        for column in indices[start : start + _ROWS_IN_CACHE].T:
            chunk += table.take(column, axis=0)
    return sums


def _scatter_add_rows(
    totals: np.ndarray, targets: np.ndarray, table: np.ndarray, indices: np.ndarray
) -> None:
    """Add `table[indices]` to `totals[targets]` in place. `targets` must be sorted and `table` must end in a zero row.

    Each target's rows are summed by tree reduction, which is much faster than `np.add.at`.
    """
    while len(targets):
        starts = np.flatnonzero(runs.run_start_mask(targets))
        groups, offsets = to_padded_matrix(
            indices, np.append(starts, len(targets)), _ROWS_PER_SUM, -1
        )
        table = _sum_rows(table, np.pad(groups, ((0, 1), (0, 0)), constant_values=-1))
        totals[targets[starts]] += table[offsets[:-1]]
        targets = targets[starts].repeat(np.diff(offsets))
        indices = np.flatnonzero(~runs.run_start_mask(targets))
        targets = targets[indices]


def _squared_norms(places: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the squared L2 norms of a pack's TF-IDF rows. A count n is squared by summing the first n odd numbers."""
    columns = np.arange(PASSAGE_WORDS, dtype=np.uint8)
    run_starts = np.maximum.accumulate(
        columns * runs.run_start_mask(places.ravel()).reshape(places.shape), axis=1
    )
    return np.einsum(
        "ij,ij->i", 2 * (columns - run_starts) + 1, np.square(weights).take(places)
    )


def _hash_buckets(words: np.ndarray) -> np.ndarray:
    return (words.view(np.uint64) >> 64 - _TABLE_BITS).astype(np.int32)


def _gram_product(
    passages: DataFrame, terms: pa.Array, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute `A.T @ A @ basis`, where A holds the weighted, L2-normalised passage rows.

    The tasks' partial products are summed per block of terms.
    """
    weighted_basis = idf[:, None] * basis
    width = basis.shape[1]

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(weighted_basis.shape)
        for batch in batches:
            for (words, indices), weight in zip(
                _unpack_passages(batch), batch["weight"].to_pylist()
            ):
                term_ids = _term_indices(terms, words).astype(np.int64)
                rows = term_ids.take(indices)
                scales = weight / np.maximum(
                    _squared_norms(indices, idf[term_ids]), 1e-30
                )
                projected = np.pad(
                    _sum_rows(weighted_basis, rows) * scales[:, None], ((0, 1), (0, 0))
                )
                term_row_pairs = np.sort(
                    (rows << 32 | np.arange(len(rows))[:, None])[rows < len(terms)]
                )
                _scatter_add_rows(
                    total, term_row_pairs >> 32, projected, term_row_pairs & 0xFFFFFFFF
                )
        total *= idf[:, None]
        starts = range(0, len(total), _TERMS_PER_BLOCK)
        blocks = [
            total[start : start + _TERMS_PER_BLOCK].astype(np.float32).tobytes()
            for start in starts
        ]
        yield pa.record_batch({"start": list(starts), "cells": blocks})

    def sum_blocks(partials: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(block, np.float32).astype(float)
            for block in partials["cells"].to_pylist()
        )
        return pa.table(
            {
                "start": partials["start"][:1],
                "cells": [total.astype(np.float32).tobytes()],
            }
        )

    schema = "start bigint, cells binary"
    blocks = sorted(
        passages.mapInArrow(multiply_partition, schema)
        .groupBy("start")
        .applyInArrow(sum_blocks, schema)
        .collect()
    )
    return np.frombuffer(b"".join(block for _, block in blocks), np.float32).reshape(
        -1, width
    )
