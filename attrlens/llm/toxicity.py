"""An obfuscation-resistant toxicity classifier: each text is deobfuscated first, then its restored words are scored.

A few insults make a text toxic regardless of its length, so the score is based on *cues* rather than on all words. A
cue is a word, a word prefix or a character 5-gram within a word, and its *strength* is how much it raises the log odds.
A logistic regression combines the sum and maximum of a text's cue strengths with its length. Cues and weights are
learned from labels alone, so the model supports the languages of its training examples and needs no word list.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, desc, log, xxhash64, zeroifnull

from attrlens.llm import arrays, char_model, deobfuscation, runs
from attrlens.llm.char_model import CharModel
from attrlens.llm.columns import select_id_and_text, sanitize_text
from attrlens.llm.deobfuscation import NoisyChannel
from attrlens.operators.selection import adaptive_join
from attrlens.session import stage_as_parquet

THRESHOLD = 0.5
# Maximum number of candidate cues considered during feature selection.
MAX_CANDIDATES = 8192
# Cue counts and weights use all examples. Co-occurrence is estimated from at most this many toxic examples.
MAX_TRAINING_DOCUMENTS = 20_000
# A candidate is dropped if a single higher-ranked cue occurs in at least this fraction of its toxic examples.
_SUBSUMED_SHARE = 0.95
_MIN_CUE_STRENGTH = 1.5
_CLEAN_PSEUDOCOUNT = 2
_RIDGE, _NEWTON_STEPS = 0.1, 50
# Features are quantized to this step for training, so the driver collects a histogram of bounded size.
_GRID_STEP = 1 / 8
_CLASS_COUNT_COLUMNS = ("n_toxic", "n_clean")


class Cues(NamedTuple):
    hashes: np.ndarray
    strengths: np.ndarray

    def in_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and cue index of every cue match, in word order."""
        pairs = [np.zeros((2, 0), int)]
        for chunk, word_indices in runs.iter_string_chunks(
            words, char_model.SPELLED_BYTES
        ):
            parent_indices, candidate_hashes, _ = _extract_candidate_cues(chunk)
            cue_indices = (
                pc.index_in(candidate_hashes, pa.array(self.hashes))
                .fill_null(-1)
                .to_numpy()
            )
            pairs.append(
                [
                    word_indices[parent_indices[cue_indices >= 0]],
                    cue_indices[cue_indices >= 0],
                ]
            )
        return tuple(np.hstack(pairs))

    def features(self, segments: pa.DictionaryArray, offsets: np.ndarray) -> np.ndarray:
        """Return one feature row per restored text. Each distinct word counts once, using its strongest cue."""
        (words, text_indices, word_indices), n_texts = (
            _distinct_words(segments, offsets),
            len(offsets) - 1,
        )
        word_strengths = np.zeros(len(words))
        max_strength = np.zeros(n_texts)
        matched_word_indices, cue_indices = self.in_words(words)
        np.maximum.at(word_strengths, matched_word_indices, self.strengths[cue_indices])
        np.maximum.at(max_strength, text_indices, word_strengths[word_indices])
        total, n_words = (
            np.bincount(text_indices, weights, n_texts)
            for weights in (word_strengths[word_indices], None)
        )
        return np.column_stack(
            [
                np.ones(n_texts),
                np.log1p(total),
                max_strength,
                np.log1p(n_words) * (total > 0),
            ]
        )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    language: CharModel
    channel: NoisyChannel
    cues: Cues
    weights: np.ndarray

    def probability(self, texts: pa.Array) -> np.ndarray:
        features = self.cues.features(
            *deobfuscation.restore_segments(texts, self.language, self.channel)
        )
        return _sigmoid((features * self.weights).sum(axis=1))

    def score(self, spark: SparkSession, text: Column) -> Column:
        counts = spark.sparkContext.broadcast(self.language.counts)
        model_args = (self.channel, self.cues, self.weights)

        @arrow_udf("double")
        def toxicity_score(texts: pa.Array) -> pa.Array:
            model = ToxicityModel(CharModel(counts.value), *model_args)
            slices = arrays.slice_by_bytes(texts, char_model.SLAB_BYTES)
            return pa.array(
                np.concatenate(
                    [model.probability(texts[row_slice]) for row_slice in slices]
                )
            )

        return toxicity_score(text)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    channel: NoisyChannel = NoisyChannel(),
    max_candidates: int = MAX_CANDIDATES,
    fit_documents: int = MAX_TRAINING_DOCUMENTS,
) -> ToxicityModel:
    """Fit the language model on all texts, and the classifier on those labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Other label values, null ids and labels without a matching document are ignored. If an id has conflicting labels,
    1 takes precedence. Duplicate document rows are each counted. Unless both classes have examples, no cues are
    selected and all texts get the same score, which is below 0.5 unless the examples are toxic.
    """
    language_model = char_model.fit(docs)
    grouped_labels = labels.filter(col("toxic").isin(0, 1)).groupBy(
        col("doc_id").cast("bigint").alias("doc_id")
    )
    examples = adaptive_join(
        select_id_and_text(docs),
        grouped_labels.agg((F.max("toxic") == 1).alias("toxic")),
        "doc_id",
    )
    restored = deobfuscation.with_restored_text(examples, language_model, channel)
    examples = stage_as_parquet(restored.selectExpr("toxic", "restored AS text"))
    cues = _drop_redundant_cues(
        _candidates(examples, max_candidates), examples.filter("toxic"), fit_documents
    )
    return ToxicityModel(
        language_model, channel, cues, _fit_logistic_regression(examples, cues)
    )


def with_toxicity_scores(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 at or above the threshold) in a single pass with no shuffle.

    The score depends only on the full text, which can be any length, so duplicate rows get the same score. Null or
    empty text scores the same as any text without cues. Existing columns with these names are replaced, and empty
    input returns no rows.
    """
    scored = docs.withColumn("score", model.score(docs.sparkSession, sanitize_text()))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that `with_toxicity_scores` predicts as 0, unchanged."""
    return docs.filter(model.score(docs.sparkSession, sanitize_text()) < threshold)


def _distinct_words(
    segments: pa.DictionaryArray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary of the segmented texts, and the text and word indices of each distinct (text, word) pair."""
    words, segment_offsets = runs.split(segments.dictionary, char_model.IS_WORD_BYTE)
    parent_indices, positions = runs.members(
        segment_offsets, segments.indices.to_numpy()
    )
    return words.dictionary, *runs.distinct_pairs(
        arrays.parent_row_indices(offsets)[parent_indices],
        words.indices.to_numpy()[positions],
    )


def _extract_candidate_cues(
    words: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index, hash and size of the 5-gram and the word prefix ending at each symbol."""
    symbols, contexts, word_indices = char_model.extract_char_ngrams(words)
    positions = np.arange(len(symbols))
    word_starts = np.maximum.accumulate(positions * (contexts == 0))
    ngram_hashes = char_model.hash_pair(contexts, symbols)
    sizes = positions - word_starts + 1
    terms = char_model.hash_pair(ngram_hashes, sizes.view(np.uint64))
    prefix_sums = (terms ^ terms >> 29).cumsum()
    hashes = np.column_stack(
        [ngram_hashes, prefix_sums - np.append(np.uint64(0), prefix_sums)[word_starts]]
    ).view(np.int64)
    sizes = np.column_stack(
        [np.minimum(sizes, char_model.CONTEXT_SYMBOLS + 1), sizes + 1]
    )
    return word_indices.repeat(2), hashes.ravel(), sizes.ravel()


def _candidates(examples: DataFrame, limit: int) -> Cues:
    """Return the cues significantly associated with toxic texts, ranked by log-likelihood ratio, then longest first.

    Each distinct word in an example is one observation, which accounts for text length and ignores repetition.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, char_model.SLAB_BYTES):
            words, text_indices, word_indices = _distinct_words(
                *runs.split(batch["text"])
            )
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_indices]
            counts = (
                np.bincount(word_indices[mask], minlength=len(words))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                [words.cast(pa.string()), *counts], ["text", *_CLASS_COUNT_COLUMNS]
            )

    def count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, char_model.SPELLED_BYTES):
            word_indices, hashes, sizes = _extract_candidate_cues(batch["text"])
            occurrences = pa.table(
                {
                    "cue": hashes,
                    "size": sizes,
                    **{
                        name: batch[name].take(word_indices)
                        for name in _CLASS_COUNT_COLUMNS
                    },
                }
            )
            totals = occurrences.group_by(["cue", "size"], use_threads=False).aggregate(
                [(name, "sum") for name in _CLASS_COUNT_COLUMNS]
            )
            yield from totals.rename_columns(occurrences.column_names).to_batches()

    count_schema = "n_toxic bigint, n_clean bigint"
    sum_exprs = [F.sum(name).alias(name) for name in _CLASS_COUNT_COLUMNS]
    word_counts = (
        examples.mapInArrow(count_words, f"text string, {count_schema}")
        .groupBy("text")
        .agg(*sum_exprs)
    )
    word_counts = stage_as_parquet(word_counts.sortWithinPartitions("text"))
    n_words, total_toxic, total_clean = word_counts.agg(count("*"), *sum_exprs).first()
    if not (total_toxic and total_clean):
        return Cues(np.zeros(0, np.int64), np.zeros(0))

    cue_counts = (
        word_counts.mapInArrow(count_cues, f"cue bigint, size bigint, {count_schema}")
        .groupBy("cue", "size")
        .agg(*sum_exprs)
    )
    n_toxic, n_clean = map(col, _CLASS_COUNT_COLUMNS)
    toxic_rate = n_toxic / (n_toxic + n_clean)
    base_rate = total_toxic / (total_toxic + total_clean)
    log_likelihood_ratio = n_toxic * log(toxic_rate / base_rate) + zeroifnull(
        n_clean * log((1 - toxic_rate) / (1 - base_rate))
    )
    strength = log(n_toxic / (n_clean + _CLEAN_PSEUDOCOUNT) * total_clean / total_toxic)
    significant_cues = cue_counts.filter(
        (strength >= _MIN_CUE_STRENGTH) & (log_likelihood_ratio > math.log(n_words))
    )
    top_cues = (
        significant_cues.orderBy(log_likelihood_ratio.desc(), desc("size"), "cue")
        .limit(limit)
        .select("cue", strength)
    )
    return Cues(*(column.to_numpy() for column in top_cues.toArrow().columns))


def _drop_redundant_cues(
    candidates: Cues, toxic_examples: DataFrame, limit: int
) -> Cues:
    """Drop cues subsumed by a higher-ranked cue, such as its variants or the words of a heavily duplicated text."""

    def build_cue_bitmaps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words, text_indices, word_indices = _distinct_words(
                *runs.split(batch["text"])
            )
            matched_word_indices, cue_indices = candidates.in_words(words)
            pair_indices, positions = runs.members(
                matched_word_indices.searchsorted(np.arange(len(words) + 1)),
                word_indices,
            )
            has_cue = np.zeros((len(batch), len(candidates.hashes)), bool)
            has_cue[text_indices[pair_indices], cue_indices[positions]] = True
            yield pa.record_batch(
                {
                    "draw": batch["draw"],
                    "held": list(map(bytes, np.packbits(has_cue, axis=1))),
                }
            )

    if not len(candidates.hashes):
        return candidates
    cue_bitmaps = toxic_examples.select(
        xxhash64("text").alias("draw"), "text"
    ).mapInArrow(build_cue_bitmaps, "draw bigint, held binary")
    sample = (
        cue_bitmaps.distinct()
        .orderBy("draw")
        .limit(limit)
        .toArrow()["held"]
        .combine_chunks()
    )
    byte_columns = arrays.to_utf8_buffer(sample)[0].reshape(len(sample), 1, -1).T
    doc_bitmaps = np.vstack(
        [
            np.packbits(np.unpackbits(byte_column, axis=0), axis=1)
            for byte_column in byte_columns
        ]
    )
    selected = []
    for cue_index, bitmap in enumerate(doc_bitmaps[: len(candidates.hashes)]):
        max_overlap = (
            np.bitwise_count(doc_bitmaps[selected] & bitmap).sum(axis=1).max(initial=0)
        )
        if (
            not max_overlap
            or max_overlap < _SUBSUMED_SHARE * np.bitwise_count(bitmap).sum()
        ):
            selected.append(cue_index)
    return Cues(*(column[selected] for column in candidates))


def _fit_logistic_regression(examples: DataFrame, cues: Cues) -> np.ndarray:
    """Fit a logistic regression with Newton's method, adding one clean example without cues as a prior."""

    def quantize_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, char_model.SLAB_BYTES):
            bins = np.rint(
                cues.features(*runs.split(batch["text"])) / _GRID_STEP
            ).astype(np.int32)
            bins = arrays.unflatten_lists(
                bins.ravel(), np.arange(len(batch) + 1) * bins.shape[1]
            )
            yield pa.record_batch({"cell": bins, "toxic": batch["toxic"]})

    histogram = (
        examples.mapInArrow(quantize_features, "cell array<int>, toxic boolean")
        .groupBy("cell", "toxic")
        .count()
    )
    prior_example = cues.features(*runs.split(pa.array([""])))[0] / _GRID_STEP, False, 1
    bins, is_toxic, counts = map(
        np.array, zip(prior_example, *sorted(histogram.collect()))
    )
    features, weights = bins * _GRID_STEP, np.zeros(bins.shape[1])

    def loss(weights: np.ndarray) -> float:
        return (
            counts @ np.logaddexp(0, features @ weights * np.where(is_toxic, -1, 1))
            + _RIDGE * weights @ weights / 2
        )

    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ weights)
        hessian = features.T * (
            counts * probs * (1 - probs)
        ) @ features + _RIDGE * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (counts * (is_toxic - probs)) - _RIDGE * weights
        )
        weights = min(
            (weights + step / 4**n_backtracks for n_backtracks in range(10)), key=loss
        )
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
