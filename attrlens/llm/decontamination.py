"""Detect verbatim and paraphrased benchmark items in a corpus using latent semantic retrieval.

Each text is split into 32-word sliding windows with 50% overlap, and each item into passages of up to 32 words.
Windows whose latent vector is close to a passage's become candidates. Candidates are verified by their word-level
longest common subsequence (LCS), first with the passage and then with the whole item, plus a search for its answer.

To avoid all-pairs cosine similarity, an inverted index stores the rarer half of each passage's words, which dominate
its vector. A window is only compared with passages that share two or more of these words with enough combined IDF.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from attrlens.llm import arrays, latent_space, runs
from attrlens.llm.columns import select_id_and_text, sanitize_text
from attrlens.llm.joins import fits_broadcast
from attrlens.llm.latent_space import PASSAGE_WORDS, LatentSpace, to_padded_matrix
from attrlens.llm.terms import hash_words
from attrlens.session import create_empty_df, new_scratch_path, stage_as_parquet
from attrlens.sources import filesystem, task_files

# The benchmark is indexed in blocks of roughly this size, each with its own latent space. Tasks load one at a time.
BLOCK_BYTES = 1 << 20
MATCH_SCHEMA = "doc_id bigint, item_id bigint, lcs_share double, answer_found boolean, cosine double"
_MATCH_TYPES = {
    "item_id": pa.int64(),
    "lcs_share": pa.float64(),
    "answer_found": pa.bool_(),
    "cosine": pa.float64(),
}
_STRIDE = PASSAGE_WORDS // 2
# A paraphrase may be longer than the original item by this factor.
_WINDOW_EXPANSION_FACTOR = 1.5
_MIN_SHARED_RARE_WORDS = 2
_POSTINGS_AT_ONCE, _PAIRS_AT_ONCE = 1 << 18, 4096
_NGRAM_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
_ID_ROW_BYTES = 64


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a document span matches a benchmark item.

    A candidate with a cosine similarity of at least `min_cosine` is a leak if any of these holds:

    - its LCS with the item covers at least `item_share` of the item's words;
    - it contains part of the item: `run_words` consecutive words, or an LCS of `passage_words` with one passage;
    - it contains the answer verbatim, and its LCS with the question covers at least `question_share` of the question.

    If an item has no answer, its last `answer_words` words are used as the answer. Items shorter than `run_words`
    match wherever they appear verbatim. Items also shorter than `min_reworded_words` only match verbatim, because a
    partial match could be coincidental.
    """

    min_cosine: float = 0.45
    item_share: float = 0.7
    run_words: int = 13
    passage_words: int = 20
    question_share: float = 0.5
    answer_words: int = 4
    min_reworded_words: int = 8


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    rank: int = latent_space.RANK,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one `MATCH_SCHEMA` row for each document and benchmark item found in it.

    `benchmark` has the columns `item_id`, `text` and optionally `answer`. The latent space is fitted on the benchmark
    and every corpus passage. The vocabulary, term weights and search cover every word of every text, and take two
    passes over the corpus regardless of benchmark size. Text is never shuffled, and candidates aren't capped.

    Null and empty texts on either side match nothing, and an empty input returns no rows. Rows with the same id,
    including null, count as one document or item and report the scores of their best match. Other columns are ignored.
    """
    texts = select_id_and_text(docs)
    answer = sanitize_text("answer") if "answer" in benchmark.columns else lit("")
    items_df = benchmark.select(
        col("item_id").cast("bigint"),
        sanitize_text().alias("text"),
        answer.alias("answer"),
    )
    n_bytes = (
        items_df.agg(F.sum(octet_length("text") + octet_length("answer"))).first()[0]
        or 0
    )
    if not (n_blocks := math.ceil(n_bytes / block_bytes)):
        return create_empty_df(docs.sparkSession, MATCH_SCHEMA)

    index_dir = filesystem.qualify_path(
        docs.sparkSession, new_scratch_path(docs.sparkSession)
    )
    items_df = stage_as_parquet(
        items_df.distinct().withColumn(
            "block", pmod(xxhash64(*items_df.columns), n_blocks)
        ),
        "block",
    )

    def iter_item_blocks() -> Iterator[list[_BenchmarkItem]]:
        return (
            _parse_items(items_df.filter(col("block") == block).toArrow(), rules)
            for block in range(n_blocks)
        )

    context_terms = latent_space.select_context_terms(
        corpus := latent_space.build_corpus_passages(texts)
    )
    item_words = (
        item.words for block_items in iter_item_blocks() for item in block_items
    )
    idf = latent_space.compute_idf(corpus, chain([context_terms], item_words))
    for block, block_items in enumerate(iter_item_blocks()):
        matchers = [
            _ExactMatcher(
                [item for item in block_items if len(item.words) < rules.run_words]
            )
        ]
        if long_items := [
            item
            for item in block_items
            if len(item.words) >= min(rules.min_reworded_words, rules.run_words)
        ]:
            passages = [passage for item in long_items for passage in item.passages]
            matchers.append(
                _LeakSearcher(
                    latent_space.fit_space(idf, corpus, context_terms, passages, rank),
                    long_items,
                    rules,
                )
            )
        with task_files.new_file(f"{index_dir}/{block}") as stream:
            stream.write(cloudpickle.dumps(matchers))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_matchers = lru_cache(1)(
            lambda block: pickle.loads(task_files.read_bytes(f"{index_dir}/{block}"))
        )
        for batch in arrays.split_batches(batches):
            words_and_offsets = hash_words(batch["text"])
            for matches in filter(
                None,
                (
                    matcher.best_matches(*words_and_offsets)
                    for block in range(n_blocks)
                    for matcher in load_matchers(block)
                ),
            ):
                columns = zip(
                    *((item.item_id, *match) for (_, item), match in matches.items())
                )
                match_batch = pa.record_batch(
                    list(columns), schema=pa.schema(_MATCH_TYPES)
                )
                yield match_batch.add_column(
                    0, "doc_id", batch["doc_id"].take([row for row, _ in matches])
                )

    grouped_matches = stage_as_parquet(
        texts.mapInArrow(search_partition, MATCH_SCHEMA)
    ).groupBy("doc_id", "item_id")
    best_match = F.max(struct("lcs_share", "answer_found", "cosine")).alias("best")
    return grouped_matches.agg(best_match).select("doc_id", "item_id", "best.*")


def flag_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best match per row of `docs`. Ties go to the lower item id."""
    best_match = F.min(struct(-col("lcs_share"), *_MATCH_TYPES)).alias("best")
    leaks_per_doc = leaks.groupBy(col("doc_id").alias("leaked_id")).agg(
        count("*").alias("n_items"), best_match
    )
    flagged = docs.select("doc_id").join(
        leaks_per_doc, expr("doc_id <=> leaked_id"), "left"
    )
    return flagged.select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        *(f"best.{name}" for name in _MATCH_TYPES),
    )


def drop_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the uncontaminated rows unchanged. `docs` is only shuffled if the leaked ids are too many to broadcast."""
    leaked_ids = leaks.select(col("doc_id").alias("leaked_id"))
    leaked_ids = (
        broadcast(leaked_ids)
        if fits_broadcast(leaked_ids, _ID_ROW_BYTES)
        else leaked_ids
    )
    return docs.join(
        leaked_ids, docs["doc_id"].eqNullSafe(leaked_ids["leaked_id"]), "left_anti"
    )


@dataclass(frozen=True, eq=False)
class _BenchmarkItem:
    """A tokenized benchmark item. The first `n_question` words are the question and the rest are the answer."""

    item_id: int | None
    words: np.ndarray
    n_question: int

    @property
    def passages(self) -> list[np.ndarray]:
        return np.array_split(self.words, math.ceil(len(self.words) / PASSAGE_WORDS))

    @cached_property
    def _places(self) -> dict[int, int]:
        """Map each word to a bitmask of its positions in the item."""
        masks = {}
        for position, word in enumerate(self.words.tolist()):
            masks[word] = masks.get(word, 0) | 1 << position
        return masks

    def common_lengths(self, words: np.ndarray) -> tuple[int, int]:
        """Return the LCS lengths of `words` with the whole item and with its question.

        Uses the bit-vector algorithm of Crochemore et al. (2001).
        """
        state = full_mask = (1 << len(self.words)) - 1
        for match_mask in filter(None, map(self._places.get, words.tolist())):
            state = (state + (state & match_mask) | state & ~match_mask) & full_mask
        matched = full_mask ^ state
        return matched.bit_count(), (matched & (1 << self.n_question) - 1).bit_count()

    def match(
        self, words: np.ndarray, passage_lcs: int, rules: LeakRules
    ) -> tuple[float, bool] | None:
        """Return (fraction of the item in the LCS, answer found) if `words` leak this item, otherwise None."""
        item_lcs, question_lcs = self.common_lengths(words)
        lcs_share = item_lcs / len(self.words)
        answer = self.words[self.n_question :]
        is_copied = lcs_share >= rules.item_share or passage_lcs >= rules.passage_words
        is_copied = (
            is_copied
            or item_lcs >= rules.run_words
            and _has_common_ngram(self.words, words, rules.run_words)
        )
        if not is_copied and question_lcs < rules.question_share * self.n_question:
            return None
        answer_found = _has_common_ngram(answer, words, len(answer))
        return (lcs_share, answer_found) if is_copied or answer_found else None


def _parse_items(table: pa.Table, rules: LeakRules) -> list[_BenchmarkItem]:
    def tokenize_column(column: str) -> list[np.ndarray]:
        words, offsets = hash_words(table[column].combine_chunks())
        return np.split(words, offsets[1:-1])

    items = []
    for item_id, question, answer in zip(
        table["item_id"].to_pylist(), tokenize_column("text"), tokenize_column("answer")
    ):
        if len(question) + len(answer):
            n_question = (
                len(question)
                if len(answer)
                else max(len(question) - rules.answer_words, 0)
            )
            items.append(
                _BenchmarkItem(item_id, np.concatenate([question, answer]), n_question)
            )
    return items


class _ExactMatcher:
    """Finds verbatim matches of items that are too short to dominate a window's latent vector."""

    def __init__(self, items: list[_BenchmarkItem]):
        self.by_size: dict[int, dict[int, list[_BenchmarkItem]]] = {}
        for item in items:
            *_, (item_hash,) = _ngram_hashes(item.words, len(item.words))
            self.by_size.setdefault(len(item.words), {}).setdefault(
                int(item_hash), []
            ).append(item)

    def best_matches(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, _BenchmarkItem], tuple]:
        matches = {}
        for size, hashes in enumerate(
            _ngram_hashes(words, max(self.by_size, default=0)), start=1
        ):
            items_by_hash = self.by_size.get(size)
            for start in (
                pc.indices_nonzero(
                    pc.is_in(hashes, pa.array(list(items_by_hash)))
                ).to_pylist()
                if items_by_hash
                else ()
            ):
                row = int(offsets.searchsorted(start, "right")) - 1
                ngram = words[start : min(start + size, offsets[row + 1])]
                matches |= {
                    (row, item): (1, True, 1)
                    for item in items_by_hash[hashes[start]]
                    if np.array_equal(ngram, item.words)
                }
        return matches


class _LeakSearcher:
    """The latent space and inverted index that a task uses to search texts for one block of benchmark items."""

    def __init__(
        self, space: LatentSpace, items: list[_BenchmarkItem], rules: LeakRules
    ):
        self.space, self.rules = space, rules
        self.owners = [
            (item, int(start))
            for item in items
            for start in self._passage_offsets([item])[:-1]
        ]
        offsets = self._passage_offsets(items)
        term_ids = space.numbers(np.concatenate([item.words for item in items]))
        # The padding value -1 maps to the zero vector like an out-of-vocabulary word, but never matches a text's words.
        self.passages, _ = to_padded_matrix(term_ids, offsets, PASSAGE_WORDS, -1)
        self.directions = _normalize_rows(space.project(self.passages))
        # In at least one passage, a leak matches half of `run_words`, or its required share minus any words
        # truncated at the window boundary.
        min_words = min(rules.run_words / 2, rules.passage_words)
        min_share = 0.8 * min(rules.item_share, rules.question_share)
        self.least_common = np.minimum(min_share * np.diff(offsets), min_words)

        self.rarity = space.idf[self.passages]
        idf_ranks = (-self.rarity).argsort(kind="stable").argsort()
        positions = np.flatnonzero(2 * idf_ranks < np.diff(offsets)[:, None])
        positions = positions[self.passages.take(positions).argsort(kind="stable")]
        # A posting is a term's first position in a passage, stored as a flat index into the passage matrix.
        self.postings = positions[
            runs.run_start_mask(self.passages.take(positions))
            | runs.run_start_mask(positions // PASSAGE_WORDS)
        ]
        self.term_offsets = self.passages.take(self.postings).searchsorted(
            np.arange(len(space.terms) + 2)
        )
        passage_ids = self.postings // PASSAGE_WORDS
        self.least_shared = np.minimum(np.bincount(passage_ids), _MIN_SHARED_RARE_WORDS)
        # Scale the IDF threshold with block size so that false candidates per window stay roughly constant.
        self.least_rarity = np.minimum(
            np.bincount(passage_ids, self.rarity.take(self.postings)) / 10,
            np.log(len(offsets)),
        )

    @staticmethod
    def _passage_offsets(items: list[_BenchmarkItem]) -> np.ndarray:
        return arrays.sizes_to_offsets(
            [len(passage) for item in items for passage in item.passages]
        )

    def best_matches(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, _BenchmarkItem], tuple]:
        """Map each matching (text index, item) pair to its best (LCS share, answer found, cosine similarity)."""
        # Two padding strides between texts keep a window and its context from crossing into another text.
        strides, stride_offsets = to_padded_matrix(
            self.space.numbers(words), offsets, _STRIDE, len(self.space.terms), gap=2
        )
        matches = {}
        for window_id, passage_id, cosine, passage_lcs in self._checked_candidates(
            strides
        ):
            row = int(stride_offsets.searchsorted(window_id + 1, "right")) - 1
            item, passage_start = self.owners[passage_id]
            window_start = offsets[row] + (window_id - stride_offsets[row]) * _STRIDE
            n_before = _STRIDE + int(_WINDOW_EXPANSION_FACTOR * passage_start)
            n_after = (
                PASSAGE_WORDS
                + _STRIDE
                + int(
                    _WINDOW_EXPANSION_FACTOR
                    * max(len(item.words) - passage_start - _STRIDE, 0)
                )
            )
            span = words[
                max(window_start - n_before, offsets[row]) : min(
                    window_start + n_after, offsets[row + 1]
                )
            ]
            if match := item.match(span, passage_lcs, self.rules):
                matches[row, item] = max(
                    (*match, round(cosine, 3)), matches.get((row, item), ())
                )
        return matches

    def _checked_candidates(
        self, strides: np.ndarray
    ) -> Iterator[tuple[int, int, float, int]]:
        """Yield (window id, passage id, cosine, LCS length) for candidates that meet the passage's LCS threshold.

        The LCS is computed over the window extended by one stride on each side.
        """
        for window_ids, passage_ids, cosines in self._candidates(strides):
            extended_windows = strides[window_ids[:, None] + np.arange(-1, 3)].reshape(
                -1, 4 * _STRIDE
            )
            lcs_lengths = _batch_lcs_lengths(
                self.passages[passage_ids], extended_windows
            )
            meets_threshold = lcs_lengths >= self.least_common[passage_ids]
            yield from zip(
                *(
                    column[meets_threshold].tolist()
                    for column in (window_ids, passage_ids, cosines, lcs_lengths)
                )
            )

    def _candidates(
        self, strides: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (window ids, passage ids, cosines) for pairs that reach `min_cosine`.

        A window's id is the index of its first stride.
        """
        for pairs in self._meetings(strides):
            for start in range(0, pairs.shape[1], _PAIRS_AT_ONCE):
                window_ids, passage_ids = pairs[:, start : start + _PAIRS_AT_ONCE]
                is_new_window = runs.run_start_mask(window_ids)
                window_terms = strides[
                    window_ids[is_new_window, None] + np.arange(2)
                ].reshape(-1, PASSAGE_WORDS)
                window_vectors = _normalize_rows(self.space.project(window_terms))[
                    is_new_window.cumsum() - 1
                ]
                cosines = np.einsum(
                    "ij,ij->i", window_vectors, self.directions[passage_ids]
                )
                yield tuple(
                    column[cosines >= self.rules.min_cosine]
                    for column in (window_ids, passage_ids, cosines)
                )

    def _meetings(self, strides: np.ndarray) -> Iterator[np.ndarray]:
        """Query the inverted index, yielding 2 x n arrays of ascending window ids and their candidate passage ids."""
        n_postings = np.diff(self.term_offsets)[strides].sum(axis=1)
        for chunk in arrays.slice_by_offsets(
            arrays.sizes_to_offsets(n_postings), _POSTINGS_AT_ONCE
        ):
            positions, posting_indices = runs.members(
                self.term_offsets, strides[chunk.start : chunk.stop + 1].ravel()
            )
            packed_hits = (chunk.start + positions // _STRIDE) << 32 | self.postings[
                posting_indices
            ]
            packed_hits = np.sort(np.append(packed_hits, packed_hits - (1 << 32)))
            packed_hits = packed_hits[runs.run_start_mask(packed_hits)]
            is_new_pair, postings = (
                runs.run_start_mask(packed_hits // PASSAGE_WORDS),
                packed_hits & 0xFFFFFFFF,
            )
            pairs = window_ids, passage_ids = np.array(
                [packed_hits[is_new_pair] >> 32, postings[is_new_pair] // PASSAGE_WORDS]
            )
            n_shared, shared_idf = (
                np.bincount(is_new_pair.cumsum() - 1, weights)
                for weights in (None, self.rarity.take(postings))
            )
            meets_threshold = (n_shared >= self.least_shared[passage_ids]) & (
                shared_idf >= self.least_rarity[passage_ids]
            )
            yield pairs[
                :,
                meets_threshold
                & (window_ids >= chunk.start)
                & (window_ids < chunk.stop),
            ]


def _ngram_hashes(words: np.ndarray, max_size: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all word n-grams for each n from 1 to `max_size`."""
    hashes = np.zeros(len(words) + 1, np.int64)
    for offset in range(max_size):
        yield (hashes := hashes[:-1] * _NGRAM_HASH_MULTIPLIER + words[offset:])


def _batch_lcs_lengths(passages: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return the LCS length of each 32-term passage with its span, vectorizing the bit-vector algorithm over rows."""
    terms_by_position = np.ascontiguousarray(passages.T)
    position_bits = 1 << np.arange(PASSAGE_WORDS, dtype=np.uint32)[:, None]
    states = np.full(len(passages), 0xFFFFFFFF, np.uint32)
    for span_terms in np.ascontiguousarray(spans.T):
        match_masks = np.bitwise_or.reduce(
            (terms_by_position == span_terms) * position_bits
        )
        states = states + (states & match_masks) | states & ~match_masks
    return np.bitwise_count(~states)


def _has_common_ngram(left: np.ndarray, right: np.ndarray, size: int) -> bool:
    """Return whether any `size` consecutive words of `left` also appear in `right`."""
    right_bytes = right.tobytes()
    return any(
        left[start : start + size].tobytes() in right_bytes
        for start in range(len(left) - size + 1)
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)[:, None]
    )
