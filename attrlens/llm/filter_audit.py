"""Audit the overlap between document filters and what each one removes under every possible filter order.

The texts are scanned once. Each group of documents (`part`) is summarised as a contingency tensor with one axis per
filter, where index 0 is pass and 1 is fail. A metric is computed by contracting that tensor with one selector vector
per axis, which selects the passing documents, the failing documents, or all of them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    rank,
    sha2,
    struct,
    unhex,
)

from attrlens.llm import arrays, runs
from attrlens.llm.columns import sanitize_text
from attrlens.session import stage_as_parquet

FILTERS = "ABCDE"
METRICS = (
    "kept",
    "removed",
    "redundant",
    "unique_fails",
    "good_lost",
    "toxic_lost",
    "shapley",
)
_COUNT_COLUMNS = ("n_documents", "n_good", "n_toxic")
_PASS, _FAIL, _ALL = (1, 0), (0, 1), (1, 1)
_PARTS_PER_BATCH = 64


@dataclass(frozen=True)
class FilterRules:
    """Settings for the document filters.

    A text fails A if it has too few words, B if it has too few distinct words, C if it has too many capitals (A-Z),
    D if it contains a listed symbol, and E if it duplicates an earlier text.

    Words are split on ASCII whitespace and are case-sensitive. Capitals are measured as a percentage of code points.
    """

    min_words: int = 200
    min_distinct_percent: int = 50
    max_capitals_percent: int = 3
    symbol_pattern: str = "[#$%&*|]"

    def failures(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean failure mask with one row for each of filters A to D, which depend only on the text."""
        words, offsets = runs.split(texts)
        n_words = np.diff(offsets)
        text_indices, _ = runs.distinct_pairs(
            arrays.parent_row_indices(offsets), words.indices.to_numpy()
        )
        data, byte_offsets = arrays.to_utf8_buffer(texts)
        n_capitals = np.diff(
            np.flatnonzero((data >= ord("A")) & (data <= ord("Z"))).searchsorted(
                byte_offsets
            )
        )
        return np.array(
            [
                n_words < self.min_words,
                100 * np.bincount(text_indices, minlength=len(texts))
                < self.min_distinct_percent * n_words,
                100 * n_capitals
                > self.max_capitals_percent
                * pc.utf8_length(texts).to_numpy().astype(np.int64),
                pc.match_substring_regex(texts, self.symbol_pattern).to_numpy(
                    zero_copy_only=False
                ),
            ]
        )


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    part_by: str = "lang",
    rules: FilterRules = FilterRules(),
) -> DataFrame:
    """Run `compute_ordering_metrics` on the five filters for each value of the `part_by` column.

    A null text or part is treated as an empty string, and texts are never truncated. A text is a duplicate if it also
    appears anywhere in the table under a smaller `doc_id`. Repeated rows are therefore each counted but are not
    duplicates of each other, and rows with a null id take no part in duplicate detection. A document is good or toxic
    if any of its rows in `labels` (`doc_id`, `quality`, `toxic`) has that label set to 1. Empty input returns no rows.
    No other columns are read.
    """
    return compute_ordering_metrics(
        build_contingency_table(docs, labels, part_by, rules)
    )


def build_contingency_table(
    docs: DataFrame,
    labels: DataFrame,
    part_by: str = "lang",
    rules: FilterRules = FilterRules(),
) -> DataFrame:
    """Count total, good and toxic documents per `part` and `cell`, a bitmask of failed filters with A as the top bit.

    Texts are compared by SHA-256 and never shuffled. Every row is first counted as a duplicate, then first occurrences
    are moved to their non-duplicate cell. Each task shuffles only its own first occurrence of a text, so a heavily
    duplicated text does not cause skew.
    """

    def apply_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            bitmasks = np.array([16, 8, 4, 2]) @ rules.failures(batch["text"])
            yield batch.drop_columns("text").append_column(
                "cell", pa.array(bitmasks, pa.int32())
            )

    text = sanitize_text()
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    digest = unhex(sha2(text, 256)).alias("digest")
    texts = docs.select(
        doc_id, sanitize_text(part_by).alias("part"), digest, text.alias("text")
    )
    flagged = stage_as_parquet(
        texts.mapInArrow(
            apply_filters, "doc_id bigint, part string, digest binary, cell int"
        )
    )
    doc_labels = labels.groupBy(doc_id).agg(
        expr("bool_or(quality = 1) AS good"), expr("bool_or(toxic = 1) AS toxic")
    )
    with_id = flagged.filter("doc_id IS NOT NULL").join(
        doc_labels.hint("merge"), "doc_id", "left"
    )
    without_id = flagged.filter("doc_id IS NULL")

    def count_by_cell(df: DataFrame) -> DataFrame:
        aggregates = count("*"), count_if("good"), count_if("toxic")
        df = df.unionByName(without_id, allowMissingColumns=True)
        return df.groupBy("part", "cell").agg(
            *(agg.alias(name) for agg, name in zip(aggregates, _COUNT_COLUMNS))
        )

    duplicate_rank = rank().over(Window.partitionBy("digest").orderBy("doc_id"))
    deduplicated_counts = count_by_cell(
        with_id.withColumn("place", duplicate_rank).filter("place = 1")
    )
    adjustments = deduplicated_counts.selectExpr(
        "*", "stack(2, 0, 1, 1, -1) AS (is_copy, sign)"
    )
    signed_counts = (
        count_by_cell(with_id)
        .selectExpr("*", "1 AS is_copy", "1 AS sign")
        .union(adjustments)
    )
    by_cell = signed_counts.groupBy("part", expr("cell + is_copy AS cell"))
    return by_cell.agg(
        *(expr(f"sum(sign * {name}) AS {name}") for name in _COUNT_COLUMNS)
    ).filter("n_documents > 0")


def compute_ordering_metrics(
    cell_counts: DataFrame, filters: str = FILTERS
) -> DataFrame:
    """Compute metrics per `part`, `filter_order` and `step` from the output of `build_contingency_table`.

    `filters` holds one letter per filter. Within a part, `kept` counts the documents remaining after the step and
    `removed` those dropped by it, including `good_lost` and `toxic_lost`. `redundant` counts documents that fail the
    step's filter but were dropped earlier, and `unique_fails` those that fail only this filter. `shapley` is the
    filter's removals summed over all orders, which equals its Shapley value times the number of orders.
    """
    steps = [
        ("".join(order), step)
        for order in permutations(filters)
        for step in range(1, len(filters) + 1)
    ]
    orders, step_numbers = zip(*steps)
    step_axes = np.array([filters.index(order[step - 1]) for order, step in steps])
    selectors = np.array(
        [_build_selectors(filters, order, step) for order, step in steps]
    ).transpose(1, 2, 0, 3)

    def contract(tensors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Contract counts of shape (count type, part, *filter axes) to shape (count type, part, step)."""
        count_type, part, step, *axes = range(3 + len(filters))
        operands = (
            operand
            for axis, vector in zip(axes, vectors)
            for operand in (vector, [step, axis])
        )
        return np.einsum(
            tensors, [count_type, part, *axes], *operands, [count_type, part, step]
        )

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + _PARTS_PER_BATCH]
            for batch in batches
            for i in range(0, len(batch), _PARTS_PER_BATCH)
        )
        for chunk in chunks:
            tensors = _to_dense_tensors(chunk["cells"], len(filters))
            kept, removed, failing, unique = (
                contract(tensors, vectors) for vectors in selectors
            )
            shapley = (removed[0] @ np.eye(len(filters), dtype=np.int64)[step_axes])[
                :, step_axes
            ]
            metrics = (
                kept[0],
                removed[0],
                failing[0] - removed[0],
                unique[0],
                removed[1],
                removed[2],
                shapley,
            )
            yield pa.record_batch(
                {
                    "part": chunk["part"].take(
                        np.arange(len(chunk)).repeat(len(steps))
                    ),
                    "filter_order": pa.array(orders * len(chunk)),
                    "step": pa.array(step_numbers * len(chunk), pa.int32()),
                    **{name: values.ravel() for name, values in zip(METRICS, metrics)},
                }
            )

    cells_by_part = cell_counts.groupBy("part").agg(
        collect_list(struct("cell", *_COUNT_COLUMNS)).alias("cells")
    )
    schema = f"part string, filter_order string, step int, {', '.join(f'{name} bigint' for name in METRICS)}"
    return cells_by_part.mapInArrow(compute_metrics, schema)


def _build_selectors(
    filters: str, order: str, step: int
) -> list[list[tuple[int, int]]]:
    """Build per-filter selector vectors for four cases: kept, removed, fails the step's filter, and fails only it."""
    prior = dict.fromkeys(order[: step - 1], _PASS)
    current = order[step - 1]
    cases = (
        prior | {current: _PASS},
        prior | {current: _FAIL},
        {current: _FAIL},
        dict.fromkeys(order, _PASS) | {current: _FAIL},
    )
    return [[case.get(name, _ALL) for name in filters] for case in cases]


def _to_dense_tensors(cells: pa.Array, n_filters: int) -> np.ndarray:
    cell_indices, *counts = (field.to_numpy() for field in cells.flatten().flatten())
    dense = np.zeros((len(counts), len(cells), 1 << n_filters), np.int64)
    dense[:, arrays.parent_row_indices(cells.offsets.to_numpy()), cell_indices] = counts
    return dense.reshape(len(counts), len(cells), *[2] * n_filters)
