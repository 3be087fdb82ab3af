"""SentencePiece encoding that processes the chunks of a large document in parallel using a max-plus scan.

An encoding is a path through the lattice of pieces. In BPE, one piece may follow another if and only if encoding
their concatenation yields the same two pieces; the encoding is the unique path where this holds for every adjacent
pair (Berglund and van der Merwe, 2023). With piece scores as weights and negative infinity for invalid transitions,
the best path therefore matches the model's own encoding, regardless of where the text is split.

The *state* at a chunk boundary is the piece that spans it. A chunk's *transition matrix* holds the best score from
each start state to each end state. Max-plus multiplication is associative, so the matrices are combined by tree
reduction and the states are then resolved top-down. Given its two states, each chunk is encoded independently.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    length,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    to_json,
    unhex,
)

from attrlens.llm import arrays
from attrlens.llm.columns import sanitize_text
from attrlens.llm.pieces import PieceModel
from attrlens.session import stage_as_parquet

CHUNK_CHARS = 1 << 15
_OUTPUT_COLUMNS = ("ids", "n_chunks", "round_trip")
_FAN_IN = 64
_CHUNKS_PER_BATCH = 128
# A state packs its piece as `_SPAN` * (chars before the boundary) + (chars after). Both ends of a text use state 0.
_SPAN, _EDGE = 1 << 10, 0
_SPAN_KEY_SCHEMA = "document binary, place bigint"
_MATRIX_SCHEMA = "array<struct<enter int, leave int, score double>>"
_MATRIX_TYPE = pa.list_(
    pa.struct({"enter": pa.int32(), "leave": pa.int32(), "score": pa.float64()})
)

# Sparse transition matrix: finite scores keyed by (start state, end state).
TransitionMatrix = dict[tuple[int, int], float]


def encode(
    docs: DataFrame,
    model: PieceModel,
    keep_cols: Sequence[str] = ("doc_id",),
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Tokenize documents, returning `keep_cols`, `ids` (identical to SentencePiece's), `n_chunks` and `round_trip`.

    A text shorter than `chunk_chars` is a single chunk with known states, so it is encoded without a shuffle. Longer
    texts are split every `chunk_chars` characters, even mid-word, and the chunks are distributed across the cluster.
    `round_trip` is true if decoding the full id sequence reproduces the text.

    Each input row produces one output row, including duplicates and rows with null ids. Null or empty text yields no
    token ids. Other columns are dropped, as are `keep_cols` that collide with the three output columns. Empty input
    produces an empty result.
    """
    lattice = _Lattice(model)
    if chunk_chars < 2 * lattice.reach:
        raise ValueError(f"A chunk must have at least {2 * lattice.reach} characters")
    row_struct = struct(
        *(name for name in keep_cols if name.lower() not in _OUTPUT_COLUMNS)
    )
    input_df = docs.select(row_struct.alias("row"), sanitize_text().alias("text"))
    row_ddl = f"row struct<{input_df.schema['row'].dataType.toDDL()}>"

    def encode_short_docs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            ids = model.encode(model.normalized(batch["text"]))
            round_trip = pc.equal(model.decode(ids), batch["text"])
            yield pa.record_batch(
                {"row": batch["row"], "ids": ids, "round_trip": round_trip}
            )

    is_short = length("text") < chunk_chars
    short_df = input_df.filter(is_short).mapInArrow(
        encode_short_docs, f"{row_ddl}, ids array<int>, round_trip boolean"
    )
    long_df = _encode_in_chunks(
        input_df.filter(~is_short), row_ddl, lattice, chunk_chars
    )
    return (
        short_df.withColumn("n_chunks", lit(1))
        .unionByName(long_df)
        .select("row.*", *_OUTPUT_COLUMNS)
    )


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids as SentencePiece does. Any `▁` in the original text decodes to a space.

    A null array decodes to an empty string, null elements are skipped, and out-of-vocabulary ids raise an error.
    """

    @arrow_udf("string")
    def decode_pieces(id_lists: pa.Array) -> pa.Array:
        slices = arrays.slice_by_offsets(
            arrays.sizes_to_offsets(id_lists.value_lengths().to_numpy()),
            arrays.SLICE_BYTES // 2,
        )
        return pa.concat_arrays(
            [model.decode(id_lists[row_slice]) for row_slice in slices]
        )

    return decode_pieces(coalesce(ids, array()).cast("array<int>"))


def max_plus(first: TransitionMatrix, second: TransitionMatrix) -> TransitionMatrix:
    """Return the max-plus product of the transition matrices of two consecutive spans."""
    successors = defaultdict(list)
    for (mid_state, end_state), score in second.items():
        successors[mid_state].append((end_state, score))
    result = {}
    for (start_state, mid_state), score in first.items():
        for end_state, next_score in successors[mid_state]:
            result[start_state, end_state] = max(
                score + next_score, result.get((start_state, end_state), -math.inf)
            )
    return result


def find_best_states(
    matrices: list[TransitionMatrix], start_state: int, end_state: int
) -> list[int]:
    """Return the state at every span boundary on the best path from `start_state` to `end_state`, inclusive."""
    prefix_products = list(
        accumulate(matrices, max_plus, initial={(start_state, start_state): 0.0})
    )
    if (start_state, end_state) not in prefix_products.pop():
        raise ValueError("No encoding joins the chunks, so the model isn't plain BPE")
    states = [end_state]
    for prefix, matrix in zip(reversed(prefix_products), reversed(matrices)):
        candidates = (
            (score + matrix.get((state, states[-1]), -math.inf), state)
            for (_, state), score in prefix.items()
        )
        states.append(max(candidates)[1])
    return states[::-1]


class _PathSummary(NamedTuple):
    """The lengths of an encoding's first and last pieces, the last piece's score, and the total score."""

    first_size: int
    last_size: int
    last_score: float
    score: float


class _Lattice:
    """Piece lattice. Chunks include `reach` context characters per side to cover any piece spanning a boundary."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.pieces = frozenset(model.spellings)
        self.reach = max(map(len, model.spellings))

    def chunks(
        self, text: str, chunk_chars: int
    ) -> Iterator[tuple[int, str, int, int]]:
        """Yield each chunk's index, its text with context, and its start and stop offsets within that text."""
        for index, start in enumerate(range(0, len(text), chunk_chars)):
            context_start = max(start - self.reach, 0)
            stop = min(start + chunk_chars, len(text))
            yield index, text[
                context_start : stop + self.reach
            ], start - context_start, stop - context_start

    def transfer_matrix(self, text: str, start: int, stop: int) -> TransitionMatrix:
        """Build a chunk's transition matrix. Two pieces connect if encoding from one through the other yields both."""
        shared_bounds, path_cache, matrix = (
            self._shared_stretch(text, start + self.reach, stop - self.reach),
            {},
            {},
        )
        for path_start, path_end in product(
            self._piece_ends(text, start)[0], self._piece_ends(text, stop)[1]
        ):
            segments = [
                text[a:b] for a, b in pairwise([path_start, *shared_bounds, path_end])
            ]
            path_cache |= {
                segment: self._path(segment)
                for segment in segments
                if segment not in path_cache
            }
            head = path_cache[segments[0]]
            tail = path_cache[segments[-1]]
            start_state = _encode_boundary_state(
                text, start, path_start, path_start + head.first_size
            )
            end_state = _encode_boundary_state(
                text, stop, path_end - tail.last_size, path_end
            )
            if start_state is not None and end_state is not None:
                # The piece spanning the end boundary is scored by the next chunk, so avoid counting it twice.
                overlap_score = 0 if end_state == _EDGE else tail.last_score
                matrix[start_state, end_state] = (
                    sum(path_cache[segment].score for segment in segments)
                    - overlap_score
                )
        return matrix

    def _path(self, text: str) -> _PathSummary:
        (ids,) = self.model.merge([text])
        sizes = (
            len(self.model.spellings[token_id]) or 1 for token_id in (ids[0], ids[-1])
        )
        return _PathSummary(
            *sizes, self.model.scores[ids[-1]], self.model.scores[ids].sum()
        )

    def _piece_ends(self, text: str, boundary: int) -> tuple[set[int], set[int]]:
        """Return the possible start and end offsets of pieces that contain the character at `boundary`."""
        if boundary in (0, len(text)):
            return {boundary}, {boundary}
        starts = range(max(boundary - self.reach + 1, 0), boundary + 1)
        ends = range(boundary + 1, min(boundary + self.reach, len(text)) + 1)
        spans = [
            (boundary, boundary + 1),
            *((a, b) for a, b in product(starts, ends) if text[a:b] in self.pieces),
        ]
        return {a for a, _ in spans}, {b for _, b in spans}

    def _shared_stretch(self, text: str, start: int, stop: int) -> list[int]:
        """Return the first and last pre-token boundaries. All paths share the text between, so it is encoded once."""
        inner_bytes = text[start : max(start, stop)].encode()
        boundaries = np.flatnonzero(
            self.model.cuts(np.frombuffer(inner_bytes, np.uint8))
        )[1:-1]
        return sorted(
            {
                start + len(inner_bytes[:boundary].decode())
                for boundary in [*boundaries[:1], *boundaries[-1:]]
            }
        )


def _encode_boundary_state(
    text: str, boundary: int, piece_start: int, piece_end: int
) -> int | None:
    if boundary in (0, len(text)):
        return _EDGE
    return (
        (boundary - piece_start) * _SPAN + piece_end - boundary
        if piece_start <= boundary < piece_end
        else None
    )


def _encode_in_chunks(
    df: DataFrame, row_ddl: str, lattice: _Lattice, chunk_chars: int
) -> DataFrame:
    model = lattice.model

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            texts = enumerate(model.normalized(batch["text"]).to_pylist())
            row_indices, *columns = zip(
                *(
                    (i, *chunk)
                    for i, text in texts
                    for chunk in lattice.chunks(text, chunk_chars)
                )
            )
            doc_columns = {
                name: batch[name].take(list(row_indices))
                for name in ("row", "document")
            }
            chunks = pa.table(
                doc_columns
                | dict(zip(("place", "text", "start", "stop"), map(list, columns)))
            )
            yield from chunks.to_batches(_CHUNKS_PER_BATCH)

    @arrow_udf(_MATRIX_SCHEMA)
    def build_matrices(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        return _matrices_to_arrow(
            map(
                lattice.transfer_matrix,
                texts.to_pylist(),
                starts.to_pylist(),
                stops.to_pylist(),
            )
        )

    @arrow_udf("array<int>")
    def encode_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                model.encode(texts[row_slice])
                for row_slice in arrays.slice_by_bytes(texts)
            ]
        )

    # Key documents by content hash so keys are stable across task retries. Duplicate rows are encoded only once.
    keyed_df = df.withColumn("document", _row_digest(col("text")))
    chunks = keyed_df.mapInArrow(
        split_into_chunks,
        f"{row_ddl}, document binary, place bigint, text string, start bigint, stop bigint",
    )
    chunks = chunks.groupBy(chunks.columns).agg(count("*").alias("n_copies"))
    chunks = stage_as_parquet(
        chunks.withColumn("matrix", build_matrices("text", "start", "stop"))
    )

    states = _scan(
        chunks.select("document", "place", "matrix"),
        (chunks.agg(F.max("place")).first()[0] or 0) + 1,
    )
    aligned_start = expr(f"start - enter div {_SPAN}")
    aligned_stop = expr(f"stop - leave div {_SPAN}")
    aligned_text = substr(
        "text",
        (aligned_start + 1).cast("int"),
        (aligned_stop - aligned_start).cast("int"),
    )
    encoded_df = chunks.join(states, ["document", "place"]).withColumn(
        "ids", encode_chunks(aligned_text)
    )

    sorted_chunks = sort_array(collect_list(struct("place", "ids")))
    assembled_df = encoded_df.groupBy("document", "row", "n_copies").agg(
        sorted_chunks.alias("parts")
    )
    assembled_df = assembled_df.withColumns(
        {"ids": flatten("parts.ids"), "n_chunks": size("parts")}
    )
    verified_df = assembled_df.withColumn(
        "round_trip", _row_digest(decode("ids", model)) == col("document")
    )
    return verified_df.withColumn("copy", explode(sequence(lit(1), "n_copies"))).select(
        "row", *_OUTPUT_COLUMNS
    )


def _row_digest(text: Column) -> Column:
    return unhex(sha2(concat(to_json("row"), text), 256))


def _scan(spans: DataFrame, max_spans_per_doc: int) -> DataFrame:
    """Resolve each span's `enter` and `leave` states from its `document`, `place` and `matrix`.

    Each group passed to a UDF contains at most `_FAN_IN` spans.
    """

    def multiply_matrices(key: tuple, group: pa.Table) -> pa.Table:
        matrix = reduce(max_plus, _matrices_from_arrow(group.sort_by("place")))
        return pa.table(
            {
                "document": [key[0].as_py()],
                "place": [key[1].as_py()],
                "matrix": _matrices_to_arrow([matrix]),
            }
        )

    def resolve_states(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        states = pa.array(
            find_best_states(
                _matrices_from_arrow(group),
                group["enter"][0].as_py(),
                group["leave"][0].as_py(),
            ),
            pa.int32(),
        )
        return pa.table(
            {
                "document": group["document"],
                "place": group["place"],
                "enter": states[:-1],
                "leave": states[1:],
            }
        )

    bucketed_df = spans.withColumn("run", expr(f"place div {_FAN_IN}"))
    if max_spans_per_doc > _FAN_IN:
        products = bucketed_df.groupBy("document", "run").applyInArrow(
            multiply_matrices, f"{_SPAN_KEY_SCHEMA}, matrix {_MATRIX_SCHEMA}"
        )
        parent_states = _scan(
            stage_as_parquet(products), math.ceil(max_spans_per_doc / _FAN_IN)
        )
        bucketed_df = bucketed_df.join(
            parent_states.withColumnRenamed("place", "run"), ["document", "run"]
        )
    else:
        bucketed_df = bucketed_df.withColumns(
            {"enter": lit(_EDGE), "leave": lit(_EDGE)}
        )
    return bucketed_df.groupBy("document", "run").applyInArrow(
        resolve_states, f"{_SPAN_KEY_SCHEMA}, enter int, leave int"
    )


def _matrices_to_arrow(matrices: Iterator[TransitionMatrix]) -> pa.Array:
    return pa.array(
        [[(*states, score) for states, score in matrix.items()] for matrix in matrices],
        _MATRIX_TYPE,
    )


def _matrices_from_arrow(table: pa.Table) -> list[TransitionMatrix]:
    return [
        {(entry["enter"], entry["leave"]): entry["score"] for entry in entries}
        for entries in table["matrix"].to_pylist()
    ]
