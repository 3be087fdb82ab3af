"""Deobfuscate leetspeak, inserted spacing and repeated letters with a noisy-channel model.

The observed text is modelled as plain text that went through a series of edits, each with a cost. Its candidate
decodings form a lattice, in which an arc maps one or more characters to a letter, to themselves or to nothing. The
Viterbi algorithm finds the path that minimises the sum of the channel and character language model costs.

The model resets its context between words, so a text is split on whitespace into *segments* that are decoded
independently. Three or more consecutive tokens of one or two characters form one segment if at least two are single
characters, as in `i d io t`. A task decodes each distinct segment once, vectorised across segments, one character
position at a time.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from attrlens.llm import arrays, char_model, runs
from attrlens.llm.char_model import CharModel
from attrlens.llm.columns import sanitize_text

# Maps each leetspeak token to the letters it can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "<": "c",
    "#": "h",
    "€": "e",
    "£": "l",
    "¢": "c",
    "/\\": "a",
    "|3": "b",
    "|)": "d",
    "ph": "f",
    "|-|": "h",
    "|<": "k",
    "|_": "l",
    "|\\/|": "m",
    "|\\|": "n",
    "()": "o",
    "|2": "r",
    "|_|": "u",
    "\\/": "v",
    "vv": "w",
    "\\/\\/": "w",
    "><": "x",
}
MASK, VOWELS = "*", "aeiou"
# No real word exceeds this length, so longer segments are decoded in chunks.
MAX_SEGMENT_LENGTH = 64
_PUNCTUATION = [ord(sign) for sign in " .,;:!?'\"-()"]
_BLANK, _NOTHING = ord(" "), -1
_FRAGMENT_CHARACTERS = 2
_MIN_FRAGMENTS = 3
_MIN_SINGLES = 2


@dataclass(frozen=True)
class NoisyChannel:
    """Cost of each obfuscation edit, as a negative log probability. An unchanged letter has zero cost."""

    signs: Mapping[str, str] = field(default_factory=LEETSPEAK.copy)
    substitution: float = 2.0
    # A vowel next to a letter is replaced with `MASK`.
    masking: float = 2.5
    doubling: float = 5.0
    tripling: float = 0.0
    # A symbol is inserted into a word, or a space is inserted next to an isolated character.
    spacing: float = 2.0
    # Any other space is inserted into a word.
    splitting: float = 5.0
    # A digit or symbol next to letters is interpreted literally.
    stray_sign: float = 3.0


class Lattices(NamedTuple):
    """A batch of lattices. Positions of lattice i start at `offsets[i]`, and arcs of position j at `arc_offsets[j]`."""

    offsets: np.ndarray
    arc_offsets: np.ndarray
    readings: np.ndarray
    widths: np.ndarray
    costs: np.ndarray


def with_restored_text(
    docs: DataFrame, model: CharModel, channel: NoisyChannel = NoisyChannel()
) -> DataFrame:
    """Add a `restored` column with the most likely deobfuscated text, in a single pass with no shuffle.

    The output is lowercased, has whitespace collapsed to single spaces, and is empty for null text. It depends only
    on the text, which is never truncated, so duplicate rows get the same result. An existing `restored` column is
    overwritten.
    """
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(model.counts)

    @arrow_udf("string")
    def restore_udf(texts: pa.Array) -> pa.Array:
        language_model = CharModel(broadcast_counts.value)
        return pa.concat_arrays(
            [
                restore_texts(texts[rows], language_model, channel)
                for rows in arrays.slice_by_bytes(texts)
            ]
        )

    return docs.withColumn("restored", restore_udf(sanitize_text()))


def restore_texts(
    texts: pa.Array, model: CharModel, channel: NoisyChannel = NoisyChannel()
) -> pa.Array:
    """Deobfuscate an Arrow array of texts. This is the task-local equivalent of `with_restored_text`."""
    segments, offsets = restore_segments(texts, model, channel)
    return pc.binary_join(
        arrays.unflatten_lists(segments.cast(pa.string()), offsets), " "
    )


def restore_segments(
    texts: pa.Array, model: CharModel, channel: NoisyChannel
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened decoded segments and per-text offsets. A segment's trailing comma or period is preserved."""
    segments, offsets = _split_segments(texts)
    normalized = char_model.normalize_texts(
        pc.replace_substring_regex(segments.dictionary, r"[\t-\r ]+", " ")
    )
    data, byte_offsets = arrays.to_utf8_buffer(normalized)
    has_trailing_punct = np.isin(np.append(0, data)[byte_offsets[1:]], list(b",.")) & (
        np.diff(byte_offsets) > 0
    )
    spans = runs.extract_spans_with_gaps(
        data, byte_offsets[:-1], byte_offsets[1:] - has_trailing_punct
    )
    bodies = spans[::2].dictionary_encode()
    suffixes = spans[1::2]
    buffers = [data[:0]]
    sizes = np.zeros(len(bodies.dictionary), np.int64)
    for chunk, body_ids in runs.iter_string_chunks(
        bodies.dictionary, char_model.SPELLED_BYTES
    ):
        chunk_data, chunk_offsets = arrays.to_utf8_buffer(
            _decode_segments(chunk, model, channel)
        )
        buffers.append(chunk_data)
        np.add.at(sizes, body_ids, np.diff(chunk_offsets))
    decoded = arrays.from_utf8_buffer(
        np.concatenate(buffers), arrays.sizes_to_offsets(sizes)
    )
    restored = pc.binary_join_element_wise(
        decoded.take(bodies.indices), suffixes, pa.scalar("", spans.type)
    )
    return pa.DictionaryArray.from_arrays(segments.indices, restored), offsets


def build_lattices(
    code_points: np.ndarray, offsets: np.ndarray, channel: NoisyChannel
) -> Lattices:
    """Build a lattice of candidate decodings per segment. A segment with no letters, such as a number, stays as is."""
    segment_ids = arrays.parent_row_indices(offsets)
    n_before = np.arange(len(segment_ids)) - offsets[segment_ids]
    n_after = offsets[segment_ids + 1] - np.arange(len(segment_ids)) - 1

    def get_neighbor(values: np.ndarray, step: int, fill_value) -> np.ndarray:
        return np.where(
            n_after >= step if step > 0 else n_before >= -step,
            np.roll(values, -step),
            fill_value,
        )

    is_letter = char_model.encode_symbols(code_points) > 0
    is_space = code_points == _BLANK
    segment_has_letter = (arrays.row_sums(is_letter, offsets) > 0)[segment_ids]
    literal_costs = np.where(
        is_letter | np.isin(code_points, _PUNCTUATION), 0, channel.stray_sign
    )
    arcs = [
        (
            np.arange(len(segment_ids)),
            code_points,
            np.ones(len(segment_ids), int),
            literal_costs,
        )
    ]

    def add_arcs(mask: np.ndarray, outputs, cost: float, width: int = 1) -> None:
        positions = np.flatnonzero(mask & segment_has_letter)
        arcs.extend(
            np.broadcast_arrays(positions, output, width, cost) for output in outputs
        )

    lookahead = [
        get_neighbor(code_points, step, _NOTHING)
        for step in range(max(map(len, channel.signs), default=0))
    ]
    for token, letters in channel.signs.items():
        is_match = np.logical_and.reduce(
            [column == ord(char) for column, char in zip(lookahead, token)]
        )
        add_arcs(is_match, map(ord, letters), channel.substitution, len(token))
    is_masked = (code_points == ord(MASK)) & (
        get_neighbor(is_letter, -1, False) | get_neighbor(is_letter, 1, False)
    )
    add_arcs(is_masked, map(ord, VOWELS), channel.masking)

    # A symbol that could be a letter counts as a separator only between alphanumerics, to limit contexts per position.
    maybe_letter = (
        is_letter
        | is_masked
        | np.isin(
            code_points, [ord(token) for token in channel.signs if len(token) == 1]
        )
    )
    is_alnum = is_letter | (code_points >= ord("0")) & (code_points <= ord("9"))
    between_alnum = get_neighbor(is_alnum, -1, False) & get_neighbor(is_alnum, 1, False)
    is_separator = (
        ~is_alnum & (n_before > 0) & (n_after > 0) & (between_alnum | ~maybe_letter)
    )
    is_split = is_space & ~(
        get_neighbor(is_space, -2, True) | get_neighbor(is_space, 2, True)
    )
    add_arcs(is_separator & ~is_split, [_NOTHING], channel.spacing)
    add_arcs(is_separator & is_split, [_NOTHING], channel.splitting)
    matches_lag1, matches_lag2 = (
        maybe_letter & (code_points == get_neighbor(code_points, -step, _NOTHING))
        for step in (1, 2)
    )
    add_arcs(matches_lag1 & ~matches_lag2, [_NOTHING], channel.doubling)
    add_arcs(matches_lag1 & matches_lag2, [_NOTHING], channel.tripling)

    positions, *columns = map(np.concatenate, zip(*arcs))
    order = positions.argsort(kind="stable")
    return Lattices(
        offsets,
        arrays.sizes_to_offsets(np.bincount(positions)),
        *(column[order] for column in columns),
    )


def find_best_paths(lattices: Lattices, model: CharModel) -> np.ndarray:
    """Return the arcs of each lattice's minimum-cost path, in order. There is no pruning; only equal contexts merge."""
    is_epsilon = lattices.readings == _NOTHING
    symbols = char_model.encode_symbols(np.maximum(lattices.readings, 0))
    # A lattice has a single path up to its first branch point, so that prefix only provides the initial context.
    branch_points = np.append(
        np.flatnonzero(np.diff(lattices.arc_offsets) > 1), lattices.offsets[-1]
    )
    lattice_starts, lattice_ends = lattices.offsets[:-1], lattices.offsets[1:]
    search_starts = branch_points[branch_points.searchsorted(lattice_starts)]
    path_arcs = [
        lattices.arc_offsets[:-1][
            np.arange(branch_points[-1])
            < search_starts.repeat(lattice_ends - lattice_starts)
        ]
    ]
    lattice_starts, search_starts, sizes = (
        column[search_starts < lattice_ends]
        for column in (lattice_starts, search_starts, lattice_ends - search_starts)
    )
    context, sentinels = np.zeros(len(search_starts), np.uint64), np.full(
        len(search_starts), -1
    )
    for positions in (
        search_starts - lag for lag in range(char_model.CONTEXT_SYMBOLS, 0, -1)
    ):
        context = char_model.after(
            context,
            symbols[lattices.arc_offsets[np.maximum(positions, 0)]]
            * (positions >= lattice_starts),
        )

    # Partial paths keyed by end position, as (lattice, context, cost, parent node, arc from the parent).
    frontier = defaultdict(
        list,
        {
            0: [
                (
                    np.arange(len(search_starts)),
                    context,
                    np.zeros(len(search_starts)),
                    sentinels,
                    sentinels,
                )
            ]
        },
    )
    backpointers = []
    n_nodes = 0
    last_nodes = sentinels.copy()

    for position in range(sizes.max(initial=0) + 1):
        lattice, context, cost, parent, arc = map(
            np.concatenate, zip(*frontier.pop(position))
        )
        finished = np.flatnonzero(sizes[lattice] == position)
        cost[finished] += model.costs(
            context[finished], np.zeros(len(finished), np.uint64)
        )
        context[finished] = 0
        best = _select_min_cost_paths(lattice, context, cost)
        nodes = n_nodes + np.arange(len(best))
        n_nodes = n_nodes + len(best)
        backpointers.append(np.array([parent[best], arc[best]], np.int32))
        last_nodes[lattice[best]] = nodes

        is_active = sizes[lattice[best]] > position
        source, arc = runs.members(
            lattices.arc_offsets, search_starts[lattice[best[is_active]]] + position
        )
        lattice, context, cost = (
            column[best[is_active][source]] for column in (lattice, context, cost)
        )
        cost += lattices.costs[arc] + np.where(
            is_epsilon[arc], 0, model.costs(context, symbols[arc])
        )
        context = np.where(
            is_epsilon[arc], context, char_model.after(context, symbols[arc])
        )
        paths, widths = (
            lattice,
            context,
            cost,
            nodes[is_active][source],
            arc,
        ), lattices.widths[arc]
        for width in range(1, widths.max(initial=0) + 1):
            frontier[position + width].append(
                [column[widths == width] for column in paths]
            )

    (parents, arcs), nodes = np.hstack(backpointers), last_nodes
    while len(nodes := nodes[arcs[nodes] >= 0]):
        path_arcs.append(arcs[nodes])
        nodes = parents[nodes]
    return np.sort(np.concatenate(path_arcs))


def _select_min_cost_paths(
    lattice_ids: np.ndarray, contexts: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the index of the minimum-cost path for each (lattice, context) state, taking the first on ties."""
    encoded = pa.array(contexts).dictionary_encode()
    ranks = (
        encoded.dictionary.to_numpy().argsort().argsort()[encoded.indices.to_numpy()]
    )
    order = (states := lattice_ids << 32 | ranks).argsort(kind="stable")
    is_first = runs.run_start_mask(states[order])
    costs = costs[order]
    group_ids = is_first.cumsum() - 1
    min_indices = np.flatnonzero(
        costs == np.minimum.reduceat(costs, np.flatnonzero(is_first))[group_ids]
    )
    return order[min_indices[runs.run_start_mask(group_ids[min_indices])]]


def _split_segments(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    data, offsets = arrays.to_utf8_buffer(texts)
    starts, ends = runs.find_run_boundaries(data, offsets)
    sizes = pc.utf8_length(runs.extract_spans_with_gaps(data, starts, ends)).to_numpy()[
        ::2
    ]
    is_fragment = (sizes <= _FRAGMENT_CHARACTERS).view(np.uint8)
    run_starts, run_ends = runs.find_run_boundaries(
        is_fragment, starts.searchsorted(offsets), np.array([False, True])
    )
    single_char_indices = np.flatnonzero(sizes == 1)
    deltas = np.zeros(len(starts) + 1, np.int8)
    n_single_chars = single_char_indices.searchsorted(
        run_ends
    ) - single_char_indices.searchsorted(run_starts)
    should_merge = (run_ends - run_starts >= _MIN_FRAGMENTS) & (
        n_single_chars >= _MIN_SINGLES
    )
    deltas[run_starts[should_merge] + 1], deltas[run_ends[should_merge]] = 1, -1
    is_boundary = deltas.cumsum(dtype=np.int8) == 0
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return runs.extract_spans(
        data, starts, ends
    ).dictionary_encode(), starts.searchsorted(offsets)


def _decode_segments(
    segments: pa.Array, model: CharModel, channel: NoisyChannel
) -> pa.Array:
    code_points, offsets = char_model.to_code_points(segments)
    # Truncate runs of the same letter to three, since further repeats add no information.
    positions = np.arange(len(code_points))
    segment_ids = arrays.parent_row_indices(offsets)
    run_starts = np.maximum.accumulate(
        positions
        * (runs.run_start_mask(code_points) | runs.run_start_mask(segment_ids))
    )
    keep_mask = (positions - run_starts < 3) | (
        char_model.encode_symbols(code_points) == 0
    )
    code_points = code_points[keep_mask]
    offsets = arrays.sizes_to_offsets(keep_mask)[offsets]

    chunk_starts = np.flatnonzero(
        (np.arange(len(code_points)) - offsets[segment_ids[keep_mask]])
        % MAX_SEGMENT_LENGTH
        == 0
    )
    lattices = build_lattices(
        code_points, np.append(chunk_starts, len(code_points)), channel
    )
    arcs = find_best_paths(lattices, model)
    arcs = arcs[lattices.readings[arcs] != _NOTHING]
    return char_model.from_code_points(
        lattices.readings[arcs], arcs.searchsorted(lattices.arc_offsets[offsets])
    )
