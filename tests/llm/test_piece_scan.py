"""Test chunked encoding and decoding against the SentencePiece library."""

import random
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from attrlens.llm import piece_scan, queries
from attrlens.llm.piece_scan import find_best_states, max_plus
from tests.comparison import collect_by_key, read_table_rows
from tests.llm.corpus import sort_rows, make_documents_df, make_edge_case_rows


@pytest.mark.parametrize("chunk_chars", [33, piece_scan.CHUNK_CHARS])
def test_edge_case_rows_match_sentencepiece_and_round_trip(
    odd_docs, piece_model, piece_library, chunk_chars
):
    encoded_df = piece_scan.encode(odd_docs, piece_model, chunk_chars=chunk_chars)
    rows = encoded_df.select(
        "doc_id", "ids", piece_scan.decode("ids", piece_model), "n_chunks"
    ).collect()
    expected = [
        (row[0], piece_library.encode(row[1] or ""), row[1] or "")
        for row in make_edge_case_rows()
    ]
    assert sort_rows(row[:3] for row in rows) == sort_rows(expected)
    assert max(row.n_chunks for row in rows) > 100_000 / chunk_chars


def test_chunk_boundaries_inside_unbroken_runs_do_not_change_encoding(
    spark, piece_model, piece_library
):
    rng = random.Random(0)
    alphabets = ("a", " ", "ab", "ing", "= -", "the r", "*/\r", "é𐍈漢", "▁ x")
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(30, 200)))
        for alphabet in alphabets
        for _ in range(12)
    ]
    encoded_df = piece_scan.encode(
        make_documents_df(spark, list(enumerate(texts))), piece_model, chunk_chars=32
    )
    expected = [(piece_library.encode(text), "▁" not in text) for text in texts]
    assert [
        (row.ids, row.round_trip) for row in sorted(encoded_df.collect())
    ] == expected


def test_max_plus_is_associative_and_yields_best_path():
    rng = random.Random(1)
    a, b, c = matrices = [
        {pair: rng.randrange(99) for pair in product(range(3), repeat=2)}
        for _ in range(3)
    ]
    assert max_plus(max_plus(a, b), c) == max_plus(a, max_plus(b, c))

    def score_path(states) -> int:
        return sum(
            matrix[transition] for matrix, transition in zip(matrices, pairwise(states))
        )

    best_score = max(
        score_path((0, *inner_states, 2))
        for inner_states in product(range(3), repeat=2)
    )
    assert (
        score_path(find_best_states(matrices, 0, 2))
        == best_score
        == max_plus(a, max_plus(b, c))[0, 2]
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(3, 300) | st.integers(3, 31_999) | st.just(0)), min_size=1
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(
    piece_model, piece_library, rows
):
    rows_with_bos_eos = [[1, *ids, 2] for ids in rows]
    decoded = piece_model.decode(pa.array(rows_with_bos_eos, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        piece_library.decode(ids) for ids in rows_with_bos_eos
    ]


def test_decode_skips_nulls_and_rejects_out_of_range_ids(
    spark, piece_model, piece_library
):
    ids_df = spark.createDataFrame(
        [(None,), ([None, *piece_library.encode("hi")],)], "ids array<int>"
    )
    assert sort_rows(ids_df.select(piece_scan.decode("ids", piece_model))) == [
        ("",),
        ("hi",),
    ]
    with pytest.raises(ValueError, match="between"):
        piece_model.decode(pa.array([[32_000]], pa.list_(pa.int32())))


def test_empty_input_returns_no_rows(no_docs, piece_model):
    assert piece_scan.encode(no_docs, piece_model).isEmpty()


def test_query_encodes_every_document(spark, small_tables, piece_library):
    rows = read_table_rows(small_tables, "documents")
    expected = {
        row["doc_id"]: (piece_library.encode(row["text"]), True) for row in rows
    }
    assert (
        collect_by_key(
            queries.sentence_pieces(spark, small_tables).select(
                "doc_id", "ids", "round_trip"
            )
        )
        == expected
    )
