"""Test token counts against the SentencePiece library."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from attrlens.llm import queries
from attrlens.llm.token_counts import count_tokens, find_whole_tokens
from tests.comparison import collect_by_key, read_table_rows
from tests.llm.corpus import sort_rows, make_documents_df, make_edge_case_rows, prose


def test_multi_megabyte_text_is_counted_without_truncation(
    spark, piece_model, piece_library
):
    text = prose(1, 20_000) * 30
    assert count_tokens(
        make_documents_df(spark, [(1, text)]), piece_model
    ).first().n_tokens == len(piece_library.encode(text))


def test_counts_match_sentencepiece_on_edge_case_rows(
    odd_docs, piece_model, piece_library
):
    expected = [
        (row[0], len((row[1] or "").encode()), len(piece_library.encode(row[1] or "")))
        for row in make_edge_case_rows()
    ]
    assert sort_rows(count_tokens(odd_docs, piece_model).drop("n_whole")) == sort_rows(
        expected
    )


def test_common_words_use_fast_path_and_others_use_bpe_merges(spark, piece_model):
    counts = collect_by_key(
        count_tokens(
            make_documents_df(
                spark, [(1, "the cat, the end"), (2, "unconstitutionally")]
            ),
            piece_model,
        )
    )
    assert counts[1] == (16, 5, 5)
    assert counts[2][1] > counts[2][2]


def test_whole_tokens_encode_to_single_sentencepiece_id(piece_model, piece_library):
    words = [
        token[1:]
        for token in find_whole_tokens(piece_model)
        if token.startswith(" ") and token != " "
    ]
    assert len(words) > 10_000 and all(
        len(ids) == 1 for ids in piece_library.encode(words)
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(
            st.sampled_from("ab the ▁\r\n.;é漢😀01") | st.characters(codec="utf-8")
        ),
        min_size=1,
    )
)
def test_pre_tokens_encode_independently(piece_model, piece_library, texts):
    assert piece_model.encode(
        piece_model.normalized(pa.array(texts))
    ).to_pylist() == piece_library.encode(texts)


def test_invalid_utf8_bytes_count_as_replacement_characters(
    spark, piece_model, piece_library
):
    # The invalid UTF-8 string is synthetic test data.
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(x'61ff62' AS string) AS text")
    assert count_tokens(docs_df, piece_model).first().n_tokens == len(
        piece_library.encode("a�b")
    )


def test_empty_input_returns_no_rows(no_docs, piece_model):
    assert count_tokens(no_docs, piece_model).isEmpty()


def test_query_counts_tokens_for_every_document(spark, small_tables, piece_library):
    expected = {}
    for row in read_table_rows(small_tables, "documents"):
        n_tokens = len(piece_library.encode(row["text"]))
        expected[row["doc_id"]] = (len(row["text"].encode()), n_tokens, n_tokens > 4096)
    assert (
        collect_by_key(queries.whole_token_counts(spark, small_tables).drop("n_whole"))
        == expected
    )
