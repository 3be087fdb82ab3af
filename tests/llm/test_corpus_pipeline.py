"""Integration tests for the pipeline stages, on a corpus with injected test cases. All PII is synthetic."""

from itertools import compress

import pyarrow as pa
import pytest

import corpus_pipeline
from attrlens.llm import latent_space, queries, simhash
from attrlens.llm.surface_features import extract_surface_features
from attrlens.llm.tables import read_table
from attrlens.llm.terms import hash_words
from attrlens.session import stage_as_parquet
from tests.llm.corpus import sort_rows, make_documents_df, junk, prose

ITEM = prose(5000, 30)
ADDRESS = "jo.doe@example.org"
INJECTED_DOCS = {
    1000: junk(1001, 200),
    1001: prose(1, 101).lower().capitalize(),
    1002: f"{prose(1002, 100)} {ITEM} {prose(1003, 100)}",
    1003: f"{prose(1004, 200)} {ADDRESS} {prose(1005, 200)}",
}


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        seed: (prose if seed % 5 else junk)(seed, 100 + seed) for seed in range(200)
    } | INJECTED_DOCS
    make_documents_df(spark, list(texts.items())).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.range(200).selectExpr(
        "id AS doc_id", "int(id % 5 > 0) AS quality"
    ).write.parquet(f"{data_dir}/labels.parquet")
    spark.createDataFrame([(0, ITEM)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_encoded_output_reflects_every_stage(spark, tables_dir, piece_library):
    encoded = corpus_pipeline.run(spark, tables_dir).collect()
    texts = {row.doc_id: piece_library.decode(row.ids) for row in encoded}
    assert all(row.round_trip for row in encoded)
    pseudonymized = texts.pop(1003)
    assert ADDRESS not in pseudonymized and len(pseudonymized) == len(
        INJECTED_DOCS[1003]
    )
    assert texts == {seed: prose(seed, 100 + seed) for seed in range(200) if seed % 5}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, tables_dir, odd_docs, no_docs, piece_library, name, stage
):
    docs = odd_docs.union(
        make_documents_df(spark, [(600, prose(6, 500_000)), (601, ITEM)], clashing=True)
    )
    result = stage_as_parquet(stage(spark, docs, tables_dir))
    rows = docs.collect()
    if name == "sentencepiece_encoding":
        expected = ((row.doc_id, piece_library.encode(row.text or "")) for row in rows)
        assert sort_rows(result.select("doc_id", "ids")) == sort_rows(expected)
    elif name == "simhash_near_dedup":
        groups = (
            simhash.find_near_duplicate_groups(docs)
            .filter("doc_id <=> component_id")
            .select("component_id")
            .distinct()
        )
        assert set(sort_rows(result)) <= set(sort_rows(rows)) and set(
            sort_rows(result.select("doc_id"))
        ) == set(sort_rows(groups))
        assert sort_rows(
            result.filter("doc_id IN (-20, -13, 500, 501, 600)").select("doc_id")
        ) == [(-20,), (500,), (600,)]
    elif name == "quality_classifier":
        features = extract_surface_features(pa.array([row.text or "" for row in rows]))
        assert sort_rows(result) == sort_rows(
            compress(
                rows,
                queries.quality_model(spark, tables_dir).probability(features) >= 0.3,
            )
        )
    else:
        assert sort_rows(result) == sort_rows(
            row for row in rows if name == "pii_surrogates" or row.text != ITEM
        )
    assert (result.dtypes == odd_docs.dtypes) == (name != corpus_pipeline.STAGES[-1][0])
    assert stage(spark, no_docs, tables_dir).isEmpty()


def test_pii_replacement_recomputes_n_chars(spark, tables_dir):
    docs = make_documents_df(spark, [(1, "Mrs Wolfeschlegelsteinhausen wrote.")])
    row = corpus_pipeline.hide_personal_data(spark, docs, tables_dir).first()
    assert row.n_chars == len(row.text) < 30
    assert list(row.asDict()) == read_table(spark, tables_dir, "documents").columns


def test_decontamination_builds_vocabulary_from_full_documents(
    spark, tables_dir, monkeypatch
):
    original_fit = latent_space.fit_space
    spaces = []
    texts = [prose(1, 3000), INJECTED_DOCS[1002]]
    monkeypatch.setattr(
        latent_space,
        "fit_space",
        lambda *args: spaces.append(original_fit(*args)) or spaces[-1],
    )
    clean_df = corpus_pipeline.drop_benchmark_leaks(
        spark, make_documents_df(spark, list(enumerate(texts))), tables_dir
    )
    assert [row.doc_id for row in clean_df.collect()] == [0]
    assert set(spaces[0].terms.to_pylist()) == set(
        hash_words(pa.array(texts))[0].tolist()
    )
