"""Test the quality classifier for numerical correctness, held-out accuracy and data leakage."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from attrlens.llm import discriminant, joins, queries
from attrlens.llm.surface_features import FEATURES, extract_surface_features
from attrlens.llm.tables import read_table
from tests.comparison import collect_by_key, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    junk,
    make_edge_case_rows,
    prose,
)

TEXTS = [(junk if seed % 5 == 0 else prose)(seed, 40 + seed) for seed in range(300)]
LABELS = [(seed, int(seed % 5 > 0)) for seed in range(200)]


def fit_quality_model(
    spark, labels: list[tuple], **fit_kwargs
) -> discriminant.QualityModel:
    docs = make_documents_df(spark, list(enumerate(TEXTS)), clashing=True)
    return discriminant.fit(
        docs, spark.createDataFrame(labels, "doc_id bigint, quality int"), **fit_kwargs
    )


@pytest.fixture(scope="module")
def model(spark) -> discriminant.QualityModel:
    return fit_quality_model(
        spark, [*LABELS, *LABELS[:9], (None, 1), (250, None), (251, 7), (9999, 0)]
    )


def test_features_match_known_values_regardless_of_adjacent_rows():
    text = "Go go GO now!\nGo go GO now!\n#1."
    features = extract_surface_features(pa.array(["go", text, "1", ""]))
    np.testing.assert_array_equal(
        features[1], extract_surface_features(pa.array([text]))[0]
    )
    expected = {
        "capitals": 6 / 73,
        "symbols": 1 / 73,
        "commonest_word": 6 / 19,
        "doubled_words": 4 / 19,
    }
    expected |= {"repeated_triples": 2 / 19, "repeated_lines": 1 / 4}
    assert {
        name: features[1, FEATURES.index(name)] ** 2 for name in expected
    } == pytest.approx(expected)
    assert np.isfinite(extract_surface_features(pa.array(EDGE_CASE_TEXTS[1:]))).all()


@pytest.mark.parametrize("max_broadcast", [joins.MAX_BROADCAST_BYTES, 0])
def test_log_odds_match_regularized_gaussian_reference(
    spark, monkeypatch, max_broadcast
):
    features = extract_surface_features(pa.array(TEXTS[:200]))
    labels = np.array(LABELS)[:, 1]
    features_by_class = [features[labels == label] for label in (0, 1)]
    pooled_cov = (
        sum(
            len(samples) * np.cov(samples.T, bias=True) for samples in features_by_class
        )
        / 200
    )

    def log_density(samples: np.ndarray) -> np.ndarray:
        weight = 0.5 * len(samples) / (len(samples) + 1)
        covariance = 0.8 * (
            weight * np.cov(samples.T, bias=True) + (1 - weight) * pooled_cov
        )
        covariance += np.diag(0.2 * np.diag(pooled_cov) + 1e-4)
        centered = features - samples.mean(axis=0)
        distances = (centered * np.linalg.solve(covariance, centered.T).T).sum(axis=1)
        return (
            np.log(len(samples) + 1)
            - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast)
    model = fit_quality_model(spark, LABELS, pooling=0.5, shrinkage=0.2)
    log_odds = model.good.log_density(features) - model.poor.log_density(features)
    np.testing.assert_allclose(
        log_odds,
        log_density(features_by_class[1]) - log_density(features_by_class[0]),
        rtol=1e-7,
    )


def test_drops_only_low_quality_held_out_documents(spark, model):
    held_out_df = make_documents_df(spark, list(enumerate(TEXTS))[200:], clashing=True)
    filtered_df = discriminant.drop_low_quality(held_out_df, model)
    assert filtered_df.columns == held_out_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        seed for seed in range(200, 300) if seed % 5
    ]


def test_edge_case_scores_depend_only_on_text(odd_docs, no_docs, model):
    rows = discriminant.with_quality_scores(odd_docs, model).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert len({(row.text or "", round(row.score, 12)) for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    assert discriminant.with_quality_scores(no_docs, model).isEmpty()


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    assert fit_quality_model(spark, labels).probability(
        extract_surface_features(pa.array(TEXTS[:5]))
    ) == pytest.approx([score] * 5)


def test_fits_with_one_example_per_class(spark):
    assert fit_quality_model(spark, LABELS[:2]).probability(
        extract_surface_features(pa.array(TEXTS[:2]))
    ).round().tolist() == [0, 1]


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, medium_tables, tmp_path
):
    scores = collect_by_key(queries.quality_scores(spark, medium_tables))
    held_out = [
        row
        for row in read_table_rows(medium_tables, "labels")
        if scores[row["doc_id"]][0]
    ]
    assert (
        len(held_out) > 50
        and np.mean([scores[row["doc_id"]][2] == row["quality"] for row in held_out])
        >= 0.97
    )

    flipped = when(queries.is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels = read_table(spark, medium_tables, "labels").withColumn("quality", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_tables}/documents.parquet")
    assert collect_by_key(queries.quality_scores(spark, str(tmp_path))) == scores
