"""Test text statistics against pure-Python counts and the robust covariance fit against a sort-based reference."""

import math
import random
import re
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest

from attrlens.llm import queries, robust_covariance
from attrlens.llm.outliers import STATISTICS, flag_outliers
from tests.comparison import collect_by_key, read_table_rows
from tests.llm.corpus import (
    sort_rows,
    make_documents_df,
    junk,
    make_edge_case_rows,
    prose,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_statistics(text: str | None) -> tuple:
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return *counts, n_repeated, len(words) < 20 or 100 * n_repeated > 30 * len(words)


def test_statistics_match_reference_on_edge_case_and_repetitive_rows(spark):
    rng = random.Random(0)
    rows = make_edge_case_rows() + [
        (1000 + size, " ".join(rng.choices("aab", k=size)), None, "x", 0)
        for size in range(6, 90)
    ]
    docs_df = make_documents_df(spark, rows, clashing=True)
    results = (
        flag_outliers(docs_df)
        .select("doc_id", *BASE_COLUMNS, "kept", "distance")
        .collect()
    )
    assert sort_rows(row[:-2] for row in results) == sort_rows(
        (row[0], *reference_statistics(row[1])) for row in rows
    )
    assert all(
        (row.kept, row.distance) == (False, None) for row in results if row.base_failed
    )


def test_per_group_fit_is_robust_to_outliers(spark):
    rng = np.random.default_rng(0)
    true_covariance = np.array([[400, 300, 0], [300, 400, 50], [0, 50, 100]])
    groups = {
        group_id: rng.multivariate_normal([500 * group_id] * 3, true_covariance, 2000)
        for group_id in (1, 2)
    }
    groups[2][:400] += [100, -100, 60]
    rows = [
        (group_id, i, point.tolist())
        for group_id, points in groups.items()
        for i, point in enumerate(points)
    ]
    points_df = spark.createDataFrame(
        rows, "group bigint, id bigint, vector array<double>"
    )
    fits = collect_by_key(robust_covariance.fit_groups(points_df, 3))

    for group_id, sample in groups.items():
        center = np.median(sample, axis=0)
        covariance = np.eye(3)
        for _ in range(50):
            distances = (
                (sample - center) @ np.linalg.inv(covariance) * (sample - center)
            ).sum(axis=1)
            inliers = sample[distances.argsort()[:1500]]
            center = inliers.mean(axis=0)
            covariance = np.cov(
                inliers.T, bias=True
            ) * robust_covariance.consistency_factor(0.75, 3) + np.eye(3)
        n_points, fitted_center, precision, log_determinant = fits[group_id]
        assert n_points == 2000 and log_determinant == pytest.approx(
            np.linalg.slogdet(covariance)[1], abs=0.02
        )
        np.testing.assert_allclose(fitted_center, [500 * group_id] * 3, atol=2.5)
        np.testing.assert_allclose(
            np.linalg.inv(np.reshape(precision, (3, 3))), covariance, atol=30
        )
    np.testing.assert_allclose(
        np.linalg.inv(np.reshape(fits[1][2], (3, 3))), true_covariance, atol=50
    )


def test_outliers_are_detected_per_source(spark):
    uppercase_texts = [prose(seed, 150).upper() for seed in range(40)]
    rows = [(seed, prose(seed, 80 + 3 * seed), "en", "books", 0) for seed in range(200)]
    rows += [(1000 + seed, junk(seed, 150), "en", "books", 0) for seed in range(20)]
    rows += [
        (2000 + i, text, "en", "telegrams", 0) for i, text in enumerate(uppercase_texts)
    ]
    rows += [
        (3000, uppercase_texts[0], "en", "books", 0),
        (3001, junk(1, 150), "en", "tiny", 0),
    ]
    rows += [(3002, prose(1, 150), None, None, 0)]
    rejected_ids = {
        row.doc_id
        for row in flag_outliers(make_documents_df(spark, rows))
        .filter("NOT kept")
        .collect()
    }
    assert rejected_ids == {*range(1000, 1020), 3000, 3001}


def test_same_shrinkage_rule_applies_to_all_group_sizes(spark):
    def reference_fit(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        q1, center, q3 = np.quantile(
            np.rint(points * 8) / 8, [0.25, 0.5, 0.75], 0, method="inverted_cdf"
        )
        covariance = np.diag(1 + ((q3 - q1) / 1.349) ** 2)
        for _ in range(30):
            inliers = points[
                mahalanobis(points, center, covariance).argsort()[
                    : math.ceil(0.75 * len(points))
                ]
            ]
            center = inliers.mean(axis=0)
            raw_covariance = (inliers - center).T @ (inliers - center) / len(inliers)
            covariance = raw_covariance * robust_covariance.consistency_factor(
                0.75, 8
            ) + np.eye(8)
        return center, covariance

    def mahalanobis(
        points: np.ndarray, center: np.ndarray, covariance: np.ndarray
    ) -> np.ndarray:
        return np.sqrt(
            ((points - center) @ np.linalg.inv(covariance) * (points - center)).sum(
                axis=1
            )
        )

    texts = [(prose(seed, 80 + 3 * seed), "books") for seed in range(200)] + [
        (prose(0, 500_000), "books")
    ]
    texts += [
        (prose(seed, 150).upper(), str(size))
        for size in (1, 19, 20)
        for seed in range(size)
    ]
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, text, "en", source, 0)
            for doc_id, (text, source) in enumerate(texts)
        ],
    )
    feature_exprs = (
        f"{statistic} / {scale}" for statistic, scale in STATISTICS.items()
    )
    results = np.array(
        sorted(
            flag_outliers(docs_df)
            .selectExpr("doc_id", "kept", "distance", *feature_exprs)
            .collect()
        ),
        float,
    )
    sources, (prior_center, prior_covariance) = np.array(texts, object)[
        :, 1
    ], reference_fit(results[:, 3:])
    for source in set(sources):
        group = results[sources == source]
        (center, covariance), weight = reference_fit(group[:, 3:]), len(group) ** 2 / (
            len(group) ** 2 + 400
        )
        delta = center - prior_center
        shrunk_covariance = (
            weight * covariance
            + (1 - weight) * prior_covariance
            + weight * (1 - weight) * np.outer(delta, delta)
        )
        expected = mahalanobis(
            group[:, 3:], prior_center + weight * delta, shrunk_covariance
        )
        np.testing.assert_allclose(group[:, 2], expected, rtol=0.03, atol=0.1)
        np.testing.assert_array_equal(group[:, 1], expected <= 7)
    assert [results[sources == source, 1].sum() for source in ("1", "19", "20")] == [
        0,
        19,
        20,
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert flag_outliers(no_docs).isEmpty()


def test_query_uses_no_python_udfs_and_keeps_high_quality_documents(
    spark, small_tables
):
    with patch(
        "pyspark.sql.udf._wrap_function", side_effect=AssertionError("Python in a task")
    ):
        results = collect_by_key(queries.robust_outliers(spark, small_tables))
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_tables, "documents")
    }
    assert {doc_id: row[:6] for doc_id, row in results.items()} == {
        doc_id: reference_statistics(text) for doc_id, text in texts.items()
    }
    labeled_results = [
        (row["quality"], *results[row["doc_id"]][5:7])
        for row in read_table_rows(small_tables, "labels")
    ]
    assert all(
        kept == quality
        for quality, base_failed, kept in labeled_results
        if not base_failed
    )
