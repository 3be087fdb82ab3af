"""Test the latent space against an exact SVD, and leak detection against injected leaks and a brute-force search."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from attrlens.llm import arrays, decontamination, latent_space, queries
from attrlens.llm.columns import select_id_and_text
from attrlens.llm.decontamination import drop_leaks, find_leaks, flag_leaks
from attrlens.llm.terms import hash_words
from tests.comparison import collect_by_key, read_table_rows
from tests.llm.corpus import (
    VOCABULARY,
    sort_rows,
    make_documents_df,
    make_edge_case_rows,
    prose,
)

BENCHMARK_ITEMS = [prose(7000 + i, 15 + i % 45) for i in range(300)]


def hashed(*texts: str) -> list[list[int]]:
    return arrays.unflatten_lists(*hash_words(pa.array(texts))).to_pylist()


def make_benchmark_df(spark, rows: list[tuple]):
    return spark.createDataFrame(
        [(*row, None)[:3] for row in rows], "item_id bigint, text string, answer string"
    )


def embed_in_prose(seed: int, passage: str) -> str:
    return f"{prose(seed, 20 + seed % 37)} {passage} {prose(-seed - 1, 50)}"


def plain_common_length(one: list, other: list) -> int:
    row = [0] * (len(other) + 1)
    for word in one:
        prev_row, row = row, [0]
        for j, other_word in enumerate(other):
            row.append(
                prev_row[j] + 1 if word == other_word else max(prev_row[j + 1], row[-1])
            )
    return row[-1]


def test_word_hashes_normalize_text_and_distinguish_spellings():
    variants = hashed("Die Straße, „ＡＢＣ“—été!", "die STRASSE abc ÉTÉ")
    assert variants[0] == variants[1] and len(variants[0]) == 4
    words = [
        f"{'a' * before}b{'a' * after}" for before in range(20) for after in range(20)
    ]
    assert len(set(hashed(" ".join(words))[0])) == len(words)
    assert list(map(len, hashed("", "?!", "漢字かな"))) == [0, 0, 4]


def test_bit_parallel_lcs_matches_reference():
    rng = np.random.default_rng(0)
    passages = rng.integers(12, size=(50, 32))
    windows = rng.integers(12, size=(50, 64))
    expected = list(map(plain_common_length, passages, windows))
    assert decontamination._batch_lcs_lengths(passages, windows).tolist() == expected
    for words, window in zip(rng.integers(9, size=(20, 100)), windows):
        lengths = plain_common_length(words, window), plain_common_length(
            words[:70], window
        )
        assert (
            decontamination._BenchmarkItem(0, words, 70).common_lengths(window)
            == lengths
        )


def test_latent_space_matches_top_singular_values(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(VOCABULARY[i % 6 * 12 :][:12], k=30)) for i in range(120)
    ]
    df = select_id_and_text(make_documents_df(spark, list(enumerate(texts))))
    passages = list(map(np.array, hashed(*texts)))
    weights = latent_space.compute_idf(
        corpus := latent_space.build_corpus_passages(df), passages
    )
    space = latent_space.fit_space(
        weights, corpus, latent_space.select_context_terms(corpus), passages, rank=6
    )

    counts = np.array(
        [
            np.bincount(space.numbers(passage), minlength=len(space.terms))
            for passage in passages
        ]
    )
    idf = np.log(122 / ((counts > 0).sum(axis=0) + 1))
    tfidf = counts * idf / np.linalg.norm(counts * idf, axis=1, keepdims=True)
    singular_values = np.linalg.norm(
        tfidf @ (space.vectors[:-1] / idf[:, None]), axis=0
    )
    np.testing.assert_allclose(singular_values, np.linalg.svd(tfidf).S[:6], rtol=0.01)


def test_latent_space_is_fitted_on_all_passages(spark, monkeypatch):
    rng = random.Random(0)
    original_fit = latent_space.fit_space
    spaces = []
    topics = [
        " ".join(rng.choices(VOCABULARY[topic * 8 :][:8], k=300 * topic + 50))
        for topic in range(5)
    ]
    texts = [" ".join(topics), topics[1], ""]
    item = " ".join(VOCABULARY[36:48])
    monkeypatch.setattr(latent_space, "_PASSAGES_PER_PACK", 50, raising=False)
    monkeypatch.setattr(
        latent_space,
        "fit_space",
        lambda *args: spaces.append(original_fit(*args)) or spaces[-1],
    )
    find_leaks(
        make_documents_df(spark, list(enumerate(texts))),
        make_benchmark_df(spark, [(0, item)]),
    )

    (space,) = spaces
    passages = [
        words[start : start + 32]
        for words in hashed(*texts, item)
        for start in range(0, len(words), 32)
    ]
    assert set(space.terms.to_pylist()) == {
        word for passage in passages for word in passage
    }
    matrix = np.array(
        [
            np.bincount(space.numbers(passage), minlength=len(space.terms))
            for passage in passages
        ]
    )
    matrix = (
        matrix
        * space.idf[:-1]
        / np.linalg.norm(matrix * space.idf[:-1], axis=1, keepdims=True)
    )
    matrix[:-1] /= np.sqrt(len(matrix) - 1)
    singular_values = np.linalg.norm(
        matrix @ (space.vectors[:-1] / space.idf[:-1, None]), axis=0
    )
    np.testing.assert_allclose(
        singular_values[:20], np.linalg.svd(matrix).S[:20], rtol=1e-3
    )


def test_detects_copies_and_paraphrases_but_not_near_misses(spark):
    question = prose(1, 40)
    answer = "forty two bridges"
    long_item = prose(2, 400)
    paraphrase = " ".join(
        "other" if i % 5 < 2 else word for i, word in enumerate(question.split())
    )
    injected_passages = {
        1: BENCHMARK_ITEMS[3],
        2: BENCHMARK_ITEMS[4].upper().replace(" ", " -\n"),
        3: " ".join(
            "other" if i % 5 == 2 else word
            for i, word in enumerate(BENCHMARK_ITEMS[30].split())
        ),
        4: f"{paraphrase} It is Forty-two bridges.",
        5: " ".join(long_item.split()[100:170]),
        6: f"{paraphrase} Nobody knows.",
        7: f"They counted {answer}.",
        8: " ".join(BENCHMARK_ITEMS[40].split()[10:17]),
        9: " ".join(sorted(BENCHMARK_ITEMS[41].split())),
        11: " ".join(BENCHMARK_ITEMS[42].split()[18:38]),
    }
    rows = [
        (doc_id, embed_in_prose(doc_id + 10, passage))
        for doc_id, passage in injected_passages.items()
    ]
    rows += [
        (10, f"{prose(3, 20_000) * 25} {BENCHMARK_ITEMS[0]}"),
        *((100 + seed, prose(100 + seed, 300)) for seed in range(50)),
    ]
    benchmark = make_benchmark_df(
        spark, [*enumerate(BENCHMARK_ITEMS), (900, question, answer), (901, long_item)]
    )
    leaks = collect_by_key(
        find_leaks(make_documents_df(spark, rows), benchmark, block_bytes=40_000), 2
    )
    assert set(leaks) == {
        (1, 3),
        (2, 4),
        (3, 30),
        (4, 900),
        (5, 901),
        (10, 0),
        (11, 42),
    }
    assert leaks[1, 3][:2] == (1, True) and leaks[4, 900][1] and leaks[4, 900][0] < 0.7


def test_cosine_search_has_high_recall_against_brute_force(spark):
    rng = random.Random(0)

    def perturb(item: str) -> str:
        return " ".join(
            rng.choice(VOCABULARY) if rng.random() < 0.25 else word
            for word in item.split()
        )

    texts = [
        embed_in_prose(i, perturb(item)) for i, item in enumerate(BENCHMARK_ITEMS[:150])
    ]
    leaks = collect_by_key(
        find_leaks(
            make_documents_df(spark, list(enumerate(texts))),
            make_benchmark_df(spark, list(enumerate(BENCHMARK_ITEMS))),
        ),
        2,
    )
    lcs_ratios = {
        (doc_id, item_id): plain_common_length(item, words) / len(item)
        for (doc_id, words), (item_id, item) in product(
            enumerate(hashed(*texts)), enumerate(hashed(*BENCHMARK_ITEMS))
        )
        if 2 * sum(word in words for word in item) >= len(item)
    }
    true_leaks = {pair for pair, ratio in lcs_ratios.items() if ratio >= 0.7}
    assert (
        len(true_leaks) > 100
        and leaks.keys() <= lcs_ratios.keys()
        and len(leaks.keys() & true_leaks) >= 0.97 * len(true_leaks)
    )


def test_short_items_require_full_match_and_blocks_share_scans(spark, monkeypatch):
    items = [
        "Who wrote the novel Middlemarch? George Eliot",
        "capital of Peru",
        "Zanzibar",
        *BENCHMARK_ITEMS[:4],
    ]
    texts = [
        items[0],
        embed_in_prose(1, "CAPITAL of\nPeru!"),
        "zanzibar",
        embed_in_prose(3, BENCHMARK_ITEMS[0]),
    ]
    texts += [
        "Who wrote the novel Middlemarch? George",
        "the capital of",
        "Peru of capital",
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))
    df_class = type(spark.range(0))
    scanned_columns = []
    original_map = df_class.mapInArrow
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda df, *args: scanned_columns.extend(df.columns) or original_map(df, *args),
    )
    leaks = find_leaks(
        docs, make_benchmark_df(spark, list(enumerate(items))), block_bytes=200
    )
    assert (
        set(collect_by_key(leaks, 2)) == {(i, i) for i in range(4)}
        and scanned_columns.count("text") == 2
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark, odd_docs):
    item = prose(99, 40)
    benchmark = make_benchmark_df(
        spark, [(2, item), (1, item), (1, item), (3, None), (None, ""), (4, "one text")]
    )
    leaks = find_leaks(odd_docs, benchmark.withColumn("doc_id", benchmark["text"]))
    expected_flags = dict.fromkeys((500, 501, None), (True, 2, 1)) | {502: (True, 1, 4)}
    expected = [
        (row[0], *expected_flags.get(row[0], (False, 0, None)))
        for row in make_edge_case_rows()
    ]
    assert sort_rows(
        flag_leaks(odd_docs, leaks).select(
            "doc_id", "contaminated", "n_items", "item_id"
        )
    ) == sort_rows(expected)
    assert sort_rows(drop_leaks(odd_docs, leaks)) == sort_rows(
        odd_docs.filter("doc_id NOT IN (500, 501, 502)")
    )


@pytest.mark.parametrize(
    ("docs", "items"), [("no_docs", BENCHMARK_ITEMS[:2]), ("odd_docs", [])]
)
def test_empty_documents_or_benchmark_returns_no_leaks(spark, request, docs, items):
    assert find_leaks(
        request.getfixturevalue(docs), make_benchmark_df(spark, list(enumerate(items)))
    ).isEmpty()


def test_query_flags_documents_containing_benchmark_items(spark, medium_tables):
    items = [
        np.array(*hashed(row["text"])).tobytes()
        for row in read_table_rows(medium_tables, "benchmark")
    ]
    texts = {
        row["doc_id"]: np.array(*hashed(row["text"])).tobytes()
        for row in read_table_rows(medium_tables, "documents")
    }
    expected = {
        doc_id: (any(item in text for item in items),) for doc_id, text in texts.items()
    }
    assert (True,) in expected.values()
    assert (
        collect_by_key(
            queries.benchmark_leaks(spark, medium_tables).select(
                "doc_id", "contaminated"
            )
        )
        == expected
    )
