"""Test the character model against reference counts, Viterbi against brute force, and the classifier on unseen obfuscated text.

All insults and their obfuscations are synthetic test data.
"""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from attrlens.llm import char_model, deobfuscation, queries, runs, toxicity
from attrlens.llm.deobfuscation import LEETSPEAK, NoisyChannel
from attrlens.llm.tables import read_table
from attrlens.operators import selection
from tests.comparison import collect_by_key, read_table_rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose

INSULTS = ["nitwit", "buffoon", "dimwit", "blockhead", "scoundrel"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_text_with_words(seed: int, *extra_words: str) -> str:
    rng = random.Random(seed)
    words = prose(seed, 40 + seed % 200).split()
    for word in extra_words:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def obfuscate_word(word: str, seed: int) -> str:
    rng = random.Random(seed)
    substitutions = {
        letter: [symbol for symbol, letters in LEETSPEAK.items() if letter in letters]
        or [letter]
        for letter in word
    }
    leet = [
        rng.choice(substitutions[letter]) if i % 2 else letter
        for i, letter in enumerate(word)
    ]
    elongated = [letter * rng.choice([1, 1, 3, 9]) for letter in word]
    return [
        "".join(leet),
        rng.choice(" .-_*").join(word.upper()),
        "".join(elongated),
        ".".join(leet),
    ][seed % 4]


TEXTS = [
    make_text_with_words(
        seed, *random.Random(seed).sample(INSULTS, seed % 3 * (seed % 4 == 0))
    )
    for seed in range(600)
]
TRUE_LABELS = [
    (seed, int(any(insult in text for insult in INSULTS)))
    for seed, text in enumerate(TEXTS)
]


def fit_toxicity_model(
    spark, labels: list[tuple], texts: list[str] = TEXTS, **options
) -> toxicity.ToxicityModel:
    docs_df = make_documents_df(spark, list(enumerate(texts)), clashing=True)
    return toxicity.fit(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), **options)


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    return fit_toxicity_model(
        spark, [*TRUE_LABELS, *TRUE_LABELS[:9], (None, 1), (1, None), (2, 7), (9999, 1)]
    )


def restored(model: toxicity.ToxicityModel, *texts: str) -> list[str]:
    return deobfuscation.restore_texts(pa.array(texts), model.language).to_pylist()


def test_char_model_matches_interpolated_ngram_counts(spark, monkeypatch):
    # Use a hash table large enough that none of these n-grams collide.
    monkeypatch.setattr(char_model, "TABLE_BITS", 26)
    language_model = char_model.fit(make_documents_df(spark, list(enumerate(TEXTS))))
    counts = Counter()
    for word, frequency in Counter(
        re.findall(r"[^\W\d_]+", " ".join(TEXTS).lower())
    ).items():
        for ngram in (
            f"    {word} "[end - size : end + 1]
            for end in range(4, len(word) + 5)
            for size in range(5)
        ):
            counts.update({ngram: frequency, f"{ngram[:-1]}?": frequency})
    for word in ("nitwit", "bacedi", "nitba", "zzz"):
        probs = np.full(len(word) + 1, 1 / 1000)
        for size in range(5):
            ngrams = [
                f"    {word} "[end - size : end + 1] for end in range(4, len(word) + 5)
            ]
            probs = ([counts[ngram] for ngram in ngrams] + 8 * probs) / [
                counts[f"{ngram[:-1]}?"] + 8 for ngram in ngrams
            ]
        symbols, contexts, _ = char_model.extract_char_ngrams(pa.array([word]))
        np.testing.assert_allclose(
            language_model.costs(contexts, symbols), -np.log(probs), atol=1e-9
        )


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("nitwba1!|<*. 7", min_size=1, max_size=6), min_size=1, max_size=4)
)
def test_viterbi_finds_minimum_cost_path(model, segments):
    lattices = deobfuscation.build_lattices(
        *char_model.to_code_points(pa.array(segments)), NoisyChannel()
    )

    def enumerate_paths(position: int, end: int) -> list[list[int]]:
        arcs = (
            range(*lattices.arc_offsets[position : position + 2])
            if position < end
            else ()
        )
        return [
            [arc, *rest]
            for arc in arcs
            for rest in enumerate_paths(position + lattices.widths[arc], end)
        ] or [[]]

    def compute_costs(paths: list) -> np.ndarray:
        texts = [
            "".join(
                chr(code_point)
                for code_point in lattices.readings[path]
                if code_point >= 0
            )
            for path in paths
        ]
        symbols, contexts, path_indices = char_model.extract_char_ngrams(
            pa.array(texts)
        )
        language_costs = np.bincount(
            path_indices, model.language.costs(contexts, symbols), len(paths)
        )
        return language_costs + [lattices.costs[path].sum() for path in paths]

    best_arcs = deobfuscation.find_best_paths(lattices, model.language)
    for i, path in enumerate(
        np.split(
            best_arcs,
            best_arcs.searchsorted(lattices.arc_offsets[lattices.offsets[1:-1]]),
        )
    ):
        candidates = enumerate_paths(*lattices.offsets[i : i + 2])
        assert path.tolist() in candidates and math.isclose(
            compute_costs([path])[0], compute_costs(candidates).min(), abs_tol=1e-9
        )


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("N1tw!t!", "nitwit!"),
        ("bacedi d i m\tw i t, bacedi", "bacedi dimwit, bacedi"),
        ("b.u.f.f.o.o.n", "buffoon"),
        ("buuuffffff" + "o" * 500 + "n", "buffoon"),
        ("$ c 0 u n d r 3 1", "scoundrel"),
        ("b|()c|<|-|ead", "blockhead"),
        ("Wé zo\N{COMBINING DIAERESIS}", "wé zö"),
        ("d*mw*t", "dimwit"),
        ("ｎｉｔ\N{ZERO WIDTH SPACE}wit", "nitwit"),
        (" Bacedi, 2024:  3.5 + 1\n", "bacedi, 2024: 3.5 + 1"),
    ],
)
def test_restores_obfuscated_text_and_only_normalizes_plain_text(model, written, meant):
    assert restored(model, "n i", written, "t w", "") == ["n i", meant, "t w", ""]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text() | st.text("ab1|* .\n", max_size=150), min_size=1, max_size=5))
def test_deobfuscation_is_independent_of_other_texts_in_batch(model, texts):
    assert restored(model, *texts) == [restored(model, text)[0] for text in texts]


def test_detects_single_obfuscated_insult_without_obfuscated_training_data(model):
    obfuscated_texts = pa.array(
        [
            make_text_with_words(seed, obfuscate_word(INSULTS[seed % 5], seed))
            for seed in range(1000, 1200)
        ]
    )
    assert np.mean(model.probability(obfuscated_texts) >= 0.5) >= 0.95
    assert (
        np.mean(
            model.cues.features(
                *runs.split(char_model.normalize_texts(obfuscated_texts))
            )[:, 1]
            > 0
        )
        < 0.1
    )
    assert (
        model.probability(
            pa.array([make_text_with_words(seed) for seed in range(1000, 1200)])
        ).max()
        < 0.5
    )


def test_detects_insults_at_end_of_multi_megabyte_text(spark, model):
    clean_text = prose(1, 20_000) * 30
    docs_df = make_documents_df(
        spark,
        [
            (1, clean_text),
            (2, f"{clean_text} n1tw1t d i m w i t"),
            (3, "a1|*" * 50_000),
        ],
        clashing=True,
    )
    non_toxic_df = toxicity.drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns and sorted(
        collect_by_key(non_toxic_df.select("doc_id"))
    ) == [1, 3]


def test_multi_megabyte_word_is_restored_intact_with_bounded_memory(model):
    long_word = "wé字" * 700_000
    tracemalloc.start()
    assert (
        restored(model, long_word) == [long_word]
        and model.probability(pa.array([long_word])) < 0.5
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 100 << 20


def test_benign_words_in_duplicated_toxic_text_are_not_learned_as_cues(
    spark, monkeypatch
):
    monkeypatch.setattr(selection, "MAX_BROADCAST_BYTES", 0)
    texts = TEXTS + [f"quixotic nitwit {prose(seed, 3)}" for seed in range(100)]
    fitted_model = fit_toxicity_model(
        spark,
        TRUE_LABELS + [(600 + seed, 1) for seed in range(100)],
        texts,
        fit_documents=120,
    )
    assert fitted_model.probability(
        pa.array(
            [make_text_with_words(1, "quixotic"), make_text_with_words(1, "dimwit")]
        )
    ).round().tolist() == [0, 1]


def test_edge_case_scores_depend_only_on_text(odd_docs, no_docs, model):
    rows = toxicity.with_toxicity_scores(
        deobfuscation.with_restored_text(odd_docs, model.language), model
    ).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 < row.score < 0.5 and row.predicted == 0 for row in rows
    )
    assert len({(row.text or "", row.restored, row.score) for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    assert toxicity.with_toxicity_scores(no_docs, model).isEmpty()


@pytest.mark.parametrize(
    ("texts", "labels", "verdict"),
    [([], [], 0), (TEXTS[:9], [(doc_id, 1) for doc_id in range(9)], 1)],
)
def test_empty_or_single_class_training_data_gives_constant_score(
    spark, texts, labels, verdict
):
    (score,) = set(
        fit_toxicity_model(spark, labels, texts).probability(
            pa.array(["", "n1twit", *TEXTS[:5]])
        )
    )
    assert round(score) == verdict


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, medium_tables, tmp_path
):
    scores = collect_by_key(queries.toxicity_scores(spark, medium_tables))
    held_out_rows = [
        row
        for row in read_table_rows(medium_tables, "labels")
        if scores[row["doc_id"]][0]
    ]
    assert (
        len(held_out_rows) > 50
        and np.mean([scores[row["doc_id"]][2] == row["toxic"] for row in held_out_rows])
        >= 0.95
    )

    flipped_label = when(queries.is_held_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    read_table(spark, medium_tables, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_tables}/documents.parquet")
    assert collect_by_key(queries.toxicity_scores(spark, str(tmp_path))) == scores
