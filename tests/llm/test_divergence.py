"""Test the source audit against a term-by-term reference using Python integers, and against the equivalent SQL."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from attrlens.llm import divergence, queries
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import sort_rows, make_documents_df, make_edge_case_rows, prose


def reference_audit(rows: list[tuple], top_terms: int = 200) -> list[tuple]:
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_shares(term_counts: Counter, vocab: list[str]) -> list[int]:
        total = sum(term_counts[term] + 1 for term in vocab)
        return [1 + 10**9 * (term_counts[term] + 1) // total for term in vocab]

    def rank_by_score(scores: dict[str, int]) -> list[tuple]:
        sorted_items = sorted(
            scores.items(), key=lambda item: (-item[1], item[0].encode())
        )
        return [(*item, rank) for rank, item in enumerate(sorted_items, start=1)]

    result = []
    for lang, sources in counts.items():
        vocab = [term for term, count in doc_freqs[lang].items() if count >= 3]
        baseline = compute_shares(sum(sources.values(), Counter()), vocab)
        shares = {
            source: compute_shares(term_counts, vocab)
            for source, term_counts in sources.items()
        }
        for source, term_counts in sources.items():
            others = shares.keys() - {source}
            pairs = {
                other: sum(
                    (p - q) ** 2 // q for p, q in zip(shares[source], shares[other])
                )
                for other in others
            }
            terms = {
                term: (p - q) ** 2 // q
                for term, p, q in zip(vocab, shares[source], baseline)
                if term_counts[term] and p > q
            }
            result += [(lang, source, "pair", *item) for item in rank_by_score(pairs)]
            result += [
                (lang, source, "term", *item)
                for item in rank_by_score(terms)[:top_terms]
            ]
    return result


@pytest.mark.parametrize("max_broadcast", [divergence.MAX_BROADCAST_BYTES, 0])
def test_bitmap_audit_matches_reference(spark, monkeypatch, max_broadcast):
    rng = random.Random(0)
    sources = ["hot", "hot", "hot", "b", "B", "", None, "ｚ", "😀"]
    texts = [
        (prose(seed, 300), rng.choice(["en", None, ""]), rng.choice(sources))
        for seed in range(120)
    ]
    texts += [(row[1], "en", "odd") for row in make_edge_case_rows()] * 3
    texts += [
        (prose(5, 20_000) * 30, "en", "long"),
        ("12, 13", "en", "silent"),
        ("tie ｚ 😀 Éa", "en", "tied"),
    ] * 3
    texts += [
        ("rare", "no terms", "a"),
        (None, "no terms", "b"),
        *[("alone", "one source", "a")] * 3,
    ]
    texts += [(prose(seed, 12), "many sources", str(seed)) for seed in range(70)]
    rows = [(1, *text, None) for text in texts]
    monkeypatch.setattr(divergence, "MAX_BROADCAST_BYTES", max_broadcast)
    assert sort_rows(
        divergence.audit_sources(make_documents_df(spark, rows, clashing=True))
    ) == sort_rows(reference_audit(rows))


def test_each_term_sets_one_unique_bit_in_one_count_level_per_source(spark):
    rows = [(seed, prose(seed, 4000), "en", f"s{seed % 3}", 0) for seed in range(30)]
    counts = divergence.compute_term_counts(
        make_documents_df(spark, rows).select("lang", "source", "text")
    )
    expected_bitmaps, term_bits = Counter(), set()
    for row in counts.collect():
        expected_bitmaps[row.source, row["count"], row.word] += 1 << row.bit
        term_bits.add((row.term, row.word, row.bit))
    assert (
        len(term_bits)
        == len({row[0] for row in term_bits})
        == len({row[1:] for row in term_bits})
        > 64 * 32
    )
    bitmaps = divergence.build_level_bitmaps(counts).collect()
    assert {
        (row.source, row["count"], row.word): row.bits % 2**64 for row in bitmaps
    } == expected_bitmaps


@pytest.mark.parametrize("count", [0, 9_223_372_035, 9_223_372_036, 10**15])
def test_shares_are_exact_beyond_64_bits(spark, count):
    share = expr(divergence._share_sql(f"{count}L", f"{3 * count + 7}L"))
    assert spark.range(1).select(share).first()[0] == 1 + 10**9 * (count + 1) // (
        3 * count + 7
    )


def test_empty_input_returns_no_rows(no_docs):
    assert divergence.audit_sources(no_docs).collect() == []


def test_query_matches_reference_sql(spark, medium_tables):
    expected = run_sql(medium_tables, queries.SOURCE_DIVERGENCES_SQL, ["documents"])
    assert_same_rows(queries.source_divergences(spark, medium_tables), expected)
