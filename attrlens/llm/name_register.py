"""Build a corpus-wide registry of person names, so that a name found in one text is recognised in all of them."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline, shiftrightunsigned, when, xxhash64

from attrlens.llm import arrays, name_finder, runs
from attrlens.llm.joins import fits_broadcast, lookup_join
from attrlens.llm.name_finder import NameFinder
from attrlens.llm.person_names import FAMILY, FEMALE, GIVEN, MALE, NAME_KINDS
from attrlens.llm.terms import hash_words
from attrlens.session import create_empty_df, stage_as_parquet

# A word counts as a name if it is part of a candidate name in at least this fraction of the texts containing it.
MIN_NAME_SHARE = 0.1
REGISTRY_SCHEMA = "value string, key bigint, kind string, everywhere boolean"
_NAME_PARTS_TYPE = pa.list_(
    pa.struct({"value": pa.string(), "kind": pa.string(), "key": pa.int64()})
)
_SIEVE_BITS_PER_KEY = 256
_MAX_SIEVE_BITS = 1 << 28
_WORD_ROW_BYTES = 64


class Sieve(NamedTuple):
    """A single-hash Bloom filter over word keys, capped at 32 MB for any key count. False positives are possible."""

    bits: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame) -> "Sieve":
        n_bits = min(
            _SIEVE_BITS_PER_KEY << max(keys.count().bit_length(), 12), _MAX_SIEVE_BITS
        )
        positions = keys.select(
            shiftrightunsigned("key", 65 - n_bits.bit_length()).alias("place")
        )
        masks = (
            positions.groupBy(expr("place div 64"))
            .agg(expr("bit_or(shiftleft(1L, int(place % 64)))"))
            .toArrow()
        )
        bits = np.zeros(n_bits // 64, np.int64)
        bits[masks[0].to_numpy()] = masks[1].to_numpy()
        return cls(bits)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. Positions use the key's high bits, as only those depend on the whole word."""
        positions = (
            keys.view(np.uint64) >> 65 - (64 * len(self.bits)).bit_length()
        ).view(np.int64)
        return self.bits[positions >> 6] >> (positions & 63) & 1 > 0

    def texts_with_any(self, texts: pa.Array) -> Iterator[int]:
        for row_slice in arrays.slice_by_bytes(texts):
            words, offsets = hash_words(texts[row_slice])
            yield from (
                row_slice.start
                + np.flatnonzero(arrays.row_sums(self.passes(words), offsets))
            ).tolist()


def hash_names(names: list[str]) -> np.ndarray:
    """Hash the last word of each name, e.g. `neil` for O'Neil."""
    words, offsets = hash_words(pa.array(names, pa.string()))
    return np.append(0, words)[offsets[1:]]


def build_name_registry(texts: DataFrame, finder: NameFinder) -> DataFrame:
    """Return one `REGISTRY_SCHEMA` row per distinct name part, with its kind inferred from its mentions.

    Gendered kinds take precedence over all others. A candidate name is accepted if it is `certain`, or if at least two
    of its words each appear in candidate names in `MIN_NAME_SHARE` or more of the texts containing them. Such words
    are flagged `everywhere` and count as names even on their own. The remaining parts of `certain` names, like Brown,
    count as names only in texts with evidence for it.

    Texts are scanned twice and never shuffled. Only candidate names and word counts are shuffled, after map-side
    aggregation.
    """

    def extract_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            prefiltered = (
                batch["text"]
                .filter(
                    pc.match_substring_regex(batch["text"], name_finder.NAME_PREFILTER)
                )
                .to_pylist()
            )
            per_text = (
                {
                    (tuple(parts.items()), certain)
                    for parts, certain in finder.persons(text)
                }
                for text in prefiltered
            )
            if found := [person for persons in per_text for person in persons]:
                keys = iter(
                    hash_names(
                        [value for parts, _ in found for value, _ in parts]
                    ).tolist()
                )
                parts = pa.array(
                    [[(*part, next(keys)) for part in parts] for parts, _ in found],
                    _NAME_PARTS_TYPE,
                )
                yield pa.record_batch(
                    {"parts": parts, "certain": [certain for _, certain in found]}
                )

    mentions = texts.mapInArrow(
        extract_names,
        "parts array<struct<value string, kind string, key bigint>>, certain boolean",
    )
    candidates = mentions.groupBy("parts", "certain").count()
    parts = stage_as_parquet(
        candidates.select(
            xxhash64("parts").alias("person"), "certain", "count", inline("parts")
        )
    )
    if parts.isEmpty():
        return create_empty_df(texts.sparkSession, REGISTRY_SCHEMA)

    words = parts.groupBy("key").agg(F.sum("count").alias("n_in_names"))
    words = words.join(_document_frequencies(texts, Sieve.of(words)), "key", "left")
    words = stage_as_parquet(
        words.selectExpr(
            "key", f"n_in_names >= {MIN_NAME_SHARE} * ifnull(n_texts, 0) AS everywhere"
        )
    )
    parts = stage_as_parquet(
        lookup_join(
            parts, words, "key", "person", fits_broadcast(words, _WORD_ROW_BYTES)
        )
    )
    name_flags = parts.groupBy("person").agg(
        expr("bool_or(certain) OR count_if(everywhere) > 1 AS is_name")
    )
    names = parts.filter("certain OR everywhere").join(
        name_flags.filter("is_name"), "person", "left_semi"
    )
    n_female, n_male, n_given, n_family = (
        expr(f"sum(if(kind = '{kind}', count, 0))") for kind in NAME_KINDS
    )
    kind = (
        when(n_female > n_male, FEMALE)
        .when(n_male > 0, MALE)
        .when(n_given > n_family, GIVEN)
        .otherwise(FAMILY)
    )
    return stage_as_parquet(
        names.groupBy("value", "key").agg(
            kind.alias("kind"), F.max("everywhere").alias("everywhere")
        )
    )


def _document_frequencies(texts: DataFrame, bloom_filter: Sieve) -> DataFrame:
    """Count the texts containing each word `key` that passes the Bloom filter."""

    def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words, offsets = hash_words(batch["text"])
            positions = np.flatnonzero(Sieve(broadcast_bits.value).passes(words))
            keys = pa.array(words[positions]).dictionary_encode()
            _, key_indices = runs.distinct_pairs(
                offsets.searchsorted(positions, "right"), keys.indices.to_numpy()
            )
            yield pa.record_batch(
                {"key": keys.dictionary, "n_texts": np.bincount(key_indices)}
            )

    broadcast_bits = texts.sparkSession.sparkContext.broadcast(bloom_filter.bits)
    return (
        texts.mapInArrow(count_texts, "key bigint, n_texts bigint")
        .groupBy("key")
        .agg(F.sum("n_texts").alias("n_texts"))
    )
