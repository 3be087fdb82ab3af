"""Vocabulary divergence between sources of the same language, computed in exact integer arithmetic.

A *group* is a (language, source) pair. Its *share* of a term is the smoothed, scaled relative frequency
`p = 1 + floor(scale * (count + 1) / (N + V))`, where V is the language's vocabulary size and N is the group's count of
in-vocabulary tokens. The divergence of shares p from shares q is the chi-square sum of `f = floor((p - q)^2 / q)` over
all V terms.

f depends only on a term's two counts, and a group has few distinct counts, called *levels*, so groups are never
compared term by term. Each level is a bitset of term ids. The popcount of the AND of two levels gives the number of
terms in that contingency table cell, which is multiplied by f. Cells where either count is zero are derived by
subtraction.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    dense_rank,
    desc,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from attrlens.llm import arrays, runs
from attrlens.llm.columns import sanitize_text
from attrlens.llm.joins import MAX_BROADCAST_BYTES
from attrlens.operators.partitioning import detect_hot_keys, salted_lookup_join
from attrlens.session import stage_as_parquet, compute_task_count

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000
_GROUP_KEYS = ["lang", "source"]
_IS_TERM_BYTE = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])
# Larger batches pre-aggregate more text, so fewer partial counts are shuffled.
_COUNT_BATCH_BYTES = 16 << 20
_BLOCKS_PER_TASK = 4
_GROUP_ROW_BYTES = 128
_SOURCES_PER_TILE = 64


def audit_sources(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """Rank the most divergent sources and most overrepresented terms for each group in `docs`.

    Reads only `text`, `lang` and `source`, and returns `lang`, `source`, `part`, `item`, `value` and `rank`. When
    `part` is `pair`, the items are all other sources of the language, and the value is the group's divergence from
    each. When it is `term`, the items are the `top_terms` most overrepresented terms that occur in the group, and the
    value is f against the language-wide share. Rows are ranked by descending value, then by item byte order.

    A term is a run of ASCII letters and non-ASCII characters, with only A-Z lowercased. A language's vocabulary is
    the terms that occur in at least `min_documents` of its rows. A null text, language or source is treated as an
    empty string. Rows are not deduplicated and texts are not truncated. Groups with no terms still get pair rows,
    with value 0 if the language's vocabulary is empty. Empty input returns no rows.
    """
    texts = docs.select(
        *(sanitize_text(name).alias(name) for name in (*_GROUP_KEYS, "text"))
    )
    counts = stage_as_parquet(compute_term_counts(texts, min_documents))
    groups = stage_as_parquet(_compute_group_stats(texts, counts))
    use_broadcast = _fits_broadcast(groups)

    def with_shares(df: DataFrame) -> DataFrame:
        totals = groups.drop("levels")
        if use_broadcast:
            df = df.join(broadcast(totals), _GROUP_KEYS)
        else:
            df = salted_lookup_join(
                df, totals, _GROUP_KEYS, "word", detect_hot_keys(df, *_GROUP_KEYS)
            )
        return df.withColumn("p", F.expr(_share_sql("count", "mass")))

    bitmaps = stage_as_parquet(
        with_shares(build_level_bitmaps(counts)).select(
            *_GROUP_KEYS, "p", "p0", "word", "bits"
        )
    )
    terms = (
        with_shares(counts)
        .withColumn("q", F.expr(_share_sql("lang_count", "lang_mass")))
        .filter("p > q")
    )
    terms = terms.selectExpr(
        *_GROUP_KEYS, "term AS item", f"{_chi_square_term_sql('p', 'q')} AS value"
    )
    return _rank_items(_compute_pairwise_divergence(groups, bitmaps), "pair").union(
        _rank_items(terms, "term").filter(col("rank") <= top_terms)
    )


def compute_term_counts(
    texts: DataFrame, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return `count`, `lang_count` and the term id (64-bit `word` index and `bit`) per group and vocabulary term.

    All steps reuse one shuffle on a hash of the term, so a large language or source does not cause skew. Within each
    hash block, ids are assigned in frequency order, so adjacent ids have similar counts and a word spans few levels.
    """
    partial_schema = (
        "lang string, source string, term string, count bigint, n_documents bigint"
    )
    n_blocks = _BLOCKS_PER_TASK * compute_task_count(texts.sparkSession)
    partial_counts = texts.mapInArrow(_count_terms, partial_schema).withColumn(
        "block", pmod(xxhash64("term"), n_blocks)
    )
    sums = (F.sum(name).alias(name) for name in ("count", "n_documents"))
    counts = (
        partial_counts.repartition("lang", "block")
        .groupBy("lang", "block", "term", "source")
        .agg(*sums)
    )

    term_window = Window.partitionBy("term", "block", "lang")
    counts = counts.withColumns(
        {
            "lang_count": F.sum("count").over(term_window),
            "n_documents": F.sum("n_documents").over(term_window),
        }
    )
    term_index = (
        dense_rank().over(
            Window.partitionBy("block", "lang").orderBy("lang_count", "term")
        )
        - 1
    )
    indexed = counts.filter(col("n_documents") >= min_documents).withColumn(
        "place", term_index
    )
    id_exprs = f"place div 64 * {n_blocks} + block AS word", "place % 64 AS bit"
    return indexed.selectExpr(*_GROUP_KEYS, "term", "count", "lang_count", *id_exprs)


def build_level_bitmaps(counts: DataFrame) -> DataFrame:
    """Build a sparse bitset of term ids for each group and `count`, with one row of `bits` per non-zero `word`."""
    return counts.groupBy(*_GROUP_KEYS, "count", "word").agg(_bitset_agg())


def _bitset_agg() -> Column:
    return F.expr("bit_or(shiftleft(1L, bit)) AS bits")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, _COUNT_BATCH_BYTES):
        batch = batch.sort_by([(name, "ascending") for name in _GROUP_KEYS])
        langs, sources = (
            batch[name].dictionary_encode().indices.to_numpy() for name in _GROUP_KEYS
        )
        group_ids = (runs.run_start_mask(langs) | runs.run_start_mask(sources)).cumsum()
        terms, offsets = runs.split(pc.ascii_lower(batch["text"]), _IS_TERM_BYTE)

        term_row_keys = np.sort(
            terms.indices.to_numpy().astype(np.int64) << 32
            | arrays.parent_row_indices(offsets)
        )
        term_ids, rows = term_row_keys >> 32, term_row_keys & 0xFFFFFFFF
        starts = np.flatnonzero(
            runs.run_start_mask(term_ids) | runs.run_start_mask(group_ids[rows])
        )
        run_offsets = np.append(starts, len(term_row_keys))
        yield pa.record_batch(
            {
                **{name: batch[name].take(rows[starts]) for name in _GROUP_KEYS},
                "term": terms.dictionary.take(term_ids[starts]).cast(pa.string()),
                "count": np.diff(run_offsets),
                "n_documents": arrays.row_sums(
                    runs.run_start_mask(term_row_keys), run_offsets
                ),
            }
        )


def _compute_group_stats(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute each group's `mass` (N + V), `lang_mass`, `p0` (the share of an unseen term) and `levels`.

    `levels` holds the share and number of terms for each positive count. N tokens yield fewer than sqrt(2N) levels.
    """
    level_sizes = counts.groupBy(*_GROUP_KEYS, "count").agg(F.count("*").alias("size"))
    group_levels = level_sizes.groupBy(*_GROUP_KEYS).agg(
        F.expr("sum(count * size) AS n_tokens"),
        F.expr("collect_list(struct(count, size)) AS levels"),
    )
    vocab_bitmaps = counts.groupBy("lang", "word").agg(
        _bitset_agg(), F.sum("count").alias("count")
    )
    all_groups = texts.select(*_GROUP_KEYS).distinct()
    lang_stats = (
        vocab_bitmaps.unionByName(all_groups, allowMissingColumns=True)
        .groupBy("lang")
        .agg(
            F.expr("coalesce(sum(bit_count(bits)), 0) AS n_terms"),
            F.expr("sum(count + bit_count(bits)) AS lang_mass"),
            F.count("source").alias("n_sources"),
        )
    )
    groups = all_groups.join(group_levels, _GROUP_KEYS, "left").join(lang_stats, "lang")
    groups = groups.withColumn(
        "mass", F.expr("greatest(coalesce(n_tokens, 0) + n_terms, 1)")
    )
    levels_sql = f"transform(levels, level -> struct({_share_sql('level.count', 'mass')} AS p, level.size AS size))"
    return groups.withColumns(
        {
            "p0": F.expr(_share_sql("0", "mass")),
            "levels": F.expr(f"coalesce({levels_sql}, array())"),
        }
    )


def _compute_pairwise_divergence(groups: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Compute each group's divergence from every other source (`item`) of the same language.

    The baseline assumes disjoint vocabularies: each level's terms have a zero count on the other side, and the rest
    of the V terms are zero on both sides. Each level intersection then adds a correction for its shared terms.
    """
    directions = (("one", "other"), ("other", "one"))

    def explode_directions(pairs: DataFrame, value_sql) -> DataFrame:
        structs = (
            f"struct({a}.source AS source, {b}.source AS item, {value_sql(a, b)} AS value)"
            for a, b in directions
        )
        return pairs.selectExpr("lang", f"inline(array({', '.join(structs)}))")

    def disjoint_baseline_sql(a: str, b: str) -> str:
        both_unseen = _chi_square_term_sql(f"{a}.p0", f"{b}.p0")
        one_sided = {
            a: _chi_square_term_sql("level.p", f"{b}.p0"),
            b: _chi_square_term_sql(f"{a}.p0", "level.p"),
        }
        sums = (
            _cast_decimal_sql(
                f"aggregate({side}.levels, 0L, (total, level) -> total + level.size * ({f} - {both_unseen}))"
            )
            for side, f in one_sided.items()
        )
        return f"{' + '.join(sums)} + {a}.n_terms * {both_unseen}"

    def overlap_correction_sql(a: str, b: str) -> str:
        p = f"{a}.p"
        q = f"{b}.p"
        p0 = f"{a}.p0"
        q0 = f"{b}.p0"
        return f"{_cast_decimal_sql('size')} * ({_chi_square_term_sql(p, q)} - {_chi_square_term_sql(p, q0)} - {_chi_square_term_sql(p0, q)} + {_chi_square_term_sql(p0, q0)})"

    contributions = explode_directions(
        _build_source_pairs(groups), disjoint_baseline_sql
    ).union(
        explode_directions(_count_level_intersections(bitmaps), overlap_correction_sql)
    )
    return contributions.groupBy(*_GROUP_KEYS, "item").agg(
        F.sum("value").cast("bigint").alias("value")
    )


def _count_level_intersections(bitmaps: DataFrame) -> DataFrame:
    """Self-join the bitsets on `word` to get the intersection `size` of levels where `one.source < other.source`."""
    joined = bitmaps.alias("one").join(
        bitmaps.alias("other").hint("merge"), ["word", "lang"]
    )
    joined = joined.filter("one.bits & other.bits != 0 AND one.source < other.source")
    level_cols = {
        side: [f"{side}.{name}" for name in ("source", "p", "p0")]
        for side in ("one", "other")
    }
    intersections = joined.groupBy(
        "lang", *level_cols["one"], *level_cols["other"]
    ).agg(F.expr("sum(bit_count(one.bits & other.bits)) AS size"))
    return intersections.select(
        "lang",
        "size",
        *(struct(*fields).alias(side) for side, fields in level_cols.items()),
    )


def _build_source_pairs(groups: DataFrame) -> DataFrame:
    """Build all (`one`, `other`) group pairs per language. The self-join is tiled for languages with many sources."""
    n_tiles = f"int(ceil(n_sources / {_SOURCES_PER_TILE}))"
    group_struct = "struct(source, p0, levels, n_terms)"
    left = groups.selectExpr(
        "lang", f"{group_struct} AS one", f"pmod(hash(source), {n_tiles}) AS tile"
    )
    right = groups.selectExpr(
        "lang",
        f"{group_struct} AS other",
        f"explode(sequence(0, {n_tiles} - 1)) AS tile",
    )
    left, right = (
        side.repartition(compute_task_count(groups.sparkSession), "lang", "tile")
        for side in (left, right)
    )
    return left.join(right.hint("merge"), ["lang", "tile"]).filter(
        "one.source < other.source"
    )


def _fits_broadcast(groups: DataFrame) -> bool:
    n_bytes = groups.agg(
        F.sum(octet_length("lang") + octet_length("source") + _GROUP_ROW_BYTES)
    ).first()[0]
    return (n_bytes or 0) <= MAX_BROADCAST_BYTES


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    """Rank items within each group. Filtering on the rank lets Spark apply a per-group limit before the shuffle."""
    rank = row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(desc("value"), "item")
    )
    return items.select(
        *_GROUP_KEYS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def _share_sql(count: str, mass: str) -> str:
    """Build the SQL for a term's share, using decimals above about nine billion occurrences to avoid overflow."""
    bigint_sql, decimal_sql = (
        f"({operand} + 1) * {SCALE}L div {mass}"
        for operand in (count, _cast_decimal_sql(count))
    )
    return f"(1 + if({count} < {(1 << 63) // SCALE}, {bigint_sql}, {decimal_sql}))"


def _chi_square_term_sql(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div {q})"


def _cast_decimal_sql(expr: str) -> str:
    return f"CAST({expr} AS decimal(20, 0))"
