"""Pseudonymize personal data (PII) with synthetic surrogates that keep texts natural and entities distinguishable."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from attrlens.functions.records import with_pushdown_barrier
from attrlens.llm import lookalikes
from attrlens.llm.columns import sanitize_text
from attrlens.llm.entities import POSSIBLE_NAME, EntityDetector
from attrlens.llm.joins import lookup_join
from attrlens.llm.name_register import Sieve, build_name_registry
from attrlens.llm.person_names import NAME_KINDS, NAME_LEXICONS, NameLexicon
from attrlens.operators.selection import prefilter_by_keys
from attrlens.session import create_empty_df, stage_as_parquet

SPANS_SCHEMA = "array<struct<start int, end int, kind string>>"
_SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32(), "kind": pa.string()}
_CANDIDATE_GROWTH_FACTOR = 4


def replace_personal_data(
    docs_df: DataFrame, key: bytes, lexicons: Mapping[str, NameLexicon] = NAME_LEXICONS
) -> DataFrame:
    """Return `row`, each input row as a struct with `text` pseudonymized, and `spans`, the surrogate offsets in that text.

    Detects names; street, email, IP and MAC addresses; phone, card, bank account and social security numbers; and
    secrets. A surrogate preserves the kind, script, gender, format and check digit validity of the original. Across the
    corpus, each entity maps to one surrogate regardless of formatting, surrogates are unique, and none equals a
    detected value.

    Names and their genders are first learned from the whole corpus, so a name detected in any text is replaced in all.

    Only documents with mentions are shuffled. They are first staged unredacted in the shared directory, which must be
    as well protected as the input. All other rows pass through unchanged, including null and empty texts. Texts are
    scanned in full regardless of length. Duplicate rows are preserved, and an empty table returns no rows. Only `text`
    is inspected; other columns can have any name.
    """
    if not key:
        raise ValueError("The key must not be empty")
    detector = EntityDetector(lexicons)
    registry_df = build_name_registry(
        docs_df.select(sanitize_text().alias("text")), detector.finder
    )
    global_names_df = registry_df.filter("everywhere")
    broadcast_bits = (
        None
        if global_names_df.isEmpty()
        else docs_df.sparkSession.sparkContext.broadcast(Sieve.of(global_names_df).bits)
    )

    @arrow_udf("array<struct<start int, end int, kind string, value string>>")
    def find_mentions(texts: pa.Array) -> pa.Array:
        mentions_by_row = detector.mentions(
            texts, broadcast_bits and Sieve(broadcast_bits.value)
        )
        rows = [mentions_by_row.get(row, []) for row in range(len(texts))]
        return pa.array(
            rows, pa.list_(pa.struct(_SPAN_FIELDS | {"value": pa.string()}))
        )

    @arrow_udf(f"struct<text string, spans {SPANS_SCHEMA}>")
    def rewrite_texts(texts: pa.Array, edits: pa.Array) -> pa.Array:
        rewritten = [
            _apply_edits(text.as_py(), text_edits.as_py() or [])
            for text, text_edits in zip(texts, edits)
        ]
        return pa.array(
            rewritten,
            pa.struct(
                {"text": pa.string(), "spans": pa.list_(pa.struct(_SPAN_FIELDS))}
            ),
        )

    scanned_df = docs_df.select(
        struct("*").alias("row"),
        with_pushdown_barrier(find_mentions(sanitize_text())).alias("mentions"),
    )
    clean_df = scanned_df.filter(size("mentions") == 0).select(
        "row", array().cast(SPANS_SCHEMA).alias("spans")
    )
    # The generated row ids are only read from the staged data, so a task retry cannot change them.
    pii_df = stage_as_parquet(
        scanned_df.filter(size("mentions") > 0).withColumn(
            "number", monotonically_increasing_id()
        )
    )

    mentions_df = pii_df.select("number", inline("mentions")).withColumn(
        "entity", struct("kind", "value")
    )
    entities_df = stage_as_parquet(
        _resolve_entities(mentions_df.select("kind", "value").distinct(), registry_df)
    )
    surrogates_df = entities_df.join(
        assign_surrogates(entities_df, key, lexicons), ["kind", "value"]
    ).drop("value")
    sorted_edits = sort_array(
        collect_list(struct("start", "end", "kind", "surrogate"))
    ).alias("edits")
    edits_df = lookup_join(
        mentions_df.drop("kind", "value"), surrogates_df, "entity", salt_by="number"
    ).dropna()

    rewritten_df = pii_df.drop("mentions").join(
        edits_df.groupBy("number").agg(sorted_edits), "number", "left"
    )
    rewritten_df = rewritten_df.withColumn(
        "new", rewrite_texts(sanitize_text("row.text"), "edits")
    )
    return clean_df.union(
        rewritten_df.select(col("row").withField("text", col("new.text")), "new.spans")
    )


def assign_surrogates(
    entities_df: DataFrame,
    key: bytes,
    lexicons: Mapping[str, NameLexicon] = NAME_LEXICONS,
) -> DataFrame:
    """Return `kind`, `value` and a unique `surrogate` for each distinct entity.

    Each entity proposes its first candidate, derived from `key`, that is neither a real value nor already assigned. If
    several entities propose the same candidate, the first in sort order gets it and the rest retry with more candidates
    each round. The result is therefore independent of partitioning and, for a given key, differs between corpora only
    where there was a collision. An exhausted format falls back to longer values, so every entity is eventually assigned.
    """
    pending_df = stage_as_parquet(entities_df.select("kind", "value").distinct())
    real_values_df = pending_df.select(col("value").alias("surrogate"))
    assigned_df = create_empty_df(
        entities_df.sparkSession, "kind string, value string, surrogate string"
    )

    @arrow_udf("string")
    def generate_candidates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        rows = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())
        return pa.array(
            [lookalikes.generate_surrogate(key, *row, lexicons) for row in rows],
            pa.string(),
        )

    attempts = range(1)
    while not pending_df.isEmpty():
        attempts_df = pending_df.withColumn(
            "attempt", expr(f"explode(sequence({attempts[0]}, {attempts[-1]}))")
        )
        candidates_df = stage_as_parquet(
            attempts_df.withColumn(
                "surrogate", generate_candidates("kind", "value", "attempt")
            )
        )
        reserved_df = prefilter_by_keys(
            real_values_df.union(assigned_df.select("surrogate")),
            candidates_df.select("surrogate"),
        )
        available = candidates_df.join(reserved_df, "surrogate", "left_anti").groupBy(
            "kind", "value"
        )
        proposals = available.agg(
            min_by("surrogate", "attempt").alias("surrogate")
        ).groupBy("surrogate")
        accepted_df = stage_as_parquet(
            proposals.agg(F.min(struct("kind", "value")).alias("first")).select(
                "first.*", "surrogate"
            )
        )
        assigned_df = assigned_df.union(accepted_df)
        pending_df = candidates_df.filter(col("attempt") == attempts[0]).join(
            accepted_df, ["kind", "value"], "left_anti"
        )
        n_candidates = min(
            _CANDIDATE_GROWTH_FACTOR * len(attempts), lookalikes.SAME_SIZE_DRAWS
        )
        attempts = range(attempts.stop, attempts.stop + n_candidates)
    return assigned_df


def _resolve_entities(detected_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Map each detected `entity` to its `value` and corpus-wide `kind`, dropping unconfirmed possible names."""
    known_names_df = registry_df.selectExpr("value", "kind AS registered", "everywhere")
    detected_df = detected_df.select(
        struct("kind", "value").alias("entity"), "kind", "value"
    ).join(known_names_df, "value", "left")
    kind = coalesce(
        when(col("kind").isin(*NAME_KINDS, POSSIBLE_NAME), col("registered")), "kind"
    )
    return detected_df.filter(f"kind != '{POSSIBLE_NAME}' OR everywhere").select(
        "entity", kind.alias("kind"), "value"
    )


def _apply_edits(
    text: str, edits: list[dict]
) -> tuple[str, list[tuple[int, int, str]]]:
    parts, spans, read_pos, write_pos = [], [], 0, 0
    for edit in edits:
        surrogate = lookalikes.format_surrogate(
            edit["kind"], edit["surrogate"], text[edit["start"] : edit["end"]]
        )
        start = write_pos + edit["start"] - read_pos
        parts += text[read_pos : edit["start"]], surrogate
        read_pos = edit["end"]
        write_pos = start + len(surrogate)
        spans.append((start, write_pos, edit["kind"]))
    return "".join(parts) + text[read_pos:], spans
