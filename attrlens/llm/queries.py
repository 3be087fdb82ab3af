"""Queries that run each text operator on a full corpus with production settings. Each takes (spark, tables_dir)."""

import logging
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, octet_length, size

from attrlens.llm import (
    decontamination,
    discriminant,
    divergence,
    filter_audit,
    outliers,
    piece_scan,
    shuffling,
    simhash,
    surrogates,
    token_counts,
    token_files,
    toxicity,
)
from attrlens.llm.columns import sanitize_text
from attrlens.llm.pieces import PieceModel
from attrlens.llm.tables import read_table, tokenizer_path
from attrlens.session import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_MODEL, END_ID = "word_bpe_49k.json", 1
N_SHARDS = 24
CONTEXT_TOKENS = 4096
# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.attrlens.surrogate.secret"
_DEMO_SURROGATE_KEY = "for trials only"

log = logging.getLogger(__name__)


def is_held_out() -> Column:
    """Return a predicate for the deterministic 20% holdout split, which is excluded from classifier training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, tables_dir: str) -> discriminant.QualityModel:
    """Fit the quality classifier on all labelled documents outside the holdout split."""
    train_labels = read_table(spark, tables_dir, "labels").filter(~is_held_out())
    return discriminant.fit(read_table(spark, tables_dir, "documents"), train_labels)


def get_pseudonymization_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key, falling back to a public demo key open to dictionary attacks."""
    if not (key := spark.conf.get(SURROGATE_KEY_SETTING, None)):
        log.warning(
            "Set %s before publishing: surrogates are being drawn with a public key.",
            SURROGATE_KEY_SETTING,
        )
    return (key or _DEMO_SURROGATE_KEY).encode()


def encode_and_verify(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_chunks`, `ids` and `round_trip` (whether the ids decode back to the text)."""
    encoded_df = piece_scan.encode(docs, PieceModel.load(tokenizer_path(PIECE_MODEL)))
    return encoded_df.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        "n_chunks",
        "ids",
        "round_trip",
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, with the evidence for its best match."""
    docs = read_table(spark, tables_dir, "documents")
    benchmark = read_table(spark, tables_dir, "benchmark")
    return decontamination.flag_leaks(docs, decontamination.find_leaks(docs, benchmark))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, its predicted label and its holdout flag."""
    scored_df = discriminant.with_quality_scores(
        read_table(spark, tables_dir, "documents"), quality_model(spark, tables_dir)
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token files, then read back each document's offset, token count and checksum."""
    docs = read_table(spark, tables_dir, "documents")
    output_dir = new_scratch_path(spark)
    token_files.write_token_files(docs, tokenizer_path(WORD_MODEL), output_dir, END_ID)
    stored_df = token_files.read_token_files(spark, output_dir, as_bytes=True)
    return stored_df.selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) div 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def surrogate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document with its PII replaced by surrogates, along with the surrogates' spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    pseudonymized_df = surrogates.replace_personal_data(
        docs, get_pseudonymization_key(spark)
    )
    return pseudonymized_df.select("row.*", size("spans").alias("n_replaced"), "spans")


def sentence_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    return encode_and_verify(read_table(spark, tables_dir, "documents"))


def robust_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return per-document statistics, base rule results and outlier status within each language and source."""
    flagged_df = outliers.flag_outliers(read_table(spark, tables_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return flagged_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write 24 shuffled shards of equal row count and return each document's position, stored size and checksum."""
    docs = read_table(spark, tables_dir, "documents")
    shards = shuffling.write_shuffled_shards(docs, new_scratch_path(spark), N_SHARDS)
    text_bytes = sanitize_text().cast("binary")
    return shards.select(
        "doc_id",
        (octet_length(text_bytes).cast("bigint") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, tables_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def whole_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the model's context window."""
    model = PieceModel.load(tokenizer_path(PIECE_MODEL))
    counts = token_counts.count_tokens(
        read_table(spark, tables_dir, "documents"), model
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity probability after deobfuscation, its predicted label and its holdout flag."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    scored_df = toxicity.with_toxicity_scores(
        docs, toxicity.fit(docs, labels.filter(~is_held_out()))
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def source_divergences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the pairwise vocabulary divergence between sources and their overrepresented terms, per language."""
    return divergence.audit_sources(read_table(spark, tables_dir, "documents"))


SOURCE_DIVERGENCES_SQL = rf"""
WITH docs AS (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS text
    FROM documents),
uses AS (
    SELECT row_no, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT row_no) >= 3),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT lang, source, term, coalesce(own.n, 0)::HUGEINT AS n, kept.n::HUGEINT AS lang_n
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL) own USING (lang, source, term)),
shares AS (
    SELECT *, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER own AS p,
           1 + 1000000000 * (lang_n + 1) // sum(lang_n + 1) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)),
sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang) LEFT JOIN sums USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM items QUALIFY part = 'pair' OR rank <= 200"""


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return kept and removed document counts per language at each step of all 120 orderings of the five filters."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    return filter_audit.audit_filters(docs, labels)


FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)),
steps AS (
    SELECT filter_order, step::INTEGER AS step, filter_order[step] AS letter
    FROM orders, range(1, 6) numbers(step) WHERE length(filter_order) = 5),
docs AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
judged AS (
    SELECT doc_id, part, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM docs),
fates AS (
    SELECT *, contains(failed, letter) AS fails, translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM judged LEFT JOIN labels USING (doc_id), steps),
figures AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (NOT gone AND NOT fails) AS kept, count(*) FILTER (NOT gone AND fails) AS removed,
           count(*) FILTER (gone AND fails) AS redundant, count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (NOT gone AND fails AND quality = 1) AS good_lost,
           count(*) FILTER (NOT gone AND fails AND toxic = 1) AS toxic_lost
    FROM fates GROUP BY ALL)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM figures"""
