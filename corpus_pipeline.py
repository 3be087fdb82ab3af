"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate, pseudonymize PII and tokenize.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory of input tables. A stage processes
the full output of the previous one, and every stage except the last preserves the schema of `documents`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from attrlens.llm import decontamination, discriminant, queries, simhash, surrogates
from attrlens.llm.tables import read_table
from attrlens.session import stage_as_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, which is trained on the labelled documents.

    Texts are scored without truncation, and null text is treated as empty. Duplicate rows are kept or dropped together.
    Other columns pass through unchanged regardless of name, and empty input gives empty output.
    """
    return discriminant.drop_low_quality(docs, queries.quality_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group: the one with the smallest id, even if that row is itself duplicated.

    Texts are hashed without truncation. All texts without words, including nulls, form one group. Other columns pass
    through unchanged regardless of name, and empty input gives empty output.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or paraphrased.

    Texts are searched without truncation, and null or empty texts never match. Rows with the same id are kept or dropped
    together. Other columns pass through unchanged regardless of name, and empty input gives empty output.
    """
    return decontamination.drop_leaks(
        docs, decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute `n_chars` for the modified texts.

    Texts are searched without truncation. Rows without PII, including null and empty texts, are unchanged, and duplicate
    rows get identical replacements. Other columns pass through unchanged regardless of name, and empty input gives
    empty output.
    """
    replaced = surrogates.replace_personal_data(
        docs, queries.get_pseudonymization_key(spark)
    )
    n_chars = when(size("spans") > 0, length("row.text")).otherwise(col("row.n_chars"))
    return replaced.select(
        col("row").withField("n_chars", n_chars).alias("row")
    ).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids and verify the round trip. Null and empty texts produce no ids.

    Texts are encoded without truncation, and duplicate rows are preserved. Other columns are dropped regardless of name,
    and empty input gives empty output.
    """
    return queries.encode_and_verify(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_surrogates", hide_personal_data),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir))
    return docs
