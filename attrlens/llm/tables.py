"""Helpers for reading the input tables of a text corpus and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` table from a Parquet file or directory."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. Only the driver needs the file; its contents are shipped to the executors."""
    return os.path.join(tokenizer_dir or os.environ[TOKENIZER_DIR_ENV_VAR], file_name)
