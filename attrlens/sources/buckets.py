"""Parquet directories bucketed by a key, so that a join on that key shuffles only the other side.

Spark supports bucketed reads and writes only through a catalog, so each directory is registered as a uniquely named
external table just long enough to run the write or plan the read.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from attrlens.sources import filesystem

# Spark parses the bucket ID from the number after the last underscore in the file name.
_FIRST_BUCKET_PREFIX = "bucket_00000.part"


def create_bucketed_writer(df: DataFrame, key: str, n_buckets: int) -> DataFrameWriter:
    """Return a writer whose `save` writes bucketed Parquet. A single bucket holds every row and needs no catalog."""
    if n_buckets == 1:
        return df.write.format("parquet").option(
            "mapreduce.output.basename", _FIRST_BUCKET_PREFIX
        )
    return _TableWriter(df).format("parquet").bucketBy(n_buckets, key).sortBy(key)


def read_bucketed(
    spark: SparkSession, pattern: str, schema: str, key: str, n_buckets: int
) -> DataFrame:
    """Read all files under the directories matching a glob pattern, with one partition per bucket."""
    with _temporary_table(spark) as table_name:
        table_ddl = (
            f"({schema}) USING parquet CLUSTERED BY ({key}) INTO {n_buckets} BUCKETS"
        )
        spark.sql(
            f"CREATE TABLE {table_name} {table_ddl} OPTIONS (recursiveFileLookup true) LOCATION {{at}}",
            at=pattern,
        )
        return spark.table(table_name)


class _TableWriter(DataFrameWriter):
    def __init__(self, df: DataFrame):
        super().__init__(df)
        self.session = df.sparkSession

    def save(self, path: str) -> None:
        with _temporary_table(self.session) as table_name:
            self.saveAsTable(
                table_name, path=filesystem.qualify_path(self.session, path)
            )


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Dropping an external table does not delete its files."""
    table_name = f"attrlens_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
