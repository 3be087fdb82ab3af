"""The file stream reader shared by all streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default, Spark ignores files a week older than the newest it has seen, which can drop moved or restored files.
_MAX_FILE_AGE = "365000d"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str | StructType, **options
) -> DataFrame:
    """Stream all existing and future Parquet files at the path, regardless of modification time."""
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge=_MAX_FILE_AGE, **options)
        .parquet(path)
    )
