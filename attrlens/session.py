"""SparkSession setup and shared storage for intermediate results that must survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
BYTES_PER_TASK = 64 << 20
# By default Parquet buffers 100 rows before checking the row group size, however large the rows are.
LARGE_ROW_PARQUET_OPTIONS = {"parquet.page.size.row.check.min": 1}
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 1 << 20


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. If `master` is omitted, the one passed to spark-submit is used."""
    defaults = {
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    builder = SparkSession.builder.appName("attrlens").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    It must be configured except in local mode, which falls back to a temporary directory deleted on process exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.match(r"local\b", sc.master):
            raise RuntimeError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="attrlens-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/attrlens-{uuid.uuid4().hex}"


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage_as_parquet(rows: DataFrame, *partition_by: str, **options) -> DataFrame:
    """Materialize like `checkpoint_df`, but as Parquet, so later reads can prune large columns and partitions."""
    path = new_scratch_path(rows.sparkSession)
    rows.write.options(**options).partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def in_small_batches(rows: DataFrame) -> Iterator[DataFrame]:
    """Limit Arrow batches sent to Python workers to 1 MB for actions run in this block. Larger rows are not split.

    By default a batch holds up to 10,000 files or 64 MB of a task's input, and a worker buffers several batches.
    """
    conf = rows.sparkSession.conf
    previous_limit = conf.get(BATCH_BYTES_SETTING)
    conf.set(BATCH_BYTES_SETTING, SMALL_BATCH_BYTES)
    try:
        yield rows
    finally:
        conf.set(BATCH_BYTES_SETTING, previous_limit)


def compute_task_count(spark: SparkSession, n_bytes: int = 0) -> int:
    """Return the task count for a parallel stage: at least one per core, configured shuffle partition and 64 MB."""
    n_shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return max(
        spark.sparkContext.defaultParallelism,
        n_shuffle_partitions,
        -(-n_bytes // BYTES_PER_TASK),
    )


def compute_cores_per_task(spark: SparkSession, n_tasks: int) -> int:
    """Return the cores available to each task of a low-parallelism stage, on the executor running the most tasks."""
    n_executors = _executor_count(spark)
    n_cores = int(
        spark.conf.get("spark.executor.cores", None)
        or spark.sparkContext.defaultParallelism // n_executors
    )
    return max(1, n_cores // -(-n_tasks // n_executors))


def _executor_count(spark: SparkSession) -> int:
    """Count the executors. Spark also lists the driver, which only counts in local mode, as the sole executor."""
    return max(1, spark.sparkContext._jsc.sc().getExecutorMemoryStatus().size() - 1)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.sql(
        f"SELECT blank.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS blank) WHERE false"
    )


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps in parallel threads so their Spark jobs share the cluster, and return their results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def in_background(spark: SparkSession) -> Iterator[Callable]:
    """Yield a function that waits for the previous step to succeed, then submits a step to a background thread."""
    futures = []
    with ThreadPoolExecutor(1) as pool:

        def submit(step: Callable, *args) -> None:
            if futures:
                futures.pop().result()
            futures.append(pool.submit(inheritable_thread_target(spark)(step), *args))

        yield submit
        if futures:
            futures.pop().result()
