"""Output tables with atomic commits, so an interrupted job cannot corrupt them.

Each write goes to a new numbered subdirectory and becomes visible once Spark writes its `_SUCCESS` marker. Nothing
is renamed or deleted, so readers see a consistent snapshot, even on object stores. A tagged write is idempotent:
repeating it with the same tag is a no-op, which gives restarted jobs and streams exactly-once semantics.
Each table supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from attrlens.operators.selection import make_key_filter
from attrlens.session import create_empty_df
from attrlens.sources import filesystem

REPLACE, ADD, PUT = "replace", "add", "put"
# Compact once this many commits have to be merged on every read.
MAX_UNMERGED_COMMITS = 100
_COMMIT_DIR_PATTERN = re.compile(r".*/commit=(\d+)-([a-z]+)-([\w.-]+)")


class Commit(NamedTuple):
    path: str
    number: int
    kind: str
    tag: str


def list_commits(
    spark: SparkSession, folder: str, finished: bool = True
) -> list[Commit]:
    """List the commits in `folder`, oldest first."""
    paths = filesystem.glob_paths(
        spark, f"{folder}/commit=*" + ("/_SUCCESS" if finished else "")
    )
    return [
        Commit(match[0], int(match[1]), match[2], match[3])
        for match in map(_COMMIT_DIR_PATTERN.match, paths)
    ]


def list_active_commits(
    spark: SparkSession, folder: str, before: str | None = None
) -> list[Commit]:
    """List the latest full overwrite and all commits after it."""
    commits = list(
        takewhile(lambda commit: commit.tag != before, list_commits(spark, folder))
    )
    return commits[
        max(
            (i for i, commit in enumerate(commits) if commit.kind == REPLACE), default=0
        ) :
    ]


def format_commit_name(number: int, kind: str, tag: str | None = None) -> str:
    return f"commit={number:08d}-{kind}-{tag or uuid.uuid4().hex}"


def save_commit(
    spark: SparkSession,
    writer: DataFrameWriter,
    folder: str,
    kind: str,
    tag: str | None = None,
) -> str:
    """Run the write unless its tag is already committed, and return the commit path."""
    if tag and not re.fullmatch(r"[\w.-]+", tag):
        raise ValueError(
            f"A tag may hold only letters, digits, '_', '.' and '-': {tag!r}"
        )
    if tag and (
        existing_commits := [
            commit for commit in list_commits(spark, folder) if commit.tag == tag
        ]
    ):
        return existing_commits[0].path
    next_number = (
        max(
            (commit.number for commit in list_commits(spark, folder, finished=False)),
            default=0,
        )
        + 1
    )
    path = f"{folder}/{format_commit_name(next_number, kind, tag)}"
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(path)
    return path


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table stored as commits on top of `start`, optional pre-existing data that is read in place.

    Write methods return the written rows. These may include columns outside the schema, which `read` omits.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    key: tuple[str, ...] = ()
    start: DataFrame | None = None
    partition_by: tuple[str, ...] = ()
    # Optional read filter: a column name and a function that filters rows on that column.
    only: tuple[str, Callable[[DataFrame], DataFrame]] | None = None

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table with `df`."""
        return self._write(df, REPLACE, tag)

    def add(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append rows."""
        return self._write(df, ADD, tag)

    def put(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Upsert rows, replacing all earlier rows with the same key."""
        if not self.key:
            raise ValueError(f"{self.path} has no key to replace rows by")
        self._compact_if_many(PUT)
        return self._write(df, PUT, tag)

    def compact(self) -> None:
        """Compact all commits into one, so reads are a plain scan with no merge step."""
        self.replace(self.read().hint("rebalance"))

    def superseded(self) -> list[str]:
        """List commit directories older than the latest full overwrite, for cleanup by storage retention policies."""
        min_active_number = min(
            (commit.number for commit in list_active_commits(self.spark, self.path)),
            default=0,
        )
        return [
            commit.path
            for commit in list_commits(self.spark, self.path, finished=False)
            if commit.number < min_active_number
        ]

    def version(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return max(
            (commit.number for commit in list_commits(self.spark, self.path)), default=0
        )

    def last_write(self) -> tuple[str | None, DataFrame]:
        """Return the tag and rows of the latest `add` or `put`, or None and an empty DataFrame if there is none."""
        latest = [
            commit
            for commit in list_commits(self.spark, self.path)
            if commit.kind != REPLACE
        ][-1:]
        return latest[0].tag if latest else None, self._scan(latest).drop("commit")

    def has(self, tag: str) -> bool:
        return any(commit.tag == tag for commit in list_commits(self.spark, self.path))

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding the write tagged `before`. Later writes don't affect it."""
        return self._with_commits(before).drop("commit")

    def rows_with(self, keys_df: DataFrame) -> DataFrame:
        """Return rows matching the single-column `keys_df`. Filtering at the scan avoids shuffling other rows."""
        return replace(self, only=(*keys_df.columns, make_key_filter(keys_df))).read()

    def _with_commits(self, before: str | None = None) -> DataFrame:
        """Read the table with a `commit` column naming each row's commit (an empty string for rows from `start`)."""
        active_commits = list_active_commits(self.spark, self.path, before)
        df = self._scan(active_commits)
        has_start = self.start is not None and not (
            active_commits and active_commits[0].kind == REPLACE
        )
        if has_start:
            start_df = self.start.withColumn("commit", lit(""))
            df = df.unionByName(start_df, allowMissingColumns=True).select(df.columns)
        df = self.only[1](df) if self.only else df
        upsert_commits = [
            commit
            for commit in active_commits[0 if has_start else 1 :]
            if commit.kind == PUT
        ]
        if upsert_commits:
            # Joining on a struct forces a new shuffle on both sides, which lets AQE split skewed partitions.
            join_key = struct(*self.key)
            latest_upserts_df = self._last_puts(upsert_commits).select(
                join_key.alias("put_key"), "put_at"
            )
            df = df.join(
                latest_upserts_df,
                (join_key == col("put_key")) & (col("commit") < col("put_at")),
                "left_anti",
            )
        return df

    def _last_puts(self, upsert_commits: list[Commit]) -> DataFrame:
        df = (
            self.only[1](self._scan(upsert_commits))
            if self.only and self.only[0] in self.key
            else self._scan(upsert_commits)
        )
        return df.groupBy(*self.key).agg(F.max("commit").alias("put_at"))

    def _compact_if_many(self, kind: str) -> None:
        if (
            sum(
                commit.kind == kind
                for commit in list_active_commits(self.spark, self.path)
            )
            >= MAX_UNMERGED_COMMITS
        ):
            self.compact()

    def _scan(self, commits: list[Commit]) -> DataFrame:
        if not commits and self.schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        if not (paths := self._paths(commits)):
            return create_empty_df(self.spark, f"{self.schema}, commit string")
        reader = (
            self.spark.read.schema(f"{self.schema}, commit string")
            if self.schema
            else self.spark.read
        )
        return reader.option("basePath", self.path).parquet(*paths)

    def _paths(self, commits: list[Commit]) -> list[str]:
        return [commit.path for commit in commits]

    def _writer(self, df: DataFrame, kind: str) -> DataFrameWriter:
        return df.write.format("parquet").partitionBy(*self.partition_by)

    def _write(self, df: DataFrame, kind: str, tag: str | None) -> DataFrame:
        path = save_commit(self.spark, self._writer(df, kind), self.path, kind, tag)
        return self.spark.read.schema(df.schema).parquet(path).select(df.columns)


class SmallTable(Table):
    """A table that is cheap to rewrite, so append commits also trigger compaction."""

    def add(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        self._compact_if_many(ADD)
        return super().add(df, tag)


class CounterTable(SmallTable):
    """A table of counts per key. Appended rows are deltas, which may be negative, and `read` sums them."""

    def read(self, before: str | None = None) -> DataFrame:
        deltas_df = super().read(before)
        sum_exprs = (
            F.sum(name).alias(name)
            for name in deltas_df.columns
            if name not in self.key
        )
        return deltas_df.groupBy(*self.key).agg(*sum_exprs)
