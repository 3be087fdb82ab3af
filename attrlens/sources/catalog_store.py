"""Catalog storage, sorted in the gallery's pagination order.

A full write range-partitions the rows into one sorted file per range. An index records each file's first sort key and
its row count per combination of prediction values, so a page request opens only the files it spans, regardless of
cursor or offset. Later upserts are separate commits that every page request also reads until they are compacted into
the sorted files.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from attrlens.heads import PREDICTION_VALUES
from attrlens.operators.catalog import CATALOG_ORDER, LINE_ORDER, normalize_facet_codes
from attrlens.operators.ordering import (
    sorts_after,
    number_rows,
    number_partitioned_rows,
)
from attrlens.schemas import PREDICTION_ROWS
from attrlens.sources import filesystem
from attrlens.sources.commits import PUT, REPLACE, Commit, Table, list_active_commits

# By default Spark writes timestamps without Parquet statistics, so the time is also stored as epoch microseconds.
SORT_COLUMNS = ("modified_micros", "file_name", "line_no", "image_name")
# Compact only when upserts exceed both thresholds, which bounds total write amplification to a small factor.
MAX_UNSORTED_BYTES = 64 << 20
MAX_UNSORTED_SHARE = 1 / 4
_SORT_KEY_SCHEMA = (
    "modified_micros bigint, file_name string, line_no bigint, image_name string"
)
_VALUE_COUNTS_SCHEMA = ", ".join(
    (*(f"{name} int" for name in PREDICTION_VALUES), "n_rows bigint")
)
_INDEX_SCHEMA = (
    f"part string, {_SORT_KEY_SCHEMA}, tallies array<struct<{_VALUE_COUNTS_SCHEMA}>>"
)
_GROWTH_FACTOR = 4


@dataclass(frozen=True, eq=False)
class CatalogStore(Table):
    """Sorted, indexed catalog table.

    An upserted row with a null `line_no` is a tombstone for its image. `only_parts` limits which sorted files are read.
    """

    only_parts: tuple[str, ...] | None = None

    def read(self, before: str | None = None) -> DataFrame:
        return self._standing(before).drop(SORT_COLUMNS[0])

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite and index the catalog. If the job stops before indexing, pagination uses Parquet statistics."""
        written_df = super().replace(df, tag)
        base_commit = self._base()
        if len(filesystem.glob_paths(self.spark, f"{base_commit.path}/part-*")) > 1:
            part_file = col("_metadata.file_name")
            first_key = when(col("_metadata.row_index") == 0, struct(*SORT_COLUMNS))
            file_rows_df = normalize_facet_codes(
                self._sorted(base_commit).withColumns(
                    {"part": part_file, "first": first_key}
                )
            )
            counts_df = file_rows_df.groupBy("part", "first", *PREDICTION_VALUES).agg(
                count("*").alias("n_rows")
            )
            value_counts = collect_list(struct(*PREDICTION_VALUES, "n_rows")).alias(
                "tallies"
            )
            index_df = counts_df.groupBy("part").agg(
                F.max("first").alias("first"), value_counts
            )
            self._index().replace(
                index_df.select("part", "first.*", "tallies"), str(base_commit.number)
            )
        return written_df

    def put(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Upsert one row per image. The replaced row is stored in the `before` column, and looked up if not provided."""
        if "before" not in df.columns:
            existing_df = self.rows_with(df.select("image_name"))
            before_col = struct(*LINE_ORDER, *PREDICTION_VALUES).alias("before")
            df = df.join(
                existing_df.select("image_name", before_col), "image_name", "left"
            )
        written_df = super().put(df, tag)
        bytes_by_kind = Counter()
        for commit in list_active_commits(self.spark, self.path):
            bytes_by_kind[commit.kind] += filesystem.get_total_bytes(
                self.spark, commit.path
            )
        if bytes_by_kind[PUT] > max(
            MAX_UNSORTED_BYTES, MAX_UNSORTED_SHARE * bytes_by_kind[REPLACE]
        ):
            self.compact()
        return written_df

    def tallies(self) -> DataFrame | None:
        """Return pre-aggregated counts (`n_rows`) per combination of prediction values, or None if there is no index.

        A sorted file's counts carry the sort key of its first row. Each later upsert adds two `is_change` rows, each
        with its own sort key: +1 for the new row and -1 for the row it replaced.
        """
        if not self._is_indexed(base_commit := self._base()):
            return None
        index_df = (
            self._index()
            .read()
            .withColumn("modified_at", timestamp_micros(SORT_COLUMNS[0]))
        )
        upsert_commits = [
            commit
            for commit in list_active_commits(self.spark, self.path)
            if commit != base_commit
        ]
        changes_df = replace(
            self, schema=f"{self.schema}, before struct<{PREDICTION_ROWS}>"
        )._scan(upsert_commits)
        columns = *CATALOG_ORDER, *PREDICTION_VALUES
        before_columns = (
            name if name == "image_name" else f"before.{name}" for name in columns
        )
        deltas_df = changes_df.selectExpr(*columns, "1", "true").union(
            changes_df.selectExpr(*before_columns, "-1", "true")
        )
        file_counts_df = index_df.selectExpr(
            *CATALOG_ORDER, "inline(tallies)", "false AS is_change"
        )
        return file_counts_df.union(deltas_df.filter("line_no IS NOT NULL"))

    def stretches(
        self, after: Sequence | None = None, or_equals: bool = False
    ) -> Iterator[DataFrame]:
        """Yield growing prefixes of the rows that follow the cursor `after` in `SORT_COLUMNS` order.

        Without a cursor, start at the beginning of the catalog. The last DataFrame contains all remaining rows.
        """
        row_filter, is_after_cursor = (
            sorts_after(SORT_COLUMNS, after, inclusive) if after else lit(True)
            for inclusive in (or_equals, False)
        )
        if not self._is_indexed(base_commit := self._base()):
            yield self._standing().filter(row_filter).drop(SORT_COLUMNS[0])
            return
        index_df, n_files, upper_bound = self._index().read().drop("tallies"), 1, True
        cursor_file = (
            index_df.filter(~is_after_cursor).orderBy(*map(desc, SORT_COLUMNS)).take(1)
        )
        while upper_bound:
            next_files = (
                index_df.filter(is_after_cursor)
                .orderBy(*SORT_COLUMNS)
                .take(n_files + 1)
            )
            upper_bound = next_files[n_files:]
            part_paths = tuple(
                f"{base_commit.path}/{entry.part}"
                for entry in cursor_file + next_files[:n_files]
            )
            df = replace(self, only_parts=part_paths)._standing().filter(row_filter)
            yield (
                df.filter(
                    ~sorts_after(SORT_COLUMNS, upper_bound[0][1:], or_equals=True)
                )
                if upper_bound
                else df
            ).drop(SORT_COLUMNS[0])
            n_files *= _GROWTH_FACTOR

    def numbered(self, row_number_col: str) -> DataFrame:
        """Add 1-based row numbers in catalog order. No sort is needed if nothing changed since the last full write."""
        active_commits = list_active_commits(self.spark, self.path)
        if [commit.kind for commit in active_commits] != [REPLACE]:
            return number_rows(self._standing(), SORT_COLUMNS, row_number_col).drop(
                SORT_COLUMNS[0]
            )
        partition_id = expr("int(split_part(_metadata.file_name, '-', 2))")
        return number_partitioned_rows(
            self._sorted(*active_commits),
            partition_id,
            col("_metadata.row_index"),
            row_number_col,
        ).drop(SORT_COLUMNS[0])

    def compact(self) -> None:
        self.replace(self.read())

    def _standing(self, before: str | None = None) -> DataFrame:
        return super().read(before).filter("line_no IS NOT NULL")

    def _base(self) -> Commit | None:
        return next(
            (
                commit
                for commit in list_active_commits(self.spark, self.path)
                if commit.kind == REPLACE
            ),
            None,
        )

    def _is_indexed(self, base_commit: Commit | None) -> bool:
        return base_commit is not None and self._index().has(str(base_commit.number))

    def _sorted(self, base_commit: Commit) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(base_commit.path)

    def _index(self) -> Table:
        return Table(self.spark, f"{self.path}_index", _INDEX_SCHEMA)

    def _paths(self, commits: list[Commit]) -> list[str]:
        """Return the paths to scan, pruned to `only_parts`.

        If a refresh finished after the files were selected, none belongs to the new commit, so it is read in full.
        """
        parts_per_commit = (
            [
                part
                for part in self.only_parts or ()
                if part.startswith(f"{commit.path}/")
            ]
            for commit in commits
        )
        return [
            path
            for commit, part_paths in zip(commits, parts_per_commit)
            for path in part_paths or [commit.path]
        ]

    def _writer(self, df: DataFrame, kind: str) -> DataFrameWriter:
        df = df.withColumn(SORT_COLUMNS[0], unix_micros("modified_at"))
        if kind == REPLACE:
            df = df.repartitionByRange(*SORT_COLUMNS).sortWithinPartitions(
                *SORT_COLUMNS
            )
        return super()._writer(df, kind).option("maxRecordsPerFile", 0)
