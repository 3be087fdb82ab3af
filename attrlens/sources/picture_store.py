"""Storage for prepared images, partitioned by batch and bucketed by name.

    commit=<number>-<kind>-<tag>/n_buckets=<count>/batch=<batch>/<a file per bucket, sorted by name>

Queries on specific batches list and read only those partitions. A join on name shuffles the other side to match the
buckets, so image bytes are shuffled at most once, on write. Each commit's bucket count depends on its size. Batches
that would produce small files share one partition, from which only the Parquet pages with the requested names are read.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit, when

from attrlens.functions import names
from attrlens.operators import selection
from attrlens.operators.partitioning import ensure_scan_parallelism
from attrlens.session import checkpoint_df, create_empty_df, stage_as_parquet
from attrlens.sources import buckets, filesystem
from attrlens.sources.commits import Commit, Table, list_active_commits

# About 100 MB. Beyond a million images, a commit's bucket count and bucket size grow at the same rate.
IMAGES_PER_BUCKET = 1 << 14
# A batch gets its own partition if that yields this many images per file, or if it makes up this share of the commit.
MIN_PICTURES_PER_FILE, MIN_SHARE = 128, 1 / 16
MAX_FOLDERS = 4096
# Parquet skips rows at page granularity. By default, all names in a file would fit on a single page.
IMAGES_PER_PAGE = 64
_SMALL_BATCHES_FOLDER = "small-batches"
_MAX_FOLDER_NAME_LENGTH = 64
_WRITERS_PER_BUCKET = 4
# Commits with the same bucket count are scanned together, up to this limit, to bound the input of each task.
_COMMITS_PER_SCAN = 16
_IMAGE_SCHEMA = "image_name string, file_bytes binary"


@dataclass(frozen=True, eq=False)
class ImageStore(Table):
    """Table of prepared images. `only_folders` holds globs of the batch partitions to read, besides the shared one."""

    only_folders: tuple[str, ...] | None = None

    def of_batches(self, batches_df: DataFrame, before: str | None = None) -> DataFrame:
        """Read the images of the batches listed in the `batch` column, as labeled by `names.batch_label`."""
        batches_df = batches_df.select("batch").distinct()
        batch_label = names.batch_label("image_name")
        if (requested_batches := selection.listed(batches_df)) is None:
            return selection.semi_join_keys(
                self.read(before).withColumn("batch", batch_label), batches_df
            ).drop("batch")
        batch_ids = [
            batch
            for batch in requested_batches
            if batch and re.fullmatch(names.BATCH_ID_PATTERN, batch)
        ]
        images_df = (
            replace(self, only_folders=tuple(map(_get_batch_folder, batch_ids)))
            .read(before)
            .filter(batch_label.isin(requested_batches))
        )
        if not batch_ids or names.NO_BATCH in requested_batches:
            return images_df
        # Files are sorted by name, so these range predicates let Parquet skip other batches in the shared partition.
        return images_df.filter(
            " OR ".join(
                f"image_name >= '{batch}_' AND image_name < '{batch}`'"
                for batch in batch_ids
            )
        )

    def starting_with(self, prefix: str) -> DataFrame:
        """Read the images whose names start with `prefix`."""
        batch = re.match(f"(?:{names.BATCH_ID_PATTERN})?", prefix)[0]
        partition_glob = _get_batch_folder(batch) + ("*" if batch == prefix else "")
        return (
            replace(self, only_folders=(partition_glob,))
            .read()
            .filter(col("image_name").startswith(prefix))
        )

    def with_bytes(self, lookup_df: DataFrame) -> DataFrame:
        """Inner join narrow rows to the stored `file_bytes` on `image_name`, in the tasks that read the bytes.

        A small input is broadcast. A large one is first joined to the stored names alone, so that each row is matched
        only against the buckets of its own commit. The `start` table is not bucketed; only its matching images are
        shuffled.
        """
        lookup_df = checkpoint_df(lookup_df)
        if selection.estimate_size(lookup_df).fits_broadcast:
            return ensure_scan_parallelism(
                self.read().select("image_name", "file_bytes")
            ).join(broadcast(lookup_df), "image_name")
        staged_df = stage_as_parquet(
            lookup_df.join(
                self._with_commits().select("image_name", "commit"), "image_name"
            ),
            "commit",
        )
        unbucketed_df = (
            create_empty_df(self.spark, _IMAGE_SCHEMA)
            if self.start is None
            else self.start["image_name", "file_bytes"]
        )
        result_dfs = [
            selection.adaptive_join(
                unbucketed_df, staged_df.filter("commit IS NULL"), "image_name"
            )
        ]
        for n_buckets, commits in self._scans():
            pattern = f"{filesystem.qualify_path(self.spark, self.path)}/commit={{{','.join(commits)}}}"
            bucketed_df = buckets.read_bucketed(
                self.spark, pattern, _IMAGE_SCHEMA, "image_name", n_buckets
            )
            commit_lookup_df = staged_df.filter(col("commit").isin(*commits)).hint(
                "shuffle_hash"
            )
            joined_df = bucketed_df.withColumn(
                "_file", col("_metadata.file_path")
            ).join(commit_lookup_df, "image_name")
            result_dfs.append(
                joined_df.filter(
                    "contains(_file, '/commit=' || split_part(commit, '-', 1))"
                ).drop("_file")
            )
        return reduce(DataFrame.unionByName, result_dfs).drop("commit")

    def put(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Upsert images. Reads drop replaced images by broadcasting names, so compact if there are too many for that."""
        has_existing_data = self.start is not None or self.version()
        written_df = super().put(df, tag)
        if (
            has_existing_data
            and not selection.estimate_size(
                written_df.select("image_name")
            ).fits_broadcast
        ):
            self.compact()
        return written_df

    def compact(self) -> None:
        self.replace(self.read())

    def _last_puts(self, put_commits: list[Commit]) -> DataFrame:
        return selection.broadcast_if_small(super()._last_puts(put_commits))

    def _scans(self) -> Iterator[tuple[int, tuple[str, ...]]]:
        active_paths = {
            commit.path for commit in list_active_commits(self.spark, self.path)
        }
        commits_by_bucket_count = defaultdict(list)
        for folder in filesystem.glob_paths(
            self.spark, f"{self.path}/commit=*/n_buckets=*"
        ):
            commit_path, _, n_buckets = folder.rpartition("/n_buckets=")
            if commit_path in active_paths:
                commits_by_bucket_count[int(n_buckets)].append(
                    commit_path.rpartition("/commit=")[2]
                )
        return (
            (bucket_count, group)
            for bucket_count, commits in commits_by_bucket_count.items()
            for group in batched(commits, _COMMITS_PER_SCAN)
        )

    def _paths(self, commits: list[Commit]) -> list[str]:
        if self.only_folders is None or not commits:
            return super()._paths(commits)
        commit_paths = {commit.path for commit in commits}
        pattern = f"{self.path}/commit=*/n_buckets=*/batch={{{','.join({_SMALL_BATCHES_FOLDER, *self.only_folders})}}}"
        return sorted(
            {
                path
                for path in filesystem.glob_paths(self.spark, pattern)
                if path.rsplit("/", 2)[0] in commit_paths
            }
        )

    def _scan(self, commits: list[Commit]) -> DataFrame:
        return super()._scan(commits).drop("n_buckets", "batch")

    def _writer(self, df: DataFrame, kind: str) -> DataFrameWriter:
        batch_folder = coalesce(
            names.ascii_lower(
                names.extract_batch_id("image_name").substr(1, _MAX_FOLDER_NAME_LENGTH)
            ),
            lit(""),
        )
        counts_df = df.select(batch_folder.alias("batch")).rollup("batch").count()
        batch_sizes = dict(counts_df.orderBy(desc("count"), "batch").take(MAX_FOLDERS))
        n_images = batch_sizes.pop(None, 0)
        n_buckets = compute_bucket_count(n_images)
        min_batch_size = min(MIN_PICTURES_PER_FILE * n_buckets, MIN_SHARE * n_images)
        is_large = batch_folder.isin(
            [
                batch
                for batch, size in batch_sizes.items()
                if batch and size >= min_batch_size
            ]
        )
        partition_columns = {
            "n_buckets": lit(n_buckets),
            "batch": when(is_large, batch_folder).otherwise(_SMALL_BATCHES_FOLDER),
        }
        if n_buckets == 1:
            partitioned_df = (
                df.coalesce(_WRITERS_PER_BUCKET)
                .withColumns(partition_columns)
                .sortWithinPartitions("batch", "image_name")
            )
        else:
            partitioned_df = df.repartition(n_buckets, "image_name").withColumns(
                partition_columns
            )
        writer = buckets.create_bucketed_writer(
            partitioned_df, "image_name", n_buckets
        ).partitionBy(*partition_columns)
        return writer.option("parquet.page.row.count.limit", IMAGES_PER_PAGE)


def compute_bucket_count(n_images: int) -> int:
    """Return the bucket count, rounded up to a power of two so that many commits share the same count."""
    target_buckets = n_images / IMAGES_PER_BUCKET
    return (
        1
        << max(
            math.ceil(min(target_buckets, 8 * math.sqrt(target_buckets))) - 1, 0
        ).bit_length()
    )


def _get_batch_folder(batch: str) -> str:
    """Truncate and lowercase a batch ID, as file systems limit name length and some are case-insensitive."""
    return batch[:_MAX_FOLDER_NAME_LENGTH].lower()
