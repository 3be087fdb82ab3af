"""Inventories of image files and batches. These rely on file names, so no image is decoded."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, count, count_if, length, lit

from attrlens.functions import names
from attrlens.operators.ordering import paginate_rows, number_rows
from attrlens.operators.selection import prefilter_by_keys


def filter_image_files(
    files: DataFrame, extensions: tuple[str, ...] = names.IMAGE_EXTENSIONS
) -> DataFrame:
    """Keep the files with an image extension and add `image_name`."""
    return files.filter(names.is_image("file_path", extensions)).withColumn(
        "image_name", names.base_name("file_path")
    )


def get_image_batches(images: DataFrame) -> DataFrame:
    """Return the `batch` label for each `image_name`."""
    return images.select(names.batch_label("image_name").alias("batch"))


def build_inventory(files: DataFrame) -> DataFrame:
    """List every image file with its name components, batch and size."""
    return filter_image_files(files).select(
        "file_path",
        "image_name",
        names.stem("image_name").alias("stem"),
        names.file_extension("image_name").alias("suffix"),
        names.extract_batch_id("image_name").alias("batch"),
        names.is_top_level("file_path").alias("top_level"),
        coalesce(length("file_bytes"), lit(0)).cast("bigint").alias("n_bytes"),
    )


def get_first_png_files(files: DataFrame, max_files: int) -> DataFrame:
    """Return the first `max_files` PNG files, numbered in path order, or all of them if `max_files` is 0."""
    paths = filter_image_files(files, ("png",)).select("file_path")
    if max_files > 0:
        return paginate_rows(paths, ["file_path"], "file_no", max_files)
    return number_rows(paths, ["file_path"], "file_no")


def filter_by_prefix(
    prepared: DataFrame, prefix: str, exact: bool = False
) -> DataFrame:
    """Keep the images whose name starts with `prefix`. `s1` also matches batch `s10` unless `exact` is set."""
    name_prefix = f"{prefix}_" if exact else prefix
    return prepared.filter(
        col("image_name").startswith(name_prefix) & names.is_image("image_name")
    )


def assign_scoring_order(prepared: DataFrame, prefix: str) -> DataFrame:
    """Number the images matching `prefix` in name order, and flag those whose batch equals the prefix."""
    numbered = number_rows(
        filter_by_prefix(prepared, prefix).select("image_name"),
        ["image_name"],
        "file_no",
    )
    batch = names.extract_batch_id("image_name")
    return numbered.withColumns(
        {"batch": batch, "same_batch": batch.eqNullSafe(prefix)}
    )


def find_pending_names(files: DataFrame, prepared: DataFrame) -> DataFrame:
    """Return one row per raw image name missing from `prepared`. Prepared names without a raw file are ignored."""
    images = filter_image_files(files)
    raw_names = images.groupBy("image_name").agg(
        F.min("file_path").alias("file_path"),
        count("*").alias("n_files"),
        F.min("modified_at").alias("waiting_since"),
    )
    return raw_names.join(
        prefilter_by_keys(prepared, images.select("image_name")),
        "image_name",
        "left_anti",
    )


def summarize_progress(
    files: DataFrame, prepared: DataFrame, labels: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Count the image names that have reached each stage, per batch. One aggregation by name replaces three joins."""
    stages = {
        "raw": filter_image_files(files),
        "prepared": prepared,
        "labelled": labels.withColumn(
            "image_name", names.labelled_image_name("filename")
        ),
        "predicted": predictions.filter(col("image_name").isNotNull()),
    }
    stage_bits = {stage: 1 << i for i, stage in enumerate(stages)}
    stage_dfs = (
        df.select("image_name", lit(stage_bits[stage]).alias("stage"))
        for stage, df in stages.items()
    )
    stages_by_name = (
        reduce(DataFrame.union, stage_dfs)
        .groupBy("image_name")
        .agg(bit_or("stage").alias("stages"))
    )

    def has_stage(stage: str) -> Column:
        return col("stages").bitwiseAND(stage_bits[stage]) != 0

    return stages_by_name.groupBy(names.batch_label("image_name").alias("batch")).agg(
        *(count_if(has_stage(stage)).alias(f"n_{stage}") for stage in stages),
        count_if(has_stage("raw") & ~has_stage("prepared")).alias("n_unprepared"),
        count_if(has_stage("prepared") & ~has_stage("predicted")).alias("n_unscored"),
    )


def with_overall_row(counts: DataFrame) -> DataFrame:
    """Append a grand total row with batch `(all)` to the per-batch counts, even if there are no batches."""
    sum_exprs = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in counts.columns
        if name != "batch"
    )
    return counts.unionByName(
        counts.agg(*sum_exprs).withColumn("batch", lit(names.ALL_BATCHES))
    )
