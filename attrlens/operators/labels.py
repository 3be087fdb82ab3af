"""Derive training targets and distributions from the label table, and upsert new labels."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, struct, try_divide, when

from attrlens.functions import decisions, names
from attrlens.functions.records import explode_structs, make_struct
from attrlens.heads import CLASS_HEADS, HEADS, LABELS
from attrlens.operators.batches import with_overall_row


def derive_targets(labels: DataFrame) -> DataFrame:
    """Return each row's five targets and `well_formed`: whether all labels are binary and every class group is one-hot."""
    one_hot_checks = (
        expr(f"0L + {' + '.join(LABELS[head.span])} = 1") for head in CLASS_HEADS
    )
    return labels.select(
        "filename",
        *(decisions.label_target(head).alias(head.name) for head in HEADS),
        reduce(and_, one_hot_checks, decisions.all_labels_binary()).alias(
            "well_formed"
        ),
    )


def get_complete_targets(labels: DataFrame) -> DataFrame:
    """Return `filename`, `image_name` and `targets` for rows whose labels are all 0 or 1."""
    return labels.filter(decisions.all_labels_binary()).select(
        "filename",
        names.labelled_image_name("filename").alias("image_name"),
        decisions.label_targets().alias("targets"),
    )


def distribution_by_batch(labels: DataFrame) -> DataFrame:
    """Count each label's ones, zeros and missing values, per batch and overall."""
    counts = labels.groupBy(names.batch_label("filename").alias("batch")).agg(
        count("*").alias("n_rows"),
        *(
            expr(f"count_if({label} = {value}) AS {label}_{value}")
            for label in LABELS
            for value in (0, 1)
        ),
    )
    per_label = (
        make_struct(
            label_name=label, n_ones=col(f"{label}_1"), n_zeros=col(f"{label}_0")
        )
        for label in LABELS
    )
    label_counts = (
        with_overall_row(counts)
        .filter(col("n_rows") > 0)
        .select("batch", "n_rows", explode_structs(per_label))
    )
    n_valid = col("n_ones") + col("n_zeros")
    derived_columns = {
        "n_missing": col("n_rows") - n_valid,
        "share": try_divide("n_ones", n_valid),
    }
    return label_counts.withColumns(derived_columns).drop("n_rows")


def merge_labels(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert labels by filename and add each row's `outcome`. Incoming values overwrite stored ones, even when null."""
    old, new = col("old"), col("new")
    joined = stored.select("filename", struct(*LABELS).alias("old")).join(
        incoming.select("filename", struct(*LABELS).alias("new")), "filename", "full"
    )
    outcome = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged = joined.withColumns({"labels": coalesce(new, old), "outcome": outcome})
    return merged.select("filename", "labels.*", "outcome")
