"""Metrics computed from the per-example logits logged by training runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    max_by,
    percentile_approx,
    size,
    when,
)

from attrlens.functions import decisions
from attrlens.functions.records import make_struct
from attrlens.heads import HEAD_NAMES, LABELS
from attrlens.operators import evaluation, models
from attrlens.operators.labels import get_complete_targets
from attrlens.operators.ordering import number_rows

EPOCH_KEY = ("run_id", "epoch_no")
_LOGIT_COLUMNS = [f"logit_{i}" for i in range(len(LABELS))]


def get_complete_outputs(logs: DataFrame) -> DataFrame:
    """Return the deduplicated log rows that have eleven non-null logits.

    The logits are temporarily unpacked into columns, because fixed-width values let Spark deduplicate with a hash
    aggregate instead of a sort aggregate.
    """
    logit_exprs = (
        expr(f"max(get(logits, {i})) AS {name}")
        for i, name in enumerate(_LOGIT_COLUMNS)
    )
    deduplicated_df = (
        logs.filter(size("logits") == len(LABELS))
        .groupBy(*EPOCH_KEY, "filename", "step_no")
        .agg(*logit_exprs)
    )
    complete_df = deduplicated_df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in _LOGIT_COLUMNS)
    )
    return complete_df.withColumn("logits", array(*_LOGIT_COLUMNS)).drop(
        *_LOGIT_COLUMNS
    )


def get_scored_examples(logs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the deduplicated log rows with finite logits and complete labels, joined to their `targets`."""
    finite_df = get_complete_outputs(logs).filter(
        "array_min(logits) > float('-inf') AND array_max(logits) < float('inf')"
    )
    return finite_df.join(get_complete_targets(labels).drop("image_name"), "filename")


def accuracy_by_epoch(scored_df: DataFrame) -> DataFrame:
    """Compute each head's accuracy per run and epoch, weighting all examples equally."""
    return scored_df.groupBy(*EPOCH_KEY).agg(
        count("*").alias("n_examples"), *evaluation.accuracies()
    )


def loss_by_epoch(scored_df: DataFrame) -> DataFrame:
    """Compute each epoch's mean loss over examples, and the mean of mini-batch means that a training loop reports."""
    loss_sum = F.sum(decisions.example_loss()).alias("sum")
    steps = scored_df.groupBy(*EPOCH_KEY, "step_no").agg(
        count("*").alias("size"), loss_sum
    )
    return steps.groupBy(*EPOCH_KEY).agg(
        F.sum("size").alias("n_examples"),
        count("*").alias("n_steps"),
        (F.sum("sum") / F.sum("size")).alias("loss"),
        avg(col("sum") / col("size")).alias("step_mean_loss"),
    )


def loss_quantiles(
    scored_df: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Approximate percentiles of the per-example loss for each run and epoch, using mergeable sketches."""
    sketch = percentile_approx(
        "loss", [percentile / 100 for percentile in percentiles], int(1 / rank_error)
    )
    losses = scored_df.select(*EPOCH_KEY, decisions.example_loss().alias("loss"))
    quantiles = losses.groupBy(*EPOCH_KEY).agg(
        count("loss").alias("n_examples"), sketch.alias("quantiles")
    )
    percentile_cols = (
        col("quantiles")[i].alias(f"p{percentile}")
        for i, percentile in enumerate(percentiles)
    )
    return quantiles.select(*EPOCH_KEY, "n_examples", *percentile_cols)


def rank_runs(scored_df: DataFrame) -> DataFrame:
    """Rank runs by the loss of their best epoch."""
    mean_accuracy = expr(" + ".join(f"acc_{name}" for name in HEAD_NAMES)) / len(
        HEAD_NAMES
    )
    epoch_struct = make_struct(
        best_loss=col("loss"), best_epoch=col("epoch_no"), mean_accuracy=mean_accuracy
    )
    epochs = evaluation.loss_and_accuracies(scored_df, *EPOCH_KEY)
    runs = epochs.groupBy("run_id").agg(
        count("*").alias("n_epochs"), F.min(epoch_struct).alias("best")
    )
    ranked_runs = number_rows(
        runs.select("run_id", "n_epochs", "best.*"), ["best_loss", "run_id"], "run_rank"
    )
    return ranked_runs.select(
        "run_id", "run_rank", "n_epochs", "best_epoch", "best_loss", "mean_accuracy"
    )


def summarize_runs(
    logs: DataFrame, epoch_metrics: DataFrame, planned_epochs: int
) -> DataFrame:
    """Return each logged run's epoch count, end time, completion status and final epoch loss."""
    epochs = (
        logs.groupBy(*EPOCH_KEY)
        .agg(F.max("logged_at").alias("ended_at"))
        .join(epoch_metrics, list(EPOCH_KEY), "left")
    )
    return epochs.groupBy("run_id").agg(
        count("*").alias("n_epochs"),
        F.max("ended_at").alias("finished_at"),
        (
            count_if(col("epoch_no").between(0, planned_epochs - 1)) == planned_epochs
        ).alias("complete"),
        max_by("loss", "epoch_no").alias("final_loss"),
    )


def assign_versions(
    runs: DataFrame, registry: DataFrame, model_name: str = models.MODEL_NAME
) -> DataFrame:
    """Add `model_version`. Registered runs keep theirs; other complete runs get the next versions by finish time."""
    model_versions = models.get_numeric_versions(registry).filter(
        col("model_name") == model_name
    )
    runs = runs.join(
        model_versions.groupBy("run_id").agg(F.max("number").alias("held")),
        "run_id",
        "left",
    )
    runs = runs.withColumn("passed_over", col("held").isNotNull() | ~col("complete"))
    numbered_runs = number_rows(runs, ["passed_over", "finished_at", "run_id"], "place")
    next_version = col("place") + models.get_highest_version(registry, model_name)
    version = when(col("passed_over"), col("held")).otherwise(next_version)
    versioned_runs = numbered_runs.withColumns(
        {"model_version": version, "newly_registered": ~col("passed_over")}
    )
    return versioned_runs.drop("held", "passed_over", "place")
