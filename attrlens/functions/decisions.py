"""Derive targets from labels, and predictions and losses from logits.

Label columns are referenced by name. Scored rows contain `logits` (eleven values) and `targets` (one class per head).
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, expr

from attrlens.heads import HEADS, LABELS, Head


def all_labels_binary() -> Column:
    """Check whether all eleven labels are 0 or 1. The result is never null."""
    return expr(f"({_all_binary_sql(LABELS)}) IS TRUE")


def label_target(head: Head) -> Column:
    """Derive the head's target class from its labels, or null unless they are all 0 or 1."""
    labels = LABELS[head.span]
    return expr(
        f"CASE WHEN {_all_binary_sql(labels)} THEN {labels[0] if head.is_flag else _argmax_sql(labels)} END"
    )


def label_targets() -> Column:
    """Build the `targets` array for a label row."""
    return array(*map(label_target, HEADS))


def target_class(head: Head) -> Column:
    """Return the head's ground-truth class from a scored row."""
    return expr(_target_sql(head))


def predicted_class(head: Head, logits: str = "logits") -> Column:
    """Return the head's predicted class.

    Binary heads predict 1 for a positive logit and 0 otherwise, including for NaN. Multiclass heads use
    argmax, with ties going to the first class and NaN treated as the largest value.
    """
    return expr(_predicted_class_sql(head, logits))


def is_correct(head: Head, logits: str = "logits") -> Column:
    return expr(f"{_predicted_class_sql(head, logits)} = {_target_sql(head)}")


def to_published_class(head: Head, model_class: Column) -> Column:
    """Convert a model class index to the encoding used in prediction files."""
    return head.width - 1 - model_class if head.published_reversed else model_class


def prediction_columns() -> dict[str, Column]:
    """Derive the five prediction file columns from `logits`."""
    return {
        head.published_as: to_published_class(head, predicted_class(head))
        for head in HEADS
    }


def class_scores_sql(head: Head) -> list[str]:
    """Return one SQL score expression per class. Binary heads use a fixed 0 for class 0 and the logit for class 1."""
    return ["0D", *_logits_sql(head)] if head.is_flag else _logits_sql(head)


def example_loss() -> Column:
    """Sum the cross-entropy losses of the five heads. The max score is subtracted so that `exp` cannot overflow."""
    head_losses = []
    for head in HEADS:
        scores = class_scores_sql(head)
        max_score, target_score = (
            f"greatest({', '.join(scores)})",
            f"array({', '.join(scores)})[{_target_sql(head)}]",
        )
        sum_exp = " + ".join(f"exp({score} - {max_score})" for score in scores)
        head_losses.append(f"({max_score} - {target_score} + ln({sum_exp}))")
    return expr(" + ".join(head_losses))


def _all_binary_sql(labels: Sequence[str]) -> str:
    return " AND ".join(f"{label} IN (0, 1)" for label in labels)


def _target_sql(head: Head) -> str:
    return f"targets[{HEADS.index(head)}]"


def _logits_sql(head: Head, logits: str = "logits") -> list[str]:
    return [f"double({logits}[{head.start + offset}])" for offset in range(head.width)]


def _predicted_class_sql(head: Head, logits: str) -> str:
    values = _logits_sql(head, logits)
    return (
        f"int({values[0]} > 0 AND NOT isnan({values[0]}))"
        if head.is_flag
        else _argmax_sql(values)
    )


def _argmax_sql(values: Sequence[str]) -> str:
    return f"int(array_position(array({', '.join(values)}), greatest({', '.join(values)})) - 1)"
