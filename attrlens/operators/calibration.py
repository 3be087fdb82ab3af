"""Temperature scaling (Guo et al., 2017), fitted for all runs and heads at once.

The loss is convex in the *scale* (the inverse temperature). Each pass over the examples evaluates the loss and its
slope at several scales and narrows the bracket in which the slope changes sign. By convexity, the remaining error is
at most the bracket width times the smaller absolute slope at its endpoints.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from attrlens.functions import decisions
from attrlens.functions.records import explode_structs, nested_literal, make_struct
from attrlens.heads import HEADS
from attrlens.session import checkpoint_df

# Each bracket takes about 200 bytes. Above this count, use a shuffle join instead of a broadcast join.
MAX_BROADCAST_BRACKETS = 50_000
_N_CLASSES = max(head.n_classes for head in HEADS)
_N_INITIAL_PROBES = 12
# Subsequent probes are offset from the secant estimate by these fractions of the bracket width.
_PROBE_OFFSETS = (-1 / 8, -1 / 64, -1 / 1024, 0, 1 / 1024, 1 / 64, 1 / 8)
# Each pass at least halves the bracket, so this many passes reach the limit of double precision.
_MAX_PASSES = 64


def fit_temperatures(
    scored: DataFrame,
    min_temperature: float = 0.05,
    max_temperature: float = 20.0,
    tolerance: float = 1e-7,
) -> DataFrame:
    """Return the loss-minimizing temperature per head for each run's last epoch, with the loss before and after."""
    scored = checkpoint_df(scored.select("run_id", "epoch_no", "logits", "targets"))
    last_epochs = scored.groupBy("run_id").agg(F.max("epoch_no").alias("epoch_no"))
    can_broadcast = last_epochs.count() * len(HEADS) <= MAX_BROADCAST_BRACKETS

    def maybe_broadcast(df: DataFrame) -> DataFrame:
        return broadcast(df) if can_broadcast else df

    margins = checkpoint_df(
        _compute_margins(
            scored.join(
                maybe_broadcast(last_epochs), ["run_id", "epoch_no"], "left_semi"
            )
        )
    )
    scales = sorted(
        {
            1.0,
            *np.geomspace(
                1 / max_temperature, 1 / min_temperature, _N_INITIAL_PROBES
            ).tolist(),
        }
    )
    brackets = _narrow_brackets(
        margins.withColumn("scales", nested_literal(scales, "array<double>"))
    )
    error_bound = expr(
        "(high.scale - low.scale) * least(abs(low.slope), abs(high.slope))"
    )
    for _ in range(_MAX_PASSES):
        if brackets.filter(error_bound > tolerance).isEmpty():
            break
        probes = brackets.select("run_id", "head", _next_scales().alias("scales"))
        brackets = _narrow_brackets(
            margins.join(maybe_broadcast(probes), ["run_id", "head"])
        )

    best = when(col("low.loss") < col("high.loss"), col("low")).otherwise(col("high"))
    temperature = least(
        greatest(1 / best["scale"], lit(min_temperature)), lit(max_temperature)
    ).alias("temperature")
    return brackets.select(
        "run_id",
        "head",
        "n_examples",
        temperature,
        "loss_before",
        best["loss"].alias("loss_after"),
    )


def _compute_margins(scored: DataFrame) -> DataFrame:
    """Per example and head, compute the top score minus the true class's score, and each class's score minus the top."""
    head_structs = []
    for head in HEADS:
        scores = expr(f"array({', '.join(decisions.class_scores_sql(head))})")
        head_structs.append(
            make_struct(
                head=head.name, target=decisions.target_class(head), scores=scores
            )
        )
    gaps = (f"get(scores, {i}) - top AS gap_{i}" for i in range(_N_CLASSES))
    by_head = scored.select("run_id", explode_structs(head_structs)).withColumn(
        "top", array_max("scores")
    )
    return by_head.selectExpr("run_id", "head", "top - scores[target] AS miss", *gaps)


def _narrow_brackets(margins: DataFrame) -> DataFrame:
    """Evaluate the loss and slope at each value in `scales`, and keep the two probes that bracket the minimum."""
    odds = {
        f"odds_{i}": expr(f"coalesce(exp(scale * gap_{i}), 0)")
        for i in range(_N_CLASSES)
    }
    normalizer = " + ".join(odds)
    weighted_gaps = " + ".join(
        f"coalesce(gap_{i} * odds_{i}, 0)" for i in range(_N_CLASSES)
    )
    exploded = margins.withColumn("scale", explode("scales")).withColumns(odds)
    loss_curve = exploded.groupBy("run_id", "head", "scale").agg(
        count("*").alias("n_examples"),
        expr(f"avg(scale * miss + ln({normalizer})) AS loss"),
        expr(f"avg(miss + ({weighted_gaps}) / ({normalizer})) AS slope"),
    )
    probes = loss_curve.withColumn("probe", struct("scale", "loss", "slope"))
    brackets = probes.groupBy("run_id", "head").agg(
        F.max("n_examples").alias("n_examples"),
        expr("max(loss) FILTER (WHERE scale = 1) AS loss_before"),
        expr("coalesce(max(probe) FILTER (WHERE slope < 0), min(probe)) AS low"),
        expr("coalesce(min(probe) FILTER (WHERE slope >= 0), max(probe)) AS high"),
    )
    return checkpoint_df(brackets)


def _next_scales() -> Column:
    secant = "coalesce(try_divide(low.slope, low.slope - high.slope), 0)"
    fractions = [
        "0.5D",
        *(f"greatest({secant} + {offset}D, 0)" for offset in _PROBE_OFFSETS),
    ]
    interior_scales = (
        f"least(low.scale + {fraction} * (high.scale - low.scale), high.scale)"
        for fraction in fractions
    )
    return expr(
        f"array_distinct(array(1D, low.scale, high.scale, {', '.join(interior_scales)}))"
    )
