"""Per-group minimum covariance determinant (MCD) estimation using only DataFrame operations.

The MCD estimate is the mean and covariance of the fixed-size subset of a group's points whose covariance has the
smallest determinant. It is approximated with concentration steps (Rousseeuw and Van Driessen, 1999) starting from the
coordinate-wise median, and regularised (Boudt et al., 2020) because a feature can be constant across most of a group.

`points` DataFrames have a numeric `group`, an `id` and a `vector` of doubles. `fits` DataFrames have one row per
`group`, with `n_points`, `center`, `precision` (the inverse covariance in row-major order) and `log_determinant`.
"""

import math
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    count,
    expr,
    floor,
    inline,
    least,
    lit,
    log,
    log1p,
    posexplode,
    rint,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from attrlens.llm.joins import fits_broadcast, lookup_join
from attrlens.session import checkpoint_df

SUPPORT_FRACTION = 0.75
MAX_STEPS = 20
# Iteration stops once no group's log determinant decreases by more than this.
TOLERANCE = 0.01
_DISTANCE_BINS_PER_LOG_UNIT = 128
_BIN_WIDTH = 1 / 8


def fit_groups(
    points: DataFrame, n_dimensions: int, support_fraction: float = SUPPORT_FRACTION
) -> DataFrame:
    """Fit each group on all its points. The identity is added to each covariance, so every variance is at least 1."""
    if not 0.5 <= support_fraction < 1:
        raise ValueError("The support must be at least a half and less than all")
    fits = checkpoint_df(_initial_median_fit(points, n_dimensions))
    use_broadcast = can_broadcast_fits(fits, n_dimensions)
    for _ in range(MAX_STEPS):
        distances_df = with_mahalanobis_distances(
            points, fits, n_dimensions, use_broadcast
        )
        fits = checkpoint_df(
            _run_concentration_step(distances_df, n_dimensions, support_fraction)
        )
        if (fits.agg(F.max("gain")).first()[0] or 0) <= TOLERANCE:
            break
    return fits.drop("gain")


def shrink_toward_prior(
    fits: DataFrame, prior_group: int, n_dimensions: int, equal_weight_size: int
) -> DataFrame:
    """Replace each fit with the mean and covariance of its mixture with the fit of `prior_group`.

    The two components are weighted equally for a group of `equal_weight_size` points.
    """
    fit_params = struct(
        "center",
        _inverted(col("precision"), n_dimensions)["precision"].alias("covariance"),
    )
    prior = fits.filter(col("group") == prior_group).select(fit_params).scalar()
    weight = expr(
        f"pow(n_points, 2) / (pow(n_points, 2) + {equal_weight_size**2}) AS share"
    )
    mixture_df = checkpoint_df(
        fits.select(
            "group", "n_points", weight, fit_params.alias("own"), prior.alias("prior")
        )
    )
    mixture_df = mixture_df.withColumn(
        "gap", expr("zip_with(own.center, prior.center, (a, b) -> a - b)")
    )
    covariance = expr(
        f"""
        transform(own.covariance, (cell, at) -> share * cell + (1 - share) * prior.covariance[at]
                  + share * (1 - share) * gap[int(at / {n_dimensions})] * gap[at % {n_dimensions}])"""
    )
    center = expr(
        "zip_with(prior.center, gap, (start, step) -> start + share * step) AS center"
    )
    inverse = inline(array(_inverted(covariance, n_dimensions)))
    return checkpoint_df(mixture_df.select("group", "n_points", center, inverse))


def can_broadcast_fits(fits: DataFrame, n_dimensions: int) -> bool:
    return fits_broadcast(fits, 128 + 8 * n_dimensions * (n_dimensions + 1))


def with_mahalanobis_distances(
    points: DataFrame, fits: DataFrame, n_dimensions: int, broadcast: bool
) -> DataFrame:
    """Join each point to its group's fit and add its squared Mahalanobis distance as `squared_distance`."""
    terms = (
        f"{1 if i == j else 2} * precision[{i * n_dimensions + j}] * (vector[{i}] - center[{i}])"
        f" * (vector[{j}] - center[{j}])"
        for i, j in combinations_with_replacement(range(n_dimensions), 2)
    )
    distance = expr(f"greatest({' + '.join(terms)}, 0D)")
    return lookup_join(points, fits, "group", "id", broadcast).withColumn(
        "squared_distance", distance
    )


def _initial_median_fit(points: DataFrame, n_dimensions: int) -> DataFrame:
    """Initialise fits from medians and interquartile ranges (1.349 standard deviations for normal data).

    Quantiles come from histograms, which distribute a large group across tasks and are independent of row order.
    """
    values = points.select("group", posexplode("vector").alias("axis", "value"))
    histogram_df = values.groupBy(
        "group", "axis", (rint(col("value") / _BIN_WIDTH) * _BIN_WIDTH).alias("value")
    ).count()
    axis_window = Window.partitionBy("group", "axis")
    cdf_df = histogram_df.withColumn(
        "share",
        F.sum("count").over(axis_window.orderBy("value"))
        / F.sum("count").over(axis_window),
    )
    q1, median, q3 = (
        F.min(when(col("share") >= quantile, col("value")))
        for quantile in (0.25, 0.5, 0.75)
    )
    inverse_variance = 1 / (1 + ((q3 - q1) / 1.349) ** 2)
    summary = struct(
        "axis",
        F.sum("count").alias("n_points"),
        median.alias("median"),
        inverse_variance.alias("weight"),
    )
    axis_stats_df = cdf_df.groupBy("group", "axis").agg(summary.alias("summary"))

    diagonal = (
        f"axes[{i}].weight" if i == j else "0D"
        for i, j in product(range(n_dimensions), repeat=2)
    )
    return (
        axis_stats_df.groupBy("group")
        .agg(sort_array(collect_list("summary")).alias("axes"))
        .selectExpr(
            "group",
            "axes[0].n_points AS n_points",
            "axes.median AS center",
            f"array({', '.join(diagonal)}) AS precision",
            "double('inf') AS log_determinant",
        )
    )


def _run_concentration_step(
    distances_df: DataFrame, n_dimensions: int, support_fraction: float
) -> DataFrame:
    """Refit each group on the points nearest to its current center.

    To avoid sorting the points, their moments are pre-aggregated into narrow distance bins before the shuffle. Bins
    are taken in order of distance, the last with a fractional weight. This reduces any group to a few hundred rows.
    """
    axes = range(n_dimensions)
    moments = {f"m{i}": f"vector[{i}]" for i in axes}
    moments |= {
        f"m{i}_{j}": f"vector[{i}] * vector[{j}]"
        for i, j in combinations_with_replacement(axes, 2)
    }
    distance_bin = floor(log1p("squared_distance") * _DISTANCE_BINS_PER_LOG_UNIT).alias(
        "ring"
    )
    fit_columns = ("group", "n_points", "log_determinant")
    sums = (expr(f"sum({moment}) AS {name}") for name, moment in moments.items())
    bins_df = distances_df.groupBy(*fit_columns, distance_bin).agg(
        count("*").alias("size"), *sums
    )

    n_closer = F.sum("size").over(Window.partitionBy("group").orderBy("ring")) - col(
        "size"
    )
    bin_weight = least(
        (ceil(col("n_points") * support_fraction) - n_closer) / col("size"), lit(1.0)
    )
    means = (
        expr(f"sum(share * {name}) / sum(share * size) AS {name}") for name in moments
    )
    moments_df = (
        bins_df.withColumn("share", bin_weight)
        .filter("share > 0")
        .groupBy(*fit_columns)
        .agg(*means)
    )

    factor = consistency_factor(support_fraction, n_dimensions)
    covariance_exprs = (
        f"{factor}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {int(i == j)}"
        for i, j in product(axes, axes)
    )
    updated_fits = moments_df.select(
        "group",
        "n_points",
        col("log_determinant").alias("before"),
        array(*(f"m{i}" for i in axes)).alias("center"),
        inline(
            array(
                _inverted(expr(f"array({', '.join(covariance_exprs)})"), n_dimensions)
            )
        ),
    )
    return updated_fits.withColumn("gain", col("before") - col("log_determinant")).drop(
        "before"
    )


def _inverted(matrix: Column, size: int) -> Column:
    """Invert a positive definite matrix by in-place Gauss-Jordan elimination into `precision` and `log_determinant`."""

    def make_state(entries: Column, log_determinant: Column) -> Column:
        return struct(
            entries.alias("precision"), log_determinant.alias("log_determinant")
        )

    def eliminate(acc: Column, k: Column) -> Column:
        entries = acc["precision"]
        pivot = entries[k * (size + 1)]

        def update_entry(entry: Column, index: Column) -> Column:
            i, j = (index / size).cast("int"), index % size
            pivot_row_value = when(j == k, 1.0).otherwise(entries[k * size + j]) / pivot
            other_row_value = (
                when(j == k, 0.0).otherwise(entry)
                - entries[i * size + k] * pivot_row_value
            )
            return when(i == k, pivot_row_value).otherwise(other_row_value)

        return make_state(
            transform(entries, update_entry), acc["log_determinant"] + log(pivot)
        )

    return aggregate(
        sequence(lit(0), lit(size - 1)), make_state(matrix, lit(0.0)), eliminate
    )


def consistency_factor(support_fraction: float, n_dimensions: int) -> float:
    """Return the factor that scales the covariance of a normal sample's central subset to that of the full sample."""
    low, high = 0.0, 100.0 + 4 * n_dimensions
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if _chi_square_cdf(mid, n_dimensions) < support_fraction
            else (low, mid)
        )
    return support_fraction / _chi_square_cdf(low, n_dimensions + 2)


def _chi_square_cdf(value: float, dof: int) -> float:
    powers = (dof / 2 + term for term in range(500))
    return sum(
        math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
        for power in powers
    )
