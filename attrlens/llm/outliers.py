"""Adaptive quality filtering that rejects statistical outliers within each language and source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from attrlens.llm import robust_covariance
from attrlens.llm.columns import sanitize_text
from attrlens.llm.text_statistics import text_statistics
from attrlens.session import stage_as_parquet

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Text statistics have heavier tails than a normal distribution, whose 99.9% cutoff would be 5.1 in eight dimensions.
MAX_DISTANCE = 7.0
# Group size at which the group's own fit and the corpus-wide prior get equal weight.
EVEN_GROUP_SIZE = 20
# Maps each feature expression to its minimum spread, which applies even if a group has zero variance.
STATISTICS = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.1,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_punctuation / word_chars)": 0.05,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
    "sqrt(n_doubled_words / n_words)": 0.05,
}
_GLOBAL_GROUP = 0


def flag_outliers(
    docs: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    max_distance: float = MAX_DISTANCE,
    support: float = robust_covariance.SUPPORT_FRACTION,
    even_group_size: int = EVEN_GROUP_SIZE,
) -> DataFrame:
    """Return `doc_id`, the `text_statistics` columns, `base_failed`, `kept` and `distance`. Uses no Python UDFs.

    A text fails the base rules if it has fewer than 20 words, or more than 30 percent of them in repeated windows. The
    remaining texts are used for a minimum covariance determinant (MCD) fit of `STATISTICS` per group, which tolerates
    an outlier fraction of up to 1 - `support`. They are kept if their Mahalanobis distance from that fit is at most
    `max_distance`. Small groups give unreliable estimates, so each fit is shrunk toward the corpus-wide fit: a group
    of n texts has weight n^2 / (n^2 + e^2), where e is `even_group_size`.

    Each input row produces one output row, including duplicate rows and null ids, and identical texts in a group get
    the same result. A null text is treated as empty, so it fails the base rules and has a null distance. Null is a
    valid grouping value. Texts are read once and never truncated. Empty input returns no rows. Other columns are
    ignored.
    """
    group_key = xxhash64(to_json(struct(lit(0), *by))).bitwiseOR(1)
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    texts = docs.select(
        col("doc_id").alias("id"),
        group_key.alias("group"),
        sanitize_text().alias("text"),
    )
    stats = texts.select("id", "group", text_statistics(col("text"))).withColumn(
        "base_failed", base_failed
    )
    vector = array(
        *(expr(statistic) / min_spread for statistic, min_spread in STATISTICS.items())
    )
    features = stage_as_parquet(
        stats.withColumn("vector", when(~col("base_failed"), vector))
    )

    local_and_global_group = explode(array("group", lit(_GLOBAL_GROUP))).alias("group")
    points = features.filter(~col("base_failed")).select(
        "id", "vector", local_and_global_group
    )
    n_dims = len(STATISTICS)
    fits = robust_covariance.fit_groups(points, n_dims, support)
    fits = robust_covariance.shrink_toward_prior(
        fits, _GLOBAL_GROUP, n_dims, even_group_size
    )
    scored = robust_covariance.with_mahalanobis_distances(
        features, fits, n_dims, robust_covariance.can_broadcast_fits(fits, n_dims)
    )
    distance = when(~col("base_failed"), sqrt("squared_distance"))
    return scored.select(
        col("id").alias("doc_id"),
        *stats.columns[2:],
        coalesce(distance <= max_distance, lit(False)).alias("kept"),
        distance.alias("distance"),
    )
