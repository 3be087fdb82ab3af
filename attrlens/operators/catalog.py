"""Build the catalog of latest predictions per image and compute its monitoring metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from attrlens.functions import names
from attrlens.functions.records import explode_structs, make_struct
from attrlens.heads import CATALOG_FLAGS, HAIR_COLORS, HAIR_LENGTHS, PREDICTION_VALUES
from attrlens.operators.ordering import with_preceding_max, with_running_totals
from attrlens.operators.partitioning import detect_hot_keys
from attrlens.operators.selection import prefilter_by_keys

LOAD_ORDER = ("modified_at", "file_name")
LINE_ORDER = (*LOAD_ORDER, "line_no")
# Rows written by the scoring jobs share one line number, so the image name is the tiebreaker.
CATALOG_ORDER = (*LINE_ORDER, "image_name")
_PREDICTION_COLUMNS = (*LINE_ORDER, *PREDICTION_VALUES)


def get_latest_per_image(predictions: DataFrame) -> DataFrame:
    """Return the latest row for each image name, with that name's row count as `n_rows`.

    Using an aggregate allows map-side partial aggregation, so even a heavily skewed name shuffles one row per task.
    """
    latest_row = F.max(struct(*_PREDICTION_COLUMNS)).alias("row")
    latest = (
        _named(predictions)
        .groupBy("image_name")
        .agg(latest_row, count("*").alias("n_rows"))
    )
    fields = ("file_name", "modified_at", "line_no", *PREDICTION_VALUES)
    return latest.select("image_name", *(f"row.{name}" for name in fields), "n_rows")


def build_catalog(predictions: DataFrame) -> DataFrame:
    """Deduplicate predictions to one row per image. Filter the result, not the input, or superseded rows reappear."""
    return get_latest_per_image(predictions).drop("n_rows")


def build_labelled_catalog(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Build the part of the catalog needed to join with the labels. Few images are labelled, so prefiltering skips most rows."""
    labelled_names = labels.select(
        names.labelled_image_name("filename").alias("image_name")
    )
    return build_catalog(prefilter_by_keys(predictions, labelled_names))


def decoded(catalog: DataFrame) -> DataFrame:
    """Replace the five prediction codes with searchable facet values. Null or unknown codes map to null."""
    return catalog.withColumns(
        {
            **{facet: col(flag) != 0 for facet, flag in CATALOG_FLAGS.items()},
            "hair_length": get(lit(list(HAIR_LENGTHS)), "taille_cheveux"),
            "hair_color": get(lit(list(HAIR_COLORS)), "couleur_cheveux"),
        }
    ).drop(*PREDICTION_VALUES)


def normalize_facet_codes(catalog: DataFrame) -> DataFrame:
    """Map each searchable facet value to one canonical code and the rest to null, without changing search results."""
    flags = {flag: (col(flag) != 0).cast("int") for flag in CATALOG_FLAGS.values()}
    classes = {"taille_cheveux": HAIR_LENGTHS, "couleur_cheveux": HAIR_COLORS}
    valid_codes = {
        name: when(col(name).between(0, len(values) - 1), col(name))
        for name, values in classes.items()
    }
    return catalog.withColumns(flags | valid_codes)


def compute_changes(
    stored: DataFrame, incoming: DataFrame, whole_files: bool = False
) -> DataFrame:
    """Compute the upsert for each incoming image name: the resulting row, the `outcome` and the stored row as `before`.

    With `whole_files`, incoming rows come from a new version of their file and supersede stored rows with the same
    file name and modification time.
    """
    latest = build_catalog(incoming).select(
        "image_name", struct(*_PREDICTION_COLUMNS).alias("arrived")
    )
    existing = prefilter_by_keys(stored, incoming.select("image_name"))
    joined = latest.join(
        existing.select("image_name", struct(*_PREDICTION_COLUMNS).alias("before")),
        "image_name",
        "left",
    )
    order = LOAD_ORDER if whole_files else LINE_ORDER
    incoming_sort_key = struct(*(f"arrived.{name}" for name in order))
    stored_sort_key = struct(*(f"before.{name}" for name in order))
    outcome = (
        when(isnull("before"), "inserted")
        .when(incoming_sort_key >= stored_sort_key, "updated")
        .otherwise("stale")
    )
    resolved_row = when(outcome == "stale", col("before")).otherwise(col("arrived"))
    resolved = joined.select(
        "image_name", resolved_row.alias("row"), outcome.alias("outcome"), "before"
    )
    return resolved.select("image_name", "row.*", "outcome", "before")


def compute_revisions(
    stored: DataFrame, retracted: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Compute changes like `compute_changes`, but invalidate the stored rows of the `retracted` image names.

    `candidates` holds the new rows and all remaining rows for those names. A name with no rows left gets the outcome
    `removed` and null in all fields. Unchanged rows are omitted.
    """
    row = struct(*_PREDICTION_COLUMNS)
    candidate_rows = _named(candidates).select(
        "image_name", row.alias("offered"), lit(False).alias("withdrawn")
    )
    affected = candidate_rows.unionByName(
        retracted.selectExpr("image_name", "true AS withdrawn"),
        allowMissingColumns=True,
    )
    existing = stored.select("image_name", row.alias("before"))
    latest = affected.groupBy("image_name").agg(
        *(F.max(name).alias(name) for name in ("offered", "withdrawn"))
    )
    resolved_row = expr("if(withdrawn, offered, greatest(offered, before))")
    outcome = (
        when(isnull("row"), "removed")
        .when(isnull("before"), "inserted")
        .otherwise("updated")
    )
    changed = (
        latest.join(existing, "image_name", "left")
        .withColumn("row", resolved_row)
        .filter("NOT row <=> before")
    )
    return changed.select("image_name", "row.*", outcome.alias("outcome"), "before")


def metrics(catalog: DataFrame) -> DataFrame:
    """Count images in total, per feature, and per hair length and colour. Hair counts of zero are omitted."""
    conditions = [
        ("total", "all", "true"),
        *(("feature", facet, f"{flag} != 0") for facet, flag in CATALOG_FLAGS.items()),
        *(
            ("length", length, f"taille_cheveux = {code}")
            for code, length in enumerate(HAIR_LENGTHS)
        ),
        *(
            ("color", color, f"couleur_cheveux = {code}")
            for code, color in enumerate(HAIR_COLORS)
        ),
    ]
    counters = (
        make_struct(metric=metric, item=item, n_images=expr(f"count_if({condition})"))
        for metric, item, condition in conditions
    )
    return _filter_reported_metrics(
        catalog.agg(array(*counters).alias("figures")).select(inline("figures"))
    )


def apply_metric_changes(
    previous_metrics: DataFrame, catalog_changes: DataFrame
) -> DataFrame:
    """Incrementally update a catalog's `metrics` with the output of `compute_changes` or `compute_revisions`."""
    replaced = metrics(catalog_changes.filter(isnotnull("before")).select("before.*"))
    added = metrics(catalog_changes.filter(col("outcome") != "removed"))
    signed_counts = previous_metrics.union(added).union(
        replaced.withColumn("n_images", -col("n_images"))
    )
    return _filter_reported_metrics(
        signed_counts.groupBy("metric", "item").agg(F.sum("n_images").alias("n_images"))
    )


def compute_batch_metric_deltas(catalog_changes: DataFrame) -> DataFrame:
    """Compute per-batch count deltas from `compute_changes` output: the resulting rows minus the rows they replace."""

    def count_delta(condition: str) -> Column:
        return expr(f"count_if({condition}) - count_if(before.{condition})")

    return catalog_changes.groupBy(names.batch_label("image_name").alias("batch")).agg(
        count_if(isnull("before")).alias("n_images"),
        *(
            count_delta(f"{flag} != 0").alias(f"n_{facet}")
            for facet, flag in CATALOG_FLAGS.items()
        ),
        *(
            count_delta(f"taille_cheveux = {code}").alias(f"n_{length}")
            for code, length in enumerate(HAIR_LENGTHS)
        ),
    )


def compute_metrics_history(predictions: DataFrame) -> DataFrame:
    """Compute the catalog metrics after each load as running totals of per-line deltas."""
    flags = {
        facet: (col(flag) != 0).eqNullSafe(True).cast("int")
        for facet, flag in CATALOG_FLAGS.items()
    }
    lines = predictions.select(
        "image_name", *LINE_ORDER, *(flag.alias(facet) for facet, flag in flags.items())
    )
    unnamed = lines.filter(isnull("image_name")).select(*LOAD_ORDER)
    transitions = _with_previous_line(lines).unionByName(
        unnamed, allowMissingColumns=True
    )
    load_deltas = transitions.groupBy(*LOAD_ORDER).agg(
        count_if(isnotnull("image_name") & isnull("previous")).alias("n_new"),
        *(
            expr(f"count_if({facet} = 1) - count_if(previous.{facet} = 1)").alias(facet)
            for facet in flags
        ),
    )
    return with_running_totals(
        load_deltas,
        LOAD_ORDER,
        n_images="n_new",
        **{f"n_{facet}": facet for facet in flags},
    ).drop(*flags)


def count_rescoring_changes(predictions: DataFrame) -> DataFrame:
    """Count each feature's value transitions between consecutive predictions for the same image."""

    def cast_to_string(column_name: str) -> Column:
        return coalesce(col(column_name).cast("string"), lit("null")).alias(column_name)

    rescorings = _with_previous_line(
        predictions.select("image_name", *_PREDICTION_COLUMNS)
    ).filter(isnotnull("previous"))
    transitions = (
        make_struct(
            feature=name, old_value=col(f"previous.{name}"), new_value=col(name)
        )
        for name in PREDICTION_VALUES
    )
    counts = (
        rescorings.select("image_name", explode_structs(transitions))
        .groupBy("feature", "old_value", "new_value")
        .agg(
            count("*").alias("n_rescorings"),
            count_distinct("image_name").alias("n_images"),
        )
    )
    return counts.select(
        "feature",
        cast_to_string("old_value"),
        cast_to_string("new_value"),
        "n_rescorings",
        "n_images",
    )


def estimate_catalog_size(predictions: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct image names per batch and overall with HyperLogLog. Precision 14 gives about 0.8% error."""
    sketches = (
        _named(predictions)
        .groupBy(names.batch_label("image_name").alias("batch"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64("image_name"), precision).alias("sketch"),
        )
    )
    overall = sketches.agg(
        lit(names.ALL_BATCHES),
        coalesce(F.sum("n_rows"), lit(0)),
        hll_union_agg("sketch"),
    )
    return sketches.union(overall).select(
        "batch", "n_rows", hll_sketch_estimate("sketch").alias("approx_images")
    )


def summarize_files(
    before: DataFrame, delivered: DataFrame, after: DataFrame
) -> DataFrame:
    """Return the outcome (replaced, added or kept) and counts for each file in the prediction store after a load."""
    counts = after.groupBy("file_name").agg(
        count("*").alias("n_rows"),
        count_distinct("image_name").alias("n_images"),
        count_if(col("barbe") != 0).alias("n_beard"),
    )
    files = counts.join(
        before.groupBy("file_name").agg(count("*").alias("n_before")),
        "file_name",
        "left",
    )
    files = files.join(
        delivered.select("file_name", lit(True).alias("delivered")).distinct(),
        "file_name",
        "left",
    )
    outcome = (
        when(isnull("delivered"), "kept")
        .when(isnull("n_before"), "added")
        .otherwise("replaced")
    )
    n_before = coalesce("n_before", lit(0)).alias("n_rows_before")
    return files.select(
        "file_name", outcome.alias("outcome"), n_before, "n_rows", "n_images", "n_beard"
    )


def _filter_reported_metrics(metric_counts: DataFrame) -> DataFrame:
    return metric_counts.filter(
        col("metric").isin("total", "feature") | (col("n_images") > 0)
    )


def _named(predictions: DataFrame) -> DataFrame:
    return predictions.filter(col("image_name").isNotNull())


def _with_previous_line(lines: DataFrame) -> DataFrame:
    """Drop lines with a null image name and add the preceding line for the same image as `previous`."""
    named = _named(lines)
    line = struct(*LINE_ORDER, *named.drop("image_name", *LINE_ORDER).columns)
    return with_preceding_max(
        named,
        "image_name",
        LINE_ORDER,
        line,
        "previous",
        detect_hot_keys(named, "image_name"),
    )
