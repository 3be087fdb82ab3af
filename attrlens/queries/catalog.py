"""Queries for prediction files, the catalog of latest predictions, and catalog monitoring metrics."""

from pyspark.sql import DataFrame, SparkSession

from attrlens.functions.filters import FACETS
from attrlens.heads import HEADS, PREDICTION_VALUES
from attrlens.operators import catalog, prediction_files
from attrlens.operators.partitioning import ensure_scan_parallelism
from attrlens.plans import publish
from attrlens.queries import shared_sql as sql
from attrlens.sources import folders
from attrlens.sources.tables import Tables
from attrlens.sources.workspace import Workspace
from attrlens.streaming import monitors


def _delivered_value_sql(name: str) -> str:
    number = sql.parse_decimal(f"fields[list_position(header, '{name}')]")
    return (
        f"CASE WHEN {number} % 1 = 0 THEN try_cast({number} AS INTEGER) END AS {name}"
    )


_DELIVERED_CTES = f"""files AS (
    SELECT file_name, modified_at, records, records[1] AS header,
           CASE WHEN NOT (starts_with(file_name, 'predictions_') AND ends_with(file_name, '.csv')) THEN 'ignored'
                WHEN header IS NULL THEN 'empty'
                WHEN 'image_name' NOT IN header THEN 'no_name_column'
                WHEN list_max(list_transform(records, lambda fields: len(fields))) > len(header) THEN 'ragged'
                ELSE 'loaded' END AS status
    FROM (SELECT *, {sql.parse_csv_records("file_text")} AS records FROM prediction_files)),
delivered AS (
    SELECT file_name, line_no, modified_at, nullif(fields[list_position(header, 'image_name')], '') AS image_name,
           {", ".join(map(_delivered_value_sql, PREDICTION_VALUES))}
    FROM (SELECT file_name, modified_at, header, generate_subscripts(records, 1) - 1 AS line_no,
                 unnest(records) AS fields
          FROM files WHERE status = 'loaded')
    WHERE line_no > 0)"""


def union_prediction_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all incoming prediction files into one typed DataFrame, aligning columns by name."""
    files = folders.prediction_files(
        spark, Tables(spark, tables_dir).location("prediction_files")
    )
    return prediction_files.prediction_rows(ensure_scan_parallelism(files))


DELIVERED_ROWS_SQL = f"WITH {_DELIVERED_CTES} SELECT * REPLACE ({sql.to_utc('modified_at')} AS modified_at) FROM delivered"


def validate_prediction_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the load status and validation errors for each incoming prediction file."""
    return publish.validate_files(
        Workspace.scratch(spark),
        ensure_scan_parallelism(Tables(spark, tables_dir)["prediction_files"]),
    )


FILE_VERDICTS_SQL = f"""WITH {_DELIVERED_CTES},
good AS (
    SELECT file_name, count(*) AS n_good FROM delivered
    WHERE image_name IS NOT NULL
      AND {" AND ".join(f"{head.published_as} BETWEEN 0 AND {head.n_classes - 1}" for head in HEADS)}
    GROUP BY file_name)
SELECT file_name, status, CASE WHEN status = 'loaded' THEN len(records) - 1 END AS n_rows,
       CASE WHEN status = 'loaded'
            THEN 5 - len(list_intersect(header, {list(PREDICTION_VALUES)})) END AS n_missing_columns,
       n_rows - coalesce(n_good, 0) AS n_bad_rows
FROM files LEFT JOIN good USING (file_name)"""


def overwrite_prediction_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load incoming files into the prediction store, overwriting only rows with a matching file name."""
    tables = Tables(spark, tables_dir)
    return publish.load_files(
        tables.workspace("predictions"),
        ensure_scan_parallelism(tables["prediction_files"]),
    )


STORED_FILES_SQL = f"""WITH {_DELIVERED_CTES},
store AS (
    SELECT *, true AS is_new FROM delivered
    UNION ALL BY NAME SELECT *, false AS is_new FROM prediction_rows ANTI JOIN delivered USING (file_name))
SELECT file_name, CASE WHEN NOT is_new THEN 'kept' WHEN n_before > 0 THEN 'replaced' ELSE 'added' END AS outcome,
       coalesce(n_before, 0) AS n_rows_before, count(*) AS n_rows, count(DISTINCT image_name) AS n_images,
       count(*) FILTER (barbe <> 0) AS n_beard
FROM store LEFT JOIN (SELECT file_name, count(*) AS n_before FROM prediction_rows GROUP BY ALL) USING (file_name)
GROUP BY ALL"""


def refresh_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the searchable catalog from all incoming prediction files, keeping the latest record per image."""
    workspace = Workspace.scratch(spark)
    publish.refresh_catalog(
        workspace, Tables(spark, tables_dir).location("prediction_files")
    )
    numbered_catalog = catalog.decoded(workspace.catalog.numbered("catalog_no"))
    return numbered_catalog.select("image_name", "catalog_no", "file_name", *FACETS)


REFRESHED_CATALOG_SQL = f"""WITH {_DELIVERED_CTES}, {sql.catalog("delivered")}
SELECT image_name, catalog_no, file_name, {", ".join(FACETS)} FROM catalog"""


def upsert_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert new prediction files into the stored catalog without reloading older files."""
    tables = Tables(spark, tables_dir)
    workspace = Workspace.scratch(spark)
    workspace.catalog.replace(catalog.build_catalog(tables["prediction_rows"]))
    merged = publish.upsert_files(
        workspace, ensure_scan_parallelism(tables["prediction_files"])
    )
    return merged.select(
        "image_name", "file_name", "modified_at", *PREDICTION_VALUES, "outcome"
    )


MERGED_CATALOG_SQL = f"""WITH {_DELIVERED_CTES}, {sql.catalog()},
sides AS (
    SELECT *, false AS arrived FROM catalog
    UNION ALL BY NAME SELECT *, true AS arrived FROM delivered WHERE image_name IS NOT NULL)
SELECT image_name, file_name, {sql.to_utc("modified_at")} AS modified_at, {sql.VALUE_COLUMNS},
       CASE WHEN bool_and(arrived) OVER image THEN 'inserted' WHEN arrived THEN 'updated'
            WHEN bool_or(arrived) OVER image THEN 'stale' ELSE 'kept' END AS outcome
FROM sides WINDOW image AS (PARTITION BY image_name)
QUALIFY row_number() OVER (image ORDER BY sides.modified_at DESC, file_name DESC, arrived DESC, line_no DESC) = 1"""


def stream_catalog_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert streaming prediction rows into the searchable catalog, handling out-of-order arrivals."""
    workspace = Workspace.scratch(spark)
    monitors.maintain_catalog(
        workspace,
        Tables(spark, tables_dir).stream("prediction_rows"),
        count_batches=False,
    )
    return catalog.decoded(workspace.catalog.read()).select(
        "image_name", "file_name", "line_no", *FACETS
    )


CATALOG_SQL = f"WITH {sql.catalog()} SELECT image_name, file_name, line_no, {', '.join(FACETS)} FROM catalog"


def latest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest prediction for each image, with its source file and line number."""
    return catalog.get_latest_per_image(Tables(spark, tables_dir)["prediction_rows"])


LATEST_PREDICTIONS_SQL = f"""WITH {sql.catalog()}
SELECT image_name, file_name, {sql.to_utc("modified_at")} AS modified_at, line_no, {sql.VALUE_COLUMNS}, n_rows
FROM catalog JOIN (SELECT image_name, count(*) AS n_rows FROM prediction_rows GROUP BY ALL) USING (image_name)"""


def publish_catalog_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the catalog's size, per-feature counts, and hair length and colour distributions."""
    current_catalog = catalog.build_catalog(
        Tables(spark, tables_dir)["prediction_rows"]
    )
    return publish.publish_metrics(Workspace.scratch(spark), current_catalog)


_METRICS_SQL = """
SELECT 'total' AS metric, 'all' AS item, count(*) AS n_images FROM catalog
UNION ALL SELECT 'feature', 'beard', count(*) FROM catalog WHERE beard
UNION ALL SELECT 'feature', 'mustache', count(*) FROM catalog WHERE mustache
UNION ALL SELECT 'feature', 'glasses', count(*) FROM catalog WHERE glasses
UNION ALL SELECT 'length', hair_length, count(*) FROM catalog WHERE hair_length IS NOT NULL GROUP BY hair_length
UNION ALL SELECT 'color', hair_color, count(*) FROM catalog WHERE hair_color IS NOT NULL GROUP BY hair_color"""

CATALOG_METRICS_SQL = f"WITH {sql.catalog()} {_METRICS_SQL}"


def stream_prediction_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update the catalog and its metrics from a stream of new and replacement prediction files."""
    tables = Tables(spark, tables_dir)
    workspace = tables.workspace("predictions")
    monitors.sync_prediction_files(workspace, tables.stream("prediction_files"))
    return workspace.catalog_metrics.read()


DELIVERED_METRICS_SQL = f"""WITH {_DELIVERED_CTES},
folder AS (
    SELECT * FROM delivered UNION ALL BY NAME
    SELECT * FROM prediction_rows ANTI JOIN (FROM files WHERE status <> 'ignored') USING (file_name)),
{sql.catalog("folder")} {_METRICS_SQL}"""


def stream_catalog_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update per-batch catalog counts from a prediction stream, retracting superseded predictions."""
    workspace = Workspace.scratch(spark)
    monitors.maintain_catalog(
        workspace, Tables(spark, tables_dir).stream("prediction_rows")
    )
    return workspace.batch_metrics.read()


_FEATURE_COUNTS_SQL = """count(image_name) AS n_images, count(*) FILTER (beard) AS n_beard,
       count(*) FILTER (mustache) AS n_mustache, count(*) FILTER (glasses) AS n_glasses"""

BATCH_METRICS_SQL = f"""WITH {sql.catalog()}
SELECT {sql.batch_label("image_name")} AS batch, {_FEATURE_COUNTS_SQL}, count(*) FILTER (hair_length = 'bald') AS n_bald,
       count(*) FILTER (hair_length = 'short') AS n_short, count(*) FILTER (hair_length = 'long') AS n_long
FROM catalog GROUP BY ALL"""


def catalog_metrics_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute point-in-time catalog metrics as of each prediction file load."""
    return catalog.compute_metrics_history(Tables(spark, tables_dir)["prediction_rows"])


METRICS_HISTORY_SQL = f"""WITH
lines AS (SELECT *, dense_rank() OVER (ORDER BY modified_at, file_name) AS load_no FROM prediction_rows),
lifetimes AS (
    SELECT image_name, {sql.FACET_COLUMNS}, load_no AS since, lead(load_no) OVER image AS until,
           min(load_no) OVER image AS first_load
    FROM lines WHERE image_name IS NOT NULL WINDOW image AS (PARTITION BY image_name ORDER BY load_no, line_no))
SELECT {sql.to_utc("modified_at")} AS modified_at, file_name, count(*) FILTER (first_load = load_no) AS n_new,
       {_FEATURE_COUNTS_SQL}
FROM (SELECT DISTINCT modified_at, file_name, load_no FROM lines)
LEFT JOIN lifetimes ON since <= load_no AND load_no < coalesce(until, 1e18::BIGINT)
GROUP BY ALL"""


def rescoring_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count old-to-new prediction value transitions per feature for rescored images."""
    return catalog.count_rescoring_changes(Tables(spark, tables_dir)["prediction_rows"])


RESCORING_CHANGES_SQL = f"""WITH
cells AS (
    SELECT *, coalesce(code::VARCHAR, 'null') AS new_value
    FROM prediction_rows UNPIVOT INCLUDE NULLS (code FOR feature IN ({sql.VALUE_COLUMNS}))
    WHERE image_name IS NOT NULL)
SELECT feature, old_value, new_value, count(*) AS n_rescorings, count(DISTINCT image_name) AS n_images
FROM (SELECT *, lag(new_value) OVER (PARTITION BY image_name, feature
                                     ORDER BY modified_at, file_name, line_no) AS old_value
      FROM cells)
WHERE old_value IS NOT NULL GROUP BY ALL"""


def approx_catalog_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the distinct count of scored images, per batch and overall, without building the catalog."""
    return catalog.estimate_catalog_size(Tables(spark, tables_dir)["prediction_rows"])
