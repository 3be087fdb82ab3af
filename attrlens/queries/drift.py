"""Drift detection queries that compare predictions with training labels or earlier predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from attrlens.functions import names
from attrlens.operators import drift
from attrlens.plans import monitor
from attrlens.plans.predict import DEFAULT_PREFIX
from attrlens.queries import shared_sql as sql
from attrlens.sources import exports
from attrlens.sources.tables import Tables
from attrlens.sources.workspace import Workspace
from attrlens.streaming import monitors


def _chi_square_tail_sql(statistic: str, degrees_of_freedom: str) -> str:
    """Build SQL for the chi-square p-value, using the power series of the lower incomplete gamma function."""
    half_statistic = f"(({statistic}) / 2)"
    shape = f"({degrees_of_freedom}) / 2"
    term = f"exp(({shape} + k) * ln(greatest({half_statistic}, 1e-300)) - {half_statistic} - lgamma({shape} + k + 1))"
    tail = f"(1 - list_sum(list_transform(range(400), lambda k: {term})))"
    return f"CASE WHEN {degrees_of_freedom} = 0 THEN 1 WHEN {half_statistic} > 100 OR {tail} < 1e-9 THEN 0 ELSE {tail} END"


def _js_divergence_term_sql(one: str, other: str) -> str:
    """Build SQL for a single category's contribution to the Jensen-Shannon divergence."""
    mean = f"((({one}) + ({other})) / 2)"
    return " + ".join(
        f"CASE WHEN {p} = 0 THEN 0 ELSE ({p}) * ln(({p}) / {mean}) / 2 END"
        for p in (one, other)
    )


def _flag_js_distance_sql(one: str, other: str) -> str:
    return f"sqrt(abs({_js_divergence_term_sql(one, other)} + {_js_divergence_term_sql(f'1 - {one}', f'1 - {other}')}))"


def _unpivot_flags_sql(table: str, glasses: str, key_columns: str) -> str:
    """Build SQL that unpivots the three flags to one row per feature; `flag` is null if any of them is null."""
    return f"""(
    SELECT {key_columns}, unnest(['barbe', 'moustache', 'lunettes']) AS feature,
           unnest(CASE WHEN list_count([barbe, moustache, {glasses}]) = 3
                       THEN [barbe <> 0, moustache <> 0, {glasses} <> 0] END)::INTEGER AS flag
    FROM {table})"""


_FLAG_CTES = f"""label_cells AS {_unpivot_flags_sql("label_sheet", "lunette", "filename || '.png' AS image_name")},
predicted_cells AS {_unpivot_flags_sql("prediction_rows", "lunettes", "file_name, modified_at")}"""

_DRIFT_TEST_CTES = f"""{_FLAG_CTES},
sides AS (
    SELECT *, (baseline_ones + current_ones) / nullif(n_baseline + n_current, 0) AS pooled
    FROM (SELECT file_name, feature, count(flag) AS n_current, count(*) FILTER (flag = 1) AS current_ones,
                 avg(flag) AS p2
          FROM predicted_cells GROUP BY ALL) file,
         LATERAL (SELECT count(flag) AS n_baseline, count(*) FILTER (flag = 1) AS baseline_ones, avg(flag) AS p1
                  FROM label_cells WHERE feature = file.feature)),
measures AS (
    SELECT *, CASE WHEN p1 + p2 IS NULL THEN NULL WHEN pooled IN (0, 1) THEN 0
                   ELSE (p1 - p2) / sqrt(pooled * (1 - pooled) * (1 / n_baseline + 1 / n_current)) END AS z_score,
           {_flag_js_distance_sql("p1", "p2")} AS js_distance
    FROM sides),
tests AS (SELECT *, {_chi_square_tail_sql("z_score * z_score", "1")} AS p_value FROM measures),
verdicts AS (
    SELECT *, CASE WHEN z_score IS NULL THEN NULL WHEN n_baseline <= 1000 THEN 'z' ELSE 'jensenshannon' END AS method,
           CASE WHEN n_baseline <= 1000 THEN p_value ELSE js_distance END AS score,
           CASE WHEN n_baseline <= 1000 THEN p_value < 0.05 ELSE js_distance >= 0.1 END AS drifted
    FROM tests)"""


def _load_current_and_baseline(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, drift.Baseline]:
    tables = Tables(spark, tables_dir)
    return drift.flag_counts(
        tables["prediction_rows"], "file_name"
    ), drift.flag_baseline(tables["label_sheet"])


def detect_batch_drift(
    spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Compare one batch's exported predictions with the exported labels and write the drift report and result."""
    tables = Tables(spark, tables_dir)
    workspace = Workspace.scratch(spark)
    batch_predictions = tables["prediction_rows"].filter(
        col("file_name") == names.prediction_file_name(lit(prefix))
    )
    exports.write_label_csv(tables["label_sheet"], workspace.label_csv)
    exports.write_prediction_csv(batch_predictions, workspace.prediction_csv(prefix))
    report = monitor.check_exported_batch(workspace, prefix)
    return report.select(
        "feature",
        "n_baseline",
        "n_current",
        "method",
        "score",
        "drifted",
        "share_drifted",
        "dataset_drift",
    )


BATCH_DRIFT_SQL = f"""WITH {_DRIFT_TEST_CTES}
SELECT feature, (SELECT count(flag) FROM label_cells WHERE feature = 'barbe') AS n_baseline,
       coalesce(n_current, 0) AS n_current, method, score, drifted,
       avg(drifted::INTEGER) OVER () AS share_drifted, share_drifted >= 0.5 AS dataset_drift
FROM (SELECT unnest(['barbe', 'moustache', 'lunettes']) AS feature)
LEFT JOIN (FROM verdicts WHERE file_name = 'predictions_s8.csv') USING (feature)"""


def dataset_drift_all_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the drift check on all prediction files at once and write a dataset drift result for each."""
    return drift.verdicts(
        monitor.check_files(
            Tables(spark, tables_dir).workspace("labels", "predictions")
        )
    )


FILE_DRIFT_SQL = f"""WITH {_DRIFT_TEST_CTES}
SELECT file_name, n_current, method, sum(drifted::INTEGER)::INTEGER AS n_drifted, n_drifted / 3 AS share_drifted,
       0.5::DOUBLE AS threshold, share_drifted >= 0.5 AS dataset_drift
FROM verdicts GROUP BY file_name, n_current, method"""


def stream_batch_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update each prediction file's drift scores from a stream of prediction rows."""
    tables = Tables(spark, tables_dir)
    workspace = tables.workspace("labels")
    monitors.track_drift(workspace, tables.stream("prediction_rows"))
    reports = workspace.drift_reports.read()
    return reports.select(
        "file_name",
        "feature",
        "n_current",
        "current_ones",
        "method",
        "score",
        "drifted",
    )


FEATURE_DRIFT_SQL = f"""WITH {_DRIFT_TEST_CTES}
SELECT file_name, feature, n_current, current_ones, method, score, drifted FROM verdicts"""


def drift_category_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each prediction file's flag distributions with the training label baseline."""
    return drift.category_shares(*_load_current_and_baseline(spark, tables_dir))


CATEGORY_SHARES_SQL = f"""WITH {_DRIFT_TEST_CTES}
SELECT * EXCLUDE (n_baseline, n_current), baseline_count / nullif(n_baseline, 0) AS baseline_share,
       current_count / nullif(n_current, 0) AS current_share
FROM (SELECT file_name, feature, n_baseline, n_current, unnest([0, 1]) AS category,
             unnest([n_baseline - baseline_ones, baseline_ones]) AS baseline_count,
             unnest([n_current - current_ones, current_ones]) AS current_count
      FROM sides)"""


def column_drift_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the z-test and Jensen-Shannon distance per prediction file and feature, regardless of baseline size."""
    test_results = drift.both_tests(*_load_current_and_baseline(spark, tables_dir))
    return test_results.select(
        "file_name",
        "feature",
        "z_score",
        "p_value",
        "z_drifted",
        "js_distance",
        "js_drifted",
    )


BOTH_TESTS_SQL = f"""WITH {_DRIFT_TEST_CTES}
SELECT file_name, feature, z_score, p_value, p_value < 0.05 AS z_drifted, js_distance, js_distance >= 0.1 AS js_drifted
FROM tests"""


def hair_class_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure drift in hair length and colour, which labels and predictions encode differently."""
    tables = Tables(spark, tables_dir)
    return drift.class_drift(tables["prediction_rows"], tables["label_sheet"])


CLASS_DRIFT_SQL = f"""WITH {sql.TARGETS_CTE},
baseline AS (
    SELECT unnest(['taille_cheveux', 'couleur_cheveux']) AS feature, unnest([2 - taille, couleur]) AS code
    FROM targets),
predicted AS (
    SELECT file_name, unnest(['taille_cheveux', 'couleur_cheveux']) AS feature,
           unnest([taille_cheveux, couleur_cheveux]) AS code
    FROM prediction_rows),
classes AS (
    SELECT *, (SELECT count(*) FROM baseline WHERE feature = known.feature AND code = class_no) AS in_baseline
    FROM (SELECT 'taille_cheveux' AS feature, unnest(range(3)) AS class_no
          UNION ALL SELECT 'couleur_cheveux', unnest(range(5))) known),
counts AS (
    SELECT file_name, feature, class_no, in_baseline, count(*) FILTER (code = class_no) AS observed
    FROM predicted JOIN classes USING (feature) GROUP BY ALL),
shares AS (
    SELECT *, sum(in_baseline) OVER side AS n1, sum(observed) OVER side AS n2,
           in_baseline / nullif(n1, 0) AS p1, observed / nullif(n2, 0) AS p2
    FROM counts WINDOW side AS (PARTITION BY file_name, feature)),
measures AS (
    SELECT file_name, feature, n1::BIGINT AS n_baseline, n2::BIGINT AS n_current,
           count(*) FILTER (p1 > 0) - 1 AS degrees,
           CASE WHEN n1 * n2 > 0 AND bool_and(p1 > 0 OR p2 = 0)
                THEN sum((observed - p1 * n2) ^ 2 / (p1 * n2)) FILTER (p1 > 0) END AS chi_square,
           sqrt(abs(sum({_js_divergence_term_sql("p1", "p2")}))) AS js_distance
    FROM shares GROUP BY file_name, feature, n1, n2)
SELECT file_name, feature, n_baseline, n_current, chi_square,
       CASE WHEN js_distance IS NULL THEN NULL WHEN chi_square IS NULL THEN 0
            ELSE {_chi_square_tail_sql("chi_square", "degrees")} END AS p_value,
       js_distance
FROM measures"""


def drift_from_previous_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each prediction file with the previous one to detect when the input distribution shifted."""
    return drift.from_previous_file(Tables(spark, tables_dir)["prediction_rows"])


DRIFT_FROM_PREVIOUS_SQL = f"""WITH {_FLAG_CTES},
pairs AS (
    SELECT file_name, feature, lag(file_name) OVER files AS previous_file,
           lag(current_share) OVER files AS previous_share, current_share
    FROM (SELECT file_name, feature, min(modified_at) AS since, avg(flag) AS current_share
          FROM predicted_cells WHERE flag IS NOT NULL GROUP BY ALL)
    WINDOW files AS (PARTITION BY feature ORDER BY since, file_name))
SELECT *, {_flag_js_distance_sql("previous_share", "current_share")} AS js_distance, js_distance >= 0.1 AS drifted
FROM pairs WHERE previous_file IS NOT NULL"""


def drift_versus_model_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decompose each batch's observed drift into true distribution shift and model error."""
    tables = Tables(spark, tables_dir)
    return drift.versus_model_error(tables["prediction_rows"], tables["label_sheet"])


DRIFT_VERSUS_ERROR_SQL = f"""WITH {_FLAG_CTES}, {sql.catalog()},
catalog_cells AS {_unpivot_flags_sql("catalog", "lunettes", "image_name")}
SELECT {sql.batch_label("image_name")} AS batch, feature, count(*) AS n_pairs, baseline_share,
       avg(label_cells.flag) - baseline_share AS real_shift, avg(catalog_cells.flag - label_cells.flag) AS model_shift
FROM catalog_cells JOIN label_cells USING (image_name, feature)
JOIN (SELECT feature, avg(flag) AS baseline_share FROM label_cells GROUP BY feature) USING (feature)
WHERE catalog_cells.flag + label_cells.flag IS NOT NULL
GROUP BY batch, feature, baseline_share"""
