"""Queries that evaluate logged training outputs and published predictions against the labels."""

from pyspark.sql import DataFrame, SparkSession

from attrlens.heads import FLAGS, HEAD_NAMES, HEADS
from attrlens.operators import calibration, evaluation, scoring, training_logs
from attrlens.plans import train
from attrlens.queries import shared_sql as sql
from attrlens.sources.tables import Tables

_PREDICTED_CLASSES_CTE = f"""decided AS (
    SELECT run_id, epoch_no, step_no, filename, logits::DOUBLE[] AS z,
           {", ".join(f"(z[{idx}] > 0 AND NOT isnan(z[{idx}]))::INTEGER AS {flag}" for idx, flag in enumerate(FLAGS, 1))},
           {sql.argmax("z[4:6]")} AS taille, {sql.argmax("z[7:11]")} AS couleur
    FROM (SELECT DISTINCT * FROM training_logits) WHERE len(logits) = 11 AND list_count(logits) = 11)"""


def _cross_entropy_sql(scores: str, target: str) -> str:
    exp_scores = (
        f"list_transform({scores}, lambda score: exp(score - list_max({scores})))"
    )
    return f"(list_max({scores}) - ({scores})[truth.{target} + 1] + ln(list_sum({exp_scores})))"


_HEAD_LOGITS = ("[0, z[1]]", "[0, z[2]]", "[0, z[3]]", "z[4:6]", "z[7:11]")
_EPOCH_METRICS_CTE = f"""{sql.TARGETS_CTE}, {_PREDICTED_CLASSES_CTE},
used AS (
    SELECT run_id, epoch_no, step_no, {" + ".join(map(_cross_entropy_sql, _HEAD_LOGITS, HEAD_NAMES))} AS row_loss,
           count(*) OVER (PARTITION BY run_id, epoch_no, step_no) AS step_size,
           {", ".join(f"(decided.{head} = truth.{head})::INTEGER AS right_{head}" for head in HEAD_NAMES)}
    FROM decided JOIN complete_targets truth USING (filename) WHERE isfinite(list_sum(z))),
epochs AS (
    SELECT run_id, epoch_no, count(*) AS n_examples, count(DISTINCT step_no) AS n_steps, avg(row_loss) AS loss,
           sum(row_loss / step_size) / count(DISTINCT step_no) AS step_mean_loss,
           {", ".join(f"avg(right_{head}) AS acc_{head}" for head in HEAD_NAMES)}
    FROM used GROUP BY run_id, epoch_no)"""


def _load_scored_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = Tables(spark, tables_dir)
    return training_logs.get_scored_examples(
        tables["training_logits"], tables["label_sheet"]
    )


def logits_to_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert logged logits to the five published prediction values."""
    outputs = training_logs.get_complete_outputs(
        Tables(spark, tables_dir)["training_logits"]
    )
    return scoring.predictions(outputs).drop("step_no")


LOGGED_PREDICTIONS_SQL = f"""WITH {_PREDICTED_CLASSES_CTE}
SELECT run_id, epoch_no, filename, barbe, moustache, lunettes, 2 - taille AS taille_cheveux, couleur AS couleur_cheveux
FROM decided"""


def head_accuracy_by_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each head's accuracy per training run and epoch from the logged logits."""
    return training_logs.accuracy_by_epoch(_load_scored_examples(spark, tables_dir))


ACCURACY_BY_EPOCH_SQL = f"WITH {_EPOCH_METRICS_CTE} SELECT * EXCLUDE (n_steps, loss, step_mean_loss) FROM epochs"


def multitask_loss_by_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the five-head multitask loss per training run and epoch from the logged logits."""
    return training_logs.loss_by_epoch(_load_scored_examples(spark, tables_dir))


LOSS_BY_EPOCH_SQL = f"WITH {_EPOCH_METRICS_CTE} SELECT run_id, epoch_no, n_examples, n_steps, loss, step_mean_loss FROM epochs"


def approx_loss_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the per-example loss for each training run and epoch."""
    return training_logs.loss_quantiles(_load_scored_examples(spark, tables_dir))


def rank_training_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank training runs by their lowest epoch loss, for model selection."""
    return training_logs.rank_runs(_load_scored_examples(spark, tables_dir))


RUN_RANKING_SQL = f"""WITH {_EPOCH_METRICS_CTE}
SELECT run_id, row_number() OVER (ORDER BY loss, run_id) AS run_rank, n_epochs, epoch_no AS best_epoch,
       loss AS best_loss, ({" + ".join(f"acc_{head}" for head in HEAD_NAMES)}) / 5 AS mean_accuracy
FROM (SELECT *, count(*) OVER (PARTITION BY run_id) AS n_epochs FROM epochs
      QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY loss, epoch_no) = 1)"""


def record_training_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build run and metric tables from training logs, and register each completed run as the next model version."""
    tables = Tables(spark, tables_dir)
    return train.record_logged_runs(
        tables.workspace("labels", "registry"), tables["training_logits"]
    )


RECORDED_RUNS_SQL = f"""WITH {_EPOCH_METRICS_CTE},
versions AS (
    SELECT run_id, max(model_version::BIGINT) AS held FROM model_versions
    WHERE model_name = 'face_attributes' AND regexp_full_match(model_version, '[0-9]{{1,18}}') GROUP BY run_id),
runs AS (
    SELECT run_id, count(DISTINCT epoch_no) AS n_epochs, {sql.to_utc("max(logged_at)")} AS finished_at,
           list_has_all(list(DISTINCT epoch_no), [0, 1, 2, 3, 4]) AS complete, max(epoch_no) AS epoch_no
    FROM training_logits GROUP BY run_id),
flagged AS (SELECT *, complete AND held IS NULL AS is_new FROM runs LEFT JOIN versions USING (run_id))
SELECT run_id, n_epochs, finished_at, complete, loss AS final_loss,
       CASE WHEN is_new THEN (SELECT coalesce(max(held), 0) FROM versions)
                             + row_number() OVER (PARTITION BY is_new ORDER BY finished_at, run_id)
            ELSE held END AS model_version,
       is_new AS newly_registered
FROM flagged LEFT JOIN epochs USING (run_id, epoch_no)"""


def calibrate_heads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit temperature scaling per run and head so that model confidence matches observed accuracy."""
    return calibration.fit_temperatures(_load_scored_examples(spark, tables_dir))


_LABEL_PREDICTION_PAIRS_CTE = f"""{sql.TARGETS_CTE}, {sql.catalog()},
pairs AS (
    SELECT image_name, unnest(['barbe', 'moustache', 'lunettes', 'taille_cheveux', 'couleur_cheveux']) AS feature,
           unnest([targets.barbe, targets.moustache, targets.lunettes, 2 - taille, couleur]) AS truth,
           unnest([catalog.barbe, catalog.moustache, catalog.lunettes, taille_cheveux, couleur_cheveux]) AS predicted
    FROM catalog JOIN targets USING (image_name))"""


def prediction_class_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute precision and recall of the published predictions against the labels, per feature and class."""
    tables = Tables(spark, tables_dir)
    return evaluation.class_report(tables["prediction_rows"], tables["label_sheet"])


CLASS_REPORT_SQL = f"""WITH {_LABEL_PREDICTION_PAIRS_CTE},
classes AS (
    SELECT feature, n_classes, unnest(range(n_classes))::INTEGER AS class_no
    FROM (VALUES {", ".join(f"('{head.published_as}', {head.n_classes})" for head in HEADS)}) heads(feature, n_classes))
SELECT classes.feature, class_no, count(*) FILTER (truth = class_no) AS n_true,
       count(*) FILTER (predicted = class_no) AS n_predicted,
       count(*) FILTER (truth = class_no AND predicted = class_no) AS n_right,
       n_right / nullif(n_predicted, 0) AS class_precision, n_right / nullif(n_true, 0) AS class_recall
FROM classes LEFT JOIN pairs
  ON pairs.feature = classes.feature AND truth IS NOT NULL AND predicted >= 0 AND predicted < n_classes
GROUP BY classes.feature, class_no"""


def prediction_accuracy_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the accuracy of published predictions per batch, to identify the worst-performing batches."""
    tables = Tables(spark, tables_dir)
    return evaluation.accuracy_by_batch(
        tables["prediction_rows"], tables["label_sheet"]
    )


ACCURACY_BY_BATCH_SQL = f"""WITH {_LABEL_PREDICTION_PAIRS_CTE},
hits AS (
    SELECT image_name, feature, (truth IS NOT DISTINCT FROM predicted)::INTEGER AS hit
    FROM pairs SEMI JOIN complete_targets USING (image_name))
SELECT {sql.batch_label("image_name")} AS batch, count(DISTINCT image_name) AS n_pairs,
       {", ".join(f"avg(hit) FILTER (feature = '{head.published_as}') AS acc_{head.name}" for head in HEADS)},
       avg(all_hit) AS acc_all
FROM (SELECT *, min(hit) OVER (PARTITION BY image_name) AS all_hit FROM hits) GROUP BY ALL"""
