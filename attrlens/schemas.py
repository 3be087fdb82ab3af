"""DDL schemas for the tables that the jobs read and write."""

from attrlens.heads import HEAD_NAMES, LABELS, PREDICTION_VALUES


def _build_columns_ddl(names, data_type: str, prefix: str = "") -> str:
    return ", ".join(f"{prefix}{name} {data_type}" for name in names)


ANNOTATION_LINE = "attribute_name string, raw_value string, unused string"
ANNOTATION_FILES = "file_path string, modified_at timestamp, file_text string"
CODE_BOOK = "label_name string, attribute_name string, one_codes array<int>, known_codes array<int>"
LABEL_SHEET = f"filename string, {_build_columns_ddl(LABELS, 'int')}"

RAW_IMAGES = "file_path string, modified_at timestamp, file_bytes binary"
PREPARED_IMAGES = "image_name string, file_bytes binary"
PREPARED_STORE = f"{PREPARED_IMAGES}, file_path string, pixels_md5 string"

MODEL_VERSIONS = (
    "model_uri string, model_name string, model_version string, run_id string"
)
MODEL_WEIGHTS = (
    "model_uri string, layer_name string, unit_no int, bias float, weights array<float>"
)
TRAINING_LOGITS = "run_id string, epoch_no int, step_no int, logged_at timestamp, filename string, logits array<float>"
TRAINING_STATE = "seed bigint, n_shards int, n_epochs int, n_steps bigint, location string, attempt_no int"
RUNS = "run_id string, kind string, recorded_at timestamp, parameters map<string,string>, summary map<string,double>"
TRAINING_SUMMARY = (
    "head string, n_labels bigint, n_new_images bigint, n_examples bigint, n_train bigint, "
    "model_version bigint, holdout_accuracy double"
)
EPOCH_METRICS = (
    "run_id string, epoch_no int, subset string, attempt_no int, n_examples bigint, start_loss double, loss double, "
    + _build_columns_ddl(HEAD_NAMES, "double", "acc_")
)

PREDICTIONS = f"image_name string, {_build_columns_ddl(PREDICTION_VALUES, 'int')}"
PREDICTION_ROWS = (
    f"file_name string, modified_at timestamp, line_no bigint, {PREDICTIONS}"
)
PREDICTION_STORE = f"{PREDICTION_ROWS}, model_version bigint"
CATALOG_STORE = f"{PREDICTION_ROWS}, modified_micros bigint"
PREDICTION_FILES = "file_name string, modified_at timestamp, file_text string"
UNSCORED_IMAGES = "image_name string, model_version bigint"
CATALOG_METRICS = "metric string, item string, n_images bigint"
BATCH_METRICS = "batch string, " + _build_columns_ddl(
    ("images", "beard", "mustache", "glasses", "bald", "short", "long"), "bigint", "n_"
)

DRIFT_REPORTS = (
    "file_name string, feature string, n_baseline bigint, baseline_ones bigint, n_current bigint, "
    "current_ones bigint, method string, score double, drifted boolean, "
    "n_drifted int, share_drifted double, threshold double, dataset_drift boolean"
)

SEARCH_REQUESTS = (
    "request_id bigint, requested_at timestamp, limit_text string, offset_text string, "
    "beard string, mustache string, glasses string, hair_color string, hair_length string"
)
SEEN_SEARCHES = "request_id bigint, requested_at timestamp, has_filter boolean"
HOURLY_SEARCHES = "hour_start timestamp, has_filter boolean, n_requests bigint"

FOLDER_POLLS = "poll_id bigint, folder string, polled_at timestamp, n_files bigint"
POLL_DECISIONS = (
    f"{FOLDER_POLLS}, previous_count bigint, action string, new_files bigint"
)
SCORING_REQUESTS = "batch string, detected_at timestamp, n_files_seen bigint"
