"""File path parsing, and predicates that select each job's input files."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
)

IMAGE_EXTENSIONS = ("png", "jpg", "jpeg")
LABEL_BASE_NAME = "csv_global"
BATCH_ID_PATTERN = "[a-zA-Z0-9]+"
NO_BATCH = "(none)"
ALL_BATCHES = "(all)"

_EXTENSION_PATTERN = r"\.[^.]*\z"


def base_name(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def stem(name: Column | str) -> Column:
    """Return the file name without its last extension."""
    return regexp_replace(name, _EXTENSION_PATTERN, "")


def file_extension(name: Column | str) -> Column:
    """Return the last extension in lowercase, including the dot."""
    return ascii_lower(regexp_extract(name, _EXTENSION_PATTERN, 0))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Unlike `lower`, this avoids loading Unicode case tables (seconds per JVM)."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_batch_id(name: Column | str) -> Column:
    """Extract the alphanumeric prefix before the first underscore, or null if the name has no such prefix."""
    return nullif(regexp_extract(name, f"^({BATCH_ID_PATTERN})_", 1), lit(""))


def batch_label(name: Column | str) -> Column:
    """Return the batch ID shown in reports, with a placeholder for names that have none."""
    return coalesce(extract_batch_id(name), lit(NO_BATCH))


def labelled_image_name(filename: Column | str) -> Column:
    """Return the file name of the image that a label row refers to."""
    return concat(filename, lit(".png"))


def prediction_file_name(batch: Column | str) -> Column:
    """Return the name of a batch's prediction file."""
    return concat(lit("predictions_"), batch, lit(".csv"))


def is_top_level(path: str) -> Column:
    return ~col(path).contains("/")


def is_image(path: str, extensions: tuple[str, ...] = IMAGE_EXTENSIONS) -> Column:
    return col(path).rlike(rf"(?i)\.({'|'.join(extensions)})\z")


def is_batch_image(path: str) -> Column:
    """Match the files that the batch watcher picks up: top-level images with a batch ID."""
    return is_top_level(path) & is_image(path) & extract_batch_id(path).isNotNull()


def is_annotation_file(path: str, label_base_name: str = LABEL_BASE_NAME) -> Column:
    """Match top-level CSV files, excluding any label table written to the same folder."""
    label_files = sorted({f"{label_base_name}.csv", f"{LABEL_BASE_NAME}.csv"})
    return (
        is_top_level(path) & col(path).endswith(".csv") & ~col(path).isin(label_files)
    )


def is_prediction_file(name: str) -> Column:
    return col(name).startswith("predictions_") & col(name).endswith(".csv")
