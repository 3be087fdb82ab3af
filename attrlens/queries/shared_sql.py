"""DuckDB SQL fragments shared by several queries."""

from attrlens.heads import LABELS, PREDICTION_VALUES

LABEL_COLUMNS = ", ".join(LABELS)
VALUE_COLUMNS = ", ".join(PREDICTION_VALUES)


def extract_batch(name_col: str) -> str:
    return f"nullif(regexp_extract({name_col}, '^([a-zA-Z0-9]+)_', 1), '')"


def batch_label(name_col: str) -> str:
    return f"coalesce({extract_batch(name_col)}, '(none)')"


def is_image(path_col: str) -> str:
    return rf"regexp_matches(lower({path_col}), '\.(png|jpg|jpeg)$')"


def to_utc(timestamp_col: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_col}))"


def next_poll_time(timestamp_col: str, minutes: int) -> str:
    return f"time_bucket(INTERVAL {minutes} MINUTE, {to_utc(timestamp_col)} - INTERVAL 1 MICROSECOND) + INTERVAL {minutes} MINUTE"


def parse_csv_records(text_col: str) -> str:
    """Return SQL that parses CSV text into a list of non-blank lines, each a list of unquoted fields."""
    return rf"""list_transform(
        list_filter(regexp_split_to_array({text_col}, '\r?\n'), lambda line: trim(line, ' ') <> ''),
        lambda line: list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END))"""


def parse_decimal(text_col: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({text_col}, '{pattern}') THEN try_cast({text_col} AS DECIMAL(38, 18)) END"


def argmax(list_expr: str) -> str:
    return f"(list_position({list_expr}, list_max({list_expr})) - 1)::INTEGER"


def _class_target(labels: tuple[str, ...]) -> str:
    is_valid = " AND ".join(f"{label} IN (0, 1)" for label in labels)
    return f"CASE WHEN {is_valid} THEN {argmax('[' + ', '.join(labels) + ']')} END"


TARGETS_CTE = f"""targets AS (
    SELECT filename, filename || '.png' AS image_name,
           CASE WHEN barbe IN (0, 1) THEN barbe END AS barbe,
           CASE WHEN moustache IN (0, 1) THEN moustache END AS moustache,
           CASE WHEN lunette IN (0, 1) THEN lunette END AS lunettes,
           {_class_target(LABELS[3:6])} AS taille,
           {_class_target(LABELS[6:])} AS couleur
    FROM label_sheet),
complete_targets AS (SELECT * FROM targets WHERE barbe + moustache + lunettes + taille + couleur IS NOT NULL)"""

FACET_COLUMNS = """barbe <> 0 AS beard, moustache <> 0 AS mustache, lunettes <> 0 AS glasses,
    CASE taille_cheveux WHEN 0 THEN 'bald' WHEN 1 THEN 'short' WHEN 2 THEN 'long' END AS hair_length,
    CASE couleur_cheveux WHEN 0 THEN 'blond' WHEN 1 THEN 'lightBrown' WHEN 2 THEN 'red'
                         WHEN 3 THEN 'darkBrown' WHEN 4 THEN 'grayBlue' END AS hair_color"""


def catalog(predictions_table: str = "prediction_rows") -> str:
    return f"""catalog AS (
    SELECT *, {FACET_COLUMNS}, row_number() OVER (ORDER BY modified_at, file_name, line_no) AS catalog_no
    FROM (SELECT * FROM {predictions_table} WHERE image_name IS NOT NULL
          QUALIFY row_number() OVER (
              PARTITION BY image_name ORDER BY modified_at DESC, file_name DESC, line_no DESC) = 1))"""
