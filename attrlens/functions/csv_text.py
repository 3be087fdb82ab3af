"""Parse lines, fields and numbers from CSV files whose full contents are stored in a string column."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_csv, regexp_extract

QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = f'(?:"{QUOTED_CONTENT})?+[^,]*+'
_COMMA_AND_FIELD = f",({_FIELD})"
_CLOSED_FIELD = rf'(?<![^,\n])"{QUOTED_CONTENT}"(?=,|\r?\n|\z)'
_RECORD = rf'(?:[^\r\n"]++|{_CLOSED_FIELD}|"|\r(?!\n))++'
_PLAIN_INTEGER = r"^ *[+-]?[0-9]+ *\z"
# Capture groups: sign, integer digits, fractional digits, exponent.
_DECIMAL = r"^ *([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]+))? *\z"
_BIGINT_DIGITS = 19


def strip_bom(text: str) -> str:
    return f"if(startswith({text}, '\N{BYTE ORDER MARK}'), substr({text}, 2), {text})"


def lines(text: str) -> Column:
    """Split text into lines, dropping those that are empty or contain only spaces."""
    return expr(
        rf"filter(split(replace({text}, '\r\n', '\n'), '\n'), line -> trim(line) != '')"
    )


def split_records(text: str) -> Column:
    """Split text like `lines`, but preserve line breaks inside properly closed quoted fields."""
    return expr(
        f"filter(regexp_extract_all({text}, r'{_RECORD}', 0), line -> trim(line) != '')"
    )


def parse_leading_fields(line: Column, schema: str) -> Column:
    """Parse a line into a struct with the given flat schema. Missing or empty fields are null; extras are ignored."""
    # Spark's CSV parser fails the job on a line with too many fields, so drop the extra ones before parsing.
    leading_fields = regexp_extract(
        line, f"^{_FIELD}(?:,{_FIELD}){{0,{schema.count(',')}}}", 0
    )
    return from_csv(leading_fields, schema, {"escape": '"'})


def split_fields(line: str) -> Column:
    """Split a line into unquoted fields. Unlike `from_csv`, this does not require a fixed number of columns."""
    unquoted = (
        f"""replace(regexp_replace(field, '^"({QUOTED_CONTENT})"?', '$1'), '""', '"')"""
    )
    return expr(f"""
        CASE WHEN contains({line}, '"')
             THEN transform(regexp_extract_all(',' || {line}, '{_COMMA_AND_FIELD}', 1),
                            field -> if(startswith(field, '"'), {unquoted}, field))
             ELSE split({line}, ',') END""")


def max_field_count(all_lines: str) -> Column:
    """Return the maximum number of fields per line, without splitting the lines."""
    return expr(
        f"""
        array_max(transform({all_lines}, line ->
            CASE WHEN contains(line, '"') THEN regexp_count(',' || line, '{_COMMA_AND_FIELD}')
                 ELSE octet_length(line) - octet_length(replace(line, ',')) + 1 END))"""
    )


def parse_truncated_long(text: str) -> Column:
    """Parse an ASCII decimal number, truncating toward zero. Return null on invalid input or 64-bit overflow."""
    return _parse_integer(text, "bigint", drop_fraction=True)


def parse_exact_int(text: str) -> Column:
    """Parse an ASCII decimal number whose value is exactly a 32-bit integer, such as `1.0`. Otherwise return null."""
    return _parse_integer(text, "int", drop_fraction=False)


def _parse_integer(text: str, data_type: str, drop_fraction: bool) -> Column:
    """Parse the digits directly, because casting through double accepts `3d` and loses precision above 2^53.

    The rare general case is wrapped in a lambda. Inlining it for several columns would make the generated
    code too large to JIT-compile.
    """
    sign, integer_part, fraction, exponent = (
        f"regexp_extract(number, r'{_DECIMAL}', {group})" for group in (1, 2, 3, 4)
    )
    digits = f"trim(LEADING '0' FROM {integer_part} || {fraction})"
    n_integer_digits = f"length({digits}) - length({fraction}) + coalesce(try_cast({exponent} AS double), 0)"
    n_clamped_digits = (
        f"int(least(greatest({n_integer_digits}, 0), {_BIGINT_DIGITS + 1}))"
    )
    fraction_check = (
        "true"
        if drop_fraction
        else f"length(trim(TRAILING '0' FROM {digits})) <= {n_clamped_digits}"
    )
    normalized = f"if(number RLIKE r'{_DECIMAL}' AND {fraction_check}, {sign} || '0' || rpad({digits}, {n_clamped_digits}, '0'), NULL)"
    integer_text = f"if({text} RLIKE r'{_PLAIN_INTEGER}', {text}, transform(array({text}), number -> {normalized})[0])"
    return expr(f"try_cast({integer_text} AS {data_type})")
