"""Tests comparing column expressions with Python's standard parsers and known values."""

import csv
import random
import re
from fractions import Fraction

import pytest

from attrlens.functions import csv_text
from tests.comparison import collect_by_key


def parse_exact_decimal(text: str) -> Fraction | None:
    is_decimal = re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
    )
    return Fraction(text) if is_decimal else None


def test_parses_numbers_without_precision_loss(spark):
    rng = random.Random(0)
    tokens = [
        ["", " ", "\t"],
        ["", "", "+", "-"],
        ["", "0", "007", "2147483647", "9223372036854775807", "1" * 45, "٣"],
    ]
    tokens += [
        ["", "", ".", ".0", ".50", "." + "9" * 40, "." + "0" * 40 + "3"],
        ["", "", "e0", "E+1", "e-1", "e41", "e-30", "e", "d"],
    ]
    texts = sorted(
        {"".join(map(rng.choice, [*tokens, ["", "", " ", "\n"]])) for _ in range(9000)}
    )
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    parsed = collect_by_key(
        df.select(
            "text",
            csv_text.parse_truncated_long("text"),
            csv_text.parse_exact_int("text"),
        )
    )
    for text in texts:
        number = parse_exact_decimal(text)
        truncated = (
            int(number)
            if number is not None and -(2**63) <= int(number) < 2**63
            else None
        )
        exact_int = (
            truncated
            if truncated is not None
            and truncated == number
            and -(2**31) <= truncated < 2**31
            else None
        )
        assert parsed[text] == (truncated, exact_int), text


@pytest.mark.parametrize(
    ("text", "code"),
    [("0e" + "9" * 400, 0), ("1e" + "9" * 400, None), ("1e-" + "9" * 400, 0)],
    ids=range(3),
)
def test_huge_exponents_do_not_overflow(spark, text, code):
    assert (
        spark.sql("SELECT ? AS text", [text])
        .select(csv_text.parse_truncated_long("text"))
        .first()[0]
        == code
    )
