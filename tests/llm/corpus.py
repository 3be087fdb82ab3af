"""Builders for small test corpora. All text is synthetic."""

import random
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row key id group vector score predicted shard slot bucket draw rank position ids n_chunks place fingerprint "
    "component_id mentions spans number n_words kept n_tokens start item_id leaked_id quality features a.b "
    "term count word bit block part item value cell digest toxic restored"
).split()
_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wé zö".split()
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(2, len(VOCABULARY) + 2)))


def prose(seed: int, n_words: int) -> str:
    """Generate sentences and paragraphs of synthetic words with Zipf-distributed frequencies."""
    rng = random.Random(seed)
    parts = []
    new_sentence = True
    for word in rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words):
        separator = rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 9, 3])[0]
        parts.append((word.title() if new_sentence else word) + separator)
        new_sentence = "." in separator
    return "".join(parts).strip()


def junk(seed: int, n_words: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, pipe-delimited or repetitive, depending on the seed."""
    words = prose(seed, n_words).split()
    template = ("{1}!!", "{0}###", "{0} |", "{0} {0} {0}")[seed % 4]
    return " ".join(template.format(word, word.upper()) for word in words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  doubled   blanks,\r\nline ends\n\nand a last one \n",
    "no break em\u0085next \x1cfile \x00nul",
    "É İstanbul ΟΔΥΣΣΕΥΣ straße é ́ ﬁ Ａ",
    "漢字かな交じり文 😀𐍈👩‍👩‍👧",
    "<s> </s> <unk> <0x41> <|endoftext|> a<|startoftext|>b",
    "it's 12345 o'clock... #*$%&|<>",
    "same line\nsame line\n \n \nsame line\r\nother",
    "a" * 3000,
    " " * 700 + "x",
    "ab " * 400,
    prose(1, 30_000),
]


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case and regular texts, plus a duplicate text, a duplicate row, an id with two texts, and null ids."""
    texts = [*EDGE_CASE_TEXTS, *(prose(seed, 60) for seed in range(10))]
    rows = [
        (7 * i - 20, text, None if i % 3 else "en", None, None)
        for i, text in enumerate(texts)
    ]
    dup_text = prose(99, 40)
    extra_rows = [
        (500, dup_text),
        (501, dup_text),
        (501, dup_text),
        (502, "one text"),
        (502, "another"),
        (None, dup_text),
        (None, None),
    ]
    return rows + [
        (doc_id, text, "en", "web", len(text or "")) for doc_id, text in extra_rows
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], clashing: bool = False
) -> DataFrame:
    """Build a documents DataFrame from full rows or `(doc_id, text)` pairs. `clashing` adds `CONFLICTING_COLUMNS`."""
    full_rows = [
        row if len(row) > 2 else (*row, "en", "web", len(row[1] or "")) for row in rows
    ]
    df = spark.createDataFrame(full_rows, SCHEMA).coalesce(3)
    return (
        df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))
        if clashing
        else df
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows deterministically, for comparing results that may contain nulls and duplicates."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
