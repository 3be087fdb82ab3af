"""Counts of words, symbols and repetition in a text, as built-in expressions that need no shuffle."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from attrlens.llm.columns import WHITESPACE_CHARS, let, split_words

SYMBOLS = "#*$%&|<>"
# A power of two, since windows are hashed by doubling.
REPEAT_WINDOW = 8


def text_statistics(text: Column) -> Column:
    """A generator of these columns, for a text that isn't null.

    - `n_words` and `word_chars`, the code points in words
    - `n_symbols` (of `SYMBOLS`), `n_capitals` and `n_punctuation`
    - `n_lines` that hold a word, and `n_dup_lines`, those of them that equal an earlier line
    - `n_repeat_words`: words in an 8-word window that occurs twice or more, its first occurrence included
    - `n_doubled_words`: words that equal the one before
    """
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )

    def counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        by_name = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": _count_characters(text, f"[{SYMBOLS}]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
            "n_doubled_words": size(
                F.filter(words, lambda word, at: word == get(words, at - 1))
            ),
            "n_lines": size(lines),
            "n_capitals": _count_characters(text, r"\p{Lu}"),
            "n_punctuation": _count_characters(text, r"\p{P}"),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in by_name.items())
        )

    return inline(
        transform(
            array(struct(split_words(text).alias("words"), lines.alias("lines"))),
            counts,
        )
    )


def _count_characters(text: Column, character_class: str) -> Column:
    return length(text) - length(regexp_replace(text, character_class, ""))


def _count_repeated_words(words: Column) -> Column:
    """Most texts repeat no window, which their hashes show without a sort."""

    def count(hashes: Column) -> Column:
        windows = sort_array(
            transform(
                hashes, lambda value, at: struct(value.alias("hash"), at.alias("at"))
            )
        )
        starts = let(
            windows, lambda in_order: _find_repeated_window_starts(in_order, words)
        )
        return when(
            size(array_distinct(hashes)) < size(hashes),
            let(starts, _count_covered_words),
        ).otherwise(0)

    return let(_window_hashes(words, REPEAT_WINDOW), count)


def _window_hashes(words: Column, width: int) -> Column:
    """A window's hash is that of its two halves."""
    if width == 1:
        return words
    half = width // 2

    def doubled(halves: Column) -> Column:
        n_windows = size(halves) - half
        firsts = F.slice(halves, 1, n_windows)
        seconds = F.slice(halves, half + 1, n_windows)
        return zip_with(firsts, seconds, lambda first, second: xxhash64(first, second))

    return let(_window_hashes(words, half), doubled)


def _find_repeated_window_starts(windows: Column, words: Column) -> Column:
    """Equal windows are neighbours in hash order. Their words are compared too, so a hash collision counts nothing."""

    def same(window: Column, other: Column) -> Column:
        pairs = (
            get(words, window["at"] + at) == get(words, other["at"] + at)
            for at in range(REPEAT_WINDOW)
        )
        return reduce(and_, pairs, window["hash"].eqNullSafe(other["hash"]))

    def has_twin(window: Column, place: Column) -> Column:
        return same(window, get(windows, place - 1)) | same(
            window, get(windows, place + 1)
        )

    return sort_array(F.filter(windows, has_twin)["at"])


def _count_covered_words(starts: Column) -> Column:
    """Each window adds the words before the next one starts."""
    added = transform(
        starts,
        lambda start, place: least(get(starts, place + 1) - start, lit(REPEAT_WINDOW)),
    )
    return aggregate(added, lit(0), lambda total, n_words: total + n_words)
