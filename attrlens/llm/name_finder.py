"""Detect person names in text as sequences of capitalised words, with optional titles, initials and particles."""

from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import regex

from attrlens.llm import person_names
from attrlens.llm.person_names import (
    FAMILY,
    FEMALE,
    GIVEN,
    MALE,
    TITLES,
    NameLexicon,
    detect_script,
)

NAME_WORD = (
    r"\p{Lu}(?:\p{Ll}{1,2}\p{Lu}|['’]\p{Lu})?[\p{Ll}\p{M}]++(?:-\p{Lu}[\p{Ll}\p{M}]++)?"
)
CAPITALISED = regex.compile(
    rf"\b(?:{NAME_WORD}|(?:\p{{Lu}}['’])?\p{{Lu}}{{2,}}+(?:-\p{{Lu}}{{2,}}+)?)\b"
)
_TITLE = "|".join(TITLES)
_PARTICLE = "|".join(person_names.PARTICLES.split())
_NAME_SEPARATOR = rf" (?:\p{{Lu}}\. ){{0,2}}(?:(?:{_PARTICLE})[ -]){{0,2}}"
_NAME_SEQUENCE = regex.compile(
    rf"\b(?:(?P<title>{_TITLE})\.? ){{0,3}}(?P<part>{CAPITALISED.pattern})"
    rf"(?:{_NAME_SEPARATOR}(?!(?:{_TITLE})\b)(?P<part>{CAPITALISED.pattern}))*+"
)
_FIELD_END = r"(?: \p{Lu}\.)?(?:[\r\n\t;]|$)"
_INVERTED_NAME_TAIL = regex.compile(
    rf", ({CAPITALISED.pattern})(?! \p{{Lu}}\w)(?P<ends_field>{_FIELD_END})?"
)
# Linear-time prefilter that matches every text containing a candidate name.
NAME_PREFILTER = (
    rf"\p{{Lu}}[\pL\pM]+,?{_NAME_SEPARATOR}\p{{Lu}}|(?:{_TITLE})\. \p{{Lu}}"
)
_ACRONYM = regex.compile("[BCDFGHJKLMNPQRSTVWXZ]+")
_MAX_PARTS = 4
_CONTEXT_CHARS = 40


class PersonName(NamedTuple):
    """A name's lowercase parts mapped to their kinds. `certain` means a title or known given name confirms it."""

    parts: dict[str, str]
    certain: bool


class NameFinder:
    def __init__(self, lexicons: Mapping[str, NameLexicon]):
        self.stocks = lexicons
        cased = [lexicon for script, lexicon in lexicons.items() if script != "CJK"]
        self.listed = {
            name: kind
            for lexicon in cased
            for kind in (FEMALE, MALE)
            for name in lexicon.names[kind].split()
        }
        self.ordinary = {*person_names.STOP_WORDS.split(), *map(str.lower, TITLES)}
        self.particles = set(person_names.PARTICLES.split())
        self.things = set(person_names.NON_PERSON_WORDS.split())

    def persons(self, text: str) -> Iterator[PersonName]:
        """Yield all candidate names, such as `Dr. Olsen`, `Maria van der Berg`, `JOHN SMITH` or `Smith, John`."""
        for match in _NAME_SEQUENCE.finditer(text):
            titles, words = match.captures("title"), match.captures("part")
            if len(words) == 1 and not titles:
                yield from self._inverted(text, *match.span())
                continue
            name_words = [
                word for word in words[:-1] if word.lower() not in self.particles
            ] + words[-1:]
            for is_stop_word, (*parts,) in groupby(
                name_words, lambda word: word.lower() in self.ordinary
            ):
                if not is_stop_word and (titles or len(parts) > 1):
                    yield from self._named(
                        parts,
                        titles,
                        parts[0].isupper()
                        and _is_all_caps_context(text, *match.span()),
                    )
                titles = []

    def stem(self, name: str) -> str:
        """Strip a family name's feminine suffix, so the suffix stays in the text and also inflects the surrogate."""
        lexicon = self.stocks.get(detect_script(name))
        stem = name.removesuffix(lexicon.feminine) if lexicon else name
        return stem if lexicon and stem.endswith(lexicon.inflected) else name

    def _named(
        self, words: list[str], titles: list[str], in_all_caps: bool
    ) -> Iterator[PersonName]:
        parts = [word.lower() for word in words]
        is_non_person = not self.things.isdisjoint(parts)
        start = (
            0
            if titles
            else next(
                (i for i, part in enumerate(parts[:-1]) if part in self.listed), None
            )
        )
        if start is not None:
            tail_start = 1 if titles else start + 2
            name_parts = parts[start:tail_start] + [
                part for part in parts[tail_start:] if part not in self.things
            ]
            yield PersonName(self._kinds(name_parts[:_MAX_PARTS], titles), True)
        has_name_casing = len(set(map(str.isupper, words))) == 1 and not (
            in_all_caps or any(map(_ACRONYM.fullmatch, words))
        )
        if (
            start != 0
            and has_name_casing
            and not is_non_person
            and len(set(parts)) == len(parts) <= _MAX_PARTS
        ):
            yield PersonName(self._kinds(parts, []), False)

    def _inverted(self, text: str, start: int, end: int) -> Iterator[PersonName]:
        """Match `Family, Given`. The given name must be in a lexicon unless the pair fills a whole line or field."""
        if tail := _INVERTED_NAME_TAIL.match(text, end):
            parts = [tail[1].lower(), text[start:end].lower()]
            starts_field = not start or text.endswith(
                ("\n", "\t", ": ", "; "), 0, start
            )
            is_candidate = (
                parts[0] in self.listed
                or starts_field
                and tail["ends_field"] is not None
            )
            if is_candidate and len(set(parts) - self.ordinary - self.things) == 2:
                yield PersonName(self._kinds(parts, []), False)

    def _kinds(self, parts: list[str], titles: list[str]) -> dict[str, str]:
        """Classify name parts. A non-final part is a given name if it comes first or is in a lexicon."""
        title_kind = next(filter(None, map(TITLES.get, titles)), GIVEN)
        kinds = {
            name: self.listed.get(name, title_kind if name == parts[0] else None)
            for name in parts[:-1]
        }
        given_names = {name: kind for name, kind in kinds.items() if kind}
        return {
            self.stem(name): FAMILY for name in parts if name not in given_names
        } | given_names


def _is_all_caps_context(text: str, start: int, end: int) -> bool:
    """Return whether the surrounding text is all uppercase, in which case capitalisation is no evidence of a name."""
    return (
        text[max(start - _CONTEXT_CHARS, 0) : start] + text[end : end + _CONTEXT_CHARS]
    ).isupper()
