"""Detect PII and secrets in text using regex patterns, checksum validation and person name matching."""

import ipaddress
from collections.abc import Callable, Iterator, Mapping
from itertools import compress
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

from attrlens.llm.name_finder import CAPITALISED, NAME_PREFILTER, NAME_WORD, NameFinder
from attrlens.llm.name_register import Sieve, hash_names
from attrlens.llm.person_names import SUFFIX_TITLES, FAMILY, NAME_LEXICONS, NameLexicon

EMAIL = "email"
SECRET = "secret"
IBAN = "iban"
CARD = "card"
IPV4 = "ipv4"
IPV6 = "ipv6"
SSN = "ssn"
PHONE = "phone"
MAC, STREET = "mac", "street_address"
# A capitalised word that counts as a name only if the corpus name register confirms it.
POSSIBLE_NAME = "possible_name"
# Entity kinds whose separators are formatting only and are stripped from the canonical value.
GROUPED_KINDS = (IBAN, CARD, SSN, PHONE, MAC)
# Street types in English, French, Spanish and German, and the particles that link them to the street name.
_ENGLISH_STREET = "Street|Avenue|Ave|Road|Rd|Lane|Boulevard|Blvd"
_FRENCH_STREET = "rue|avenue|boulevard|chemin|impasse"
_SPANISH_STREET = "Calle|Avenida|Paseo"
_GERMAN_STREET = "straße|strasse|gasse|allee"
_JOINING_WORDS = "de|del|des|du|la|las|los"
# The non-identifying parts of a street address.
STREET_WORDS = rf"(?i:\b(?:{_ENGLISH_STREET}|{_FRENCH_STREET}|{_SPANISH_STREET}|{_JOINING_WORDS})|{_GERMAN_STREET})\b"


class Mention(NamedTuple):
    """A text span, in code point offsets. All mentions of the same entity share `kind` and `value`."""

    start: int
    end: int
    kind: str
    value: str


def luhn_remainder(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _is_ipv6(value: str) -> bool:
    try:
        return (
            bool(ipaddress.IPv6Address(value)) and len(regex.findall(r"\w+", value)) > 2
        )
    except ValueError:
        return False


class _DetectionRule(NamedTuple):
    """A regex rule for one entity kind. `\\K` in `pattern` marks the start of the mention.

    `hint` is a linear-time prefilter that must match every text that `pattern` matches. A match that fails validation
    is retried, truncated at each capture of the `end` group, longest first. Unless `sees_unspaced` is set, characters
    of scripts written without spaces are treated as newlines, so they neither hide a value nor become part of it.
    """

    kind: str
    hint: str
    pattern: str
    is_valid: Callable[[str], bool] = bool
    sees_unspaced: bool = False


_UNSPACED_SCRIPTS = regex.compile(
    r"[\p{Han}\p{scx=Hiragana}\p{scx=Katakana}\p{Hangul}\p{Thai}]"
)
_EMAIL = r"(?<![\w.%+-])[\w.%+-]++@(?:[\w-]++\.)+\p{L}{2,}"
_PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+\K[A-Za-z0-9+/=\s]{40,}+"
_PHONE_WORDS = r"(?i:phone|t[eé]l|tel[eé]fono?|mobile|fax)\.?:? "
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_SECRET_WORDS = r"(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)"
# Prefixes of JSON web tokens and of access keys for well-known services.
_KEY_PREFIXES = r"(?:gh[pousr]_|xox[abps]-|[sr]k_live_|sk-|AIza|eyJ|Bearer )"
_STREET_NAME = rf"(?: (?:{_JOINING_WORDS})){{0,2}}(?: {NAME_WORD}){{1,3}}"
# Exclude 1900 to 2099: next to a street name, these are far more often years than house numbers.
_HOUSE_NUMBER = r"(?!(?:19|20)[0-9]{2}\b)[1-9][0-9]{0,4}[A-Da-d]?"
# Listed in priority order: when mentions overlap, the earlier rule takes precedence.
_RULES = (
    _DetectionRule(SECRET, "@", r"://[^\s:/@]*+:\K[^\s/@]++(?=@)"),
    _DetectionRule(EMAIL, "@", _EMAIL),
    _DetectionRule(EMAIL, "@", _EMAIL, sees_unspaced=True),
    _DetectionRule(SECRET, "A[KS]IA", r"\bA[KS]IA\K[A-Z0-9]{16}\b"),
    _DetectionRule(
        SECRET,
        _KEY_PREFIXES,
        rf"(?<![\w-]){_KEY_PREFIXES}\K(?=[\w.-]*[0-9])[\w.-]{{19,}}\w",
    ),
    _DetectionRule(SECRET, "PRIVATE KEY-----", _PRIVATE_KEY, sees_unspaced=True),
    _DetectionRule(
        SECRET,
        _SECRET_WORDS,
        rf"""{_SECRET_WORDS}["']? ?[:=] ?["']\K[^\s"']{{6,}}+(?=["'])""",
        sees_unspaced=True,
    ),
    _DetectionRule(
        SECRET,
        _SECRET_WORDS,
        rf"""{_SECRET_WORDS}(?:=| ?[:=] ?(?=[^\s"',;]{{0,200}}[0-9]))\K[^\s"',;]{{6,}}+""",
    ),
    _DetectionRule(
        IBAN,
        "[A-Z][A-Z][0-9][0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}(?P<end>)){2,7}(?: [A-Z0-9]{1,3})?)\b",
        lambda value: len(value) >= 15 and iban_remainder(value) == 1,
    ),
    _DetectionRule(
        CARD,
        "[0-9]{4}[ -]?[0-9]{4}",
        r"(?<!\w|[0-9]\.)[1-9][0-9]{3}(?:[0-9]{9,15}|([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5}))\b",
        lambda value: luhn_remainder(value) == 0,
    ),
    _DetectionRule(
        IPV4,
        r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        rf"(?<!\w|[0-9]\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\w|\.[0-9])",
    ),
    _DetectionRule(
        IPV6,
        ":[0-9a-fA-F]*:",
        r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}(?![\w:])",
        _is_ipv6,
    ),
    _DetectionRule(
        MAC,
        "(?:[0-9a-fA-F]{2}[:-]){5}",
        r"(?i)(?<!\w|\b\w\w[:-])(?:[0-9a-f]{2}[:-]){5}[0-9a-f]{2}(?![:-]?\w)",
    ),
    _DetectionRule(
        SSN,
        "[0-9]-[0-9][0-9]-[0-9]",
        r"(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])",
    ),
    _DetectionRule(
        PHONE,
        "[0-9]{3}[ .-][0-9]{4}",
        r"(?:\([0-9]{3}\) ?|(?<!\w)[0-9]{3}[.-]|(?<=\+1 )[0-9]{3} )[0-9]{3}[ .-][0-9]{4}(?!\w|-[0-9])",
    ),
    _DetectionRule(
        PHONE,
        r"\+[1-9]",
        r"(?<![\w+])\+(?:[17]|[2-9][0-9]{2}(?=[ .-])|[2-9][0-9])[ .-]?\K"
        r"(?:\([0-9]{1,4}\) ?)?[0-9](?:[ .-]?[0-9]){5,11}(?![0-9])",
        lambda value: len(value) >= 7,
    ),
    _DetectionRule(
        PHONE,
        f"{_PHONE_WORDS}[0-9]",
        rf"\b(?i:t[eé]l[eé])?{_PHONE_WORDS}\K[0-9](?:[ ./-]?[0-9]){{8,12}}\b",
    ),
    _DetectionRule(
        STREET,
        rf" (?:{_ENGLISH_STREET}|{_FRENCH_STREET})\b|(?:{_SPANISH_STREET}|{_GERMAN_STREET}) ",
        rf"\b(?:{_HOUSE_NUMBER}(?: [NESW]\.?)?(?: {NAME_WORD}){{1,3}} (?:{_ENGLISH_STREET})"
        rf"|{_HOUSE_NUMBER},? (?:{_FRENCH_STREET}){_STREET_NAME}"
        rf"|(?:{_SPANISH_STREET}){_STREET_NAME},? {_HOUSE_NUMBER}"
        rf"|\p{{Lu}}\p{{Ll}}{{2,30}}(?:{_GERMAN_STREET}) {_HOUSE_NUMBER})\b",
    ),
)


class EntityDetector:
    """Detects PII and secrets, treating each part of a person's name as a separate entity.

    The parts of a high-confidence name are matched everywhere they occur in the same text. Given a membership filter
    (`Sieve`) of the names in a corpus, capitalised words that pass the filter are also reported as mentions.
    """

    def __init__(self, lexicons: Mapping[str, NameLexicon] = NAME_LEXICONS):
        self.finder = NameFinder(lexicons)
        # The name filter stores family names without their feminine suffix, so those forms need their own prefilter.
        feminine_suffixes = [
            ending + lexicon.feminine
            for lexicon in lexicons.values()
            for ending in lexicon.inflected
        ]
        self.feminine_hint = (
            f"(?i){'|'.join(feminine_suffixes)}" if feminine_suffixes else r"\z."
        )
        family_names = (
            lexicons["CJK"].names[FAMILY].split() if "CJK" in lexicons else []
        )
        chinese_pattern = (
            rf"(\L<families>)(\p{{Han}}{{0,2}})({'|'.join(SUFFIX_TITLES)})"
        )
        self.chinese_person = (
            regex.compile(chinese_pattern, families=family_names)
            if family_names
            else None
        )

    def mentions(
        self, texts: pa.Array, name_filter: Sieve | None = None
    ) -> dict[int, list[Mention]]:
        """Return sorted, non-overlapping mentions keyed by row index. Rows with no mentions are omitted."""
        mentions_by_row: dict[int, list[Mention]] = {}
        for rule in _RULES:
            for row, text in _iter_matching_texts(texts, rule.hint):
                for mention in _find_valid_matches(rule, text):
                    mentions_by_row.setdefault(row, []).append(mention)
        prefilter_rows = set(
            _matching_row_indices(texts, "|".join([NAME_PREFILTER, *SUFFIX_TITLES]))
        )
        name_filter_rows = (
            {
                *name_filter.texts_with_any(texts),
                *_matching_row_indices(texts, self.feminine_hint),
            }
            if name_filter
            else set()
        )
        for row in prefilter_rows | name_filter_rows:
            text = texts[row].as_py()
            persons, chinese_mentions = (
                (self.finder.persons(text), self._chinese_names(text))
                if row in prefilter_rows
                else ((), ())
            )
            kind_by_name = {
                name: kind
                for person in persons
                if person.certain
                for name, kind in person.parts.items()
            }
            for mention in (
                *self._cased_names(
                    text, kind_by_name, name_filter if row in name_filter_rows else None
                ),
                *chinese_mentions,
            ):
                mentions_by_row.setdefault(row, []).append(mention)
        return {
            row: _resolve_overlaps(mentions_by_row[row])
            for row in sorted(mentions_by_row)
        }

    def _cased_names(
        self, text: str, kind_by_name: dict[str, str], name_filter: Sieve | None
    ) -> Iterator[Mention]:
        if name_filter:
            words = set(map(str.lower, CAPITALISED.findall(text)))
            words = list(words.union(map(self.finder.stem, words)))
            kind_by_name = (
                dict.fromkeys(
                    compress(words, name_filter.passes(hash_names(words))),
                    POSSIBLE_NAME,
                )
                | kind_by_name
            )
        for match in CAPITALISED.finditer(text) if kind_by_name else ():
            name = match[0].lower()
            stem = name if name in kind_by_name else self.finder.stem(name)
            if stem in kind_by_name:
                yield Mention(
                    match.start(),
                    match.end() - (len(name) - len(stem)),
                    kind_by_name[stem],
                    stem,
                )

    def _chinese_names(self, text: str) -> Iterator[Mention]:
        """Yield Chinese name mentions. Family names are also common words, so a given name or title must follow."""
        for family, given, title in (
            dict.fromkeys(self.chinese_person.findall(text))
            if self.chinese_person
            else ()
        ):
            for match in regex.finditer(family + (given or title), text):
                family_end = match.start() + len(family)
                yield Mention(match.start(), family_end, FAMILY, family)
                if given:
                    yield Mention(family_end, match.end(), SUFFIX_TITLES[title], given)


def _matching_row_indices(texts: pa.Array, pattern: str) -> list[int]:
    return pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist()


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    return ((row, texts[row].as_py()) for row in _matching_row_indices(texts, pattern))


def _find_valid_matches(rule: _DetectionRule, text: str) -> Iterator[Mention]:
    pattern = regex.compile(rule.pattern)
    if not (rule.sees_unspaced or text.isascii()):
        text = _UNSPACED_SCRIPTS.sub("\n", text)
    # Allow overlaps: digits before a card number can start an invalid match that would otherwise hide the valid one.
    for match in pattern.finditer(text, overlapped=rule.kind in (CARD, IBAN)):
        fallback_ends = match.ends("end") if "end" in pattern.groupindex else []
        for end in (match.end(), *reversed(fallback_ends)):
            value = _canonicalize(rule.kind, text[match.start() : end])
            if any(map(str.isalnum, value)) and rule.is_valid(value):
                yield Mention(match.start(), end, rule.kind, value)
                break


def _canonicalize(kind: str, raw_value: str) -> str:
    if kind in GROUPED_KINDS:
        return "".join(filter(str.isalnum, raw_value)).upper()
    return raw_value if kind == SECRET else raw_value.lower()


def _resolve_overlaps(mentions_by_priority: list[Mention]) -> list[Mention]:
    covered = bytearray(max(mention.end for mention in mentions_by_priority))
    selected = []
    for mention in mentions_by_priority:
        if covered.find(1, mention.start, mention.end) < 0:
            covered[mention.start : mention.end] = b"\x01" * (
                mention.end - mention.start
            )
            selected.append(mention)
    return sorted(selected)
