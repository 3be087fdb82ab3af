"""Generate surrogates that preserve a value's kind, script and format, derived deterministically from a secret key."""

import hashlib
import hmac
import string
import unicodedata
from collections.abc import Callable, Mapping, Sequence
from itertools import count

import regex

from attrlens.llm import entities
from attrlens.llm.person_names import FAMILY, NAME_KINDS, NameLexicon, detect_script

# Attempts that sample a name from the lexicon. Later attempts build one from syllables, so candidates never run out.
_LISTED_NAME_DRAWS = 1
# A format counts as exhausted after this many collisions. Only then does it grow, by one digit per this many attempts.
SAME_SIZE_DRAWS = 256
# Before growing, an IPv4 address gets this many times as many attempts over the whole address space, to keep it valid.
_ANY_ADDRESS_DRAWS = 3
# Splits a street address into generic street words (left unchanged), the house number and the street name's words.
_STREET_PART = regex.compile(
    rf"{entities.STREET_WORDS}|(?P<number>[0-9]+)[a-d]?|(?P<name>(?:(?!{entities.STREET_WORDS})[\p{{L}}\p{{M}}]){{2,}})"
)

Sampler = Callable[[Sequence], object]


def generate_surrogate(
    key: bytes, kind: str, value: str, attempt: int, lexicons: Mapping[str, NameLexicon]
) -> str:
    """Generate an entity's candidate surrogate for this attempt. Without the key it reveals only the value's format."""
    seed = hmac.digest(key, f"{kind}\0{attempt}\0{value}".encode(), "sha256")
    counter = count()

    def sample(options: Sequence):
        digest = hashlib.blake2b(
            next(counter).to_bytes(8), key=seed, digest_size=8
        ).digest()
        return options[int.from_bytes(digest) % len(options)]

    padding = "0" * (attempt // SAME_SIZE_DRAWS)

    def generate_name(word: str, name_kind: str) -> str:
        if not (lexicon := lexicons.get(detect_script(word))):
            return _randomize_characters(word + padding, sample)
        if attempt < _LISTED_NAME_DRAWS:
            return sample(lexicon.names[name_kind].split())
        syllables = (
            sample(lexicon.syllables.split())
            for _ in range(1 + attempt.bit_length() + len(padding))
        )
        return "".join(syllables) + sample(lexicon.endings[name_kind].split())

    def replace_street_part(part: regex.Match) -> str:
        if part["number"]:
            number = sample(string.digits[1:]) + _randomize_characters(
                part["number"][1:] + padding, sample
            )
            return number + part[0][len(part["number"]) :]
        return generate_name(part[0], FAMILY) if part["name"] else part[0]

    if kind in NAME_KINDS:
        return generate_name(value, kind)
    match kind:
        case entities.EMAIL:
            user, _, host = value.partition("@")
            domain, _, tld = host.rpartition(".")
            return f"{_randomize_characters(f'{user}{padding}@{domain}', sample)}.{tld}"
        case entities.CARD:
            digits = value[0] + _randomize_characters(value[1:-1] + padding, sample)
            return digits + str(-entities.luhn_remainder(digits + "0") % 10)
        case entities.IBAN:
            account = _randomize_characters(value[4:] + padding, sample)
            return f"{value[:2]}{98 - entities.iban_remainder(f'{value[:2]}00{account}'):02d}{account}"
        case entities.SSN:
            parts = (
                sample(range(1, 666)),
                sample(range(1, 100)),
                sample(range(1, 10_000)),
            )
            return "{:03d}{:02d}{:04d}".format(*parts) + _randomize_characters(
                padding, sample
            )
        case entities.IPV4 if attempt < SAME_SIZE_DRAWS:
            octets = (
                sample(range(10 ** (len(octet) - 1), min(10 ** len(octet), 256)))
                for octet in value.split(".")
            )
            return ".".join(map(str, octets))
        case entities.IPV4:
            return ".".join(
                str(sample(range(1, 256))) for _ in range(4)
            ) + _randomize_characters(padding[_ANY_ADDRESS_DRAWS:], sample)
        case entities.STREET:
            return _STREET_PART.sub(replace_street_part, value)
    return _randomize_characters(value + padding, sample)


def format_surrogate(kind: str, surrogate: str, written: str) -> str:
    """Apply the separators or capitalisation of the original mention, `written`, to the surrogate."""
    if kind in entities.GROUPED_KINDS:
        characters = iter(surrogate.lower() if written.islower() else surrogate)
        return "".join(
            [next(characters) if char.isalnum() else char for char in written]
        ) + "".join(characters)
    if kind == entities.SECRET:
        return surrogate
    return " ".join(map(_match_case, surrogate.split(" "), written.split(" ")))


def _match_case(surrogate: str, written: str) -> str:
    if written.isupper():
        return surrogate.upper()
    return surrogate.capitalize() if written[0].isupper() else surrogate


def _randomize_characters(value: str, sample: Sampler) -> str:
    """Resample each digit and letter within its character class. Hex stays hex, and other characters are unchanged."""
    is_hexadecimal = all(
        character in string.hexdigits for character in value if character.isalnum()
    )

    def get_alphabet(character: str) -> Sequence[str]:
        if character in string.digits:
            return string.digits
        if character in string.ascii_letters:
            letters = (
                string.ascii_lowercase
                if character.islower()
                else string.ascii_uppercase
            )
            return letters[:6] if is_hexadecimal else letters
        if not character.isalnum():
            return character
        char_class = unicodedata.category(character), detect_script(character)
        nearby = map(chr, range(ord(character) - 16, ord(character) + 17))
        return [
            other
            for other in nearby
            if (unicodedata.category(other), detect_script(other)) == char_class
        ]

    return "".join(sample(get_alphabet(character)) for character in value)
