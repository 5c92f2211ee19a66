"""Detect PII and credentials in text, and generate format-preserving surrogates."""

from __future__ import annotations

import ipaddress
import re
import string
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import regex

from wickwork.llm import names

ChoiceFn = Callable[[Sequence], object]


class Mention(NamedTuple):
    """A span of text to be replaced.

    ``value`` is normalized, so it is the same however the entity is formatted. ``shape`` describes the format that a
    surrogate must have, without revealing the value.
    """

    start: int
    end: int
    kind: str
    value: str
    shape: str


def _luhn_check_digit(digits: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(digits)))
    return str(-sum(number // 10 + number % 10 for number in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(char, 36)) for char in account + country + '00')) % 97:02d}"


def _keep_alphanumeric(text: str) -> str:
    return "".join(filter(str.isalnum, text))


def _is_card(found: re.Match) -> bool:
    """Accept any 16 digits, even if mistyped. Other lengths need a valid prefix and checksum to limit false positives."""
    digits = _keep_alphanumeric(found[1])
    return len(digits) == 16 or (
        digits[0] in "23456" and _luhn_check_digit(digits[:-1]) == digits[-1]
    )


def _is_iban(found: re.Match) -> bool:
    iban = _keep_alphanumeric(found[0])
    return _iban_check_digits(iban[:2], iban[4:]) == iban[2:4]


def _candidate_matches(kind: str, found: re.Match) -> Iterator[re.Match]:
    """Yield the match and, for IBANs, its shorter prefixes, since a trailing uppercase word can match as a group."""
    yield found
    while kind == "iban" and " " in found[0]:
        found = found.re.match(
            found.string, found.start(), found.start() + found[0].rindex(" ")
        )
        if not found or len(_keep_alphanumeric(found[0])) < _MIN_IBAN_LENGTH:
            return
        yield found


def _mask_street_words(kind: str, text: str) -> str:
    """Replace street types and particles in an address with spaces, so that they are excluded from substitution."""
    return (
        _STREET_WORD.sub(lambda match: " " * len(match[0]), text)
        if kind == "address"
        else text
    )


def _is_ipv6(found: re.Match) -> bool:
    try:
        ipaddress.IPv6Address(found[1])
    except ValueError:
        return False
    return len(_keep_alphanumeric(found[1])) >= 8 and any(map(str.isdigit, found[1]))


_MIN_IBAN_LENGTH = 15
# Street types follow the name in English, precede it in French and Spanish, and are suffixes in German.
_STREET_TYPE_AFTER = "Street|Avenue|Road|Lane|Boulevard|Drive|St|Ave|Rd|Blvd"
_STREET_TYPE_BEFORE = (
    "[Rr]ue|[Aa]venue|[Bb]oulevard|[Cc]hemin|[Cc]alle|[Aa]venida|[Pp]aseo"
)
_STREET_SUFFIX = "straße|strasse|gasse|allee|platz|weg"
_PARTICLE = "de|del|des|du|la|las|los"
_STREET_WORD = re.compile(
    rf"\b(?:{_STREET_TYPE_AFTER}|{_STREET_TYPE_BEFORE}|{_PARTICLE})\b|(?:{_STREET_SUFFIX})\b"
)
_PROPER_NOUN = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,30}"
_STREET_NAME = rf"{_PROPER_NOUN}(?:[ -]{_PROPER_NOUN}){{0,2}}"
_PREFIXED_STREET = (
    rf"(?:{_STREET_TYPE_BEFORE}) (?:(?:{_PARTICLE}) ){{0,2}}{_STREET_NAME}"
)
_HOUSE_NUMBER = "[1-9][0-9]{0,4}[A-Za-z]?"
_OCTETS_BY_WIDTH = {"1": range(1, 10), "2": range(10, 100), "3": range(100, 224)}
_SSN_AREAS = [area for area in range(1, 900) if area != 666]
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_SECRET_KEYWORD = r"""(?i:password|passwd|pwd|secret|token|(?:api|access|private|secret)[_-]?key)["']?[ \t]*+"""
# (kind, pattern, validator) in order of precedence. Only group 1 is replaced, so type prefixes are preserved.
_DETECTORS = [
    (kind, re.compile(pattern), validator)
    for kind, pattern, validator in (
        ("secret", r"PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]{16,}+)-----END", bool),
        ("secret", r"://[^\s:/@\0]*+:([^\s/@\0]++)(?=@)", bool),
        ("secret", r"\b(?:AKIA|ASIA|akia)([A-Za-z0-9]{16})\b", bool),
        (
            "secret",
            r"\b(?:gh[opsru]_|sk-|[sp]k_(?:live|test)_|xox[abps]-|Bearer )([A-Za-z0-9_.-]{20,})",
            bool,
        ),
        (
            "secret",
            _SECRET_KEYWORD
            + r"""(?:=|:(?=[ \t]*+(?:["']|\S{0,40}[0-9])))[ \t]*+["']?([^\s"'\0]{6,})""",
            bool,
        ),
        (
            "email",
            r"(?<![\w.+%-])([\w.+%-]++@[\w-]++(?:\.[\w-]++)*)\.[^\W\d_]{2,}",
            bool,
        ),
        (
            "iban",
            r"\b[A-Z]{2}([0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
            _is_iban,
        ),
        (
            "ipv4",
            rf"(?<!\w)(?<![0-9]\.)({_OCTET}(?:\.{_OCTET}){{3}})(?!\w|\.[0-9])",
            bool,
        ),
        (
            "ipv6",
            r"(?<![\w:])([0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7})(?![\w:])",
            _is_ipv6,
        ),
        ("ssn", r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])", bool),
        (
            "card",
            r"(?<![\w+])(?<![0-9]\.)([0-9]{13,19}|[0-9]{4}([ -])(?:[0-9]{4}\2){2}[0-9]{4})(?!\w)",
            _is_card,
        ),
        ("card", r"(?<![\w+])([0-9]{4}([ -])[0-9]{6}\2[0-9]{4,5})(?!\w)", _is_card),
        (
            "phone",
            r"(?<!\w)((?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})(?!\w)",
            bool,
        ),
        (
            "phone",
            r"(?<![\w+])\+(?:[17]|[0-9]{2})[ .-]?(\(?[0-9](?:\)?[ .-]?\(?[0-9]){6,12})(?!\w)",
            bool,
        ),
        (
            "address",
            rf"\b({_HOUSE_NUMBER}(?: {_STREET_NAME} (?:{_STREET_TYPE_AFTER})|,? {_PREFIXED_STREET}))\b",
            bool,
        ),
        (
            "address",
            rf"\b((?:{_PREFIXED_STREET},?|{_PROPER_NOUN}(?:{_STREET_SUFFIX})) {_HOUSE_NUMBER})\b",
            bool,
        ),
    )
]

_GENDER_BY_NAME = {
    name.lower(): gender
    for (_, gender), given_names in names.GIVEN_NAMES.items()
    for name in given_names
}
_GENDER_BY_TITLE = {
    title: gender for gender, titles in names.TITLES.items() for title in titles
}
_ANY_TITLE = "|".join(_GENDER_BY_TITLE)
_ANY_GIVEN = "|".join(map(str.capitalize, _GENDER_BY_NAME))
_NAME = r"(?:O['’]|Mc)?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?\b"
_PERSON = regex.compile(
    rf"\b(?:(?:(?P<title>{_ANY_TITLE})\.? ){{1,3}}(?:(?P<given>{_NAME}) )?|(?:(?P<given>{_ANY_GIVEN}) ){{1,3}})"
    rf"(?:\p{{Lu}}\. )?(?P<surname>{_NAME})"
)
_CAPITALISED = regex.compile(rf"\b(?:{_NAME}|\p{{Lu}}{{2,}}\b)")

# RE2 pattern that matches every text containing a mention.
PREFILTER_PATTERN = rf"[0-9@=:_]|AKIA|ASIA|akia|sk-|xox|Bearer |PRIVATE KEY|(?:{_ANY_TITLE}|{_ANY_GIVEN})\.? "


def find_mentions(text: str) -> list[Mention]:
    """Return all non-overlapping mentions in a text, sorted by position."""
    mentions = []
    for kind, pattern, validator in _DETECTORS:

        def record_and_mask(
            found: re.Match, kind: str = kind, validator: Callable = validator
        ) -> str:
            valid_match = (
                next(filter(validator, _candidate_matches(kind, found)), None)
                if _keep_alphanumeric(found[1])
                else None
            )
            if not valid_match:
                return found[0]
            mentions.append(
                Mention(
                    *valid_match.span(1),
                    kind,
                    *_extract_value_and_shape(kind, valid_match),
                )
            )
            return "\0" * len(valid_match[0]) + found[0][len(valid_match[0]) :]

        text = pattern.sub(record_and_mask, text)
    return sorted([*mentions, *_find_person_mentions(text)])


def _find_person_mentions(text: str) -> Iterator[Mention]:
    """Detect names by a title or known given name, then yield every capitalised occurrence of their parts."""
    name_parts: dict[str, tuple[str, str]] = {}
    for found in _PERSON.finditer(text):
        title_gender = max(
            (_GENDER_BY_TITLE[title] for title in found.captures("title")),
            default=names.ANY,
        )
        for given_name in map(str.lower, found.captures("given")):
            name_parts[given_name] = (
                "given_name",
                _GENDER_BY_NAME.get(given_name, title_gender),
            )
        name_parts.setdefault(found["surname"].lower(), ("surname", names.ANY))
    for found in _CAPITALISED.finditer(text) if name_parts else ():
        if found[0].lower() in name_parts:
            kind, gender = name_parts[found[0].lower()]
            stem = (
                re.sub(f"(?i)(?<=..){names.SURNAME_ENDING}", "", found[0])
                if kind == "surname"
                else found[0]
            )
            shape = f"{gender}:{_char_class(stem[0])}"
            yield Mention(
                found.start(), found.start() + len(stem), kind, stem.lower(), shape
            )


def _unicode_script(char: str) -> str:
    return unicodedata.name(char, "UNNAMED").split()[0]


def _replacement_alphabet(char: str) -> str:
    """Return the characters with the same script and category as ``char`` in its aligned 128-code-point range."""
    candidates = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
    properties = _unicode_script(char), unicodedata.category(char)
    return "".join(
        other
        for other in candidates
        if (_unicode_script(other), unicodedata.category(other)) == properties
    )


def _char_class(char: str) -> str:
    """Return the representative of a character's class: 0 for ASCII digits, a for Latin letters, and so on by script."""
    if char.isascii():
        return "0" if char.isdigit() else "a"
    phonology = names.PHONOLOGY_BY_SCRIPT.get(_unicode_script(char))
    return (
        phonology.vowels[0] if phonology else _replacement_alphabet(char.lower()[0])[0]
    )


def _extract_value_and_shape(kind: str, found: re.Match) -> tuple[str, str]:
    """Return a mention's normalized value and its shape, formatted as ``metadata:classes``."""
    if kind == "ipv4":
        octets = [str(int(octet)) for octet in found[1].split(".")]
        return ".".join(octets), ":" + "".join(str(len(octet)) for octet in octets)
    value = _keep_alphanumeric(_mask_street_words(kind, found[1]))
    value = value if kind == "secret" else "".join(char.lower()[0] for char in value)
    classes = "".join(
        _char_class(char).upper()[0] if char.isupper() else _char_class(char)
        for char in value
    )
    if kind == "card":
        return (
            value,
            f"{value[0]}{'luhn' * (_luhn_check_digit(value[:-1]) == value[-1])}:{classes}",
        )
    if kind == "iban":
        return value, f"{found[0][:2]}:{classes}"
    return (
        value,
        f"{'hex' * (kind in ('secret', 'ipv6') and set(value) <= set(string.hexdigits))}:{classes}",
    )


def generate_surrogate(
    kind: str, shape: str, choose: ChoiceFn, extra_length: int = 0
) -> str:
    """Sample a value of the given kind and shape with ``choose``. ``extra_length`` extends an exhausted shape."""
    metadata, _, classes = shape.partition(":")
    if kind == "ipv4":
        if not extra_length:
            return ".".join(str(choose(_OCTETS_BY_WIDTH[width])) for width in classes)
        octet_ranges = (
            range(1, 224),
            range(256),
            range(256),
            range(1, 255 * 10 ** (extra_length - 1)),
        )
        return ".".join(str(choose(octet_range)) for octet_range in octet_ranges)
    if kind == "ssn" and not extra_length:
        return f"{choose(_SSN_AREAS):03d}{choose(range(1, 100)):02d}{choose(range(1, 10_000)):04d}"
    if kind == "phone" and len(classes) == 10 and not extra_length:
        return f"{choose(range(200, 1000))}{choose(range(200, 1000))}{choose(range(10_000)):04d}"
    if kind == "address":
        return _generate_chars(
            classes.replace("0", "1", 1) + "0" * extra_length, choose, speakable=True
        )
    if kind in ("given_name", "surname"):
        phonology = names.PHONOLOGY_BY_SCRIPT.get(_unicode_script(classes))
        stem = _generate_chars(
            classes * (choose((5, 7)) + 2 * extra_length), choose, speakable=True
        )
        return stem + (phonology.endings[metadata] if phonology else "")
    letters = "abcdef" if metadata == "hex" else string.ascii_lowercase
    value = _generate_chars(
        classes + "0" * extra_length, choose, kind == "email", letters
    )
    if kind == "card":
        value = metadata[0] + value[1:]
        return (
            value[:-1] + _luhn_check_digit(value[:-1])
            if metadata.endswith("luhn")
            else value
        )
    return (
        _iban_check_digits(metadata, value[2:]) + value[2:] if kind == "iban" else value
    )


def _generate_chars(
    classes: str,
    choose: ChoiceFn,
    speakable: bool,
    letters: str = string.ascii_lowercase,
) -> str:
    ascii_alphabets = {
        "0": string.digits,
        "1": string.digits[1:],
        "a": letters,
        "A": letters.upper(),
    }
    chars = []
    for i, char in enumerate(classes):
        if speakable and (
            phonology := names.PHONOLOGY_BY_SCRIPT.get(_unicode_script(char))
        ):
            chars.append(choose(phonology.vowels if i % 2 else phonology.consonants))
        else:
            chars.append(
                choose(ascii_alphabets.get(char) or _replacement_alphabet(char))
            )
    return "".join(chars)


def apply_original_format(original: str, kind: str, value: str) -> str:
    """Format a surrogate value with the separators and case of the original text."""
    if kind == "ipv4":
        return value
    if kind in ("given_name", "surname"):
        return value.upper() if original.isupper() else value.capitalize()
    replacements = iter(value)
    chars = [
        next(replacements) if masked.isalnum() else char
        for char, masked in zip(original, _mask_street_words(kind, original))
    ]
    return "".join(
        [
            *(
                new.upper() if old.isupper() else new
                for old, new in zip(original, chars)
            ),
            *replacements,
        ]
    )
