"""Generate candidate PII spans and the features used to classify them.

Matches from the four strict recognizers count as PII regardless of context. The loose recognizers
favour recall: their matches can overlap and also include order numbers, versions and hashes.
"""

from __future__ import annotations

import ipaddress
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


class Recognizer(NamedTuple):
    """A regex whose first group captures the span, with a format validator and context keywords."""

    kind: str
    pattern: re.Pattern
    well_formed: Callable[[str], bool]
    cues: frozenset[str]


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in `value`."""
    return re.sub("[^0-9]+", "", value)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid number."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10


def iban_remainder(value: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    return 14 <= len(digits) <= 19 and luhn_remainder(digits) == 0


def _is_phone(value: str) -> bool:
    return 10 <= len(extract_digits(value)) <= 15


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_loopback
    except ValueError:
        return False


def _make_regex_validator(pattern: str) -> Callable[[str], bool]:
    compiled = re.compile(pattern)
    return lambda value: compiled.search(value) is not None


def _make_recognizer(
    kind: str, pattern: str, validator: Callable[[str], bool], cues: str = ""
) -> Recognizer:
    return Recognizer(kind, re.compile(pattern), validator, frozenset(cues.split()))


# When a format fails to match, its whole leading run is skipped to avoid quadratic matching time.
STRICT_RECOGNIZERS = (
    _make_recognizer(
        "email",
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]++",
        bool,
    ),
    _make_recognizer("ip", r"([0-9]++\.[0-9]++\.[0-9]++\.[0-9]++)|[0-9]++", _is_ip),
    _make_recognizer("card", r"([0-9](?:[ -]?[0-9])++)", _is_card),
    _make_recognizer("phone", r"(\+[0-9][ ().0-9-]+[0-9])", _is_phone),
)

_AT = r"(?: ?[\[(]at[\])] ?| at | ?@ ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_SECRET_CUES = (
    "token key secret password passwd pwd bearer apikey credential passwort clave"
)

LOOSE_RECOGNIZERS = (
    _make_recognizer(
        "loose_email",
        rf"(?i)(?<![\w.%+-])([\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{2,63}}+){{1,5}})",
        _make_regex_validator(r"(?i)(?:@|[\[(]at[\])]|dot).*[^\W\d_]{2}$"),
        "email mail contact write reach courriel correo",
    ),
    _make_recognizer(
        "loose_phone",
        r"(?<![0-9])((?:\+|\()?[0-9]{1,5}(?:[ ./()-]{1,2}[0-9]{2,8}){1,5}|[0-9]{10,11})(?![0-9])",
        _make_regex_validator(
            r"^(?:\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}|[+0][\d ./()-]{9,18})$"
        ),
        "phone tel call mobile cell fax dial telefon téléphone teléfono",
    ),
    _make_recognizer(
        "loose_card",
        r"(?<![0-9])([0-9]{4}([ .-]?)(?:[0-9]{4}\2[0-9]{4}\2[0-9]{4}|[0-9]{6}\2[0-9]{5}))(?![0-9])",
        _is_card,
        "card visa mastercard amex credit debit karte carte tarjeta",
    ),
    _make_recognizer(
        "national_id",
        r"(?<![0-9])([0-9]{3}([ -]?)[0-9]{2}\2[0-9]{4})(?![0-9])",
        _make_regex_validator(r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)"),
        "ssn social security taxpayer passport",
    ),
    _make_recognizer(
        "iban",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b",
        lambda value: iban_remainder(value) == 1,
        "iban account bank transfer konto compte cuenta",
    ),
    _make_recognizer(
        "ipv6",
        r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?!\w)",
        _is_ipv6,
        "ip ipv address host client login",
    ),
    _make_recognizer(
        "secret",
        r"(?<![\w+-])((?=[A-Za-z_+-]*+[0-9])(?=[0-9_+-]*+[A-Za-z])[A-Za-z0-9_+-]{16,}+={0,2})",
        _make_regex_validator(r"^(?:AKIA|gh[pos]_|sk[-_]|xox[abp]-|eyJ)"),
        _SECRET_CUES,
    ),
    _make_recognizer(
        "secret",
        r"""[:=] ?["']?((?=[^\s"'0-9]{0,63}+[0-9])[^\s"',;]{6,64}+)(?![^\s"',;])""",
        _make_regex_validator(r"^(?=.*[a-z])(?=.*[A-Z]).*[^\w.]"),
        _SECRET_CUES,
    ),
)

PII_KINDS = tuple(
    dict.fromkeys(
        recognizer.kind for recognizer in STRICT_RECOGNIZERS + LOOSE_RECOGNIZERS
    )
)

# Context keywords indicating that the following number or code is not PII.
NON_PII_CUES = frozenset(
    """order invoice tracking serial isbn sku part model version build commit checksum sha hash
    total price population date ticket timestamp page""".split()
)

_PREFILTER_PATTERN = re.compile(r"[0-9@]|[\[(](?:at|AT)[\])]| dot | DOT ")
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARS, _CONTEXT_WORDS = 48, 4


def find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    """Yield (start, end) for each line with a digit, an at sign or an obfuscated "at" or "dot".

    Only these lines are searched for spans.
    """
    end = 0
    while match := _PREFILTER_PATTERN.search(text, end):
        line_break = text.find("\n", match.end())
        end = len(text) if line_break < 0 else line_break
        yield text.rfind("\n", 0, match.start()) + 1, end


def generate_candidates(text: str) -> tuple[list[Span], list[tuple[Span, list[float]]]]:
    """Return the spans matching a strict format, and the loose candidates with their features."""
    strict_spans, loose_candidates = [], []
    for line_bounds in find_candidate_lines(text):
        for recognizer in STRICT_RECOGNIZERS:
            for match in recognizer.pattern.finditer(text, *line_bounds):
                if match[1] and recognizer.well_formed(match[1]):
                    strict_spans.append(Span(recognizer.kind, *match.span(1)))
        for recognizer in LOOSE_RECOGNIZERS:
            for match in recognizer.pattern.finditer(text, *line_bounds):
                span = Span(recognizer.kind, *match.span(1))
                features = _extract_format_features(
                    match[1], recognizer
                ) + _extract_context_features(text, span, recognizer)
                loose_candidates.append((span, features))
    return strict_spans, loose_candidates


def _extract_format_features(value: str, recognizer: Recognizer) -> list[float]:
    char_probs = [count / len(value) for count in Counter(value).values()]
    digit_run_lengths = [len(run) for run in re.findall("[0-9]+", value)] or [0]
    return [
        *(recognizer is other for other in LOOSE_RECOGNIZERS),
        recognizer.well_formed(value),
        len(value),
        sum(digit_run_lengths),
        len(digit_run_lengths),
        digit_run_lengths[0],
        digit_run_lengths[-1],
        sum(map(str.isalpha, value)) / len(value),
        -sum(prob * math.log2(prob) for prob in char_probs),
        value[0] in "+(0",
        *(value.count(separator) for separator in " -.:@"),
    ]


def _extract_context_features(
    text: str, span: Span, recognizer: Recognizer
) -> list[float]:
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + 2]
    preceding_words = _LETTERS_PATTERN.findall(before.lower())[::-1][:_CONTEXT_WORDS]

    def score_proximity(cues: frozenset[str]) -> float:
        return next(
            (
                1 / distance
                for distance, word in enumerate(preceding_words, 1)
                if word in cues
            ),
            0,
        )

    return [
        score_proximity(recognizer.cues),
        score_proximity(NON_PII_CUES),
        before.rstrip("\"' ").endswith((":", "=")),
        re.search(r"(?:\w|\d[.,/-])\Z", before[-2:]) is not None,
        re.match(r"\w|[.,/-]\d", after) is not None,
    ]
