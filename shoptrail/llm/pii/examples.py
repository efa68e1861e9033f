"""Synthetic labelled sentences with PII and hard negatives, for corpora without span labels.

In a template, `#` is a digit, `%` a hexadecimal digit, `^` an uppercase letter or digit, `?` a
letter or digit, and `~` a word. All values are randomly generated; no real personal data is used.
"""

from __future__ import annotations

import string
from random import Random
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm.pii.candidates import extract_digits, iban_remainder, luhn_remainder


class _TemplateFamily(NamedTuple):
    """Pipe-separated templates and prefixes (possibly empty) for one kind; None means non-PII."""

    kind: str | None
    shapes: str
    lead_ins: str


_CARD_TEMPLATES = (
    "################|#### #### #### ####|####-####-####-####|####.####.####.####"
)
_KEY_TEMPLATES = "|".join(["%" * 32, "%" * 40, "%" * 64, "?" * 20, "?" * 32, "^" * 40])

_TEMPLATE_FAMILIES = (
    _TemplateFamily(
        "loose_email",
        "~@~.com|~.##@~#.~.org|~ [at] ~ [dot] com|~(at)~.net|~ at ~ dot org|~.~ @ ~.de",
        "|||email |contact: |write to |reach me at ",
    ),
    _TemplateFamily(
        "loose_phone",
        "(###) ###-####|###-###-####|###.###.####|0# ## ## ## ##|0### #######|+## ### ### ###",
        "||call |phone: |Tel. |fax |call me at ",
    ),
    _TemplateFamily(
        "loose_phone",
        "###-####|##########|### ### ###",
        "call |phone: |mobile number |tel ",
    ),
    _TemplateFamily(
        "loose_card",
        f"{_CARD_TEMPLATES}|3### ###### #####",
        "|||card |Visa: |credit card number ",
    ),
    _TemplateFamily(
        "national_id",
        "1##-##-####|4##-##-####|5##-##-####",
        "|SSN |social security no. ",
    ),
    _TemplateFamily(
        "national_id", "#########|### ## ####", "SSN: |passport |taxpayer id "
    ),
    _TemplateFamily(
        "iban",
        "DE## #### #### #### #### ##|GB##^^^^##############|ES## #### #### #### #### ####",
        "|IBAN |account: |transfer to ",
    ),
    _TemplateFamily(
        "ipv6",
        "2%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%|2%%%:%%%::%%%%:%%#|fe80::%%%:%%%%:%%%%:%%%%",
        "|client |IP address |login from ",
    ),
    _TemplateFamily(
        "secret",
        _KEY_TEMPLATES,
        'token = "|api_key=|secret: |Bearer |key = \'|TOKEN = "|token is ',
    ),
    _TemplateFamily(
        "secret", f"AKIA{'^' * 15}#|ghp_{'?' * 35}#|sk-{'?' * 31}#", "||use |key: "
    ),
    _TemplateFamily(
        "secret", "~##|???#????|~#!A|??#?????????", 'password: |pwd=|password = "'
    ),
    _TemplateFamily(
        None, _CARD_TEMPLATES, "order |tracking number |invoice no. |serial: |ticket "
    ),
    _TemplateFamily(
        None,
        "###-###-####|###-##-####|0#########",
        "part |SKU |order no. |model |ISBN ",
    ),
    _TemplateFamily(
        None,
        "#########|1#########|### ### ###|## ###|###-####",
        "|||total |population ",
    ),
    _TemplateFamily(
        None,
        "20##-0#-1#|1#.0#.19##|0#/1#/20##|19##-20##|20##-0#-2# 1#:##",
        "||on |date: ",
    ),
    _TemplateFamily(
        None,
        "#.##|###.##|#.##.###|##.######|##-##|(19##) ###-###|## ## ## ##",
        "||page |x=",
    ),
    _TemplateFamily(
        None, "978-#-###-#####-#|0.################|###############", "|ISBN |ratio "
    ),
    _TemplateFamily(None, "1#:##:##|#:##:##|##:##:##:##|~::~#", "|at |time: "),
    _TemplateFamily(None, _KEY_TEMPLATES, '||commit |sha256: |checksum = "|build '),
    _TemplateFamily(
        None,
        "~-~-~-20##|~_~_~_v#|~~~#|%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
        "|see |name: ",
    ),
    _TemplateFamily(
        None, "~##|###px;|~_#|v#.#.##|//~.org/~/###", 'width: |name=|version = "|https:'
    ),
    _TemplateFamily(
        None,
        "~ at ~.com|~ at ~.~|~ at #.##|~@#.##.##|## @ #.##",
        "|available |install ",
    ),
    _TemplateFamily(
        None, "AB##^^^^^^^^|XY## #### ####|RM############", "|part |tracking "
    ),
)

_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase + string.digits,
    "?": string.ascii_letters + string.digits,
}
_TRAILING_DELIMITERS = (" ", " ", " ", ". ", ", ", "! ", "\n", ") ", "; ")
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate `count` (text, spans) rows for `fit_detector`, deterministic for a given seed."""
    rng = Random(seed)
    texts, spans = zip(
        *(_generate_example(rng.choice(_TEMPLATE_FAMILIES), rng) for _ in range(count))
    )
    return spark.createDataFrame(
        pa.table({"text": texts, "spans": pa.array(spans, _SPANS_TYPE)})
    )


def _generate_example(
    family: _TemplateFamily, rng: Random
) -> tuple[str, list[tuple[str, int, int]]]:
    value = _fill_template(rng.choice(family.shapes.split("|")), rng)
    # Fix the Luhn check digit for only half of the cards: a mistyped number is still sensitive.
    if family.kind == "loose_card" and rng.random() < 0.5:
        value = f"{value[:-1]}{-luhn_remainder(extract_digits(value[:-1]) + '0') % 10}"
    if family.kind == "iban":
        value = f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{value[4:]}'):02}{value[4:]}"

    prefix = rng.choice(family.lead_ins.split("|"))
    left_context = _fill_template("~ " * rng.randrange(5), rng) + prefix
    quote = prefix[-1] if prefix.endswith(("'", '"')) else ""
    right_context = (
        quote
        + rng.choice(_TRAILING_DELIMITERS)
        + _fill_template("~ " * rng.randrange(3), rng)
    )
    spans = (
        [(family.kind, len(left_context), len(left_context) + len(value))]
        if family.kind
        else []
    )
    return left_context + value + right_context, spans


def _fill_template(template: str, rng: Random) -> str:
    def expand_symbol(symbol: str) -> str:
        if symbol == "~":
            return "".join(
                rng.choices(string.ascii_lowercase + "éñü", k=rng.randint(2, 9))
            )
        return rng.choice(_ALPHABETS.get(symbol, symbol))

    return "".join(map(expand_symbol, template))
