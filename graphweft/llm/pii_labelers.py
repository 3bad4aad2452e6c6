"""PII patterns and the labeling functions that vote on candidate spans.

A labeler takes a candidate, a struct of ``kind``, ``value`` and the text ``before`` and ``after``
it, and returns 1 (PII), -1 (not PII) or 0 (abstain). All labelers are Spark column expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    arrays_overlap,
    coalesce,
    concat,
    conv,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    reverse,
    split,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

# Gazetteers: common given names and surnames, and capitalized words that follow a given name in
# place or organization names.
GIVEN_NAMES = """
    Ahmed Alice Ana Andrea Andrew Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David
    Elizabeth Emily Emma Fatima Francisco George Hans Helen Isabel Ivan Jacques James Jane Jean
    Jennifer Jessica John Jose Joseph Juan Julia Karen Klaus Laura Linda Lucia Luis Manuel Maria
    Marie Mary Matthew Michael Miguel Mohammed Monika Nicolas Olga Patricia Paul Peter Pierre Priya
    Richard Robert Sarah Sofia Sophie Stefan Susan Thomas Ursula William Wolfgang Yuki
""".split()
SURNAMES = """
    Anderson Becker Bernard Brown Chen Davis Dubois Durand Fernandez Fischer Garcia Gonzalez
    Hernandez Ivanov Jackson Johnson Jones Khan Kim Kumar Lee Leroy Lopez Martin Martinez Meyer
    Miller Moore Moreau Müller Nguyen Patel Perez Petit Rodriguez Rossi Sanchez Schmidt Schneider
    Silva Singh Smith Suzuki Taylor Thompson Wagner Wang Weber Williams Wilson Zhang
""".split()
SURNAME_STOPWORDS = """
    Airport Avenue Bay Bridge Church City College Company Corporation Foundation Hall Hospital Hotel
    Inc Institute Island Lake Museum Park River Road School Springs Square Station Street University
""".split()
# Top-level domains other than two-letter country codes, and file extensions that resemble TLDs.
TOP_LEVEL_DOMAINS = "app biz com dev edu gov info int mil name net org".split()
FILE_EXTENSIONS = "css gif htm html jpeg jpg js json pdf png svg webp".split()
# Access key prefixes of widely used services, and placeholder values that are not real secrets.
KEY_PREFIXES = r"AKIA|ASIA|AIza|gh[pousr]_|glpat-|sk-|sk_live_|xox[abprs]-"
PLACEHOLDERS = (
    r"changeme|example|none|null|password|placeholder|redacted|required|secret|your"
)
# The most common IBAN country codes.
IBAN_COUNTRIES = (
    "AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE TR".split()
)

_TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Sr|Sra"
_SECRET_NAMES = "password|passwd|pwd|secret|token|api_key|apikey|api-key"
_OCTET_PATTERN = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


class PiiPattern(NamedTuple):
    """The candidate regex for one PII kind. ``pattern`` only runs on texts that match ``hint``."""

    pattern: str
    hint: str


# Possessive quantifiers and lookbehinds give the same matches as the naive patterns, but use linear
# time and constant stack space on long runs of letters or digits.
PII_PATTERNS = {
    "email": PiiPattern(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    "ip": PiiPattern(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "[0-9]"),
    "card": PiiPattern(r"[0-9](?:[ -]?[0-9])++", "[0-9]"),
    "phone": PiiPattern(r"\+[0-9][ ().0-9-]+[0-9]", "[0-9]"),
    "localphone": PiiPattern(
        r"(?=[(0-9])(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"(?![ .-]?[0-9])",
        "[0-9]",
    ),
    "ssn": PiiPattern(
        r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])", "[0-9]"
    ),
    "iban": PiiPattern(
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", "[0-9]"
    ),
    "secret": PiiPattern(
        rf"(?i:{_SECRET_NAMES})[\"']? ?[=:] ?[\"']?[^\s\"']{{6,}}+[\"']?"
        rf"|\b(?:{KEY_PREFIXES})[A-Za-z0-9_-]{{16,}}+",
        "[-0-9=:_]|AKIA|ASIA|AIza",
    ),
    "name": PiiPattern(
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:{_TITLES})\.?(?: \p{{Lu}}\p{{Ll}}++){{1,2}}"
        rf"|(?:{'|'.join(GIVEN_NAMES)}) \p{{Lu}}\p{{Ll}}++)",
        r"[A-Z][a-z]++\.? \p{Lu}",
    ),
}
# Well-formed matches of these kinds are always treated as PII, regardless of labeler votes.
BASE_KINDS = ("email", "ip", "card", "phone")

# Keywords shortly before a span that indicate its kind, and keywords that indicate it is not PII.
CONTEXT_CUES = {
    "email": "e-?mail|mailto|contact|write to|courriel|correo",
    "ip": "ip|ipv4|address|host|client|server|logged in from",
    "card": "card|visa|mastercard|amex|credit|debit|carte|karte|tarjeta",
    "phone": "call|phone|tel|telephone|mobile|cell|fax|telefon|téléphone|teléfono",
    "ssn": "ssn|social security",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "secret": "auth|authorization|bearer|credentials?|export|key|login",
    "name": "name is|named?|dear|signed|patient|customer|contact|author",
}
NEGATIVE_CUES = (
    "version|release|build|isbn|order|invoice|serial|tracking|part|sku|section|e\\.g"
)


def is_well_formed(span: Column) -> Column:
    """Validate the span's value against the length, range and checksum rules for its kind."""
    value = span["value"]
    digits = _extract_digits(span)
    return _select_by_kind(
        span,
        email=lit(True),
        ip=value.rlike(rf"^{_OCTET_PATTERN}(\.{_OCTET_PATTERN}){{3}}$"),
        card=when(length(digits).between(14, 19), _passes_luhn(digits)).otherwise(
            False
        ),
        phone=length(digits).between(10, 15),
        localphone=digits.rlike("^[2-9]..[2-9]"),
        ssn=~value.rlike("^(000|666|9)|-00-|-0000"),
        iban=_passes_mod_97(replace(value, lit(" "))),
        secret=_extract_secret(span).rlike("^(?=.*[A-Za-z])(?=.*[^a-z]).{8}"),
    )


def _label_by_format(span: Column) -> Column:
    return coalesce(2 * is_well_formed(span).cast("int") - 1, lit(0))


def _layout(span: Column) -> Column:
    """Vote for conventionally formatted values and against dummy ones, such as a repeated digit."""
    is_conventional = _matches_by_kind(
        span,
        span["value"],
        {
            "email": r"^[A-Za-z][^@]{1,63}@",
            "ip": r"^[1-9][0-9]{1,2}\.",
            "card": r"^[0-9]{4}([ -])([0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})$",
            "phone": r"^\+[0-9]{1,3}[ (.-]",
            "localphone": r"^(\(...\) ?|...-)...-",
            "secret": r"[0-9a-fA-F]{16}",
        },
    )
    return _vote(
        is_conventional, against=span["value"].rlike(r"^\W*+(\w)(?:\W*+\1)++$")
    )


def _label_by_boundary(span: Column) -> Column:
    """Vote against a span that is embedded in a longer word or number."""
    before, after = span["before"], span["after"]
    is_embedded = before.rlike(r"([\p{L}0-9/#]|[0-9][.,])\z") | after.rlike(
        r"^([\p{L}0-9]|[.,][0-9])"
    )
    return _vote(lit(False), against=is_embedded & (span["kind"] != "secret"))


def _label_by_registry(span: Column) -> Column:
    """Vote on the registry-assigned part of a value, such as a TLD, country code or key prefix."""
    value = span["value"]
    tld = lower(substring_index(value, ".", -1))
    is_registered = _select_by_kind(
        span,
        email=tld.isin(TOP_LEVEL_DOMAINS) | tld.rlike("^[a-z]{2}$"),
        phone=~value.startswith("+0") & is_well_formed(span),
        iban=substring(value, 1, 2).isin(IBAN_COUNTRIES) & is_well_formed(span),
        secret=_extract_secret(span).rlike(f"^({KEY_PREFIXES})"),
    )
    is_reserved = _select_by_kind(
        span,
        email=tld.isin(FILE_EXTENSIONS),
        ip=value.rlike(r"^(0|127|255)\."),
        card=~value.rlike("^(2[2-7]|[3-6])"),
        secret=_extract_secret(span).rlike(
            rf"(?i)^([$<{{*%\[]|xxx|({PLACEHOLDERS})(?![0-9]))"
        ),
    )
    return _vote(is_registered, against=is_reserved)


def _label_by_given_name(span: Column) -> Column:
    has_given_name = arrays_overlap(
        split(span["value"], " "), _gazetteer_array(GIVEN_NAMES)
    )
    return _vote(_select_by_kind(span, name=has_given_name))


def _label_by_surname(span: Column) -> Column:
    last_word = _select_by_kind(span, name=substring_index(span["value"], " ", -1))
    is_surname, is_stopword = (
        array_contains(_gazetteer_array(g), last_word)
        for g in (SURNAMES, SURNAME_STOPWORDS)
    )
    return _vote(is_surname, against=is_stopword)


def _label_by_cue(span: Column) -> Column:
    cues = CONTEXT_CUES | {"localphone": CONTEXT_CUES["phone"]}
    patterns = {kind: rf"(?iU)\b({keywords})\b" for kind, keywords in cues.items()}
    has_title = _select_by_kind(span, name=span["value"].rlike(rf"^({_TITLES})\b"))
    return _vote(_matches_by_kind(span, span["before"], patterns) | has_title)


def _label_by_negative_cue(span: Column) -> Column:
    has_negative_cue = span["before"].rlike(
        rf"(?i)\b({NEGATIVE_CUES})\b\W*((no|number|id)\W*)?\z"
    )
    return _vote(lit(False), against=has_negative_cue)


LABELERS: Mapping[str, Callable[[Column], Column]] = {
    "regex_format": _label_by_format,
    "regex_layout": _layout,
    "gazetteer_registry": _label_by_registry,
    "gazetteer_given_name": _label_by_given_name,
    "gazetteer_surname": _label_by_surname,
    "context_boundary": _label_by_boundary,
    "context_cue": _label_by_cue,
    "context_counter_cue": _label_by_negative_cue,
}


def _vote(is_positive: Column, against: Column | None = None) -> Column:
    vote = when(is_positive, 1).otherwise(0)
    return vote if against is None else when(against, -1).otherwise(vote)


def _select_by_kind(span: Column, **cases: Column) -> Column:
    return coalesce(
        *(when(span["kind"] == kind, value) for kind, value in cases.items())
    )


def _matches_by_kind(span: Column, text: Column, patterns: Mapping[str, str]) -> Column:
    return _select_by_kind(
        span, **{kind: text.rlike(pattern) for kind, pattern in patterns.items()}
    )


def _gazetteer_array(gazetteer: list[str]) -> Column:
    return split(lit(" ".join(gazetteer)), " ")


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span["value"], "[^0-9]", "")


def _extract_secret(span: Column) -> Column:
    return regexp_replace(span["value"], "^[^=:]*+[=:] ?|[\"']", "")


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_term(digit: Column, i: Column) -> Column:
        return when(i % 2 == 0, digit).otherwise(
            translate(digit, "123456789", "246813579")
        )

    terms = transform(split(reverse(digits), ""), to_luhn_term)
    return (
        aggregate(terms, lit(0), lambda acc, digit: acc + digit.cast("int")) % 10 == 0
    )


def _passes_mod_97(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = regexp_replace(iban, "^(....)(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1
