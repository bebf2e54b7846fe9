"""PII patterns: strict rules, high-recall candidate generators, and classifier features.

Expressions are SQL strings over a match ``m`` from :func:`gridtally.llm.spans.matches`. The
patterns use possessive quantifiers and lookbehinds, so a very long run of digits or letters is
matched in linear time and can't overflow the stack.
"""

from __future__ import annotations

from typing import NamedTuple

from gridtally.functions.expressions import literal
from gridtally.llm.spans import let

PII_KINDS = ("email", "ip", "card", "phone")

# Cheap prefilters on the whole text, which let most texts skip most patterns.
HINTS = {
    "has_at": "contains({0}, '@')",
    "has_digit": "{0} RLIKE '[0-9]'",
    "has_colon": "contains({0}, ':')",
    "has_bracket": "contains({0}, '[') OR contains({0}, '(')",
    "has_at_word": "contains({0}, ' at ') OR contains({0}, ' AT ')",
}


class SpanMatcher(NamedTuple):
    kind: str
    hint: str
    pattern: str
    check: str = "true"


def luhn_sum(digits: str) -> str:
    """Build SQL for the Luhn sum of a digit string, which is a multiple of 10 for valid numbers."""
    value = (
        "IF(place % 2 = 0, int(digit), array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(digit)])"
    )
    reversed_digits = f"regexp_extract_all(reverse({digits}), '[0-9]', 0)"
    return f"aggregate(transform({reversed_digits}, (digit, place) -> {value}), 0, (a, b) -> a + b)"


def _field_matches(field: str, pattern: str) -> str:
    return f"m.{field} RLIKE {literal(pattern)}"


def _count_matches(pattern: str) -> str:
    return f"regexp_count(m.value, {literal(pattern)})"


def _digit_count_between(min_digits: int, max_digits: int) -> str:
    return let(
        "digits",
        _count_matches("[0-9]"),
        f"digits >= {min_digits} AND digits <= {max_digits}",
    )


_PASSES_LUHN = f"{luhn_sum('m.value')} % 10 = 0"
_NAME = r"[A-Za-z0-9._%+-]"
_LABEL = r"[A-Za-z0-9-]++"
_HAS_VALID_OCTETS = (
    "forall(split(m.value, '[.]'), part -> (try_cast(part AS int) <= 255) IS TRUE)"
)

# Matches that pass their check are always treated as PII.
RULES = (
    SpanMatcher(
        "email", "has_at", rf"(?:\G|(?<!{_NAME})){_NAME}++@{_LABEL}(?:\.{_LABEL})++"
    ),
    SpanMatcher("ip", "has_digit", r"(?<!\d)\d++(?:\.\d++){3}", _HAS_VALID_OCTETS),
    SpanMatcher(
        "card",
        "has_digit",
        r"\d(?:[ -]?\d)++",
        f"{_digit_count_between(16, 19)} AND {_PASSES_LUHN}",
    ),
    SpanMatcher("phone", "has_digit", r"\+\d[ ().\d-]+\d", _digit_count_between(8, 15)),
)

_ANY_NAME = r"[\p{L}\p{N}._%+-]"
_ANY_LABEL = r"[\p{L}\p{N}-]{1,63}+"
_AT = r"(?: ?@ ?| ?[\[(] ?(?:at|@) ?[\])] ?| (?-i:at|AT) )"
_DOT = r"(?:\.| ?[\[(] ?(?:dot|\.) ?[\])] ?| dot )"
_OBFUSCATED_EMAIL = (
    rf"(?i)(?<!{_ANY_NAME}){_ANY_NAME}{{1,64}}+{_AT}"
    rf"{_ANY_LABEL}(?:{_DOT}{_ANY_LABEL}){{1,6}}+(?!{_AT})"
)
_IPV6 = r"(?<![\w:])\p{XDigit}{0,4}+(?::\p{XDigit}{0,4}+){2,7}+(?!\w)"
_OBFUSCATED_IP = r"(?<!\d)\d{1,3}+(?:(?:\[\.\]|\(\.\)|[.,])\d{1,3}+){3}(?!\d)"
_DIGIT_RUN = r"(?<!\d)\d{13,19}+(?!\d)"
_UNIFORM_DIGIT_GROUPS = r"(?<!\d)\d{4}([ ./-])\d{4,6}+(?:\1\d{4,5}+){1,2}(?!\d)"
_ANY_DIGIT_GROUPS = (
    r"(?<!\d)\+?(?:\((?=\d++\)))?\d{1,15}+(?:(?:\) ?| ?\(|[ ./-])\d{1,9}+){0,6}(?!\d)"
)
_AREA_CODE = (
    r"(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3,4}[ .-]\d{4}(?!\d)"
)

# These produce many false positives and overlapping matches, which the classifier then filters.
CANDIDATE_GENERATORS = (
    SpanMatcher("email", "has_at OR has_bracket OR has_at_word", _OBFUSCATED_EMAIL),
    SpanMatcher("ip", "has_colon", _IPV6),
    SpanMatcher("ip", "has_digit", _OBFUSCATED_IP),
    SpanMatcher("card", "has_digit", _DIGIT_RUN),
    SpanMatcher("card", "has_digit", _UNIFORM_DIGIT_GROUPS),
    SpanMatcher("phone", "has_digit", _ANY_DIGIT_GROUPS, _digit_count_between(7, 17)),
    SpanMatcher("phone", "has_digit", _AREA_CODE),
)

_DATE = r"^(?:(?:19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)\b"
_UNIT = r"^ ?(?:[$€£%]|[,.]\d|EUR|USD|k[mg]\b)"

# Context keywords that precede PII or non-PII numbers, in four languages.
_CONTACT_WORDS = (
    "tel|phone|mobile|cell|call|fax|telefon|handy|téléphone|tél|portable|teléfono|móvil"
    "|e-?mail|mail|contact|write|kontakt|courriel|correo"
)
_PAYMENT_WORDS = "card|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta"
_NETWORK_WORDS = "ip|ipv4|ipv6|host|server|address|adresse|dirección"
_OTHER_WORDS = (
    "isbn|issn|doi|order|invoice|serial|tracking|ref|id|version|build|total|price|timestamp"
    "|rechnung|bestellung|commande|facture|pedido|factura"
)


def _preceded_by(words: str) -> str:
    return _field_matches("before", rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})")


FEATURES = {
    "length": "length(m.value)",
    "digits": _count_matches("[0-9]"),
    "groups": _count_matches("[0-9]+"),
    "first_group": "length(regexp_extract(m.value, '[0-9]+', 0))",
    "last_group": "length(regexp_extract(m.value, '[0-9]*$', 0))",
    "first_digit": "ascii(regexp_extract(m.value, '[0-9]', 0))",
    "has_large_group": _field_matches("value", r"\d{4}|[3-9]\d\d|2[6-9]\d|25[6-9]"),
    "dots": _count_matches("[.]"),
    "slashes": _count_matches("/"),
    "commas": _count_matches(","),
    "dashes": _count_matches("-"),
    "spaces": _count_matches(" "),
    "colons": _count_matches(":"),
    "brackets": _count_matches(r"[\])]"),
    "plus": "startswith(m.value, '+')",
    "at_sign": "contains(m.value, '@')",
    "spelled_dot": _field_matches("value", r"(?i)\bdot\b"),
    "passes_luhn": _PASSES_LUHN,
    "has_date": _field_matches("value", _DATE),
    "has_long_hex": _field_matches("value", r"^[23fF]\p{XDigit}{3}:"),
    "ends_in_letters": _field_matches("value", r"\P{L}\p{L}{2,6}$"),
    "inside_token": f"{_field_matches('before', r'[\p{L}\p{N}_/]$')} OR {_field_matches('after', r'^[\p{L}\p{N}_]')}",
    "is_amount": f"{_field_matches('before', '[$€£] ?$')} OR {_field_matches('after', _UNIT)}",
    "after_contact_word": _preceded_by(_CONTACT_WORDS),
    "after_payment_word": _preceded_by(_PAYMENT_WORDS),
    "after_network_word": _preceded_by(_NETWORK_WORDS),
    "after_other_word": _preceded_by(_OTHER_WORDS),
}
