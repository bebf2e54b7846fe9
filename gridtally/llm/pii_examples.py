"""Synthetic labelled sentences for training the span classifier when no labelled data is available.

Every value is generated at random from a format, so none is real PII. In a format, ``#`` is a
digit, ``%`` a digit from 2 to 9, ``*`` a hexadecimal digit, ``~`` a letter, and a trailing ``!``
the Luhn check digit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.functions.expressions import literal, struct_of
from gridtally.llm.pii_formats import luhn_sum

_NEUTRAL_PREFIXES = [
    "",
    "~~~~~ ~~~ ",
    "~~ ~~~~~~, ",
    "~~~~. ",
    "~~~~~: ",
    "~~~ ~~ ~~~~\n",
    "~~~~ (",
]
_PHONE_PREFIXES = [
    "Tel. ",
    "Phone: ",
    "call me on ",
    "Telefon ",
    "téléphone : ",
    "móvil ",
    "fax ",
]
_EMAIL_PREFIXES = ["E-mail: ", "write to ", "Kontakt: ", "courriel ", "correo "]
_CARD_PREFIXES = ["card ", "Visa no. ", "Kreditkarte: ", "carte ", "tarjeta "]
_IP_PREFIXES = ["IP ", "from host ", "server: ", "address "]
_NON_PII_PREFIXES = [
    "Order ",
    "invoice no. ",
    "serial ",
    "tracking: ",
    "ID ",
    "Rechnung ",
    "commande ",
]
_SUFFIXES = ["", ".", " ~~~~ ~~", ", ~~~ ~~~~~", ". ~~~~", "\n~~~"]

_PHONES = [
    "(%##) %##-####",
    "%##-%##-####",
    "%##.%##.####",
    "%## %## ####",
    "+1 (%##) %##-####",
    "+1 %##-%##-####",
    "0%# #### ####",
    "0%## ######",
    "0%#/#######",
    "(0%#) #### ####",
    "0% ## ## ## ##",
    "0%.##.##.##.##",
    "00%# %## ### ###",
    "+%# %## ### ####",
    "+%#/%########",
]
_BARE_NUMBERS = ["%#########", "0%#########", "%## ### ###", "%##-####", "%########"]
_CARDS = [
    "4##############!",
    "5%#############!",
    "37############!",
    "4### #### #### ###!",
    "34## ###### ####!",
    "37##-######-####!",
    "36## ###### ###!",
    "4###.####.####.###!",
    "5%##/####/####/###!",
    "6011-####-####-###!",
]
_EMAILS = [
    "~~~~~ [at] ~~~~~~ [dot] com",
    "~~~.~~~~~(at)~~~~~.de",
    "~~~~ at ~~~~~~~ dot org",
    "~~~~##[at]~~~~.~~",
    "~~~~~ @ ~~~~~.net",
    "~~é~~@~~~~~.fr",
    "~~~~@~ü~~~~.de",
    "~~~~~~ (at) ~~~ (dot) ~~~~ (dot) edu",
    "~~~~.##@~~~~#.~~~~~~~.com",
    "~~~~.~~~ at ~~~~~ dot com",
]
_IP_ADDRESSES = [
    "2***:****:****:****:****:****:****:****",
    "2***:***:**::*",
    "fe80::***:****:****:****",
    "2***:****::****",
    "1##[.]##[.]1##[.]##",
    "%#.1##.##[.]#",
    "%#(.)##(.)#(.)1##",
]
_HARD_NEGATIVES = [
    "20##-0%-1#",
    "1#.0%.19##",
    "0%/1#/20##",
    "0%.0%.20##",
    "20##-0%-2# 1#:3#:0#",
    "1#:2#:4#",
    "19##-20##",
    "(19##-19##)",
    "19## 19## 20## 20##",
    "978-#-###-#####-#",
    "978#########!",
    "0-###-#####-#",
    "% ### ###",
    "%#.###.###",
    "%,###,###,###",
    "%.###.###.###",
    "#.########",
    "%#.######",
    "%####-####",
    "%##-%### km",
    "$%## ### ####",
    "1############",
    "%######",
    "%#######",
    "################",
    "#### #### #### ####",
    "##################",
    "#.##.####.###",
    "# ## ## ## ##",
    "## ## ## ## ## ##",
    "********************************",
    "~~#########~~",
    "~~~~~@#.##.#",
    "~~~~ at ~~~~~~.com",
    "~~~~~ at #.##",
    "## @ #.##",
    "~~~::~~~",
    "a[::#]",
    "~~~~/%#########",
    "**:**:**:**:**:**",
    "0.#########",
    "#.###########",
    "+#.######",
]
_IP_NEGATIVES = [
    "9##.%##.###.###",
    "#.#.#.4##",
    "3##.##.#.##",
    "1#.8##.##.1##",
    "1##.1##.#.0/2#",
    "1#.0.0.0/8",
]
_WEB_SITES = [
    "~~ at ~~~~.~~~~~~~.com",
    "~~~~~~~~~ at www.~~~~~~~~.org",
    "~~~~ at ~~~~~~~~~~~~.de",
    "~~~~~ at ~~~.~~~~~.co.uk",
    "~~~ @ ~~~~~.~",
    "~~~~~~ at ~~~~.~~~~~~~~~",
]

# Each template is (PII kind or None for a negative example, value formats, possible prefixes).
_EXAMPLE_TEMPLATES = [
    ("phone", _PHONES, _NEUTRAL_PREFIXES),
    ("phone", _PHONES + _BARE_NUMBERS * 2, _PHONE_PREFIXES),
    ("card", _CARDS, _NEUTRAL_PREFIXES + _CARD_PREFIXES),
    ("email", _EMAILS, _NEUTRAL_PREFIXES + _EMAIL_PREFIXES),
    ("ip", _IP_ADDRESSES, _NEUTRAL_PREFIXES + _IP_PREFIXES),
    (None, _HARD_NEGATIVES, _NEUTRAL_PREFIXES),
    (None, _HARD_NEGATIVES, _NEUTRAL_PREFIXES + _NON_PII_PREFIXES),
    (None, _HARD_NEGATIVES + _BARE_NUMBERS * 4, _NEUTRAL_PREFIXES + _NON_PII_PREFIXES),
    ("email", _WEB_SITES[2:4], _EMAIL_PREFIXES),
    (None, _WEB_SITES, _NEUTRAL_PREFIXES),
    (None, _IP_NEGATIVES, _NEUTRAL_PREFIXES + _IP_PREFIXES),
    (None, _HARD_NEGATIVES[:9], _PHONE_PREFIXES + _CARD_PREFIXES + _IP_PREFIXES),
    (None, _PHONES[1:4] + _CARDS[:3] + _BARE_NUMBERS, _NON_PII_PREFIXES),
]


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 8000, seed: int = 42
) -> DataFrame:
    """Generate short texts, each labelled with its ``spans`` (``kind``, ``start``, ``stop``)."""

    def random_index(upper_bound: object, *salts: str) -> str:
        return f"int(pmod(xxhash64({seed}, id, {', '.join(salts)}), {upper_bound}))"

    def render_random_format(formats: str, salt: str) -> str:
        def random_char(alphabet: str) -> str:
            return f"substr('{alphabet}', 1 + {random_index(len(alphabet), salt, 'place')}, 1)"

        char_expr = (
            f"CASE c WHEN '#' THEN {random_char('0123456789')} WHEN '%' THEN {random_char('23456789')}"
            f" WHEN '*' THEN {random_char('0123456789abcdef')}"
            f" WHEN '~' THEN {random_char('aeioubdklmnrst')} ELSE c END"
        )
        format_expr = f"{formats}[{random_index(f'size({formats})', salt)}]"
        return f"array_join(transform(split({format_expr}, ''), (c, place) -> {char_expr}), '')"

    templates = ", ".join(
        struct_of(
            kind=f"string({literal(kind)})",
            formats=literal(formats),
            leads=literal(prefixes),
        )
        for kind, formats, prefixes in _EXAMPLE_TEMPLATES
    )
    templates_df = spark.range(num_examples).selectExpr(
        "id", f"array({templates})[id % {len(_EXAMPLE_TEMPLATES)}] AS recipe"
    )
    parts_df = templates_df.selectExpr(
        "recipe.kind",
        f"{render_random_format('recipe.leads', '1')} AS lead_in",
        f"{render_random_format('recipe.formats', '2')} AS value",
        f"{render_random_format(literal(_SUFFIXES), '3')} AS ending",
    )
    check_digit = f"string(pmod(-{luhn_sum('concat(value, 0)')}, 10))"
    span = struct_of(
        kind="kind", start="length(lead_in)", stop="length(lead_in || value)"
    )
    return parts_df.selectExpr(
        f"lead_in || replace(value, '!', {check_digit}) || ending AS text",
        f"IF(kind IS NULL, array(), array({span})) AS spans",
    )
