"""Synthetic PII and hard negatives in context, for teams without labelled training data.

Real PII should not be collected just to train a detector. All values are randomly generated from
templates, where ``#`` is a digit, ``!`` a nonzero digit, ``%`` a hexadecimal digit, ``^`` an
uppercase letter, ``~`` a lowercase letter and ``*`` a letter or digit.
"""

from __future__ import annotations

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from garimpo.functions.sql import literal, format_literals, map_values
from garimpo.llm.arrays import let

_ALPHABETS = {
    "#": digits,
    "!": digits[1:],
    "%": digits + "abcdef",
    "^": ascii_uppercase,
    "~": ascii_lowercase,
    "*": ascii_letters + digits,
}
_NEUTRAL_PREFIXES = ("", "~~~~~ ", "~~ ", "^~~~~. ", "~~~~, ", "~~~.\n")
_SUFFIXES = ("", " ~~~~ ~~~", ". ^~~~", ", ~~~~~", "\n^~~", ") ~~~", " ^~~~~~", " ####")


class _ExampleFamily(NamedTuple):
    """Prefix (``leads``) and value (``shapes``) templates. ``kind`` is None for negatives."""

    kind: str | None
    leads: tuple[str, ...]
    shapes: tuple[str, ...]


_CARD_TEMPLATES = ("#" * 16, "4" + "#" * 15, "5" + "#" * 15, "37" + "#" * 13)
_GROUPED_CARD_TEMPLATES = (
    "4### #### #### ####",
    "5###-####-####-####",
    "37## ###### #####",
)
_DIGEST_TEMPLATES = ("%" * 32, "%" * 40, "%" * 64)
_ORDER_PREFIXES = (
    "order ",
    "Order no. ",
    "invoice ",
    "tracking number ",
    "serial: ",
    "ref ",
    "id=",
    "SKU ",
)
_PHONE_PREFIXES = (
    "call ",
    "Call me at ",
    "Tel. ",
    "phone: ",
    "fax ",
    "Telefon ",
    "mobile ",
)
_SECRET_PREFIXES = (
    "password=",
    "passwd: ",
    'token = "',
    "API_KEY=",
    '"secret": "',
    "TOKEN = '",
)

_EXAMPLE_FAMILIES = (
    _ExampleFamily(
        "email",
        (*_NEUTRAL_PREFIXES, "mail: "),
        ("~~~.##@~~~~#.example.com", "~~é~~@~~~~.example"),
    ),
    _ExampleFamily(
        "email",
        (*_NEUTRAL_PREFIXES, "contact "),
        ("~~~~ [at] ~~~~ [dot] example", "~~~(at)~~~~.example"),
    ),
    _ExampleFamily(None, _NEUTRAL_PREFIXES, ("~~~~@2x.png", "~~~~~@!.#.#")),
    _ExampleFamily(
        "ip",
        (*_NEUTRAL_PREFIXES, "host ", "IP: "),
        ("1##.!#.1##.!#", "!#.1##.!.1##", "20#.21#.1##.1##", "!.!#.!.!#"),
    ),
    _ExampleFamily(
        "ip",
        (*_NEUTRAL_PREFIXES, "address "),
        ("2001:db8::%%%%:%%%", "2001:db8" + ":%%%%" * 6, "fe80::%%:%%%"),
    ),
    _ExampleFamily(
        None, ("version ", "v", "build ", "section "), ("!.#.#.#", "!#.#.!#.1##")
    ),
    _ExampleFamily(
        None,
        _NEUTRAL_PREFIXES,
        ("1#:2#:3#", "!.#.3##.9##", "!.!.!.!.!.!#", "!.9##.###.###"),
    ),
    _ExampleFamily("card", (*_NEUTRAL_PREFIXES, "card ", "Visa: "), _CARD_TEMPLATES),
    _ExampleFamily(
        "card", (*_NEUTRAL_PREFIXES, "card number "), _GROUPED_CARD_TEMPLATES
    ),
    _ExampleFamily(None, _ORDER_PREFIXES, (*_CARD_TEMPLATES, *_GROUPED_CARD_TEMPLATES)),
    _ExampleFamily(
        None,
        (*_NEUTRAL_PREFIXES, "ISBN ", "timestamp "),
        ("978" + "#" * 10, "1" + "#" * 12, "978-#-####-####-#"),
    ),
    _ExampleFamily(
        None,
        _NEUTRAL_PREFIXES,
        ("#." + "#" * 15, "#." + "#" * 16, "199# 199# 200# 201#", "20##0!1#1#2#3#"),
    ),
    _ExampleFamily(
        "phone",
        (*_NEUTRAL_PREFIXES, *_PHONE_PREFIXES),
        ("+1 (###) ###-####", "(###) ###-####", "!##-###-####", "!##.###.####"),
    ),
    _ExampleFamily(
        "phone",
        (*_NEUTRAL_PREFIXES, *_PHONE_PREFIXES),
        ("+4# ## #### ####", "+33 ! ## ## ## ##", "(!#) 9####-####", "+!#########"),
    ),
    _ExampleFamily(
        "phone",
        (*_NEUTRAL_PREFIXES, *_PHONE_PREFIXES),
        ("0! ## ## ## ##", "0!# #### ####", "0!## #######", "1-8##-###-####"),
    ),
    _ExampleFamily(
        "phone",
        _PHONE_PREFIXES,
        ("!##-####", "!#########", "!## ### ###", "0!#/#######", "!## ### ####"),
    ),
    _ExampleFamily(
        None,
        _ORDER_PREFIXES,
        ("!##-###-####", "!#########", "0!#-#######", "###-##-####"),
    ),
    _ExampleFamily(
        None,
        _NEUTRAL_PREFIXES,
        (
            "20##-0!-1#",
            "1#.0!.20##",
            "0!/1#/19##",
            "19##-20##",
            "!###-!###",
            "!##-####",
        ),
    ),
    _ExampleFamily(
        None,
        (*_NEUTRAL_PREFIXES, "$", "total "),
        ("! ### ###", "!#.###.###", "!## ### ###", "!######", "!#########", "!####.##"),
    ),
    _ExampleFamily(
        "secret", _SECRET_PREFIXES, (*_DIGEST_TEMPLATES, "%" * 18, "*" * 24)
    ),
    _ExampleFamily(
        "secret", _SECRET_PREFIXES, ("*" * 8, "*" * 12, "^~~~~~##", "~~~~~~~#", "~" * 9)
    ),
    _ExampleFamily(
        "secret",
        (*_NEUTRAL_PREFIXES, "key "),
        (
            "AKIA" + "^" * 16,
            "AKIA^^#^^^#^^^^#^^^^",
            "ghp_" + "*" * 36,
            "sk-" + "*" * 32,
        ),
    ),
    _ExampleFamily("secret", ("Bearer ",), ("*" * 32, "*" * 48)),
    _ExampleFamily(
        None,
        (*_NEUTRAL_PREFIXES, "commit ", "sha256: ", "checksum="),
        (*_DIGEST_TEMPLATES, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"),
    ),
    _ExampleFamily(
        None,
        ("Note: ", "~~~~=", '~~~~ = "', "~~~~~: "),
        ("~" * 7, "^~~~~~~~~", "~~~~_~~~~", "*" * 10, "!####.##"),
    ),
    _ExampleFamily(
        None,
        (*_NEUTRAL_PREFIXES, "~~~/"),
        ("^" * 20, "^" * 24, "^~~~~~~^~~~~~~^~~~~~~~", "~~~~~-~~~~~~-~~~~-20##"),
    ),
    _ExampleFamily(
        "taxid",
        (*_NEUTRAL_PREFIXES, "SSN ", "CPF: "),
        ("###-##-####", "###.###.###-##"),
    ),
    _ExampleFamily(
        "iban",
        (*_NEUTRAL_PREFIXES, "IBAN "),
        ("DE##" + " ####" * 4 + " ##", "GB##^^^^" + "#" * 14, "FR" + "#" * 25),
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate ``text`` with ground-truth ``spans`` of ``start``, ``kind`` name and ``end``."""

    def random_choice(choices: str, salt: str) -> str:
        return (
            f"{choices}[int(pmod(xxhash64({seed:d}, id, '{salt}'), size({choices})))]"
        )

    def render_random_template(templates: str, salt: str) -> str:
        hash_expr = f"xxhash64({seed:d}, id, '{salt}', n)"
        random_char = let(
            f"substring(signs, 1 + int(pmod({hash_expr}, length(signs))), 1)",
            signs=f"coalesce({map_values('sign', _ALPHABETS)}, sign)",
        )
        template_chars = (
            f"regexp_extract_all({random_choice(templates, salt)}, '(?s).', 0)"
        )
        return (
            f"array_join(transform({template_chars}, (sign, n) -> {random_char}), '')"
        )

    families = ", ".join(f"""named_struct(
            'kind', string({literal(kind)}),
            'leads', array({format_literals(prefixes)}),
            'shapes', array({format_literals(templates)})
        )""" for kind, prefixes, templates in _EXAMPLE_FAMILIES)
    span_expr = "named_struct('start', length(lead), 'kind', kind, 'end', length(lead || value))"
    return (
        spark.range(n_examples, numPartitions=1)
        .selectExpr(
            "id", f"inline(array({random_choice(f'array({families})', 'family')}))"
        )
        .selectExpr(
            "kind",
            f"{render_random_template('leads', 'lead')} AS lead",
            f"{render_random_template('shapes', 'value')} AS value",
            f"{render_random_template(f'array({format_literals(_SUFFIXES)})', 'tail')} AS tail",
        )
        .selectExpr(
            "lead || value || tail AS text",
            f"IF(kind IS NULL, array(), array({span_expr})) AS spans",
        )
    )
