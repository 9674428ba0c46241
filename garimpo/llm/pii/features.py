"""Format and context features that the boosted trees use to score PII candidates."""

from __future__ import annotations

from garimpo.functions.sql import literal
from garimpo.llm.arrays import let
from garimpo.llm.pii.patterns import PII_KINDS, is_ipv4, passes_luhn

# Context keywords for each PII kind, in English, German, French, Spanish and Portuguese.
_PII_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|correo|courriel",
    "ip": "ip|ipv[46]|host|server|client|address|addr",
    "card": "card|visa|mastercard|amex|credit|debit|cc|karte|carte|tarjeta|cartão",
    "phone": "phone|tel|telephone|telefone?|téléphone|teléfono|call|mobile|cell|fax|whatsapp",
    "taxid": "ssn|social security|cpf|tax",
    "iban": "iban|account|konto|compte|cuenta|conta",
}
# Matches the key or variable name immediately before a secret value.
_SECRET_NAME_PATTERN = (
    r"""(?:(?:pass(?:word|wd|wort)?|pwd|senha|secret|token|[_ -]key|apikey)["']? {0,2}[=:]"""
    r"""|bearer) {0,2}["']?\z"""
)
# Context keywords for numbers and codes that are not PII.
_NON_PII_KEYWORDS = (
    "order|invoice|isbn|ean|sku|part|serial|tracking|ref|id|version|v|release|build|section|commit|"
    "sha|sha1|sha256|md5|checksum|hash|uuid|timestamp|total|price|population|pages|doi|patent"
)

# Count features: the number of matches of each pattern in the value.
_COUNT_PATTERNS = ("[0-9]", "[a-z]", "[A-Z]", " ", "[.]", "-", ":", "[/_]", "[0-9]+")
# Boolean features: whether the value matches each pattern.
_FORMAT_PATTERNS = (
    "^[+]",
    "[(]",
    "^0",
    "^[2-6]",
    "^[0-9a-fA-F]+$",
    "::",
    "^(?:19|20)[0-9]{2}[ ./-]|[ ./-](?:19|20)[0-9]{2}$",
    "^[0-9]{1,3}(?:[ .][0-9]{3})++$",
    "^(?:AKIA|ASIA|AIza|gh[opsu]_|glpat-|[sr]k[_-]|xox[abp]-)",
    "[.](?:png|jpe?g|gif|svg|webp|[0-9]+)$",
)
_LEFT_CONTEXT_PATTERNS = (
    r"[\p{L}\p{N}]\z",
    r"[0-9][.,:/-]\z",
    r"/\z",
    r"[$€£#] ?\z",
    _SECRET_NAME_PATTERN,
)
_RIGHT_CONTEXT_PATTERNS = (
    r"^[\p{L}\p{N}]",
    r"^[.,/-][0-9]",
    r"^ ?(?:€|(?:usd|eur|km|kg|ms|bytes|people)\b)",
)


def extract_features(candidate: str) -> str:
    """Return a SQL expression for the candidate's features as an array of doubles."""
    keyword_cases = " ".join(
        f"WHEN {PII_KINDS.index(kind)} THEN {_is_preceded_by(keywords)}"
        for kind, keywords in _PII_KEYWORDS.items()
    )
    features = [
        *(f"{candidate}.kind = {kind}" for kind in range(len(PII_KINDS))),
        "length(value)",
        "length(regexp_extract(value, '^[0-9]*', 0))",
        "length(regexp_extract(reverse(value), '^[0-9]*', 0))",
        f"length(value) < 40 AND {passes_luhn('value')}",
        is_ipv4("value"),
        *(f"regexp_count(value, {literal(pattern)})" for pattern in _COUNT_PATTERNS),
        *(f"value RLIKE {literal(pattern)}" for pattern in _FORMAT_PATTERNS),
        *(f"ahead RLIKE {literal(pattern)}" for pattern in _LEFT_CONTEXT_PATTERNS),
        *(f"behind RLIKE {literal(pattern)}" for pattern in _RIGHT_CONTEXT_PATTERNS),
        f"CASE {candidate}.kind {keyword_cases} ELSE false END",
        _is_preceded_by(_NON_PII_KEYWORDS),
    ]
    return let(
        f"array({', '.join(f'double({feature})' for feature in features)})",
        value=f"{candidate}.value",
        ahead=f"lower({candidate}.before)",
        behind=f"lower({candidate}.after)",
    )


def _is_preceded_by(keywords: str) -> str:
    """Build a predicate for a keyword directly before the candidate, allowing filler words."""
    pattern = rf"(?<!\p{{L}})(?:{keywords})(?:\P{{L}}+(?:number|no|nr|is|me|us|at|on))*\P{{L}}{{0,4}}\z"
    return f"ahead RLIKE {literal(pattern)}"
