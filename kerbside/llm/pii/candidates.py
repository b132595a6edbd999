"""Strict PII matches identified by format alone, and looser candidates with features for classification.

All expressions in this module read the ``text`` column.
"""

from collections.abc import Callable
from typing import NamedTuple

from kerbside.llm.pii.spans import (
    concat_non_null_arrays,
    let,
    literal,
    find_regex_matches,
)

PII_KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "national_id",
    "bank_account",
    "birth_date",
    "address",
    "secret",
)
STRICT_KINDS = PII_KINDS[:4]


def extract_digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]+', '')"


def luhn_remainder(digits: str) -> str:
    """Build SQL for the Luhn checksum of a digit string modulo 10, which is zero if the string is valid."""
    weight_digit = "(digit, i) -> try_cast(if(i % 2 = 1, translate(digit, '123456789', '246813579'), digit) AS int)"
    return f"aggregate(transform(split(reverse({digits}), ''), {weight_digit}), 0, (total, digit) -> total + digit) % 10"


IS_IP = "forall(split(one.value, '[.]'), part -> try_cast(part AS int) <= 255)"
IS_CARD = let(
    f"length(digits) BETWEEN 12 AND 19 AND {luhn_remainder('digits')} = 0",
    digits=extract_digits("one.value"),
)
IS_PHONE = f"length({extract_digits('one.value')}) BETWEEN 9 AND 15"


def _contains_any(*substrings: str) -> str:
    return " OR ".join(
        f"contains(text, {literal(substring)})" for substring in substrings
    )


HAS_AT = _contains_any("@")
HAS_DIGIT = "text RLIKE '[0-9]'"
HAS_CODE = f"{HAS_DIGIT} OR text RLIKE '[A-Z][A-Z]{{15}}'"
HAS_OBFUSCATED_SEPARATOR = _contains_any(
    "[at]", "(at)", "[dot]", "(dot)", " dot ", " @", "@ "
)
HAS_ASSIGNMENT = _contains_any("=", ":", "Bearer ")


class CandidateGenerator(NamedTuple):
    """A regex, a cheap prefilter (``sign``) that must pass first, and a predicate (``test``) on each match ``one``."""

    kind: str
    sign: str
    pattern: str
    test: str = "true"


# The lookbehinds and possessive quantifiers do not affect the matches. They prevent quadratic backtracking and
# stack overflows on long runs of letters or digits.
STRICT_GENERATORS = (
    CandidateGenerator(
        "email",
        HAS_AT,
        r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator("ip", HAS_DIGIT, r"\d(?<!\d\d)\d*+\.\d++\.\d++\.\d++", IS_IP),
    CandidateGenerator("card", HAS_DIGIT, r"\d(?:[ -]?\d)++", IS_CARD),
    CandidateGenerator("phone", HAS_DIGIT, r"\+\d[ ().\d-]+\d", IS_PHONE),
)

AT_PATTERN = r"(?: ?[\[(]at[\])] ?| at | ?@ ?)"
DOT_PATTERN = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
STREET_SUFFIXES = (
    "Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Square|Court"
)

LOOSE_GENERATORS = (
    CandidateGenerator(
        "email",
        HAS_OBFUSCATED_SEPARATOR,
        rf"(?<![\w.+-])[\w.+-]++{AT_PATTERN}[\w-]++(?:{DOT_PATTERN}[\w-]{{2,63}}+){{1,4}}",
    ),
    CandidateGenerator(
        "ip",
        HAS_ASSIGNMENT,
        r"(?<![\w:])\p{XDigit}{0,4}+(?::\p{XDigit}{0,4}+){2,7}(?![\w:])",
    ),
    CandidateGenerator(
        "card",
        HAS_DIGIT,
        r"\d(?<!\d\d)(?:\d{12,18}|\d{3}([ .-])\d{4,6}\1\d{4,5}(?:\1\d{3,4})?)(?!\d)",
    ),
    CandidateGenerator(
        "phone",
        HAS_DIGIT,
        r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\.?\d)",
    ),
    CandidateGenerator(
        "phone",
        HAS_DIGIT,
        r"(?<!\d)(?:\(\d{2,4}\) ?|\d{2,4}[ .-]?)\d{3,4}[ .-]?\d{3,4}(?!\.?\d)",
    ),
    CandidateGenerator(
        "national_id", HAS_DIGIT, r"\d(?<!\d\d)\d\d([ -]?)\d\d\1\d{4}(?!\d)"
    ),
    CandidateGenerator(
        "bank_account",
        HAS_DIGIT,
        r"[A-Z](?<!\w\w)[A-Z]\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?\b",
    ),
    CandidateGenerator(
        "birth_date", HAS_DIGIT, r"\d(?<!\d\d)\d{0,3}([/.-])\d{1,2}\1\d{2,4}(?!\d)"
    ),
    CandidateGenerator(
        "address",
        HAS_DIGIT,
        rf"\d(?<!\d\d)\d{{0,4}} (?:\p{{Lu}}\p{{L}}++ ){{1,3}}(?:{STREET_SUFFIXES})\b",
    ),
    CandidateGenerator(
        "secret",
        HAS_CODE,
        r"(?<![\w-])(?=[\w-]{16})(?=[A-Za-z_-]*+\d|[A-Z]{16})[\w-]++",
    ),
    CandidateGenerator(
        "secret",
        HAS_ASSIGNMENT,
        r"""(?<=[=:] ?["']?|Bearer )[^\s"'=:,;]{5,200}[^\s"'=:,;.]""",
    ),
)

# Context keywords that precede each kind of PII, and keywords that precede non-PII numbers or codes.
CONTEXT_PATTERNS = {
    "email": "mail|contact|write|reach",
    "ip": r"\bip|host|server|client|login",
    "card": "card|visa|amex|payment|karte|carte|tarjeta",
    "phone": r"phone|\bt[eé]l|call|mobile|fax|cell|reach",
    "national_id": "ssn|social security|national id|tax id|passport",
    "bank_account": "iban|account|bank|transfer|konto|compte|cuenta",
    "birth_date": r"born|birth|\bdob\b|geboren|naissance|nacid",
    "address": "address|live|ship|deliver",
    "secret": r"(?:pass(?:word|wd|wort|phrase)|pwd|secret|token|key|bearer|credentials?)(?: is)?\W{0,4}$",
}
NON_PII_CONTEXT_PATTERN = (
    r"(?i)\b(?:order|invoice|ticket|tracking|serial|sku|isbn|part|version|build|release|commit|revision|sha\d*|md5"
    r"|checksum|digest|hash|uuid|timestamp|total|population|price|page|published|updated)\b"
)
KEY_PREFIX_PATTERN = "^(?:AKIA|ASIA|AIza|gh[pousr]_|[sr]k[_-]|xox[abp]-)"
UNIT_PATTERN = "(?i)^ ?(?:%|usd|eur|kg|km|ms|bytes|items|people|views)"

COUNT_FEATURE_PATTERNS = (
    r"\d",
    "[A-Z]",
    "[a-z]",
    " ",
    "-",
    r"\.",
    ":",
    r"[\[(]",
    r"\bdot\b",
)
FEATURES = (
    *(f"one.kind = '{kind}'" for kind in PII_KINDS),
    "length(one.value)",
    "ascii(one.value)",
    *(
        f"regexp_count(one.value, {literal(pattern)})"
        for pattern in COUNT_FEATURE_PATTERNS
    ),
    *(
        f"one.value RLIKE {literal(pattern)}"
        for pattern in (r"^[\p{XDigit}-]++$", KEY_PREFIX_PATTERN)
    ),
    IS_CARD,
    "one.cued",
    *(
        f"one.before RLIKE {literal(p)}"
        for p in (
            NON_PII_CONTEXT_PATTERN,
            r"""[=:] ?["']?$""",
            r"(?:[\w/+-]|\d[.,])$",
            r"\d $",
        )
    ),
    *(
        f"one.after RLIKE {literal(pattern)}"
        for pattern in (UNIT_PATTERN, r"^(?:[\w/@-]|[.,]\d)", r"^ \d{1,6}\b(?!\.\d)")
    ),
)


def find_strict_spans() -> str:
    """Build SQL for ``start``, ``end`` and ``kind`` of emails, IPv4 addresses, card and international phone numbers."""
    return _build_candidates_sql(
        STRICT_GENERATORS, lambda kind: f"one.start, one.end, '{kind}' AS kind"
    )


def find_candidate_spans() -> str:
    """Build SQL for ``start``, ``end``, ``kind`` and ``features`` of every candidate PII span.

    The generators run independently, so the same span can be a candidate for several kinds.
    """

    def build_fields(kind: str) -> str:
        has_context_keyword = (
            f"one.before RLIKE {literal('(?iu)' + CONTEXT_PATTERNS[kind])}"
        )
        return f"one.start, one.end, one.value, one.before, one.after, '{kind}' AS kind, {has_context_keyword} AS cued"

    features = (
        f"array({', '.join(f'int({feature})' for feature in FEATURES)}) AS features"
    )
    return f"transform({_build_candidates_sql(LOOSE_GENERATORS, build_fields)}, one -> struct(one.start, one.end, one.kind, {features}))"


def _build_candidates_sql(
    generators: tuple[CandidateGenerator, ...], build_fields: Callable[[str], str]
) -> str:
    exprs_by_prefilter = {}
    for kind, prefilter, pattern, predicate in generators:
        valid_matches = (
            f"filter({find_regex_matches('text', pattern)}, one -> {predicate})"
        )
        exprs_by_prefilter.setdefault(prefilter, []).append(
            f"transform({valid_matches}, one -> struct({build_fields(kind)}))"
        )
    return concat_non_null_arrays(
        [
            f"if({prefilter}, {concat_non_null_arrays(exprs)}, NULL)"
            for prefilter, exprs in exprs_by_prefilter.items()
        ]
    )
