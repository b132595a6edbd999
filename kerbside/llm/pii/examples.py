"""Synthetic annotated sentences used to train the default model. None of the values are real PII.

In a mask, ``#`` is a digit, ``!`` a digit from 2 to 9, ``~`` a lowercase letter, ``^`` an uppercase letter or digit,
``&`` a hexadecimal digit, ``*`` any letter or digit, and a trailing ``?`` the Luhn check digit.
"""

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.pii.candidates import extract_digits, luhn_remainder

NUM_EXAMPLES = 6000

ALPHABETS = {
    "#": string.digits,
    "!": string.digits[2:],
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits[2:8],
    "&": string.hexdigits[:16],
    "*": string.ascii_letters + string.digits,
}


class Template(NamedTuple):
    """Context prefixes and value masks, with alternatives separated by ``|``. ``kind`` is None for non-PII values."""

    kind: str | None
    leads: str
    masks: str


CODE_PREFIXES = "order |invoice no. |ticket |tracking |serial |SKU |part number |total |timestamp |order: |build "
HASH_PREFIXES = "|commit |revision |sha256: |md5=|checksum |hash = |digest: |uuid "
SECRET_PREFIXES = 'password=|Password: |pwd=|passwd = "|token = "|token=|api_key: |secret = \'|"key": "|Bearer '
HEX_TOKENS = "|".join("&" * length for length in (16, 18, 24, 32, 40, 64))
DATES = "0!/1#/19##|2#.0!.19##|19##-0!-1#|!/!/##"

TEMPLATES = (
    Template(
        "email",
        "|mail |contact: ",
        "~~~~ [at] ~~~~~~ [dot] com|~~~(at)~~~~~.org|~~.~~~# @ ~~~~.net",
    ),
    Template(
        "email",
        "|write to ",
        "~~~~~ at ~~~~~~ dot org|~~~## at ~~~~ dot ~~~~~~ dot com|~~~~@~~~~(dot)de",
    ),
    Template(
        "ip",
        "|from |host |IP: ",
        "2001:db8::&&&&:&&&#|2001:db8:&&&&:&&&:&&&&:&&:&&&&:&&&&|fe80::&&&&:&&&&:&&&",
    ),
    Template(
        "card",
        "|card |Visa: ",
        "4##############?|5##############?|4### #### #### ###?|5###-####-####-###?",
    ),
    Template("card", "|payment with ", "37## ###### ####?|4###.####.####.###?"),
    Template(
        "card", "card |credit card: |card no. ", "4###############|5### #### #### ####"
    ),
    Template(
        "phone",
        "|call |tel. ",
        "+1 (!##) 555-01##|+44 20 7946 0###|+33 1 99 00 ## ##|+49 30 23125###",
    ),
    Template(
        "phone",
        "|phone: |fax ",
        "(!##) 555-01##|!##-555-01##|!##.555.01##|020 7946 0###",
    ),
    Template(
        "phone",
        "phone |call me on |mobile: |Tel ",
        "!##55501##|07700900###|!## 555 01##",
    ),
    Template(
        "national_id",
        "|SSN |social security number ",
        "9##-##-####|!##-00-####|0##-00-####",
    ),
    Template("national_id", "SSN: |tax id |passport ", "9########|!## 00 ####"),
    Template(
        "bank_account",
        "|IBAN |account: ",
        "DE00 #### #### #### #### ##|GB00^^^^##############",
    ),
    Template("birth_date", "born |born on |DOB: |date of birth ", DATES),
    Template(
        "address",
        "|lives at |ship to ",
        "!## M~~~~ Street|!# O~~ H~~~~ Road|!### P~~~~~ Ave|! L~~~~~ Lane",
    ),
    Template(
        "secret",
        "|key |use ",
        f"AKIA{'^' * 16}|ghp_{'*' * 35}#|sk_test_{'*' * 23}#|xoxb-####-{'*' * 16}",
    ),
    Template("secret", SECRET_PREFIXES, HEX_TOKENS),
    Template(
        "secret",
        SECRET_PREFIXES,
        f"~~~~~~#|*********|S~~~~~####|~~~~~~~~~~|{'*' * 27}#",
    ),
    Template(
        None,
        CODE_PREFIXES,
        "!#########|!########|!##-###-####|!##-##-####|!###############|!### #### #### ####",
    ),
    Template(
        None,
        "|about |ISBN ",
        "!#######|!########|1#########|978##########|1############|!###############",
    ),
    Template(
        None,
        "|no. ",
        "4###############|5###############|4### #### #### ####|!##############",
    ),
    Template(
        None,
        "|about ",
        "!## ### ### people|!#.###.### EUR|!##.###.###,##|!######## bytes|19##-20##|0.#########",
    ),
    Template(None, HASH_PREFIXES, f"{HEX_TOKENS}|&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&"),
    Template(
        None,
        "|on |published |updated: |version ",
        f"{DATES}|!.#.##|1#.!#.1##.!#|1##.1##.1##.!#",
    ),
    Template(None, "|at |ratio ", "1#:2#:3#|!:0#:1#|!:!:!|~~~::~~~~ !"),
    Template(
        None,
        'name=|Note: |type = "|url=|https:|id=|said: ',
        "~~~~~~~~|S~~~~~~~|//~~~~~.org/~~#|~~~_~~~~#",
    ),
    Template(
        None,
        "|see |write ",
        "~~~~ at ~~~~~.com|~~~~~~_~~~~~_v#_~~~~|~~~~~-~~~~~-20##-~~~|~~~~ @ 1#.##",
    ),
    Template(
        None,
        "|model |SKU ",
        f"XR##{'^' * 8}|AB## #### ####|INTER{'^' * 13}|{'^' * 16}|{'^' * 20}",
    ),
)

TEXT_PREFIXES = "|T~~ ~~~~~ |~~~~~~, ~~ ~~~ |A~~~~ ~~~~. |~~~ ~~~~~~~~ ~~ ~~~~ ~~~~~~ |~~~~.\n|~~ 1## "
TEXT_SUFFIXES = "|.| ~~~ ~~~~.|, ~~~~~| T~~~ ~~|\n~~~~| 1#.!#.!#.1##"


def generate_annotated_examples(
    spark: SparkSession, count: int = NUM_EXAMPLES, seed: int = 0
) -> DataFrame:
    """Deterministically generate ``text`` and its ``spans``, each with ``start``, ``end`` and ``kind``."""

    def random_index(num_choices: Column, *salts: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "id", *salts), num_choices).cast("int")

    def render_mask(alternatives: Column, salt: str) -> Column:
        masks = F.split(alternatives, r"\|")
        alphabets = F.map_from_arrays(
            F.lit(list(ALPHABETS)), F.lit(list(ALPHABETS.values()))
        )

        def render_char(symbol: Column, i: Column) -> Column:
            alphabet = F.coalesce(F.try_element_at(alphabets, symbol), symbol)
            return F.substring(
                alphabet,
                random_index(F.greatest(F.length(alphabet), F.lit(1)), F.lit(salt), i)
                + 1,
                1,
            )

        return F.array_join(
            F.transform(
                F.split(masks[random_index(F.size(masks), F.lit(salt))], ""),
                render_char,
            ),
            "",
        )

    template_idx = (F.col("id") % len(TEMPLATES)).cast("int")
    kinds, prefixes, masks = (
        F.lit(list(column))[template_idx] for column in zip(*TEMPLATES)
    )
    parts = spark.range(count, numPartitions=1).select(
        kinds.alias("kind"),
        F.concat(
            render_mask(F.lit(TEXT_PREFIXES), "opening"), render_mask(prefixes, "lead")
        ).alias("lead"),
        render_mask(masks, "value").alias("value"),
        render_mask(F.lit(TEXT_SUFFIXES), "ending").alias("ending"),
    )
    check_digit = (
        10 - F.expr(luhn_remainder(extract_digits("concat(value, '0')")))
    ) % 10
    value = F.replace("value", F.lit("?"), check_digit.cast("string"))
    closing_quote = F.regexp_extract("lead", "[\"']$", 0)
    span = F.struct(
        F.length("lead").alias("start"),
        (F.length("lead") + F.length("value")).alias("end"),
        "kind",
    )
    spans = F.array_compact(F.array(F.when(F.col("kind").isNotNull(), span)))
    return parts.select(
        F.concat("lead", value, closing_quote, "ending").alias("text"),
        spans.alias("spans"),
    )
