"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "no break space \x1c\x00 control",
    "﻿Ärger 日本語 مرحبا 👩‍👩‍👧 é",
    "x" * 5000,
    "again " * 3000,
]

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc key node group block bucket score label kept spans ids count copy draw size rate one part shard a.b"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate space-separated words made of random syllables."""

    def id_to_word(word_id: int) -> str:
        return "".join(
            "ba de fi go hu ka le mi no pu".split()[int(digit)]
            for digit in str(word_id)
        )

    return " ".join(id_to_word(rng.randrange(vocabulary)) for _ in range(num_words))


def create_corpus_df(spark, docs: Iterable[tuple], extra_schema: str = "") -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, any ``extra_schema`` columns and the conflicting columns."""
    schema = ", ".join(filter(None, ["doc_id bigint, text string", extra_schema]))
    columns = [field.split()[0] for field in schema.split(", ")]
    df = create_df(spark, schema, [dict(zip(columns, doc)) for doc in docs])
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple]:
    """Number the given and edge-case texts from 0, then append duplicate rows, a duplicate ID and null IDs."""
    docs = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *docs,
        docs[0],
        docs[1],
        (2, "another text under a used id"),
        (None, docs[0][1]),
        (None, None),
    ]


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect the rows as a multiset."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in df.collect()
    )
