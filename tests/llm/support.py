"""Helpers for building small test corpora."""

import hashlib
import random

from pyspark.sql import functions as F

from loanlab.frames import create_small_dataframe
from loanlab.llm.corpus import SCHEMAS

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "the an er ing ed ly on st re ou".split(),
    "bb": "sch ung ein ach keit ver pf zu lich äu".split(),
    "cc": "ка то ни ра ст ов де ли мо ще".split(),
}


def generate_text(seed, num_words, lang="aa"):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) tuples with optional language and source."""
    return create_small_dataframe(
        spark, [(*row, *[None] * (5 - len(row))) for row in rows], SCHEMAS["documents"]
    )


def with_conflicting_columns(df, *names):
    """Add columns that collide with an operator's output or intermediate columns, plus one with a dotted name."""
    return df.withColumns(
        {name: F.lit("clash") for name in (*names, "row", "key", "count", "a.b")}
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)
