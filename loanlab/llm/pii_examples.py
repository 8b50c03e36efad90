"""Generate training examples for an unlabelled corpus by inserting synthetic PII into its passages.

Hard negatives that resemble PII, such as versions, prices and order numbers, are also inserted, without a label.
"""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.llm.batches import as_batch_function, with_computed
from loanlab.llm.corpus import bounded_sample, text_or_empty
from loanlab.llm.pii_features import ANCHOR_PATTERN, passes_luhn
from loanlab.llm.spans import SPANS_TYPE

# Context prefixes and formats for each PII kind. "#" is a random digit, and "{name}" is a named placeholder.
_TEMPLATES = {
    "email": (
        ["", "", "Email: ", "contact ", "mailto:"],
        [
            "{user}@{host}.{top}",
            "{user}@{host}.{word}.{top}",
            "{user} [at] {word} [dot] {top}",
            "{word} [dot] {word} [at] {word} [dot] {top}",
            "{user}(at){word}.{top}",
        ],
    ),
    "ip": (
        ["", "", "IP ", "from ", "host="],
        [
            "{octet}.{octet}.{octet}.{octet}",
            "2001:db8:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}",
            "fe80::{hex}:{hex}:{hex}",
        ],
    ),
    "card": (["", "", "card ", "Visa: "], ["{card}"]),
    "phone": (
        ["", "", "Tel: ", "phone ", "call "],
        [
            "+1 (###) ###-####",
            "+## ## #### ####",
            "+## ### #######",
            "+###########",
            "(###) ###-####",
            "###-###-####",
        ],
    ),
    "national_id": (["", "SSN ", "SSN: ", "number "], ["###-##-####"]),
    "birth_date": (
        ["born ", "born on ", "DOB: ", "date of birth: "],
        [
            "19##-0#-1#",
            "0#/2#/19##",
            "2#.0#.19##",
            "1# {month} 19##",
            "{month} 2#, 19##",
        ],
    ),
    "address": (
        ["", "lives at ", "Address: "],
        [
            "## {Word} {road}",
            "### {Word} {road}",
            "#### {Word} {road}",
            "### {Word} {Word} {road}",
        ],
    ),
    "name": (
        [
            "Mr ",
            "Mr. ",
            "Mrs. ",
            "Ms. ",
            "Dr. ",
            "Prof. ",
            "Herr ",
            "Frau ",
            "Mme ",
            "Sra. ",
            "my name is ",
            "Name: ",
        ],
        ["{Word}", "{Word} {Word}", "{Word} {Word}", "{Word} {Word}-{Word}"],
    ),
}
_HARD_NEGATIVE_TEMPLATES = (
    [
        "",
        "",
        "",
        "",
        "on ",
        "in ",
        "at ",
        "page ",
        "version ",
        "order ",
        "Date: ",
        "Copyright (c) ",
        "id = ",
        "$",
    ],
    [
        "#",
        "##",
        "###",
        "19##",
        "20##",
        "#.#",
        "##.##",
        "#.#.#",
        "#,###",
        "##%",
        "1#:3#",
        "########",
        "19##-20##",
    ]
    + [
        "20##-0#-1#",
        "19##-0#-1#",
        "0#/2#/20##",
        "2#.0#.20##",
        "1# {month} 20##",
        "{month} 2#, 20##",
        "@{word}",
    ]
    + [
        "{serial}",
        "{serial}",
        "{serial}",
        "{serial}",
        "{digest}",
        '"{digest}"',
        "{octet}.9##.{octet}.{octet}",
    ]
    + [
        "20## {Word} {Word}",
        "## {Word} {Word}",
        "### {Word} {Word}",
        "{Word}-#.#",
        "{Word}-{Word} #.#",
        "{word}#",
    ],
)
KINDS = tuple(_TEMPLATES)

_PLACEHOLDER_CHOICES = {
    "user": [
        "{word}",
        "{word}.{word}",
        "{word}.##",
        "{word}##",
        "{word}_{word}",
        "{word}+{word}",
        "{Word}.{Word}",
    ],
    "host": ["{word}", "{word}#", "{word}-{word}"],
    "top": ["com", "org", "net", "edu", "de", "fr", "es"],
    "road": ["Street", "St", "Avenue", "Ave", "Road", "Lane", "Drive"],
    "month": "January February March April May June July August September October November December".split(),
}
_HARD_NEGATIVE_FRACTION = 0.35
_CONTEXT_CHARS = 100


def generate_synthetic_examples(
    docs: DataFrame, count: int, text_col: str = "text"
) -> DataFrame:
    """Generate about ``count`` short texts with labelled ``spans``, using passages from at most ``count`` documents."""
    num_docs = docs.count()
    text = text_or_empty(text_col)
    start = (
        F.pmod(
            F.xxhash64(text), F.greatest(F.length(text) - _CONTEXT_CHARS, F.lit(1))
        ).cast("int")
        + 1
    )
    passages = docs.select(F.substring(text, start, _CONTEXT_CHARS).alias("passage"))
    # The empty passage produces examples without surrounding text and keeps the pool non-empty if nothing is sampled.
    sample = bounded_sample(passages, F.col("passage"), count, num_docs).union(
        docs.sparkSession.sql("SELECT ''")
    )
    pool = sample.agg(F.sort_array(F.collect_set("passage")).alias("pool"))

    indices = F.sequence(F.lit(1), F.lit(count))
    seeds = F.transform(
        indices,
        lambda index: F.concat_ws(" ", index, F.col("pool")[index % F.size("pool")]),
    )
    seeds_df = pool.select(F.explode(seeds).alias("seed"))
    return with_computed(
        seeds_df,
        F.col("seed"),
        f"text string, spans {SPANS_TYPE}",
        as_batch_function(plant),
    ).drop("seed")


def plant(passage: str) -> tuple[str, list[tuple[str, int, int]]]:
    """Insert one synthetic entity or hard negative into the passage, dropping words that could be real PII."""
    rng = random.Random(passage)
    words = [
        word
        for word in passage.split(" ")
        if word and not re.search(ANCHOR_PATTERN, word)
    ]
    kind = None if rng.random() < _HARD_NEGATIVE_FRACTION else rng.choice(KINDS)
    prefixes, formats = _TEMPLATES[kind] if kind else _HARD_NEGATIVE_TEMPLATES

    insert_at = rng.randint(0, len(words))
    before = " ".join(
        [
            *words[max(insert_at - rng.randint(0, 5), 0) : insert_at],
            rng.choice(prefixes),
        ]
    )
    entity = _fill(rng.choice(formats), rng)
    after = " ".join(
        [
            rng.choice(["", "", "", ".", ",", "!", ";"]),
            *words[insert_at : insert_at + rng.randint(0, 5)],
        ]
    )
    return before + entity + after, (
        [(kind, len(before), len(before) + len(entity))] if kind else []
    )


def _fill(template: str, rng: random.Random) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))

    generators = {
        "#": lambda: rng.choice(string.digits),
        "word": generate_word,
        "Word": lambda: generate_word().capitalize(),
        "octet": lambda: str(rng.randrange(256)),
        "hex": lambda: f"{rng.getrandbits(16):x}",
        "digest": lambda: f"{rng.getrandbits(160):x}",
        "card": lambda: _generate_card_like_number(rng, is_card=True),
        "serial": lambda: _generate_card_like_number(rng, is_card=False),
    }

    def expand_placeholder(match: re.Match) -> str:
        name = match[0].strip("{}")
        return (
            _fill(rng.choice(_PLACEHOLDER_CHOICES[name]), rng)
            if name in _PLACEHOLDER_CHOICES
            else generators[name]()
        )

    return re.sub(r"#|\{\w+\}", expand_placeholder, template)


def _generate_card_like_number(rng: random.Random, is_card: bool) -> str:
    payload = "".join(rng.choices(string.digits, k=15))
    digits = payload + rng.choice(
        [digit for digit in string.digits if passes_luhn(payload + digit) == is_card]
    )
    return rng.choice(["", "", " ", "-"]).join(re.findall("....", digits))
