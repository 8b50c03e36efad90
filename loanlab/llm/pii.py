"""Detect PII with regex patterns, then with a semi-Markov conditional random field (CRF) for what they miss.

The patterns run in the JVM. The CRF adds other formats, such as national phone numbers and obfuscated email addresses,
and context-dependent entity types: names, dates of birth, street addresses and national IDs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlab.llm.batches import as_batch_function, with_computed
from loanlab.llm.corpus import bounded_sample, text_or_empty
from loanlab.llm.pii_examples import KINDS, generate_synthetic_examples
from loanlab.llm.pii_features import (
    ANCHOR_PATTERN,
    NUM_FEATURES,
    iter_candidate_regions,
)
from loanlab.llm.semi_crf import Candidates, Entity, SemiCrf
from loanlab.llm.spans import (
    SPANS_TYPE,
    kind_rank,
    match_spans,
    empty_spans,
    sort_spans,
)
from loanlab.sources.scratch import materialize, scratch_scope

MAX_EXAMPLES = 6000

_NUM_SHARDS = 6
# Learning rate for each training epoch over a shard.
_LEARNING_RATES = (0.4, 0.2, 0.1)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(match: Column) -> Column:
    digits = F.reverse(F.split(_extract_digits(match), "")).cast("array<int>")
    terms = F.transform(
        digits,
        lambda d, i: F.when(i % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9),
    )
    passes_luhn = (
        F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    )
    return F.length(_extract_digits(match)).between(13, 19) & passes_luhn


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


# Regex and optional validator for each PII kind. The lookbehinds and possessive quantifiers do not affect the matches.
# They keep matching linear and prevent stack overflows on long runs of letters or digits.
_PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        None,
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}
PATTERN_KINDS = tuple(_PATTERNS)


def pattern_spans(text: Column) -> Column:
    """Return email, IPv4, card number and international phone number spans, ordered by kind and start offset."""
    spans = F.concat(
        *(
            match_spans(text, kind, pattern, validator)
            for kind, (pattern, validator) in _PATTERNS.items()
        )
    )
    return F.when(text.rlike("[0-9@]"), spans).otherwise(empty_spans())


@dataclass(frozen=True)
class PiiModel:
    field: SemiCrf

    @classmethod
    def fit(cls, examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> "PiiModel":
        """Train on at most ``max_examples`` rows, each with a short ``text`` and its labelled PII ``spans``.

        Each task trains on one shard, and the weights are averaged. Rows containing nulls are ignored, as are spans
        with an unknown kind or no matching candidate segment. A model trained on no examples predicts no extra spans.
        """
        with scratch_scope():
            examples = materialize(
                examples.select(
                    "text", F.array_compact("spans").alias("spans")
                ).dropna()
            )
            sample = bounded_sample(
                examples, F.col("text"), max_examples, examples.count()
            )
            shards = sample.withColumn(
                "shard", (F.crc32("text") % _NUM_SHARDS).cast("int")
            )
            grouped_shards = shards.repartitionById(_NUM_SHARDS, "shard").groupBy(
                "shard"
            )
            shard_models = grouped_shards.applyInArrow(
                _train_shard, "weights binary, transitions binary"
            ).collect()

        crf = SemiCrf.blank(NUM_FEATURES, len(KINDS))
        for shard_model in sorted(shard_models):
            for avg_params, shard_params in zip(
                (crf.weights, crf.transitions), shard_model
            ):
                avg_params += np.frombuffer(shard_params, avg_params.dtype).reshape(
                    avg_params.shape
                ) / len(shard_models)
        return cls(crf)

    @classmethod
    def fit_unlabelled(
        cls, docs: DataFrame, text_col: str = "text", examples: int = MAX_EXAMPLES
    ) -> "PiiModel":
        """Train on an unlabelled corpus, using ``examples`` rows from :func:`generate_synthetic_examples`."""
        return cls.fit(generate_synthetic_examples(docs, examples, text_col), examples)

    def find(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``pattern_spans`` (regex matches) and ``pii_spans`` (those plus CRF entities that do not overlap them).

        Both are ordered by kind and start offset. Texts are scanned in full without a shuffle, and only those
        containing an anchor are sent to Python. Null and empty texts have no spans. Only the text column is read, so
        duplicate rows get identical spans. Existing output columns are overwritten, and empty input gives empty output.
        """
        text = text_or_empty(text_col)
        candidate_text = F.when(text.rlike(ANCHOR_PATTERN), text).otherwise("")
        inputs = F.struct(candidate_text.alias("text"), F.col("pattern_spans"))
        matched = docs.withColumn("pattern_spans", pattern_spans(text))
        tagged = with_computed(
            matched,
            inputs,
            f"pii_spans {SPANS_TYPE}",
            as_batch_function(partial(_predict_spans, self.field)),
        )
        all_spans = F.concat("pattern_spans", "pii_spans")
        return tagged.withColumn(
            "pii_spans",
            sort_spans(all_spans, lambda span: (kind_rank(span, KINDS), span["start"])),
        )


def _predict_spans(field: SemiCrf, row: dict) -> tuple[list[tuple[str, int, int]]]:
    pattern_mask = np.zeros(len(row["text"]), bool)
    predictions = []
    for span in row["pattern_spans"]:
        pattern_mask[span["start"] : span["end"]] = True
    for region in iter_candidate_regions(row["text"]):
        for token_start, token_end, label in field.decode(
            len(region.bounds), region.lattice()
        ):
            predictions.append(
                (
                    KINDS[label - 1],
                    region.bounds[token_start][0],
                    region.bounds[token_end - 1][1],
                )
            )
    return (
        [
            (kind, start, end)
            for kind, start, end in predictions
            if not pattern_mask[start:end].any()
        ],
    )


def _iter_training_sequences(
    text: str, spans: list[dict]
) -> Iterator[tuple[list[Candidates], list[Entity]]]:
    labels = {
        (span["start"], span["end"]): KINDS.index(span["kind"]) + 1
        for span in spans
        if span["kind"] in KINDS
    }
    for region in iter_candidate_regions(text):
        lattice, bounds = list(region.lattice()), region.bounds
        segments = (
            (start, end)
            for end, (starts, _) in enumerate(lattice, 1)
            for start in starts
        )
        entities = [
            (start, end, labels.get((bounds[start][0], bounds[end - 1][1])))
            for start, end in segments
        ]
        yield lattice, [entity for entity in entities if entity[2]]


def _train_shard(shard: pa.Table) -> pa.Table:
    rows = shard.sort_by("text").to_pylist()
    sequences = [
        sequence
        for row in rows
        for sequence in _iter_training_sequences(row["text"], row["spans"])
    ]
    crf = SemiCrf.blank(NUM_FEATURES, len(KINDS))
    rng = np.random.default_rng(0)
    for learning_rate in _LEARNING_RATES:
        for index in rng.permutation(len(sequences)):
            crf.learn(*sequences[index], learning_rate)
    return pa.table(
        {"weights": [crf.weights.tobytes()], "transitions": [crf.transitions.tobytes()]}
    )
