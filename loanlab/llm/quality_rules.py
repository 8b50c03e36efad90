"""Quality filters based on tokeniser fertility.

Under a public vocabulary, ordinary prose has a typical token length, few byte-fallback tokens and high token entropy.
Markup, all-caps text, encoding errors and repetition each shift one of these metrics. Typical values depend on the
language and script, so each gets its own tolerance bands, centred on corpus-wide medians and bounded by fixed limits.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlab.llm.batches import with_computed
from loanlab.llm.bloom import bloom_anti_join
from loanlab.llm.characters import lookup_code_points, script_table
from loanlab.llm.corpus import content_hash, text_or_empty
from loanlab.llm.fertility import (
    NUM_FINGERPRINTS,
    PieceVocabulary,
    RankVocabulary,
    Vocabulary,
    WordBatch,
    fertility,
)
from loanlab.llm.script_limits import (
    PUBLIC_LIMITS,
    ScriptLimits,
    compute_weighted_limits,
)
from loanlab.sources.scratch import materialize, materialize_result

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class ToleranceBand:
    """The accepted range for one metric.

    A value must be within ``limits``. Its distance from the median for its language or script must also not exceed the
    largest of ``spreads`` interquartile ranges, ``relative`` times that median, and ``absolute``.
    """

    limits: tuple[float, float]
    relative: float = 0.0
    absolute: float = 0.0
    spreads: float = 3.0

    def rejects(self, value: Column, quartiles: Column) -> Column:
        q1, median, q3 = (quartiles[index] for index in range(3))
        tolerance = F.greatest(
            self.spreads * (q3 - q1), self.relative * median, F.lit(self.absolute)
        )
        return ~value.between(*self.limits) | F.coalesce(
            F.abs(value - median) > tolerance, F.lit(False)
        )


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filters.

    A text fails the base checks if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them
    in repeated trigrams. All other texts are checked against each vocabulary's ``script_limits``, and medians are
    computed over those that pass, counting each group of duplicates or near-duplicates once. A language with fewer than
    ``min_peers`` texts in a script falls back to the script's medians. If the script also has too few, only the fixed
    limits apply.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_peers: int = 30
    chars_per_token: ToleranceBand = ToleranceBand(limits=(0.25, 10.0), relative=0.25)
    fallback_share: ToleranceBand = ToleranceBand(limits=(0.0, 1.0), absolute=0.1)
    token_entropy: ToleranceBand = ToleranceBand(limits=(0.35, 1.0), absolute=0.08)
    script_limits: Mapping[str, ScriptLimits] = field(
        default_factory=PUBLIC_LIMITS.copy, hash=False
    )


_METRICS = ("chars_per_token", "fallback_share", "token_entropy")


def load_public_vocabularies(folder: str | None = None) -> dict[str, Vocabulary]:
    """Load the SentencePiece and multilingual byte-level vocabularies from ``folder`` (default ``TOKENIZER_DIR``)."""
    return {"pieces": PieceVocabulary(folder), "bytes": RankVocabulary(folder)}


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Mapping[str, Vocabulary],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return one quality result per row of ``docs``, reading only ``doc_id``, ``lang`` and ``text``.

    The output has :data:`COUNT_COLUMNS`, ``base_failed``, ``kept``, the rejection ``reasons``, the ``script``, and the
    ``fertility`` for each vocabulary. Texts are measured once, in full, and never shuffled. Null or empty texts have no
    words and fail. A null language is treated as a separate language. Ids may be null, duplicate rows each get a
    result, and empty input gives empty output.
    """
    metrics = _compute_metrics(
        docs.select("doc_id", "lang", "text"), vocabularies, rules.script_limits
    ).drop("text")
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    metrics = materialize(
        metrics.withColumn(
            "base_failed", (F.col("n_words") < rules.min_words) | too_repetitive
        )
    )

    bands = {
        f"{name}.{metric}": getattr(rules, metric)
        for name in vocabularies
        for metric in _METRICS
    }
    metric_cols = [F.col(f"fertility.{name}") for name in bands]
    rejections = [
        F.when(
            F.col("off_limits")[index] | band.rejects(value, F.col("quartiles")[index]),
            name,
        )
        for index, ((name, band), value) in enumerate(zip(bands.items(), metric_cols))
    ]
    reasons = F.when(F.col("base_failed"), F.lit(["base"])).otherwise(
        F.array_compact(F.array(*rejections))
    )
    evaluated = _with_quartiles(metrics, metric_cols, rules.min_peers).withColumn(
        "reasons", reasons
    )
    is_kept = (F.size("reasons") == 0).alias("kept")
    return evaluated.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        is_kept,
        "reasons",
        "script",
        "fertility",
    )


def drop_low_quality(
    docs: DataFrame,
    vocabularies: Mapping[str, Vocabulary],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns unchanged.

    Rows are matched to results by language and text, so null or duplicate ids are safe.
    """
    join_key = content_hash(F.to_json(F.struct("lang", F.sha2("text", 256))))

    def find_rejected_keys() -> DataFrame:
        results = evaluate_quality(
            docs.select(join_key.alias("doc_id"), "lang", "text"), vocabularies, rules
        )
        return results.filter(~F.col("kept")).select("doc_id")

    return bloom_anti_join(
        docs, join_key, materialize_result(docs.sparkSession, find_rejected_keys)
    )


def _compute_metrics(
    docs: DataFrame,
    vocabularies: Mapping[str, Vocabulary],
    limits: Mapping[str, ScriptLimits],
) -> DataFrame:
    script_names, script_lookup = script_table()
    limit_tables = [
        limits.get(name, ScriptLimits()).table(script_names) for name in vocabularies
    ]

    def measure_text(
        text: str,
        counts: tuple[int, ...],
        fingerprints: list[int],
        *encodings: np.ndarray,
    ) -> tuple:
        letter_counts = np.bincount(
            lookup_code_points(script_lookup, text), minlength=1
        )
        letter_counts[0] = 0
        fertilities = tuple(
            fertility(ids, len(text), vocab)
            for ids, vocab in zip(encodings, vocabularies.values())
        )
        violations = []
        for (chars_per_token, fallback_share, entropy), table in zip(
            fertilities, limit_tables
        ):
            min_chars, max_fallback, min_entropy = compute_weighted_limits(
                table, letter_counts
            )
            violations += [
                chars_per_token < min_chars,
                fallback_share > max_fallback,
                entropy < min_entropy,
            ]
        return (
            *counts,
            script_names[letter_counts.argmax()],
            fertilities,
            violations,
            fingerprints,
        )

    def measure_batch(texts: pa.Array) -> list[tuple]:
        words = WordBatch(texts)
        encodings = [
            vocab.encode(words.running_texts) for vocab in vocabularies.values()
        ]
        return list(
            map(
                measure_text,
                words.running_texts.to_pylist(),
                words.statistics(),
                words.fingerprints(),
                *encodings,
            )
        )

    metric_fields = ", ".join(f"{metric}: double" for metric in _METRICS)
    vocab_fields = ", ".join(
        f"{name}: struct<{metric_fields}>" for name in vocabularies
    )
    schema = ", ".join(
        [
            *(f"{name} long" for name in COUNT_COLUMNS),
            "script string",
            f"fertility struct<{vocab_fields}>",
        ]
    )
    schema += ", off_limits array<boolean>, fingerprints array<long>"
    return with_computed(
        docs, text_or_empty("text").cast("binary"), schema, measure_batch
    )


def _select_reference_texts(
    metrics: DataFrame, metric_cols: Sequence[Column]
) -> DataFrame:
    """Return the rounded metrics of the texts used to calibrate the bands, deduplicated on each fingerprint."""
    eligible = metrics.filter(
        ~F.col("base_failed") & ~F.array_contains("off_limits", True)
    )
    peer = F.struct(
        "fingerprints",
        F.array(*(F.round(value, 3) for value in metric_cols)).alias("values"),
    )
    peers = eligible.select("script", "lang", peer.alias("peer"))
    # Partial aggregation reduces each group to one row per task before the shuffle, so large groups cause no skew.
    for index in range(NUM_FINGERPRINTS):
        by_fingerprint = peers.groupBy(
            "script", "lang", F.col("peer.fingerprints")[index].alias("fingerprint")
        )
        peers = by_fingerprint.agg(F.min("peer").alias("peer"))
    return peers.select("script", "lang", "peer.values")


def _with_quartiles(
    metrics: DataFrame, columns: Sequence[Column], min_peers: int
) -> DataFrame:
    """Add the ``quartiles`` of each metric within the text's peer group, or null if the group is too small."""
    # Rounded values have low cardinality, so per-task histograms stay small however many texts a language has.
    quartiles = F.array(
        *(
            F.percentile(F.col("values")[index], [0.25, 0.5, 0.75])
            for index in range(len(columns))
        )
    )
    peers = _select_reference_texts(metrics, columns).groupingSets(
        [["script", "lang"], ["script"]], "script", "lang"
    )
    groups = peers.agg(
        F.grouping("lang").alias("pooled"),
        F.count("*").alias("peers"),
        quartiles.alias("quartiles"),
    )
    groups = materialize(groups.filter(F.col("peers") >= min_peers))

    for name, pooled, keys in (
        ("by_language", 0, ["script", "lang"]),
        ("by_script", 1, ["script"]),
    ):
        stats = (
            groups.filter(F.col("pooled") == pooled)
            .select(F.struct(*keys), "quartiles")
            .toDF("group", name)
        )
        join_condition = reduce(
            operator.and_, (F.col(key).eqNullSafe(F.col("group")[key]) for key in keys)
        )
        metrics = metrics.join(stats, join_condition, "left").drop("group")
    return metrics.withColumn("quartiles", F.coalesce("by_language", "by_script"))
