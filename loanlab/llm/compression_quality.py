"""Text quality classifier based on Zstandard compression dictionaries.

One dictionary is trained on high-quality text and one on low-quality text. Text similar to the high-quality examples
compresses better with the first. The *margin* is the difference between the two compressed sizes per input byte, and
Platt scaling converts it to a probability. Calibration requires held-out data, so the classifier uses two folds: each
scorer is trained on one fold and calibrated on the other, and their log odds are averaged.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.frames import union_all
from loanlab.llm.batches import with_computed
from loanlab.llm.corpus import bounded_sample, text_or_empty
from loanlab.sources.scratch import materialize, scratch_scope

# A dictionary only helps until the compressor can use back-references into the input. Compressing in short chunks keeps
# margins comparable across text lengths.
_CHUNK_BYTES = 256
_EXCERPT_BYTES = 1024
_DICTIONARY_BYTES = 64 * 1024
_LEVEL = 3
_CLASSES = (0, 1)


@dataclass(frozen=True)
class _Scorer:
    bad_dictionary: bytes
    good_dictionary: bytes
    slope: float = 0.0
    intercept: float = 0.0

    def margins(self, texts: pa.Array) -> list[float]:
        compress_bad, compress_good = (
            zstandard.ZstdCompressor(
                _LEVEL, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
            ).compress
            for dictionary in (self.bad_dictionary, self.good_dictionary)
        )
        return [
            (
                sum(
                    len(compress_bad(chunk)) - len(compress_good(chunk))
                    for chunk in _iter_chunks(text)
                )
                / len(text)
                if text
                else 0.0
            )
            for text in texts.to_pylist()
        ]


@dataclass(frozen=True)
class CompressionClassifier:
    scorers: tuple[_Scorer, ...]

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_per_class: int = 4000
    ) -> "CompressionClassifier":
        """Train on the ``text`` of up to ``max_per_class`` documents per ``quality`` label, joined on ``doc_id``.

        Dictionaries are trained on one excerpt per sampled text. Calibration uses the full texts, weighted by the class
        counts before sampling. Null ids, empty texts, labels other than 0 or 1 and ids with conflicting labels are
        ignored, and duplicate rows count once. If either class has no examples, all texts get the same score.
        """
        valid_labels = labels.filter(
            F.col("doc_id").isNotNull() & F.col("quality").isin(*_CLASSES)
        )
        doc_labels = valid_labels.groupBy("doc_id").agg(
            F.min("quality").alias("label"), F.max("quality").alias("highest")
        )
        with scratch_scope():
            doc_labels = materialize(
                doc_labels.filter(F.col("label") == F.col("highest")).drop("highest")
            )
            class_counts = dict.fromkeys(_CLASSES, 0) | dict(
                doc_labels.groupBy("label").count().collect()
            )
            examples = materialize(
                _sample_texts(docs, doc_labels, class_counts, max_per_class)
            )
            # Split by text hash so that duplicates cannot leak between the training and calibration folds.
            folds = [
                examples.filter(F.pmod(F.xxhash64("text"), F.lit(2)) == fold)
                for fold in (0, 1)
            ]
            return cls(
                (
                    _fit_scorer(*folds, class_counts),
                    _fit_scorer(*reversed(folds), class_counts),
                )
            )

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``margin`` and ``score`` (the probability of high quality), computed on the full text without a shuffle.

        Null or empty texts have margin 0. The score depends only on the text. Existing ``margin`` and ``score``
        columns are overwritten, and empty input produces empty output.
        """
        scorers = self.scorers

        def score_batch(texts: pa.Array) -> pa.StructArray:
            margins = [np.array(scorer.margins(texts)) for scorer in scorers]
            log_odds = np.mean(
                [
                    margin * scorer.slope + scorer.intercept
                    for margin, scorer in zip(margins, scorers)
                ],
                axis=0,
            )
            return pa.StructArray.from_arrays(
                [np.mean(margins, axis=0), _sigmoid(log_odds)], ["margin", "score"]
            )

        return with_computed(
            docs,
            text_or_empty(text_col).cast("binary"),
            "margin double, score double",
            score_batch,
        )


def _sample_texts(
    docs: DataFrame, labels: DataFrame, class_counts: dict[int, int], max_per_class: int
) -> DataFrame:
    sampled_labels = union_all(
        bounded_sample(
            labels.filter(F.col("label") == label),
            F.col("doc_id"),
            max_per_class,
            class_count,
        )
        for label, class_count in class_counts.items()
    )
    # Broadcast the sample (at most ``max_per_class`` ids per class) to avoid shuffling the corpus.
    texts = (
        docs.select("doc_id", "text")
        .filter(F.col("text") != "")
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    return texts.groupBy("doc_id", "label").agg(
        F.min("text").cast("binary").alias("text")
    )


def _fit_scorer(
    train_df: DataFrame, calibration_df: DataFrame, class_counts: dict[int, int]
) -> _Scorer:
    # Take the excerpt at a pseudo-random offset, since the start of a document is mostly boilerplate.
    offset = F.pmod(
        F.xxhash64("text"), F.greatest(F.length("text") - _EXCERPT_BYTES + 1, F.lit(1))
    ).cast("int")
    excerpts = train_df.select(
        "label", F.substring("text", offset + 1, _EXCERPT_BYTES)
    ).collect()
    scorer = _Scorer(
        *(
            _train_dictionary(
                [excerpt for row_label, excerpt in excerpts if row_label == label]
            )
            for label in _CLASSES
        )
    )

    margins_df = with_computed(
        calibration_df,
        F.col("text"),
        "margin double",
        lambda texts: list(zip(scorer.margins(texts))),
    )
    margins = margins_df.select("label", "margin").collect()
    margins_by_class = [
        sorted(margin for row_label, margin in margins if row_label == label)
        for label in _CLASSES
    ]
    slope, intercept = _fit_platt_scaling(
        margins_by_class, [class_counts[label] for label in _CLASSES]
    )
    return replace(scorer, slope=slope, intercept=intercept)


def _iter_chunks(text: bytes) -> Iterator[bytes]:
    num_chunks = max(round(len(text) / _CHUNK_BYTES), 1)
    return (
        text[len(text) * i // num_chunks : len(text) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    )


def _train_dictionary(excerpts: Sequence[bytes]) -> bytes:
    """Train a Zstandard dictionary, falling back to a raw-content dictionary if there is too little data."""
    chunks = sorted(
        {chunk for excerpt in excerpts for chunk in _iter_chunks(excerpt)},
        key=xxhash.xxh3_128_digest,
    )
    if len(chunks) < 8 or sum(map(len, chunks)) < _EXCERPT_BYTES:
        return b"".join(chunks)
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, chunks, k=64, d=6, split_point=1.0, level=_LEVEL
    ).as_bytes()


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_platt_scaling(
    margins_by_class: Sequence[Sequence[float]], class_counts: Sequence[int]
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept using Newton's method with step halving.

    Targets are smoothed away from 0 and 1 to keep the slope finite when the classes are perfectly separable.
    """
    sample_counts = np.array([len(margins) for margins in margins_by_class])
    coefs = np.array([0.0, np.log((class_counts[1] + 1) / (class_counts[0] + 1))])
    if not sample_counts.all():
        return tuple(coefs.tolist())
    features = np.column_stack(
        [np.concatenate(margins_by_class), np.ones(sample_counts.sum())]
    )
    targets = np.repeat(
        [1 / (sample_counts[0] + 2), 1 - 1 / (sample_counts[1] + 2)], sample_counts
    )
    weights = np.repeat(
        np.divide(class_counts, sample_counts * sum(class_counts)), sample_counts
    )

    def log_loss(coefs: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ coefs) - targets * (features @ coefs)
        )

    for _ in range(100):
        probs = _sigmoid(features @ coefs)
        hessian = features.T * (weights * probs * (1 - probs)) @ features
        step = np.linalg.lstsq(hessian, features.T @ (weights * (targets - probs)))[0]
        while log_loss(coefs + step) > log_loss(coefs):
            step /= 2
        coefs += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(coefs.tolist())
