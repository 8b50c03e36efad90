"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over hashed character n-grams. Texts are split into short segments, each
assumed to be monolingual. Expectation-maximisation (EM) then estimates the language proportions, and a language is
added to a document's mixture only if it improves the log likelihood by more than a penalty.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.llm.batches import (
    iter_values,
    as_batch_function,
    sum_arrays,
    with_computed,
)
from loanlab.llm.characters import SPACE, letter_table, lookup_code_points
from loanlab.llm.corpus import text_or_empty

UNDETERMINED = "und"

_LONGEST_NGRAM = 4
_BUCKET_BITS = 18
_SEGMENT_CHARS = 32
# Process long texts in blocks to bound the size of intermediate arrays.
_BLOCK_CHARS = 16_384
# Cap on one segment's log-likelihood ratio against a language, in nats, so a single name or typo cannot add a language.
_MAX_EVIDENCE = 12.0


@dataclass(frozen=True)
class LanguageModel:
    """A character n-gram model. ``log_probabilities`` has shape (buckets, languages) and takes 1 MB per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    letters: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        lang_col: str = "lang",
        text_col: str = "text",
        max_languages: int = 256,
    ) -> "LanguageModel":
        """Fit the model from the n-gram counts of all texts with a non-null language. Rows are not deduplicated.

        The model is sent to every executor, so its size is checked first: exceeding ``max_languages`` raises ``ValueError``.
        """
        if (
            num_languages := docs.select(lang_col).dropna().distinct().count()
        ) > max_languages:
            raise ValueError(
                f"{lang_col} has {num_languages} values; raise max_languages if executors can spare 1 MB for each"
            )
        letters = letter_table()
        num_buckets = 1 << _BUCKET_BITS

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
            counts = defaultdict(lambda: np.zeros(num_buckets, np.int64))
            for batch in batches:
                for text, language in zip(
                    iter_values([batch]), batch.column(1).to_pylist()
                ):
                    for ngrams in _ngram_blocks(text, letters):
                        np.add.at(counts[language], ngrams.ravel(), 1)
            return counts

        counts = sum_arrays(
            docs.select(text_col, F.col(lang_col).cast("string")).dropna(),
            count_ngrams,
            num_buckets,
        )
        languages = tuple(sorted(counts))
        probs = np.array(
            [counts[language] / counts[language].sum() for language in languages],
            np.float32,
        ).reshape(-1, num_buckets)
        # Smooth with the cross-language mean so that unseen n-grams do not favour the language with the least data.
        smoothed = (
            0.99 * probs
            + 0.009 * probs.sum(axis=0) / max(len(languages), 1)
            + 0.001 / num_buckets
        )
        return cls(languages, np.ascontiguousarray(np.log(smoothed).T), letters)

    def identify(
        self, docs: DataFrame, text_col: str = "text", penalty: float = 12.0
    ) -> DataFrame:
        """Add ``lang_pred`` (the dominant language), its ``score``, and ``languages`` sorted by descending proportion.

        The score is the dominant language's proportion times the probability that this portion is correctly labelled.
        Each additional language must improve the log likelihood by ``penalty`` nats on top of the Bayesian information
        criterion (BIC) penalty. Ties are broken by language name. Texts are processed in full, without a shuffle. Texts
        that are null or contain no letters get ``und``, score 0 and no languages, as do all texts if the model has no
        languages. Only ``text_col`` is read, existing output columns are overwritten, and empty input produces empty output.
        """
        schema = "lang_pred string, score double, languages array<struct<lang: string, proportion: double>>"
        return with_computed(
            docs,
            text_or_empty(text_col),
            schema,
            as_batch_function(lambda text: self._identify(text, penalty)),
        )

    def _identify(
        self, text: str, penalty: float
    ) -> tuple[str, float, list[tuple[str, float]]]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, []
        log_likelihoods = self._segment_evidence(text)
        likelihoods = np.exp(log_likelihoods)
        selected, proportions = _select_languages(
            likelihoods, penalty + np.log(len(log_likelihoods)) / 2
        )

        responsibilities = (
            likelihoods[:, selected[0]]
            * proportions[0]
            / (likelihoods[:, selected] @ proportions)
        )
        logits = responsibilities @ log_likelihoods
        confidence = np.exp(logits[selected[0]] - np.logaddexp.reduce(logits))
        mixture = [
            (self.languages[index], float(proportion))
            for index, proportion in zip(selected, proportions)
        ]
        return mixture[0][0], min(float(proportions[0] * confidence), 1.0), mixture

    def _segment_evidence(self, text: str) -> np.ndarray:
        """Return each segment's log likelihood per language, relative to its most likely language and clipped."""
        blocks = []
        for ngrams in _ngram_blocks(text, self.letters):
            char_log_probs = self.log_probabilities.take(ngrams, axis=0).sum(axis=0)
            blocks.append(
                np.add.reduceat(
                    char_log_probs, np.arange(0, len(char_log_probs), _SEGMENT_CHARS)
                )
            )
        # Rescale because each character is counted once per n-gram length.
        log_likelihoods = np.concatenate(blocks, dtype=float) / _LONGEST_NGRAM
        return np.maximum(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True), -_MAX_EVIDENCE
        )


def _ngram_blocks(text: str, letters: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each block's hash buckets for the n-grams ending at each letter or word end, one row per n-gram length."""
    for start in range(0, len(text), _BLOCK_CHARS):
        codes = lookup_code_points(letters, f" {text[start : start + _BLOCK_CHARS]} ")
        codes = codes[1:][(codes[1:] != SPACE) | (codes[:-1] != SPACE)]
        if len(codes):
            padded = np.concatenate(
                [np.full(_LONGEST_NGRAM - 1, SPACE, np.uint32), codes]
            )
            hashes = np.uint32(1)
            ngrams = np.empty((_LONGEST_NGRAM, len(codes)), np.intp)
            for lag in range(_LONGEST_NGRAM):
                hashes = (
                    hashes + padded[_LONGEST_NGRAM - 1 - lag :][: len(codes)]
                ) * np.uint32(0x9E3779B1)
                ngrams[lag] = hashes >> (32 - _BUCKET_BITS)
            yield ngrams


def _fit_proportions(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Estimate the mixture proportion of each language (column) by EM and return them with the log likelihood."""
    num_segments, num_languages = likelihoods.shape
    proportions = np.full(num_languages, 1 / num_languages)
    prev_loglik = -np.inf
    while (
        loglik := np.log(marginals := likelihoods @ proportions).sum()
    ) > prev_loglik + 1e-4 * num_segments:
        proportions = proportions * (1 / marginals @ likelihoods) / num_segments
        prev_loglik = loglik
    return proportions, loglik


def _select_languages(
    likelihoods: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily add languages by their proportion in the full mixture while the log-likelihood gain exceeds ``penalty``."""
    full_proportions, full_loglik = _fit_proportions(likelihoods)
    ranking = np.argsort(-full_proportions, kind="stable")
    proportions = np.ones(1)
    loglik = np.log(likelihoods[:, ranking[0]]).sum()
    while full_loglik > loglik + penalty:
        candidate_proportions, candidate_loglik = _fit_proportions(
            likelihoods[:, ranking[: len(proportions) + 1]]
        )
        if candidate_loglik <= loglik + penalty:
            break
        proportions = candidate_proportions
        loglik = candidate_loglik
    order = np.argsort(-proportions, kind="stable")
    return ranking[order], proportions[order]
