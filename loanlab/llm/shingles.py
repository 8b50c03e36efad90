"""Word shingle sets, with the signatures, filters and verification needed for a Jaccard similarity join.

Text is split into words on ASCII whitespace, with only A to Z lowercased. Its set holds the distinct sequences of
``width`` words; a shorter text is one shingle, and a text without words has none. Shingles are stored as 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlab.llm.batches import (
    iter_values,
    as_batch_function,
    sum_arrays,
    with_computed,
)
from loanlab.llm.corpus import text_or_empty


@dataclass(frozen=True)
class Similarity:
    """Matches two texts if the exact Jaccard similarity of their shingle sets is at least ``threshold``.

    ``counters`` is the size of the shingle frequency table. A larger table improves pruning but never changes results.
    """

    width: int = 5
    threshold: float = 0.8
    counters: int = 1 << 22

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "the width must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def shingle_set(self, text: bytes) -> np.ndarray:
        """Return the distinct shingle hashes in ascending order."""
        words = text.lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        width = min(self.width, len(words))
        shingles = hashes[: len(words) - width + 1]
        for offset in range(1, width):
            shingles = (shingles ^ shingles >> 29) * np.uint64(
                0x9E3779B97F4A7C15
            ) + hashes[offset:][: len(shingles)]
        shingles.sort()
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    def profiles(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with its shingle set's ``size``, ``digest``, ``parities`` and ``prefix``.

        All sets share one global order, rarest shingle first. The prefix is just long enough to contain the first two
        shingles shared with any matching set. A sentinel after the last shingle acts as the second when one shared
        shingle is enough to match. Frequencies are counted over all texts.
        """
        content = text_or_empty("text").cast("binary")
        n_counters = self.counters
        ratio = self.ratio

        def count_shingles(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
            counts = np.zeros(n_counters, np.uint32)
            for text in iter_values(batches):
                counts[self.shingle_set(text) % n_counters] += 1
            return {"all": counts} if counts.any() else {}

        freqs = sum_arrays(docs.select(content), count_shingles, n_counters).get(
            "all", np.zeros(n_counters, np.uint8)
        )
        freqs = freqs.astype(np.min_scalar_type(freqs.max()))

        def build_profile(text: bytes) -> tuple[int, bytes, np.ndarray, np.ndarray]:
            shingles = self.shingle_set(text)
            ordered = shingles[
                np.argsort(freqs[shingles % n_counters], kind="stable")
            ].view(np.int64)
            prefix_length = len(shingles) - math.ceil(ratio * len(shingles)) + 2
            prefix = np.append(ordered[:prefix_length], 0)[:prefix_length]
            return (
                len(shingles),
                xxhash.xxh3_128_digest(shingles.tobytes()),
                _parity_bitmap(shingles),
                prefix,
            )

        schema = "size long, digest binary, parities array<long>, prefix array<long>"
        return with_computed(
            docs, content, schema, as_batch_function(build_profile)
        ).drop("text")

    def largest_partner(self, size: Column, position: Column) -> Column:
        """Return the maximum size of a matching set if the shingle at ``position`` is one of the first two shared."""
        numerator, denominator = self.ratio.as_integer_ratio()
        max_overlap = size - F.greatest(position - 1, F.lit(0))
        return (
            F.call_function(
                "div", max_overlap * (denominator + numerator), F.lit(numerator)
            )
            - size
        )

    def plausible(self, pairs: DataFrame, profiles: DataFrame) -> DataFrame:
        """Return the (``doc_id``, ``partner``) candidate pairs that pass the parity bitmap filter.

        Each differing parity bit implies a shingle present in only one of the sets, so there are no false negatives.
        """
        numerator, denominator = self.ratio.as_integer_ratio()
        signatures = profiles.select(
            "doc_id", F.struct("size", "parities").alias("one")
        )
        joined = pairs.join(signatures, "doc_id").join(
            signatures.toDF("partner", "other"), "partner"
        )
        joined = joined.withColumns(
            {"smaller": F.least("one", "other"), "larger": F.greatest("one", "other")}
        )
        short_bitmap = F.col("smaller.parities")
        long_bitmap = F.col("larger.parities")

        def count_diff_bits(word: Column, index: Column) -> Column:
            word_indices = F.sequence(
                index, F.size(long_bitmap) - 1, F.size(short_bitmap)
            )
            return F.bit_count(
                F.aggregate(
                    word_indices, word, lambda acc, i: acc.bitwiseXOR(long_bitmap[i])
                )
            )

        hamming = F.aggregate(
            F.transform(short_bitmap, count_diff_bits),
            F.lit(0).cast("long"),
            lambda acc, n: acc + n,
        )
        total_size = F.col("smaller.size") + F.col("larger.size")
        return joined.filter(
            hamming * (denominator + numerator)
            <= total_size * (denominator - numerator)
        ).select("doc_id", "partner")

    def verified(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the (``doc_id``, ``partner``) pairs whose full ``texts`` match, with their ``jaccard`` similarity."""
        numerator, denominator = self.ratio.as_integer_ratio()

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Pairs with the same partner are adjacent, so one cache entry is enough.
            cached_shingle_set = lru_cache(1)(self.shingle_set)

            def score_pair(text: pa.Scalar, partner_text: pa.Scalar) -> float | None:
                left = self.shingle_set(text.as_py())
                right = cached_shingle_set(partner_text.as_py())
                overlap = len(np.intersect1d(left, right, assume_unique=True))
                union_size = len(left) + len(right) - overlap
                return (
                    overlap / union_size
                    if overlap and denominator * overlap >= numerator * union_size
                    else None
                )

            for batch in batches:
                similarities = pa.array(
                    map(score_pair, batch["text"], batch["partner_text"]), pa.float64()
                )
                yield batch.select(["doc_id", "partner"]).append_column(
                    "jaccard", similarities
                ).drop_null()

        texts = texts.select("doc_id", F.col("text").cast("binary"))
        joined = pairs.join(texts, "doc_id").join(
            texts.toDF("partner", "partner_text"), "partner"
        )
        return joined.mapInArrow(
            verify_pairs,
            pairs.select("doc_id", "partner", F.lit(1.0).alias("jaccard")).schema,
        )


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Pack the parity of each bucket's shingle count into 64-bit words, using two to four buckets per shingle."""
    n_buckets = max(2 << len(shingles).bit_length(), 64)
    return np.packbits(
        np.bincount(shingles.view(np.int64) & (n_buckets - 1), minlength=n_buckets) & 1
    ).view(np.int64)
