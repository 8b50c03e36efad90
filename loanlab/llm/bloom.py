"""Bloom filters implemented with built-in aggregates, used to avoid shuffling most rows of a large table.

Each key hashes to one 64-bit word and sets one bit in each of its four 16-bit lanes. A filter is stored as a DataFrame
with one page of words per row. Its size is capped at ``max_words`` regardless of the input, so it is safe to broadcast.
An undersized filter only passes more false positives to the downstream exact check.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlab.sources.scratch import materialize

# 64 MB, which gives a false positive rate of about 3% at 60 million keys.
MAX_WORDS = 1 << 23

_LANES = 4
_KEYS_PER_WORD = 2
_WORDS_PER_PAGE = 128


def _required_word_count(df: DataFrame) -> int:
    return df.count() // _KEYS_PER_WORD + 1


def _word_index(key: Column, num_words: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 4 * _LANES) % num_words


def _bit_mask(key: Column) -> Column:
    positions = [
        F.shiftrightunsigned(F.xxhash64(key), 4 * lane).bitwiseAND(15) + 16 * lane
        for lane in range(_LANES)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
        for position in positions
    ]
    return reduce(operator.add, bits)


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of keys. Lookups can return false positives but never false negatives."""

    pages: DataFrame
    words: int

    @classmethod
    def of(
        cls, df: DataFrame, key: Column, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """Build a filter from all keys in ``df``."""
        num_words = min(_required_word_count(df), max_words)
        return cls._folded(
            df.select(
                _word_index(key, num_words).alias("word"), _bit_mask(key).alias("bits")
            ),
            num_words,
        )

    @classmethod
    def of_repeated(
        cls, df: DataFrame, key: Column, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """Build a filter of the duplicate keys in ``df`` without shuffling the keys themselves.

        A duplicate key sets each of its bits at least twice. Tasks pre-aggregate three values per word: the OR, XOR and
        count of the masks. A bit present in the OR but not in the XOR was set an even number of times. If the count
        shows that any bit was set more than twice, all set bits in that word are treated as duplicates.
        """
        required_words = _required_word_count(df)
        num_words = min(required_words, max_words)
        num_counting_words = -(-required_words // num_words) * num_words
        stats_df = df.groupBy(_word_index(key, num_counting_words).alias("word")).agg(
            F.bit_or(_bit_mask(key)).alias("seen"),
            F.bit_xor(_bit_mask(key)).alias("odd"),
            F.count("*").alias("keys"),
        )
        even_bits = F.col("seen").bitwiseXOR(F.col("odd"))
        at_most_twice = F.col("keys") * _LANES == F.bit_count("seen") + F.bit_count(
            even_bits
        )
        duplicates_df = stats_df.select(
            "word",
            F.when(at_most_twice, even_bits).otherwise(F.col("seen")).alias("bits"),
        )
        return cls._folded(
            duplicates_df.filter(F.bit_count("bits") >= _LANES), num_words
        )

    @classmethod
    def _folded(cls, masks_df: DataFrame, num_words: int) -> "BloomFilter":
        words_df = masks_df.groupBy((F.col("word") % num_words).alias("word")).agg(
            F.bit_or("bits").alias("bits")
        )
        word_map = F.map_from_entries(
            F.collect_list(F.struct(F.col("word") % _WORDS_PER_PAGE, "bits"))
        )
        pages_df = words_df.groupBy(
            F.floor(F.col("word") / _WORDS_PER_PAGE).alias("page")
        ).agg(word_map.alias("known"))
        offsets = F.sequence(F.lit(0), F.lit(_WORDS_PER_PAGE - 1))
        dense_words = F.transform(
            offsets, lambda offset: F.coalesce(F.col("known")[offset], F.lit(0))
        )
        return cls(
            materialize(pages_df.select("page", dense_words.alias("bits"))), num_words
        )

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle.

        ``key`` must have the same data type as the keys used to build the filter.
        """
        hashed_df = df.select(
            F.struct("*"), _word_index(key, self.words), _bit_mask(key)
        ).toDF("row", "word", "mask")
        joined_df = hashed_df.join(
            F.broadcast(self.pages),
            F.floor(F.col("word") / _WORDS_PER_PAGE) == F.col("page"),
            "left",
        )
        is_match = (
            F.col("bits")[F.col("word") % _WORDS_PER_PAGE]
            .bitwiseAND(F.col("mask"))
            .eqNullSafe(F.col("mask"))
        )
        return joined_df.filter(is_match).select("row.*"), joined_df.filter(
            ~is_match
        ).select("row.*")


def bloom_anti_join(df: DataFrame, key: Column, exclude_df: DataFrame) -> DataFrame:
    """Anti-join ``df`` against the single-column ``exclude_df``, shuffling only rows that match the Bloom filter."""
    exclude_df = exclude_df.toDF("key")
    candidates_df, unmatched_df = BloomFilter.of(exclude_df, F.col("key")).split(
        df, key
    )
    false_positives_df = candidates_df.select(
        F.struct("*").alias("row"), key.alias("key")
    ).join(exclude_df, "key", "anti")
    return unmatched_df.union(false_positives_df.select("row.*"))
