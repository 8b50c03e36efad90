"""Exact deduplication by two-pass Bloom filtering.

The first pass builds a Bloom filter of potentially duplicated hashes. The second pass probes it: rows that miss are
guaranteed unique and skip the shuffle, and only the remaining candidates are grouped by SHA-256. Duplicates are
aggregated map-side, so arbitrary skew towards a single text is safe.

Texts are compared in full without normalisation, and null is treated as empty. Among duplicates the largest id is kept,
with null ids sorting lowest. Extra columns may have any name, and empty input produces empty output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.llm.bloom import MAX_WORDS, BloomFilter
from loanlab.llm.corpus import content_hash, text_or_empty
from loanlab.operators.joins import lookup_join
from loanlab.sources.scratch import materialize


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Other input columns are ignored. Rows with the same id and text each count towards ``group_size`` and get the same
    ``kept`` flag. ``max_words`` caps the size of the broadcast Bloom filter and does not affect the result.
    """
    text_hash = F.col("address")
    hashed_docs = materialize(
        docs.select(id_col, content_hash(text_or_empty(text_col))).toDF(
            "doc_id", "address"
        )
    )
    candidates, unique_docs = BloomFilter.of_repeated(
        hashed_docs, text_hash, max_words
    ).split(hashed_docs, text_hash)

    groups = candidates.groupBy(text_hash).agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    singletons = unique_docs.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    return singletons.unionByName(lookup_join(candidates, groups, ["address"])).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex(text_hash)).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """Return exactly one row per distinct text, with all columns unchanged.

    Ties on the largest id are broken deterministically by a hash of the row.
    """
    text = text_or_empty(text_col)
    candidates, unique_docs = BloomFilter.of_repeated(docs, text, max_words).split(
        docs, text
    )
    precedence = F.struct(id_col, F.xxhash64(F.to_json(F.struct("*"))))
    ranked = candidates.select(F.struct("*"), content_hash(text), precedence).toDF(
        "row", "address", "precedence"
    )
    return unique_docs.union(
        ranked.groupBy("address")
        .agg(F.max_by("row", "precedence").alias("row"))
        .select("row.*")
    )
