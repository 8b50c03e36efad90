"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenise raw documents.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last preserve
their input columns, including any extra columns. Every stage processes texts without truncation, accepts nulls in any
column, and returns an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanlab.llm.corpus import read_corpus
from loanlab.llm.exact_dedup import drop_exact_duplicates
from loanlab.llm.jaccard_join import drop_near_duplicates
from loanlab.llm.pieces import PieceModel
from loanlab.llm.quality_rules import drop_low_quality, load_public_vocabularies
from loanlab.llm.queries import plan_production_mix, token_digest_columns
from loanlab.llm.shingles import Similarity
from loanlab.llm.tokenizing import encode_texts
from loanlab.sources.scratch import materialize_result


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or tokenisation outliers for their language.

    Rows with the same text and language are kept or dropped together, regardless of id.
    """
    return drop_low_quality(docs, load_public_vocabularies())


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null text is treated as empty, and null ids sort lowest."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    Rows with a null id or no words are always kept. Rows with the same id are kept or dropped together.
    """
    return drop_near_duplicates(docs, Similarity(width=5, threshold=0.8))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to each source's target weight, and interleave the sources evenly.

    Null is treated as a separate source, rows without words are dropped, and duplicate rows are counted individually.
    """
    return plan_production_mix(docs).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and return its id, language, source, ``token_ids``, token count and round-trip digests.

    Null or empty text produces no token ids.
    """
    encoded_df = encode_texts(docs, PieceModel.load(), round_trip=True)
    return encoded_df.select(
        "doc_id", "lang", "source", *token_digest_columns(), "token_ids"
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix_to_weights),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materialising each result as Parquet on shared storage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
