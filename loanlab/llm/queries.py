"""Queries that run each operator with production settings on the full corpus in a data directory.

Each query returns a report with one row per document. Long outputs, such as token ids, appear as SHA-256 digests.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.llm import secret_scan
from loanlab.llm.compression_quality import CompressionClassifier
from loanlab.llm.corpus import read_corpus
from loanlab.llm.exact_dedup import find_exact_duplicates
from loanlab.llm.jaccard_join import near_duplicate_groups
from loanlab.llm.language_id import LanguageModel
from loanlab.llm.mixing import MixPlan, cyclic_weights, mix_sources
from loanlab.llm.pieces import PieceModel
from loanlab.llm.pii import PATTERN_KINDS, PiiModel
from loanlab.llm.quality_rules import evaluate_quality, load_public_vocabularies
from loanlab.llm.shingles import Similarity
from loanlab.llm.spans import format_spans, filter_spans_by_kind
from loanlab.llm.tokenizing import encode_texts

# DuckDB SQL equivalent of :func:`exact_copies`.
EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of a document's id assigns it to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _span_report_columns(
    base_spans: Column, all_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    return [
        *(
            F.size(filter_spans_by_kind(base_spans, kind))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
    ]


def secrets(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report the secrets in each document: counts and a digest for the base rules, and spans for all rules.

    If ``ledger_dir`` is set, texts scanned by an earlier run are not rescanned.
    """
    ledger = secret_scan.BlobLedger(spark, ledger_dir) if ledger_dir else None
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    spans = F.col("secrets")
    scanned = secret_scan.find_secrets(read_corpus(spark, data_dir), ledger=ledger)
    return scanned.select(
        "doc_id",
        *_span_report_columns(filter_spans_by_kind(spans, *kinds), spans, kinds),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: counts and a digest for the exact patterns, and all spans."""
    docs = read_corpus(spark, data_dir)
    scanned = PiiModel.fit_unlabelled(docs).find(docs)
    return scanned.select(
        "doc_id",
        *_span_report_columns(
            F.col("pattern_spans"), F.col("pii_spans"), PATTERN_KINDS
        ),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each document's exact-duplicate group and which member is retained."""
    return find_exact_duplicates(read_corpus(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be labelled good. A quarter of the labels are held out from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(2, 4)
    model = CompressionClassifier.fit(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "margin"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and language proportions. A third are held out from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(1, 3)
    predictions = LanguageModel.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with Jaccard similarity of at least 0.85 on four-word shingles."""
    return near_duplicate_groups(
        read_corpus(spark, data_dir), Similarity(width=4, threshold=0.85)
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's word statistics, tokeniser fertility, and whether it passes the quality rules."""
    return evaluate_quality(
        read_corpus(spark, data_dir), load_public_vocabularies(tokenizer_dir)
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    encoded = encode_texts(
        read_corpus(spark, data_dir), PieceModel.load(tokenizer_dir), round_trip=True
    )
    return encoded.select("doc_id", *token_digest_columns())


def token_digest_columns() -> list[Column]:
    """Return the token count and digest columns that summarise a tokeniser round trip."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def plan_production_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs."""
    return mix_sources(docs, cyclic_weights([3, 1, 2]), volume=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the production mix uses from each document, with its source's size and target."""
    return plan_production_mix(read_corpus(spark, data_dir)).usage()
