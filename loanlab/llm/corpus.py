"""Text corpus table schemas and column expressions shared across operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Words are delimited by ASCII whitespace, matching Python's ``bytes.split()``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<table_name>.parquet``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def content_hash(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text. Texts with the same digest are assumed to be identical."""
    return F.unhex(F.sha2(text, 256))


def bounded_sample(
    df: DataFrame, key: Column, max_rows: int, total_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` out of ``total_rows`` by hashing ``key``, so results are reproducible on any cluster.

    A hash threshold prefilters the input to about twice ``max_rows`` to keep the final sort small.
    """
    uniform_hash = F.shiftrightunsigned(F.xxhash64(key), 11) / 2.0**53
    return (
        df.filter(uniform_hash * total_rows < 2 * max_rows)
        .orderBy(uniform_hash)
        .limit(max_rows)
    )
