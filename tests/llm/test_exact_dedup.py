import re

import duckdb
import pytest
from pyspark.sql import functions as F

from loanlab.llm import queries
from loanlab.llm.bloom import BloomFilter, bloom_anti_join
from loanlab.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import documents, sorted_tuples, sha256, with_conflicting_columns
from tests.support import assert_same_rows, final_plan

LONG_TEXT = "word " * 400_000
ROWS = [
    (1, "a"),
    (2, "A"),
    (3, "a"),
    (4, "a "),
    (5, None),
    (6, ""),
    (7, LONG_TEXT),
    (8, LONG_TEXT + "."),
    (9, LONG_TEXT),
]
ROWS += [(10, "twice"), (10, "twice"), (None, "twice"), (None, "no id")]


def test_report_matches_reference_sql(spark, small_data):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{small_data}/documents.parquet'"
        )
        expected = connection.sql(queries.EXACT_COPIES_SQL).to_arrow_table()
    assert_same_rows(queries.exact_copies(spark, small_data), expected)


@pytest.mark.parametrize("max_words", [1, 1 << 22])
def test_keeps_max_id_per_text_regardless_of_bloom_filter_size(spark, max_words):
    report = find_exact_duplicates(
        with_conflicting_columns(documents(spark, ROWS), "kept", "address"),
        max_words=max_words,
    )
    expected_groups = [
        (3, 2),
        (2, 1),
        (3, 2),
        (4, 1),
        (6, 2),
        (6, 2),
        (9, 2),
        (8, 1),
        (9, 2),
        *[(10, 3)] * 3,
        (None, 1),
    ]
    expected = [
        (doc_id, keep_id, size, doc_id == keep_id, sha256(text or ""))
        for (doc_id, text), (keep_id, size) in zip(ROWS, expected_groups)
    ]
    assert sorted_tuples(report.collect()) == sorted_tuples(expected)


def test_dedup_keeps_one_unchanged_row_per_text(spark):
    docs = with_conflicting_columns(
        documents(spark, ROWS), "address", "word", "bits"
    ).withColumn("map", F.create_map("row", "key"))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert sorted_tuples(row[:2] for row in deduplicated.collect()) == sorted_tuples(
        ROWS[i] for i in (1, 2, 3, 5, 7, 8, 9, 12)
    )
    assert not re.search("Python|Arrow|Pandas", final_plan(deduplicated))


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(documents(spark, [])).count()
        == drop_exact_duplicates(documents(spark, [])).count()
        == 0
    )


def test_bloom_filter_matches_all_duplicate_keys_with_few_false_positives(spark):
    """One hot key covers a third of the rows; the other duplicate keys occur from two to about thirty times."""
    key = F.when(F.col("id") < 20_000, -1).when(
        F.col("id") < 21_000, F.floor(F.sqrt(F.col("id") % 1000) * 2)
    )
    duplicate_pair = spark.sql("VALUES (0, -2), (0, -2)")
    df = (
        spark.range(60_000)
        .select("id", F.coalesce(key, "id").alias("key"))
        .union(duplicate_pair)
    )
    candidates, unique = BloomFilter.of_repeated(df, F.col("key")).split(
        df, F.col("key")
    )
    assert unique.join(df.groupBy("key").count(), "key").where("count > 1").count() == 0
    assert candidates.where("id >= 21000").count() < 0.1 * 39_000
    assert "Exchange hashpartitioning" not in final_plan(unique)


def test_bloom_anti_join_is_exact(spark):
    df = spark.range(5_000).union(spark.sql("VALUES (NULL)"))
    unmatched = bloom_anti_join(df, F.col("id"), spark.range(0, 5_000, 2))
    assert {row.id for row in unmatched.collect()} == {None, *range(1, 5_000, 2)}
