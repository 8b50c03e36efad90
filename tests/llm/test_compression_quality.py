import pytest
from pyspark.sql import functions as F

from loanlab.frames import create_small_dataframe
from loanlab.llm import queries
from loanlab.llm.compression_quality import CompressionClassifier
from loanlab.llm.corpus import read_corpus
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import final_plan, roc_area


def make_text(seed, quality, num_words=150):
    """Generate clean text, or a deliberately corrupted version of it for the low-quality class."""
    return (
        generate_text(seed, num_words)
        if quality
        else generate_text(seed, num_words).upper().replace(" ", "!! ")
    )


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def training(spark):
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(240)]
    texts = [(doc_id, make_text(doc_id, quality)) for doc_id, quality in labels]
    edge_case_texts = [
        (None, "no id"),
        (900, None),
        (901, ""),
        (902, "both"),
        (903, "unknown"),
        texts[0],
    ]
    edge_case_labels = [
        (None, 1),
        (900, 1),
        (901, 0),
        (902, 0),
        (902, 1),
        (903, None),
        (903, 7),
        labels[0],
    ]
    return with_conflicting_columns(
        documents(spark, texts + edge_case_texts), "label", "quality"
    ), make_labels_df(spark, labels + edge_case_labels)


@pytest.fixture(scope="module")
def model(training):
    return CompressionClassifier.fit(*training, max_per_class=60)


def test_classifies_unseen_texts_of_any_length(spark, model):
    texts = [
        make_text(1000 + num_words, quality, num_words)
        for num_words in (40, 400, 200_000)
        for quality in (0, 1)
    ]
    scores = [
        row.score
        for row in model.score(documents(spark, list(enumerate(texts)))).collect()
    ]
    assert max(scores[::2]) < 0.3 and min(scores[1::2]) > 0.7


def test_end_of_long_text_affects_score(spark, model):
    (row,) = model.score(
        documents(spark, [(1, make_text(1, 1, 2_000) + make_text(2, 0, 40_000))])
    ).collect()
    assert row.score < 0.3


def test_scores_edge_case_rows_by_text_only_without_shuffle(spark, model):
    docs = documents(
        spark, [(1, None), (None, ""), (2, "same", "aa", "x"), (2, "same", "bb", "y")]
    )
    scored = model.score(with_conflicting_columns(docs, "score", "margin"))
    null_row, empty_row, duplicate_a, duplicate_b = scored.collect()
    assert (
        null_row.margin == 0
        and 0 < null_row.score == empty_row.score < 1
        and duplicate_a.score == duplicate_b.score
    )
    assert "Exchange" not in final_plan(scored)


def test_fit_is_independent_of_partitioning(training, model):
    assert (
        CompressionClassifier.fit(
            *(df.repartition(5) for df in training), max_per_class=60
        )
        == model
    )


@pytest.mark.parametrize("marks, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_is_constant_when_a_class_is_missing(spark, marks, score):
    docs = documents(spark, [(1, "one text"), (2, "another")])
    model = CompressionClassifier.fit(docs, make_labels_df(spark, marks))
    assert [row.score for row in model.score(docs).collect()] == pytest.approx(
        [score] * 2
    )
    assert model.score(documents(spark, [])).collect() == []


def test_predicts_held_out_labels_in_sample_corpus(spark, small_data):
    scored = queries.quality_scores(spark, small_data).filter(F.col("held_out"))
    rows = scored.join(read_corpus(spark, small_data, "labels"), "doc_id").collect()
    assert roc_area([row.quality for row in rows], [row.score for row in rows]) > 0.95
    assert sum(row.predicted == row.quality for row in rows) > 0.9 * len(rows)
