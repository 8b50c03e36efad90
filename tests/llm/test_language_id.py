import pytest

from loanlab.llm import queries
from loanlab.llm.corpus import read_corpus
from loanlab.llm.language_id import LanguageModel
from tests.llm.support import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(doc_id, 200, lang), lang)
        for lang in SYLLABLES
        for doc_id in range(10)
    ]
    edge_case_rows = [
        (None, None, "dd"),
        (1, "", "ee"),
        (2, "1 + 1", "ff"),
        (3, "no language", None),
        rows[0],
    ]
    return LanguageModel.fit(
        with_conflicting_columns(
            documents(spark, rows + edge_case_rows), "name", "values"
        )
    )


def identify(spark, model, *texts):
    docs = documents(spark, [(None, text) for text in texts])
    return model.identify(
        with_conflicting_columns(docs, "score", "lang_pred")
    ).collect()


def test_detects_single_language_in_monolingual_text(spark, model):
    for row, lang in zip(
        identify(
            spark, model, *(generate_text(99, 80, lang).upper() for lang in SYLLABLES)
        ),
        SYLLABLES,
    ):
        assert (row.lang_pred, list(map(tuple, row.languages))) == (lang, [(lang, 1.0)])
        assert row.score > 0.99


def test_estimates_mixed_language_proportions_from_full_text(spark, model):
    parts = {
        "aa": generate_text(98, 20_000, "aa"),
        "cc": generate_text(98, 3_000, "cc"),
        "bb": generate_text(98, 40_000, "bb"),
    }
    (row,) = identify(spark, model, text := " ".join(parts.values()))
    assert [part.lang for part in row.languages] == ["bb", "aa", "cc"]
    assert dict(row.languages) == pytest.approx(
        {lang: len(part) / len(text) for lang, part in parts.items()}, abs=0.01
    )
    assert (row.lang_pred, row.score) == (
        "bb",
        pytest.approx(row.languages[0].proportion),
    )


def test_single_foreign_word_does_not_add_a_language(spark, model):
    (row,) = identify(
        spark,
        model,
        f"{generate_text(97, 100)} катонирастовделимоще {generate_text(96, 100)}",
    )
    assert [part.lang for part in row.languages] == ["aa"]


def test_only_texts_without_letters_are_undetermined(spark, model):
    *non_alphabetic, unseen_script, single_letter = identify(
        spark, model, None, "", " 12 + 3 ́", "中文", "x"
    )
    assert [(row.lang_pred, row.score, row.languages) for row in non_alphabetic] == [
        ("und", 0.0, [])
    ] * 3
    assert model.languages == tuple(SYLLABLES)
    assert all(
        row.lang_pred in SYLLABLES and 0 < row.score <= 1
        for row in (unseen_script, single_letter)
    )


def test_breaks_ties_by_language_name(spark):
    tied_model = LanguageModel.fit(
        documents(spark, [(1, "same words", "zz"), (2, "same words", "yy")])
    )
    (row,) = identify(spark, tied_model, "words")
    assert (row.lang_pred, row.score) == ("yy", pytest.approx(0.5))


def test_fit_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="3 values"):
        LanguageModel.fit(
            documents(spark, [(1, "text", lang) for lang in "abc"]), max_languages=2
        )


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_model = LanguageModel.fit(documents(spark, []))
    assert identify(spark, empty_model, "text")[0].lang_pred == "und"
    assert identify(spark, empty_model) == []


def test_predicts_held_out_languages_in_sample_corpus(spark, small_data):
    held_out = queries.languages(spark, small_data).filter("held_out")
    rows = held_out.join(read_corpus(spark, small_data), "doc_id").collect()
    assert sum(row.lang_pred == row.lang for row in rows) > 0.97 * len(rows)
