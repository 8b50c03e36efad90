import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from xxhash import xxh3_64_intdigest

from loanlab.llm import quality_rules, queries
from loanlab.llm.corpus import read_corpus
from loanlab.llm.fertility import fertility
from loanlab.llm.pieces import read_tokenizer_file
from loanlab.llm.quality_rules import (
    drop_low_quality,
    evaluate_quality,
    load_public_vocabularies,
)
from tests.llm.support import (
    documents,
    sorted_tuples,
    generate_text,
    with_conflicting_columns,
)

VOCABULARIES = load_public_vocabularies()
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_quality_metrics(text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 100 * repeated_words > 50 * len(words)
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_words,
        base_failed,
    )


def test_word_counts_match_reference_implementation(spark):
    rng = random.Random(2)
    fragments = [
        "a",
        "b",
        "é#",
        "<\U0001f600>",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\x1c",
        " ",
        "\x85",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(200)]
    repeated_passage = generate_text(1, 25)
    texts += [
        None,
        "",
        "a a a",
        "a a a a",
        generate_text(2, 49),
        generate_text(2, 50),
        f"{repeated_passage} {generate_text(3, 50)} {repeated_passage}",
        generate_text(4, 200_000),
    ]
    rows = [*enumerate(texts), (None, texts[0]), (1, texts[1])]
    results = evaluate_quality(
        with_conflicting_columns(documents(spark, rows), "kept", "script", "group"),
        VOCABULARIES,
    ).collect()
    assert sorted_tuples(row[:7] for row in results) == sorted_tuples(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )
    assert not any(row.kept for row in results if row.base_failed)


def test_fertility_uses_public_vocabulary(spark):
    text = "Plain words, \U00010000 and\n\n  more words"
    ids = sentencepiece.SentencePieceProcessor(
        model_proto=read_tokenizer_file("piece_bpe_32k.model")
    ).encode(normalized_text := " ".join(text.split()))
    (row,) = evaluate_quality(documents(spark, [(1, text)]), VOCABULARIES).collect()
    assert row.fertility.pieces[:2] == pytest.approx(
        (len(normalized_text) / len(ids), 4 / len(ids))
    )
    assert row.script == "LATIN"


@pytest.mark.parametrize(
    "ids, entropy", [([5] * 300, 0), (range(300, 600), 1), ([5, 5, 6, 6], 0.5)]
)
def test_token_entropy_is_normalized(ids, entropy):
    assert fertility(np.array(ids), 1, VOCABULARIES["pieces"])[2] == pytest.approx(
        entropy
    )


@pytest.mark.parametrize("length", [2, 127, 128, 129, 256, 1_000])
def test_token_entropy_matches_per_window_reference(length):
    ids = np.random.default_rng(length).integers(5, 9, length)
    windows = [ids[start : start + 128].tolist() for start in range(0, length, 128)]
    repetition = sum(
        n * np.log(n) for window in windows for n in Counter(window).values()
    )
    max_repetition = sum(len(window) * np.log(len(window)) for window in windows)
    assert fertility(ids, 1, VOCABULARIES["pieces"])[2] == pytest.approx(
        1 - repetition / max_repetition
    )


@pytest.fixture
def measure_batch(spark, monkeypatch):
    """Return the function a Spark task uses to compute metrics for each batch of texts."""
    monkeypatch.setattr(
        quality_rules, "with_computed", lambda df, values, fields, compute: compute
    )
    compute = quality_rules._compute_metrics(documents(spark, []), VOCABULARIES, {})
    return lambda texts: compute(pa.array(texts, pa.binary()))


def test_hashes_each_distinct_word_once_per_batch(measure_batch, monkeypatch):
    hashed_words = []
    texts = [generate_text(n % 3, 300) for n in range(12)]
    monkeypatch.setattr(
        "loanlab.llm.fertility.xxh3_64_intdigest",
        lambda word: hashed_words.append(word) or xxh3_64_intdigest(word),
    )
    assert len(measure_batch(texts)) == len(texts)
    assert sorted(hashed_words) == sorted(
        {word for text in texts for word in text.encode().split()}
    )


def test_metrics_are_independent_of_batching(measure_batch, monkeypatch):
    texts = [
        "",
        "a b",
        "c a b c",
        " \n",
        "a b c",
        "a b c\ta b c ",
        generate_text(1, 200),
        f"{generate_text(1, 90)}\n" * 2,
        "\xa0",
        "",
    ]
    unbatched_metrics = [measure_batch([text])[0] for text in texts]
    assert measure_batch(texts) == unbatched_metrics
    monkeypatch.setattr("loanlab.llm.fertility._MAX_PACKED_WORDS", 2)
    assert measure_batch(texts) == unbatched_metrics


def test_thresholds_are_computed_per_language_and_script(spark):
    clean_rows = [
        (None, generate_text(n, 60 + 9 * n, lang), lang)
        for lang in ("aa", "cc")
        for n in range(40)
    ]
    clean_rows += [
        (1, generate_text(50, 200, "cc"), None),
        (2, generate_text(51, 200, "aa"), "rare"),
        clean_rows[0],
    ]
    # Deliberately corrupted texts, keyed by the metric each should fail.
    corrupted_texts = {
        "chars_per_token": " ".join(
            "|".join(word) for word in generate_text(60, 200).split()
        ),
        "fallback_share": generate_text(61, 200).replace("e", "\U00010100"),
        "token_entropy": generate_text(62, 200).replace(" ", " the,the,the,the "),
    }
    rows = (
        clean_rows
        + [(None, text, "aa", metric) for metric, text in corrupted_texts.items()]
        + [(3, None, None)]
    )
    docs_df = with_conflicting_columns(documents(spark, rows), "kept")
    filtered_df = drop_low_quality(docs_df, VOCABULARIES)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted_tuples(row[:3] for row in filtered_df.collect()) == sorted_tuples(
        clean_rows
    )

    results = (
        evaluate_quality(docs_df.withColumn("doc_id", docs_df.source), VOCABULARIES)
        .dropna(subset="doc_id")
        .collect()
    )
    assert len(results) == 3 and all(
        f"pieces.{row.doc_id}" in row.reasons for row in results
    )


def kept_ids(spark, rows):
    results = evaluate_quality(documents(spark, rows), VOCABULARIES).collect()
    assert len(results) == len(rows)
    return sorted(row.doc_id for row in results if row.kept)


def symbol_heavy_text(seed):
    """Return the words of a synthetic low-quality text, each with symbols appended."""
    rng = random.Random(seed)
    return [word + 3 * rng.choice("#*$%&") for word in generate_text(seed, 200).split()]


@pytest.mark.parametrize("copies, edits", [(20, 0), (400, 0), (20, 2), (400, 2)])
def test_duplicates_and_near_duplicates_do_not_skew_thresholds(spark, copies, edits):
    rows = [(n, generate_text(n, 60 + 9 * n), "aa") for n in range(39)] + [
        (100, " ".join(symbol_heavy_text(100)), "aa")
    ]
    for doc_id in range(1_000, 1_000 + copies):
        words = symbol_heavy_text(101)
        for position in random.Random(doc_id).sample(range(len(words)), edits):
            words[position] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words), "aa"))
    assert kept_ids(spark, rows) == list(range(39))


def test_keeps_all_duplicates_of_clean_text(spark):
    rows = [(n, generate_text(min(n, 40), 200), "aa") for n in range(200)]
    assert kept_ids(spark, rows) == list(range(200))


def test_drops_texts_outside_script_limits_even_when_in_majority(spark):
    # These texts are deliberately corrupted.
    corrupted_rows = [
        (n, generate_text(n, 200).replace("e", "\U00010100"), "aa")
        for n in range(100, 300)
    ]
    assert kept_ids(
        spark, [(n, generate_text(n, 200), "aa") for n in range(40)] + corrupted_rows
    ) == list(range(40))


def random_words(seed, alphabet):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(200)
    )


@pytest.mark.parametrize("texts", [1, 29, 30, 60])
@pytest.mark.parametrize("alphabet", ["#*$%&|<>", "0123456789"])
def test_drops_non_alphabetic_texts_regardless_of_count(spark, alphabet, texts):
    assert kept_ids(spark, [(n, random_words(n, alphabet)) for n in range(texts)]) == []


@pytest.mark.parametrize("texts", [1, 40])
def test_per_script_fallback_limit_rejects_only_corrupted_texts(spark, texts):
    # The words are synthetic; texts with negative IDs are deliberately corrupted.
    alphabets = [
        "αεικλνοστ",
        "ابتدرسلمن",
        "אבדהולמרת",
        "कतदनपमरलस",
        "აბდეილმრს",
        "ሀለመረሰበተነከ",
    ]
    clean_texts = [
        random_words(n, alphabet) for alphabet in alphabets for n in range(texts)
    ]
    corrupted_texts = [
        text.replace(" ", "\U00010100\U00010101" * 20 + " ")
        for text in clean_texts[-texts:]
    ]
    corrupted_texts += [
        text.replace(" ", "\U00010100\U00010101\U00010102 ")
        for text in clean_texts[:-texts]
    ]
    rows = [
        *enumerate(clean_texts),
        *((-n, text) for n, text in enumerate(corrupted_texts, 1)),
    ]
    for row in evaluate_quality(documents(spark, rows), VOCABULARIES).collect():
        assert row.kept if row.doc_id >= 0 else "pieces.fallback_share" in row.reasons


def test_mixed_script_text_is_exempt_from_single_script_limits(spark):
    assert kept_ids(
        spark, [(1, f"{generate_text(1, 200)} {random_words(1, 'აბდეილმრს')}")]
    ) == [1]


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(documents(spark, []), VOCABULARIES).collect() == []


def test_keeps_clean_and_drops_most_low_quality_documents_in_sample_corpus(
    spark, small_data
):
    results_df = queries.quality_verdicts(spark, small_data).filter("NOT base_failed")
    confusion_matrix = Counter(
        results_df.join(read_corpus(spark, small_data, "labels"), "doc_id")
        .select("quality", "kept")
        .collect()
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.2 * confusion_matrix[0, False]
