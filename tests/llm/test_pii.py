"""Tests for PII detection. All personal data is synthetic."""

import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from loanlab.frames import create_small_dataframe
from loanlab.llm import queries
from loanlab.llm.corpus import text_or_empty
from loanlab.llm.pii import PiiModel, pattern_spans
from loanlab.llm.pii_features import iter_candidate_regions
from loanlab.llm.semi_crf import SemiCrf
from loanlab.llm.spans import SPANS_TYPE
from tests.llm.support import documents, generate_text, sha256, with_conflicting_columns
from tests.support import final_plan, read_source_rows


def digits(text):
    return [int(character) for character in text if character in "0123456789"]


def is_card(text):
    luhn_sum = sum(
        sum(digits(str(digit * (1 + position % 2))))
        for position, digit in enumerate(reversed(digits(text)))
    )
    return 13 <= len(digits(text)) <= 19 and luhn_sum % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def brute_force(text):
    matches = (
        (kind, m)
        for kind, (pattern, _) in PATTERNS.items()
        for m in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if PATTERNS[kind][1](match[0])
    ]


def find_matched_spans(spark, texts):
    spans_df = documents(spark, list(enumerate(texts))).select(
        pattern_spans(text_or_empty("text"))
    )
    return [list(map(tuple, spans)) for (spans,) in spans_df.collect()]


def test_pattern_spans_match_brute_force(spark):
    rng = random.Random(5)
    fragments = [
        "a",
        "_",
        "@",
        "b.c",
        ".",
        ".",
        "1",
        "0255",
        "256",
        "1.2.3",
        " ",
        "-",
        "+",
        "(",
        "4111111111111111",
        "5550100",
    ]
    texts = [
        "".join(rng.choices([*fragments, "\U0001f4de", "١", "\n"], k=30))
        for _ in range(2_000)
    ]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0" * 400 + "1.2.3.4",
        "9" * 400 + ".2.3.4",
    ]
    expected = list(map(brute_force, texts))
    assert (
        min(
            Counter(span[0] for spans in expected for span in spans)[kind]
            for kind in PATTERNS
        )
        > 20
    )
    assert find_matched_spans(spark, texts) == expected


def test_long_runs_do_not_cause_catastrophic_backtracking_or_stack_overflow(spark):
    runs = ["a" * 500_000, "7" * 500_000, "1 " * 200_000, "+1" + "(" * 500_000]
    assert find_matched_spans(spark, [f"{run};x@y.z" for run in runs]) == [
        [("email", len(run) + 1, len(run) + 6)] for run in runs
    ]
    assert find_matched_spans(spark, ["x@y" + ".z" * 200_000]) == [
        [("email", 0, 400_003)]
    ]


def test_crf_decoding_and_marginals_match_exhaustive_enumeration():
    rng = np.random.default_rng(6)
    crf = SemiCrf(rng.normal(size=(20, 2)), rng.normal(size=(3, 3)))
    starts = [
        np.array(segment_starts, int)
        for segment_starts in ([0], [], [2, 1, 0], [3, 1], [4, 3])
    ]
    lattice = [
        (segment_starts, rng.integers(20, size=(len(segment_starts), 3)))
        for segment_starts in starts
    ]

    def iter_labelings(end):
        if end == 0:
            yield [], 0.0
            return
        yield from (
            ([*prefix, (end - 1, end, 0)], score)
            for prefix, score in iter_labelings(end - 1)
        )
        for start, features in zip(*lattice[end - 1]):
            for label, weight in enumerate(crf.weights[features].sum(axis=0), 1):
                yield from (
                    ([*prefix, (start, end, label)], score + weight)
                    for prefix, score in iter_labelings(start)
                )

    scored = [
        (
            np.exp(
                score
                + sum(
                    crf.transitions[transition]
                    for transition in pairwise(
                        [0, *(segment[2] for segment in segments), 0]
                    )
                )
            ),
            segments,
        )
        for segments, score in iter_labelings(5)
    ]
    assert crf.decode(5, lattice) == [
        segment for segment in max(scored)[1] if segment[2]
    ]
    for end, marginals in enumerate(crf.expectations(lattice)[0], 1):
        for (index, kind), marginal in np.ndenumerate(marginals):
            segment_mass = sum(
                weight
                for weight, segments in scored
                if (starts[end - 1][index], end, kind + 1) in segments
            )
            assert marginal == pytest.approx(
                segment_mass / sum(weight for weight, _ in scored)
            )


def candidate_features(text):
    """Return the features of each candidate segment, keyed by its (start, end) character offsets."""
    return {
        (region.bounds[start_token][0], end): features.tolist()
        for region in iter_candidate_regions(text)
        for (_, end), candidates in zip(region.bounds, region.lattice(), strict=True)
        for start_token, features in zip(*candidates)
    }


def test_candidates_contain_anchor_and_respect_line_and_size_limits():
    text = "so\nsee (12), ok"
    assert {text[slice(*bounds)] for bounds in candidate_features(text)} == {
        "12",
        "(12",
        "see (12",
        "12), ok",
        "(12), ok",
        "see (12), ok",
    }
    assert max(end - start for start, end in candidate_features("1 " * 50)) == len(
        "1 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1"
    )
    assert max(end - start for start, end in candidate_features("1," * 50)) == len(
        "1,1,1,1,1,1,1,1"
    )


@pytest.mark.parametrize(
    "entity",
    [
        "john [dot] doe [at] example [dot] org",
        "tel2025550143",
        "2a0b:db8:85a3:8d3:13a9:8a2e:37b:73c4",
        "fdab:beef:cafe:face:feed:fade:deaf:bead",
        " ".join(["longishword"] * 15 + ["7"]),
        " ".join(["7"] + ["longishword"] * 15),
    ],
)
def test_entity_length_is_limited_only_by_token_count(entity):
    prefix = f"{generate_text(1, 50)} "
    assert (len(prefix), len(prefix + entity)) in candidate_features(
        f"{prefix}{entity} {generate_text(2, 50)}"
    )


def test_long_alphanumeric_word_is_single_candidate():
    assert list(candidate_features("a1" * 200_000)) == [(0, 400_000)]


def test_candidates_and_features_are_independent_of_line_position():
    line = "row 4111 1111 1111 1111, 10.0.0.300\n"
    features_by_span = candidate_features(line * 400)
    features_by_line = [{} for _ in range(400)]
    for (start, end), features in features_by_span.items():
        features_by_line[start // len(line)][start % len(line), end - start] = features
    assert features_by_line[1] and all(
        line_features == features_by_line[1] for line_features in features_by_line[2:-1]
    )


def test_checksum_feature_is_independent_of_digit_grouping():
    def get_checksum_feature(text):
        return candidate_features(text)[0, len(text)][5]

    valid_features = {
        get_checksum_feature(text)
        for text in ("4111111111111111", "4111 1111 1111 1111", "411-11111-1-1111111")
    }
    assert (
        len(valid_features) == 1
        and len(
            valid_features
            | {
                get_checksum_feature("4111 1111 1111 1112"),
                get_checksum_feature("4111"),
            }
        )
        == 3
    )


@pytest.fixture(scope="module")
def model(spark):
    return PiiModel.fit_unlabelled(
        documents(
            spark,
            [*((n, generate_text(n, 40)) for n in range(300)), (None, None), (1, "")],
        )
    )


def test_crf_detects_pii_missed_by_patterns_without_false_positives(spark, model):
    cases = {
        "please ring (202) 555-0143 after lunch": [("phone", "(202) 555-0143")],
        "write to someone [at] example [dot] org today": [
            ("email", "someone [at] example [dot] org")
        ],
        "we met Dr. Ada Example, who was born on 12 March 1980": [
            ("birth_date", "12 March 1980"),
            ("name", "Ada Example"),
        ],
        "\U0001f3e0 sent to 221 Sample Street under SSN 000-12-3456.": [
            ("national_id", "000-12-3456"),
            ("address", "221 Sample Street"),
        ],
        f"{generate_text(1, 200_000)} a@example.com or 202-555-0199": [
            ("email", "a@example.com"),
            ("phone", "202-555-0199"),
        ],
        "version 3.11.2 came out in 2023 and costs $19.99, order 4111111111111112": [],
        "": [],
        None: [],
    }
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in [*cases, ""]]),
        "pii_spans",
        "pattern_spans",
    )
    detections = model.find(docs)
    for row in detections.collect():
        assert [
            (span.kind, row.text[span.start : span.end]) for span in row.pii_spans
        ] == cases[row.text]
    assert "Exchange" not in final_plan(detections)


@pytest.mark.parametrize(
    "kind, entity",
    [
        ("email", "john [dot] doe [at] example [dot] org"),
        ("ip", "2a0b:db8:85a3:8d3:13a9:8a2e:37b:73c4"),
    ],
)
def test_crf_detects_entities_with_many_spaces_or_no_numeric_token(
    spark, model, kind, entity
):
    (row,) = model.find(
        documents(spark, [(1, f"it came from {entity} last week")])
    ).collect()
    assert [(span.kind, row.text[span.start : span.end]) for span in row.pii_spans] == [
        (kind, entity)
    ]


def test_falls_back_to_patterns_without_valid_training_examples(spark):
    examples = create_small_dataframe(
        spark, [(None, []), ("call 555", None)], f"text string, spans {SPANS_TYPE}"
    )
    model = PiiModel.fit(examples)
    (row,) = model.find(documents(spark, [(1, "1.2.3.4 or (202) 555-0143")])).collect()
    assert list(map(tuple, row.pii_spans)) == [("ip", 0, 7)]


def test_empty_input_returns_no_detections(spark):
    empty_docs = documents(spark, [])
    assert (
        PiiModel.fit_unlabelled(empty_docs, examples=20).find(empty_docs).collect()
        == []
    )


def test_report_detects_exactly_the_injected_pii_in_sample_corpus(spark, small_data):
    """The only extra detections are card numbers that the regex misses because it also consumes adjacent digits."""
    texts = {
        row["doc_id"]: row["text"] for row in read_source_rows(small_data, "documents")
    }
    for doc_id, *counts, digest, all_spans in queries.personal_data(
        spark, small_data
    ).collect():
        spans = brute_force(text := texts.pop(doc_id))
        expected, detected = [":".join(map(str, span)) for span in spans], set(
            all_spans.split(",")
        ) - {""}
        assert counts == [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        assert digest == sha256(",".join(expected)) and detected >= set(expected)
        for kind, start, end in (
            span.split(":") for span in detected.difference(expected)
        ):
            assert kind == "card" and is_card(text[int(start) : int(end)])
    assert not texts
