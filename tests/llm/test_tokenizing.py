import sys
import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlab.frames import create_small_dataframe
from loanlab.llm import queries
from loanlab.llm.batches import iter_slices
from loanlab.llm.pieces import PieceModel, read_tokenizer_file
from loanlab.llm.tokenizing import decode_ids, encode_texts
from tests.llm.support import (
    SYLLABLES,
    documents,
    sorted_tuples,
    generate_text,
    sha256,
    with_conflicting_columns,
)
from tests.support import final_plan, read_source_rows

MODEL = PieceModel.load()
LIBRARY = sentencepiece.SentencePieceProcessor(
    model_proto=read_tokenizer_file("piece_bpe_32k.model")
)

pieces = st.integers(259, 31_999).map(LIBRARY.id_to_piece)
runs = st.builds(
    str.__mul__,
    st.sampled_from([" ", "▁", "a", "ab", "=", "-", ".", "\n"]),
    st.integers(1, 70),
)
texts = st.lists(pieces | runs | st.text(max_size=4), max_size=12).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(texts, max_size=4))
def test_backtracking_gives_the_library_s_ids(batch):
    assert MODEL.encode(pa.array(batch, pa.string())).to_pylist() == [
        LIBRARY.encode(text) for text in batch
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.integers(0, 3)
        | st.integers(0, 280)
        | st.integers(0, 31_999)
        | st.sampled_from([35, 28_705])
    )
)
def test_any_ids_decode_as_in_the_library(ids):
    assert MODEL.decode(np.array(ids, np.int32)) == LIBRARY.decode(ids)


def test_the_whole_vocabulary_run_together_encodes_as_in_the_library():
    text = "".join(LIBRARY.id_to_piece(list(range(259, 32_000)))).replace("▁", "")
    assert MODEL.encode(pa.array([text])).to_pylist() == [LIBRARY.encode(text)]


def test_remembered_words_are_not_held_as_python_objects():
    model = PieceModel.load()
    words = list(map("".join, product(SYLLABLES["aa"], repeat=5)))[:30_000]
    model.encode(pa.array(["first"]))
    before = sys.getallocatedblocks()
    model.encode(pa.array([" ".join(words)]))
    assert sys.getallocatedblocks() - before < len(words) / 2


def test_a_large_batch_is_encoded_in_little_working_memory():
    batch = pa.array([generate_text(1, 600)] * 2000)
    MODEL.encode(batch[:1])
    tracemalloc.start()
    try:
        encoded = sum(len(MODEL.encode(part)) for part in iter_slices(batch))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert encoded == len(batch) and peak < 10 << 20


@pytest.mark.parametrize(
    "limit, value", [("_MAX_REMEMBERED_BYTES", 20_000), ("_MAX_REMEMBERED_BATCHES", 3)]
)
def test_ids_stay_exact_when_remembered_words_are_forgotten(monkeypatch, limit, value):
    monkeypatch.setattr(f"loanlab.llm.pieces.{limit}", value)
    model = PieceModel.load()
    for seed, lang in product(range(6), SYLLABLES):
        batch = [generate_text(seed, 300, lang), "", "ab" * 70]
        assert model.encode(pa.array(batch)).to_pylist() == LIBRARY.encode(batch)


def test_odd_rows_make_the_round_trip(spark):
    rows = [
        (1, None),
        (None, ""),
        (2, " "),
        (2, " "),
        (3, "<s>\x00\U00010000"),
        (4, generate_text(1, 400_000)),
        (5, "a" * 50_001),
    ]
    encoded = encode_texts(
        with_conflicting_columns(documents(spark, rows), "token_ids", "decoded"), MODEL
    )
    actual = [
        (row.doc_id, row.token_ids, row.decoded)
        for row in decode_ids(encoded, MODEL).collect()
    ]
    assert actual == [
        (doc_id, LIBRARY.encode(text or ""), text or "") for doc_id, text in rows
    ]


def test_null_ids_and_empty_tables_decode_to_nothing(spark):
    ids = create_small_dataframe(
        spark, [(None,), ([],), ([None, 272],)], "token_ids array<int>"
    )
    assert [row.decoded for row in decode_ids(ids, MODEL).collect()] == ["", "", "the"]
    assert encode_texts(documents(spark, []), MODEL, round_trip=True).collect() == []


def test_a_filter_on_the_ids_does_not_encode_twice(spark):
    encoded = encode_texts(documents(spark, [(1, "text")]), MODEL).filter(
        "size(token_ids) > 0"
    )
    assert final_plan(encoded).count("ArrowEvalPython") == 1


def test_a_model_that_changes_its_input_is_refused():
    # A later field of the model file overrides an earlier one; this one turns on the removal of extra spaces.
    with pytest.raises(ValueError, match="normalisation"):
        PieceModel(read_tokenizer_file("piece_bpe_32k.model") + b"\x1a\x02\x20\x01")


def test_the_report_covers_the_sample_corpus(spark, small_data):
    encoded = {
        row["doc_id"]: LIBRARY.encode(row["text"])
        for row in read_source_rows(small_data, "documents")
    }
    expected = [
        (key, len(ids), sha256(",".join(map(str, ids))), sha256(LIBRARY.decode(ids)))
        for key, ids in encoded.items()
    ]
    assert sorted_tuples(
        queries.token_round_trip(spark, small_data).collect()
    ) == sorted_tuples(expected)
