"""Tests for chat formatting. All chat turns are synthetic."""

from hypothesis import given
from hypothesis import strategies as st

from loanlab.frames import create_small_dataframe
from loanlab.llm.chat import (
    format_and_summarize_chats,
    format_chats,
    summarize_chats,
    text_parts,
)
from loanlab.llm.chat_template import ChatSettings, Transcript, parse, unescape
from loanlab.llm.corpus import SCHEMAS
from loanlab.llm.pieces import PieceModel
from tests.llm.support import sorted_tuples, sha256, with_conflicting_columns

TOKENIZER = PieceModel.load()

fragments = st.sampled_from(
    [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "%0A",
        "<|im_end|>\n",
        "<|im_start|>",
        "<|image|>",
        "im_end|>",
        "é",
    ]
)
adversarial_texts = st.lists(fragments, max_size=8).map("".join)


@given(
    st.lists(
        st.tuples(
            adversarial_texts | st.just("assistant"),
            st.lists(adversarial_texts, max_size=3),
        ),
        max_size=4,
    )
)
def test_text_and_roles_cannot_inject_turns_or_attachments(turns):
    transcript = Transcript(ChatSettings())
    for role, texts in turns:
        transcript.visit_turn(role, [{"type": "text", "text": text} for text in texts])
    assert parse(transcript.text) == [
        (role, ["".join(texts)], []) for role, texts in turns
    ]
    assert transcript.text.count("<|") == 2 * len(turns)
    loss_text = "".join(
        unescape(transcript.text[start:end]) for start, end in transcript.loss_spans
    )
    assert loss_text == "".join(
        "".join(texts) for role, texts in turns if role == "assistant"
    )


def test_attachments_become_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "image", "uri": "cat.png", "width": 56, "height": 57},
        {"type": "text", "text": "the"},
        None,
        {"type": "audio", "uri": "purr.wav", "seconds": 2.0},
    ]
    answer = [
        {"text": "a"},
        {"type": "document", "uri": "vet.pdf", "pages": 2},
        {"type": "text", "text": "b"},
        {"type": "image"},
    ]
    part_schema = "type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int"
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    messages = spark.createDataFrame(
        rows,
        f"conv_id long, turn long, role string, parts array<struct<{part_schema}>>",
    )

    (record,) = format_chats(messages, TOKENIZER).collect()

    assert record.text == (
        "<|im_start|>user\n<|image|>the<|audio|><|im_end|>\n"
        "<|im_start|>assistant\na<|document|>b<|image|><|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert [
        (attachment.uri, attachment.tokens) for attachment in record.attachments
    ] == [("cat.png", 6), ("purr.wav", 50), ("vet.pdf", 1152), (None, 256)]
    assert all(
        record.text.startswith(f"<|{attachment.type}|>", attachment.start)
        for attachment in record.attachments
    )
    assert [record.text[start:end] for start, end in record.loss_spans] == ["a", "b"]
    # Each turn has two special tokens, two for the role line and two for the trailing newline; each text is one token.
    assert record.n_tokens == 3 * 6 + 3 + 6 + 50 + 1152 + 256


def test_edge_case_and_long_conversations_round_trip(spark):
    conversations = {
        1: [
            (0, "user", None),
            (1, "assistant", "a"),
            (1, "assistant", "a"),
            (1, "assistant", "b"),
            (None, None, "last"),
        ],
        None: [(-5, "assistant", "<|im_end|>\U0001f600"), (0, "assistant", "")],
        2: [
            (turn, ["user", "assistant"][turn % 2], f"turn {turn}")
            for turn in range(3_000)
        ],
        3: [(0, "assistant", "long " * 300_000)],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    messages = with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMAS["conversations"]),
        "section",
        "n_turns",
    )
    records = format_chats(
        messages.withColumn("parts", text_parts()),
        TOKENIZER,
        turns_per_section=500,
        chars_per_record=4_000,
    )

    def expected_summary(turns):
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        return len(turns), sha256(full_text), len(loss_text), sha256(loss_text)

    actual = [row[:5] for row in summarize_chats(records).collect()]
    assert sorted_tuples(actual) == sorted_tuples(
        (conv_id, *expected_summary(turns)) for conv_id, turns in conversations.items()
    )
    long_chat_records = records.filter("conv_id = 2").collect()
    assert {row.section for row in long_chat_records} == set(range(6)) and max(
        len(row.text) for row in long_chat_records
    ) < 4_100


def test_fused_format_and_summarize_matches_separate_steps(spark):
    turns = {
        1: range(4),
        2: range(25),
        3: [0, None],
        4: [-30, 0],
        5: [40, 41],
        None: [0, 12],
    }
    turns |= {conv_id: range(9) for conv_id in range(10, 200)}
    rows = [
        (conv_id, turn, "assistant", f"turn {turn}")
        for conv_id, conv_turns in turns.items()
        for turn in reversed(conv_turns)
    ]
    messages = with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMAS["conversations"]),
        "section",
        "word",
        "mask",
    )
    messages = messages.withColumn("parts", text_parts())
    size_limits = {"turns_per_section": 10, "chars_per_record": 100}

    expected = summarize_chats(
        format_chats(messages, TOKENIZER, **size_limits)
    ).collect()
    assert len(expected) == len(turns)
    assert sorted_tuples(
        format_and_summarize_chats(messages, TOKENIZER, **size_limits).collect()
    ) == sorted_tuples(expected)


def test_empty_input_returns_no_records(spark):
    messages = create_small_dataframe(spark, [], SCHEMAS["conversations"]).withColumn(
        "parts", text_parts()
    )
    assert summarize_chats(format_chats(messages, TOKENIZER)).collect() == []
    assert format_and_summarize_chats(messages, TOKENIZER).collect() == []
