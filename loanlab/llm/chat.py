"""Format chat messages as training records with loss masks, and summarise the formatted records."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from loanlab.llm.bloom import BloomFilter
from loanlab.llm.chat_template import ChatSettings, Transcript, parse, unescape
from loanlab.llm.corpus import text_or_empty
from loanlab.llm.pieces import PieceModel

RECORD_SCHEMA = """
    conv_id long, section long, record int, n_turns long, text string, loss_spans array<struct<start: int, end: int>>,
    attachments array<struct<type: string, uri: string, start: int, tokens: long>>, n_tokens long
"""
_SUMMARY_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,
    n_attachments long, n_tokens long
"""
_TURNS_PER_SECTION = 4096
_CHARS_PER_RECORD = 1_000_000
_ROWS_PER_BATCH = 256
_CHARS_PER_BATCH = 2 << 20


def text_parts(text_col: str = "text") -> Column:
    """Build the ``parts`` array for a plain-text message."""
    return F.array(F.struct(F.lit("text").alias("type"), F.col(text_col).alias("text")))


def format_chats(
    messages_df: DataFrame,
    tokenizer: PieceModel,
    settings: ChatSettings = ChatSettings(),
    turns_per_section: int = _TURNS_PER_SECTION,
    chars_per_record: int = _CHARS_PER_RECORD,
) -> DataFrame:
    """Apply the chat template to each conversation, using one shuffle. The output schema is :data:`RECORD_SCHEMA`.

    Reads only ``conv_id``, ``turn``, ``role`` and ``parts`` from ``messages_df``. Each part is a struct with a ``type``
    and any of ``text``, ``uri``, ``width``, ``height``, ``seconds`` and ``pages``. ``loss_spans`` cover only text from
    ``settings.learned_roles``. ``n_tokens`` includes text tokens, one token per turn marker, and expanded placeholders.

    Most conversations produce one record. Those with many turns are split into sections that are formatted in parallel,
    and a record ends after the turn that reaches ``chars_per_record``. Turns are never split or dropped: sort records
    by ``section`` (nulls last) and ``record`` to reconstruct the conversation.

    Messages are ordered by turn (nulls last), with ties broken by role and content. Duplicate rows become duplicate
    turns. Null roles, texts and parts are treated as empty, and messages with a null ``conv_id`` form one conversation.
    Empty input produces no records.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_chars = [], 0
        for key, turns in groupby(
            _iter_rows(batches), itemgetter("conv_id", "section")
        ):
            for record_index, transcript in enumerate(
                _build_transcripts(turns, settings, chars_per_record)
            ):
                buffer.append(((*key, record_index), transcript))
                if (
                    buffered_chars := buffered_chars + transcript.length
                ) >= _CHARS_PER_BATCH:
                    yield _to_batch(_build_records(buffer, tokenizer), schema)
                    buffer, buffered_chars = [], 0
        yield _to_batch(_build_records(buffer, tokenizer), schema)

    cleaned_df = messages_df.select(
        "conv_id",
        _section_index(turns_per_section).alias("section"),
        "turn",
        text_or_empty("role").alias("role"),
        F.coalesce(F.array_compact("parts"), F.array()).alias("parts"),
    )
    order = ["conv_id", F.asc_nulls_last("turn"), "role", "parts"]
    return (
        cleaned_df.repartition("conv_id", "section")
        .sortWithinPartitions(order)
        .mapInArrow(format_partition, schema)
    )


def summarize_chats(records_df: DataFrame) -> DataFrame:
    """Summarise each conversation's training input by parsing its formatted text and loss mask.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` hashes the unescaped
    text in the loss spans. Hashing is order-dependent, so a single task streams through all records of a conversation.
    """
    sorted_df = records_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("section"), "record"
    )
    return _summarize_sorted_records(sorted_df)


def format_and_summarize_chats(
    messages_df: DataFrame,
    tokenizer: PieceModel,
    settings: ChatSettings = ChatSettings(),
    turns_per_section: int = _TURNS_PER_SECTION,
    chars_per_record: int = _CHARS_PER_RECORD,
) -> DataFrame:
    """Return the same rows as :func:`format_chats` followed by :func:`summarize_chats`, shuffling about half the data.

    Conversations that fit in the first section are formatted and summarised in the same task. Only the records of the
    remaining conversations, plus a few Bloom filter false positives, are shuffled again.
    """
    messages_df, conv_id = messages_df.select(
        "conv_id", "turn", "role", "parts"
    ), F.col("conv_id")
    overflow_ids_df = (
        messages_df.where(~_section_index(turns_per_section).eqNullSafe(0))
        .select(conv_id)
        .distinct()
    )
    multi_section_df, single_section_df = (
        format_chats(
            subset_df, tokenizer, settings, turns_per_section, chars_per_record
        )
        for subset_df in BloomFilter.of(overflow_ids_df, conv_id).split(
            messages_df, conv_id
        )
    )
    return _summarize_sorted_records(single_section_df).union(
        summarize_chats(multi_section_df)
    )


def _section_index(turns_per_section: int) -> Column:
    return F.call_function("div", F.col("turn"), F.lit(turns_per_section))


def _summarize_sorted_records(records_df: DataFrame) -> DataFrame:
    """Return one summary row per conversation. Its records must be contiguous and sorted within a single partition."""
    schema = StructType.fromDDL(_SUMMARY_SCHEMA)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = (
            (key, *_summarize_conversation(group))
            for key, group in groupby(_iter_rows(batches), itemgetter("conv_id"))
        )
        while chunk := list(islice(summaries, _ROWS_PER_BATCH)):
            yield _to_batch(chunk, schema)

    return records_df.mapInArrow(summarize_partition, schema)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _to_batch(rows: list[tuple], schema: StructType) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, to_arrow_type(schema)))


def _build_transcripts(
    turns: Iterable[dict], settings: ChatSettings, chars_per_record: int
) -> Iterator[Transcript]:
    transcript = Transcript(settings)
    for turn in turns:
        if transcript.length >= chars_per_record:
            yield transcript
            transcript = Transcript(settings)
        transcript.visit_turn(turn["role"], turn["parts"])
    yield transcript


def _build_records(
    keyed_transcripts: list[tuple[tuple, Transcript]], tokenizer: PieceModel
) -> list[tuple]:
    texts = pa.array(
        [
            text
            for _, transcript in keyed_transcripts
            for text in transcript.plain_texts
        ],
        pa.string(),
    )
    boundaries = np.cumsum(
        [0, *(len(transcript.plain_texts) for _, transcript in keyed_transcripts)]
    )
    token_counts = np.diff(
        tokenizer.encode(texts).offsets.to_numpy()[boundaries]
    ).tolist()
    return [
        (
            *key,
            t.turns,
            t.text,
            t.loss_spans,
            t.attachments,
            t.control_tokens + num_tokens,
        )
        for (key, t), num_tokens in zip(keyed_transcripts, token_counts)
    ]


def _summarize_conversation(records: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    num_turns = loss_chars = num_chars = num_attachments = num_tokens = 0
    for record in records:
        for role, texts, placeholders in parse(record["text"]):
            turns_hash.update(f"{role}\n{''.join(texts)}\n".encode())
            num_turns = num_turns + 1
            num_attachments = num_attachments + len(placeholders)
        for span in record["loss_spans"]:
            loss_text = unescape(record["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        num_chars = num_chars + len(record["text"])
        num_tokens = num_tokens + record["n_tokens"]
    return (
        num_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        num_chars,
        num_attachments,
        num_tokens,
    )
