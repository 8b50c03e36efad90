"""Exact SentencePiece BPE encoding and decoding, using a backtracking encoder.

BPE repeatedly merges the adjacent pair that forms the highest-scoring piece. A piece sequence is a valid BPE output if
and only if re-encoding each adjacent pair from its characters yields the same two pieces. The encoder can therefore
skip running merges over the full text. It picks the longest piece compatible with the previous one, falls back to
shorter pieces, and backtracks from dead ends, marking them so they are never revisited.
"""

import os
import re
from collections.abc import Callable
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

# SentencePiece's space marker. This module uses plain spaces in both pieces and texts instead.
_SPACE_MARK = "\u2581"
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
_PROBE_TEXT = "  The \ufb01rst  unremarkable\ttokenisers, \uff21 12345 \U00010000\n"
_MAX_CACHE_ENTRIES = 500_000
_MAX_REMEMBERED_BYTES = 16 << 20
_MAX_REMEMBERED_BATCHES = 256
_MAX_CACHE_KEY_LENGTH = 64
_ENCODED_CHUNK_SCHEMA = pa.schema({"chunk": pa.string(), "ids": pa.binary()})
_NEG_INF = float("-inf")


def read_tokenizer_file(name: str, directory: str | None = None) -> bytes:
    """Read a vocabulary file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()


class _BoundedCache(dict):
    """Memoization cache for a single-argument function. Cleared when full to bound memory usage."""

    def __init__(self, function: Callable) -> None:
        self._function = function

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self._function(key)
        return value


class PieceModel:
    """A BPE model with byte fallback and no normalisation except a dummy prefix space. Other models are rejected."""

    def __init__(self, model_proto: bytes) -> None:
        model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        ids = range(model.get_piece_size())
        self.is_byte = np.array(model.is_byte(list(ids)))
        self._is_control = np.array(model.is_control(list(ids)))
        normal_ids = [
            i
            for i in ids
            if not (self.is_byte[i] or self._is_control[i] or model.is_unknown(i))
        ]
        self._ids = {
            model.id_to_piece(i).replace(_SPACE_MARK, " "): i for i in normal_ids
        }
        self._scores = {piece: model.get_score(i) for piece, i in self._ids.items()}
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]

        id_to_bytes = {i: piece.encode() for piece, i in self._ids.items()}
        id_to_bytes |= {i: bytes([byte]) for byte, i in enumerate(self._byte_ids)}
        self._surfaces = pa.array(
            [id_to_bytes.get(i) or model.decode([i]).encode() for i in ids],
            pa.large_binary(),
        )
        self._remembered = _ENCODED_CHUNK_SCHEMA.empty_table()

        probe_ids = [
            i for piece in self._merge(f" {_PROBE_TEXT}") for i in self._ids_of(piece)
        ]
        if self.is_byte.sum() != 256 or probe_ids != model.encode(_PROBE_TEXT):
            raise ValueError(
                "only BPE models with byte fallback and without normalisation are supported"
            )

    @classmethod
    def load(
        cls, directory: str | None = None, name: str = "piece_bpe_32k.model"
    ) -> "PieceModel":
        return cls(read_tokenizer_file(name, directory))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token IDs, without BOS or EOS tokens. Texts must not be null.

        It is safe to split between two bytes that are never adjacent in any piece. This produces short chunks, mostly
        words, that can be deduplicated and encoded independently.
        """
        normalised = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(normalised, ""),
            "",
            pc.binary_join_element_wise("", normalised, " "),
        )
        text_starts = np.frombuffer(prefixed.buffers()[1], np.int32, len(prefixed) + 1)
        text_bytes = np.frombuffer(prefixed.buffers()[2], np.uint8, text_starts[-1])

        is_boundary = np.ones(len(text_bytes) + 1, bool)
        is_boundary[1:-1] = self._separable.take(
            text_bytes[:-1].astype(np.uint16) << 8 | text_bytes[1:]
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        chunks = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), prefixed.buffers()[2]
        ).dictionary_encode()

        if sum(map(len, self._may_follow.values())) > _MAX_CACHE_ENTRIES:
            self._may_follow.clear()
        _, byte_offsets, ids = (
            self._encode_distinct(chunks.dictionary).take(chunks.indices).buffers()
        )
        offsets = (
            np.frombuffer(byte_offsets, np.int64)[
                np.searchsorted(boundaries, text_starts)
            ]
            // 4
        )
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(ids, np.int32, offsets[-1])
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode any valid token IDs. Control tokens are skipped, and each invalid UTF-8 byte becomes U+FFFD."""
        is_control = self._is_control[ids]
        runs = (
            self._surfaces.take(run)
            for run in np.split(ids, np.flatnonzero(is_control))
            if len(run)
        )
        text = "".join(
            _decode_utf8(run.buffers()[2].to_pybytes()[: run.total_values_length])
            for run in runs
        )
        if not text:
            return text
        first_piece = (
            self._surfaces[ids[is_control.argmin()]].as_py().decode(errors="replace")
        )
        return (
            text.removeprefix(" ")
            if self._ids.get(first_piece) == ids[is_control.argmin()]
            else text
        )

    def _encode_distinct(self, chunks: pa.StringArray) -> pa.LargeBinaryArray:
        """Return the packed token IDs of each chunk, caching short chunks in an Arrow table that resets when full.

        Python objects would use several times the memory, and the worker would retain much of it after the job.
        """
        cache = self._remembered
        hits = cache.filter(pc.is_in(cache["chunk"], chunks))
        misses = chunks.filter(pc.invert(pc.is_in(chunks, hits["chunk"])))
        encoded = list(map(self._encode_chunk, misses.to_numpy(zero_copy_only=False)))
        new_entries = pa.table(
            [misses, pa.array(encoded, pa.binary())], schema=_ENCODED_CHUNK_SCHEMA
        )

        is_full = cache.get_total_buffer_size() > _MAX_REMEMBERED_BYTES
        if is_full or cache["chunk"].num_chunks > _MAX_REMEMBERED_BATCHES:
            cache = hits.combine_chunks()
        is_cacheable = pc.less_equal(pc.utf8_length(misses), _MAX_CACHE_KEY_LENGTH)
        self._remembered = pa.concat_tables([cache, new_entries.filter(is_cacheable)])

        lookup = pa.concat_tables([hits, new_entries])
        return (
            lookup["ids"]
            .cast(pa.large_binary())
            .combine_chunks()
            .take(pc.index_in(chunks, lookup["chunk"]))
        )

    def _encode_chunk(self, chunk: str) -> bytes:
        """Encode a chunk as packed 32-bit token IDs."""
        # Matches are ordered by end position, so the last match for each start position is the longest.
        longest_match = list(chunk)
        for match_end, (distance_to_start, piece) in self._automaton.iter(chunk):
            longest_match[match_end - distance_to_start] = piece

        may_follow = self._may_follow
        dead_ends = bytearray(len(chunk) + 1)
        pieces = [""]
        position = 0
        piece = longest_match[0]
        while True:
            end = position + len(piece)
            if not dead_ends[end] and may_follow[pieces[-1]][piece]:
                pieces.append(piece)
                if end == len(chunk):
                    return b"".join(map(self._piece_ids.__getitem__, pieces))
                position, piece = end, longest_match[end]
            elif end > position + 1:
                piece = self._shorter[piece]
            else:
                dead_ends[position] = True
                piece = pieces.pop()
                position -= len(piece)

    def _ids_of(self, piece: str) -> list[int]:
        return (
            [self._ids[piece]]
            if piece in self._ids
            else [self._byte_ids[byte] for byte in piece.encode()]
        )

    def _are_compatible(self, left: str, right: str) -> bool:
        return self._merge(left + right) == ([left, right] if left else [right])

    def _merge(self, text: str) -> list[str]:
        """Apply standard BPE merges, breaking ties leftmost first. Intended for texts of one or two pieces."""
        symbols, get_score = list(text), self._scores.get
        merge_scores = [
            get_score(left + right, _NEG_INF) for left, right in pairwise(text)
        ]
        while merge_scores and (best_score := max(merge_scores)) > _NEG_INF:
            i = merge_scores.index(best_score)
            symbols[i] += symbols.pop(i + 1)
            del merge_scores[i]
            if i > 0:
                merge_scores[i - 1] = get_score(symbols[i - 1] + symbols[i], _NEG_INF)
            if i < len(merge_scores):
                merge_scores[i] = get_score(symbols[i] + symbols[i + 1], _NEG_INF)
        return symbols

    @cached_property
    def _may_follow(self) -> _BoundedCache:
        """Cache of piece compatibility, indexed as ``[left][right]``. An empty left piece marks the start of a chunk."""
        return _BoundedCache(
            lambda left: _BoundedCache(partial(self._are_compatible, left))
        )

    @cached_property
    def _piece_ids(self) -> _BoundedCache:
        return _BoundedCache(
            lambda piece: np.array(self._ids_of(piece), np.int32).tobytes()
        )

    @cached_property
    def _shorter(self) -> _BoundedCache:
        """Cache of each piece's longest proper prefix in the vocabulary, falling back to its first character."""
        return _BoundedCache(
            lambda piece: max(
                [
                    piece[0],
                    *(piece[:n] for n in range(len(piece)) if piece[:n] in self._ids),
                ]
            )
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Aho-Corasick automaton for multi-character pieces. Single characters are always available as a fallback."""
        automaton = ahocorasick.Automaton()
        for piece in self._ids:
            if len(piece) > 1:
                automaton.add_word(piece, (len(piece) - 1, piece))
        # Always add one entry, because an empty automaton cannot be searched.
        automaton.add_word(" ", (0, " "))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _separable(self) -> np.ndarray:
        """Lookup table of whether each byte pair can be split without breaking a UTF-8 character or any piece."""
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            separable[pair] = False
        return separable.ravel()


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub(
            "\ufffd", content.decode(errors="surrogateescape")
        )
