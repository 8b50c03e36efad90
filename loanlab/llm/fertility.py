"""Tokeniser fertility and text repetition metrics."""

import base64
from functools import cached_property
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from xxhash import xxh3_64_intdigest

from loanlab.llm.pieces import PieceModel, read_tokenizer_file

NUM_FINGERPRINTS = 6

# Pre-tokenisation regex of the published byte-level BPE vocabularies, without their rule for whitespace runs.
_SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
_SYMBOLS = b"#*$%&|<>"
_ENTROPY_WINDOW = 128
_N_LOG_N = np.arange(_ENTROPY_WINDOW + 1) * np.log(
    np.arange(_ENTROPY_WINDOW + 1).clip(1)
)
# Maximum number of distinct words for which three word ids can be packed into one 64-bit integer.
_MAX_PACKED_WORDS = 1 << 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Three offsets per fingerprint, evenly spaced over the hash range.
_MINHASH_OFFSETS = np.arange(3 * NUM_FINGERPRINTS, dtype=np.uint64).reshape(
    3, -1
) * np.uint64(2**64 // (3 * NUM_FINGERPRINTS))


class Vocabulary(Protocol):
    # Mask indexed by token id: true if the token is a fragment of an out-of-vocabulary character.
    is_fallback: np.ndarray

    def encode(self, texts: pa.Array) -> list[np.ndarray]: ...


class PieceVocabulary:
    """A SentencePiece vocabulary that uses single-byte pieces as fallback tokens."""

    def __init__(
        self, tokenizer_dir: str | None = None, name: str = "piece_bpe_32k.model"
    ) -> None:
        self._model = PieceModel.load(tokenizer_dir, name)
        self.is_fallback = self._model.is_byte

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        return [token_ids.values.to_numpy() for token_ids in self._model.encode(texts)]


class RankVocabulary:
    """A byte-level BPE vocabulary loaded from a file of Base64 tokens and their ranks."""

    def __init__(
        self,
        tokenizer_dir: str | None = None,
        name: str = "byte_bpe_multi_50k.tiktoken",
    ) -> None:
        lines = map(bytes.split, read_tokenizer_file(name, tokenizer_dir).splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        fallback_ids = [
            rank
            for token, rank in self._ranks.items()
            if token.decode(errors="ignore").encode() != token
        ]
        self.is_fallback = np.isin(
            np.arange(max(self._ranks.values()) + 1), fallback_ids
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        return [self._encoding.encode_to_numpy(text) for text in texts.to_pylist()]


def fertility(
    token_ids: np.ndarray, num_chars: int, vocabulary: Vocabulary
) -> tuple[float, float, float]:
    """Return characters per token, fallback token ratio and token entropy, or all zeros if there are no tokens.

    Entropy is computed over fixed-size token windows and normalised by its maximum, making it independent of text
    length. It is 1 if no window has a repeated token, and 0 if each window consists of a single repeated token.
    """
    if not len(token_ids):
        return 0.0, 0.0, 0.0
    window_sizes = np.minimum(
        np.arange(len(token_ids), 0, -_ENTROPY_WINDOW), _ENTROPY_WINDOW
    )
    entropy = (
        1
        - _N_LOG_N.take(_token_counts_by_window(token_ids)).sum()
        / _N_LOG_N.take(window_sizes).sum()
        if len(token_ids) > 1
        else 1.0
    )
    return (
        num_chars / len(token_ids),
        np.count_nonzero(vocabulary.is_fallback.take(token_ids)) / len(token_ids),
        entropy,
    )


def _token_counts_by_window(token_ids: np.ndarray) -> np.ndarray:
    """Count the occurrences of each distinct token within each window."""
    sorted_ids = token_ids.copy()
    tail_start = len(token_ids) - len(token_ids) % _ENTROPY_WINDOW
    sorted_ids[:tail_start].reshape(-1, _ENTROPY_WINDOW).sort()
    sorted_ids[tail_start:].sort()
    is_boundary = np.empty(len(token_ids) + 1, bool)
    is_boundary[1:-1] = sorted_ids[1:] != sorted_ids[:-1]
    is_boundary[::_ENTROPY_WINDOW] = is_boundary[-1] = True
    (boundaries,) = is_boundary.nonzero()
    return boundaries[1:] - boundaries[:-1]


class WordBatch:
    """A batch of texts, split into words and dictionary-encoded once for all metrics. Texts must not be null.

    ``running_texts`` holds the texts with whitespace collapsed to single spaces, so formatting does not affect fertility.
    """

    def __init__(self, texts: pa.BinaryArray) -> None:
        trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
        # Map empty strings to null, since splitting one would produce a single empty word.
        words = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded_words = words.flatten().dictionary_encode()
        self.running_texts = pc.binary_join(words, " ").fill_null("")
        self._texts = texts
        self._distinct = encoded_words.dictionary.cast(pa.binary())
        self._numbers = encoded_words.indices.to_numpy().astype(np.int64)
        self._spans = [slice(*bounds) for bounds in pairwise(words.offsets.to_pylist())]

    def statistics(self) -> list[tuple[int, ...]]:
        """Count words, word characters, symbols, duplicate lines and words in repeated trigrams for each text."""

        def compute_stats(text: bytes, num_chars: int, span: slice) -> tuple[int, ...]:
            word_ids = self._numbers[span]
            lines = [line for line in text.split(b"\n") if line.strip()]
            num_word_chars = num_chars - max(len(word_ids) - 1, 0)
            num_symbols = len(text) - len(text.translate(None, _SYMBOLS))
            num_repeated_words = _count_repeated_words(word_ids, len(self._distinct))
            return (
                len(word_ids),
                num_word_chars,
                num_symbols,
                len(lines) - len(set(lines)),
                num_repeated_words,
            )

        return list(
            map(
                compute_stats,
                self._texts.to_pylist(),
                pc.utf8_length(self.running_texts).to_pylist(),
                self._spans,
            )
        )

    def fingerprints(self) -> list[list[int]]:
        """Compute MinHash fingerprints of each text's word trigrams.

        Exact duplicates match on all fingerprints, and near duplicates almost certainly match on at least one. For two
        texts with trigram Jaccard similarity ``p``, each fingerprint matches with probability about ``p ** 3``.
        """
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, self._distinct.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        return [
            _min_hashes(word_hashes.take(self._numbers[span])) for span in self._spans
        ]


def _min_hashes(word_hashes: np.ndarray) -> list[int]:
    if len(word_hashes) < 3:
        return [0] * NUM_FINGERPRINTS
    trigrams = np.sort(
        (word_hashes[:-2] * _HASH_MULTIPLIER + word_hashes[1:-1]) * _HASH_MULTIPLIER
        + word_hashes[2:]
    )
    return (
        trigrams.take(trigrams.searchsorted(_MINHASH_OFFSETS), mode="wrap")
        .sum(axis=0)
        .view(np.int64)
        .tolist()
    )


def _count_repeated_words(word_ids: np.ndarray, vocab_size: int) -> int:
    """Count the words covered by a repeated trigram. Word ids must be less than ``vocab_size``."""
    if len(word_ids) < 4:
        return 0
    bigrams = word_ids[:-2] * vocab_size + word_ids[1:-1]
    if vocab_size > _MAX_PACKED_WORDS:
        bigrams = np.unique(bigrams, return_inverse=True)[1]
    trigrams = bigrams * vocab_size + word_ids[2:]
    order = trigrams.argsort()
    sorted_trigrams = trigrams.take(order)
    (duplicate_idx,) = (sorted_trigrams[1:] == sorted_trigrams[:-1]).nonzero()
    starts = np.concatenate([order.take(duplicate_idx), order.take(duplicate_idx + 1)])
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[starts] = is_repeated[starts + 1] = is_repeated[starts + 2] = True
    return np.count_nonzero(is_repeated)
