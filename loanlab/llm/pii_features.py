"""Generate candidate PII segments and extract their span-level features.

Numeric tables produce several candidates per token, so both steps are vectorized over batches of tokens.
"""

import re
import string
from collections.abc import Iterator, Sequence
from itertools import accumulate, chain, pairwise
from typing import NamedTuple

import numpy as np
from xxhash import xxh32_intdigest, xxh64_intdigest

from loanlab.llm.semi_crf import Candidates

NUM_FEATURES = 1 << 16
MAX_ENTITY_TOKENS = 16

# Every entity contains an anchor: digits in a word, an at sign (literal or spelt out), two IPv6 colons, or the first
# letter after an honorific or name cue. Matches the same texts in Java and Python; the lookahead is only for speed.
ANCHOR_PATTERN = (
    r"(?=[0-9@:\[(DFHMNPS]|name is)"
    r"(?:[0-9](?:\w*[0-9])?|@|[\[(](?:at|AT)[\])]|:[A-Fa-f]{0,4}:"
    r"|(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Mme|Sra?|name is|Name:)\.? [A-ZÀ-Þ])"
)

_ANCHOR = re.compile(ANCHOR_PATTERN)
_TOKEN = re.compile(r"\w+|\S|\n")
# Covers an entity's maximum extent from its anchor, plus the two context tokens used by its features.
_MARGIN = re.compile(rf"(?:[^\S\n]*+(?:{_TOKEN.pattern})){{0,{MAX_ENTITY_TOKENS + 2}}}")
_TOKENS_PER_BATCH = 512
_TOKEN_OFFSETS = np.arange(MAX_ENTITY_TOKENS)
_MARKERS = ("@", "at", "dot")
# Bit flag for each symbol a segment can contain. All other characters share the lowest bit.
_SYMBOL_BITS = {
    symbol: 2 << bit
    for bit, symbol in enumerate([*"9Aax", *string.punctuation, *_MARKERS])
}
_MARKER_BITS = sum(_SYMBOL_BITS[marker] for marker in _MARKERS)
_HASH_MULTIPLIERS = np.array(
    [xxh64_intdigest(b"", seed) | 1 for seed in range(128)], np.uint64
).view(np.int64)


def iter_candidate_regions(text: str) -> Iterator["Region"]:
    """Yield merged regions around anchors. Every candidate lies within one, so they can be decoded independently."""
    start = end = 0
    reversed_text = text[::-1]
    for anchor in _ANCHOR.finditer(text):
        window_start = (
            len(text) - _MARGIN.match(reversed_text, len(text) - anchor.start()).end()
        )
        if window_start > end:
            if end:
                yield Region(text, start, end)
            start = window_start
        end = _MARGIN.match(text, anchor.end()).end()
    if end:
        yield Region(text, start, end)


def _luhn_sum(digits: str) -> int:
    return sum(map(int, digits[::-2])) + sum(
        sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]
    )


def passes_luhn(digits: str) -> bool:
    return _luhn_sum(digits) % 10 == 0


def _token_shape(token: str) -> str:
    if token.isascii() and token.isdigit():
        return "9"
    if token.isalpha():
        return "A" if token[0].isupper() else "a"
    return token if len(token) == 1 else "x"


class _Traits(NamedTuple):
    """Feature inputs for one token, or arrays of them for a token sequence. The first three fields are hashes."""

    word: int
    shape: int
    symbol: int
    ingredient: int
    is_word: bool
    may_open: bool
    ends_line: bool
    digits: int = 0
    exceeds_octet: bool = False
    # The token's contribution to the Luhn sum when followed by an even or odd number of digits.
    luhn_even: int = 0
    luhn_odd: int = 0

    @classmethod
    def of(cls, token: str) -> "_Traits":
        word, shape = token.lower(), _token_shape(token)
        symbol = word if word in _MARKERS else shape
        hashes = [xxh32_intdigest(value.encode()) for value in (word, shape, symbol)]
        traits = [
            *hashes,
            _SYMBOL_BITS.get(symbol, 1),
            shape.isalnum(),
            shape.isalnum() or shape in "+(",
            word == "\n",
        ]
        if shape == "9":
            traits += [
                len(word),
                len(word) > 3 or int(word) > 255,
                _luhn_sum(word),
                _luhn_sum(f"{word}0"),
            ]
        return cls(*traits)


class Region:
    """A tokenized region of text. ``bounds`` holds each token's character offsets in the full text."""

    def __init__(self, text: str, start: int, end: int) -> None:
        self.bounds = [match.span() for match in _TOKEN.finditer(text, start, end)]
        # The two trailing newline sentinels also act as left padding, via indexes -1 and -2.
        tokens = [
            text[token_start:token_end] for token_start, token_end in self.bounds
        ] + ["\n"] * 2
        vocab = {}
        token_ids = [vocab.setdefault(token, len(vocab)) for token in tokens]
        self._tokens = _Traits(
            *np.array(list(map(_Traits.of, vocab)), np.int64).T.take(token_ids, axis=1)
        )
        self._gaps = np.array(
            [
                not token_start or text[token_start - 1].isspace()
                for token_start, _ in self.bounds
            ]
            + [False] * 2
        )
        self._is_anchor = np.zeros(len(tokens), bool)
        anchor_ends = [match.end() for match in _ANCHOR.finditer(text, start, end)]
        self._is_anchor[
            np.searchsorted([token_end for _, token_end in self.bounds], anchor_ends)
        ] = True

    def lattice(self) -> Iterator[Candidates]:
        """Yield the segments ending at each token that contain an anchor and fit within one line and the length limit."""
        for offset in range(0, len(self.bounds), _TOKENS_PER_BATCH):
            batch = np.arange(offset, min(offset + _TOKENS_PER_BATCH, len(self.bounds)))
            first, last = self._segments(batch)
            features = self._features(first, last)
            for low, high in pairwise(
                [0, *np.searchsorted(last, batch, "right").tolist()]
            ):
                yield first[low:high], features[low:high]

    def _segments(self, batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last token index of each candidate ending in the batch, ordered by end, then length."""
        tokens = self._tokens
        first = np.maximum(batch[:, None] - _TOKEN_OFFSETS, -1)
        is_single_line = tokens.ends_line[first].cumsum(axis=1) == 0
        has_anchor = self._is_anchor[first].cumsum(axis=1) > 0
        valid_indices = np.nonzero(
            is_single_line
            & has_anchor
            & tokens.may_open[first]
            & tokens.is_word[batch, None]
        )
        return first[valid_indices], batch[valid_indices[0]]

    def _features(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return one row of hashed feature indices per segment.

        ``shape_hash`` encodes the segment's sequence of symbols and spaces, ``format_hash`` adds the length of each
        numeric token, and ``symbol_set`` is a bitmask of the symbols present, including whitespace.
        """
        tokens = self._tokens
        gaps = self._gaps
        words = self._tokens.word
        shapes = self._tokens.shape
        positions = np.minimum(first[:, None] + _TOKEN_OFFSETS, last[:, None])
        in_segment = _TOKEN_OFFSETS <= (last - first)[:, None]
        inner_gaps = gaps[positions] & in_segment & (_TOKEN_OFFSETS > 0)
        symbol_bits = tokens.ingredient[positions] * in_segment
        digit_counts = tokens.digits[positions] * in_segment
        num_spaces = inner_gaps.sum(axis=1)
        num_digits = digit_counts.sum(axis=1)

        shape_hash = (
            2 * tokens.symbol[positions] * in_segment + inner_gaps
        ) @ _HASH_MULTIPLIERS[:MAX_ENTITY_TOKENS]
        format_hash = shape_hash + digit_counts @ _HASH_MULTIPLIERS[-MAX_ENTITY_TOKENS:]
        symbol_mask = np.bitwise_or.reduce(symbol_bits, axis=1)
        symbol_set = 2 * symbol_mask + (num_spaces > 0)
        marker_mask = symbol_mask & _MARKER_BITS

        digits_after = num_digits[:, None] - digit_counts.cumsum(axis=1)
        luhn_sum = (
            np.where(
                digits_after & 1,
                tokens.luhn_odd[positions],
                tokens.luhn_even[positions],
            )
            * in_segment
        ).sum(axis=1)
        luhn_status = ((13 <= num_digits) & (num_digits <= 19)) * (
            1 + (luhn_sum % 10 == 0)
        )
        is_standalone = (inner_gaps | (_TOKEN_OFFSETS == 0)) & (
            gaps[positions + 1] | (positions == last[:, None])
        )
        num_lowercase_words = ((symbol_bits == _SYMBOL_BITS["a"]) & is_standalone).sum(
            axis=1
        )

        cue_word = np.where(
            tokens.is_word[first - 1], words[first - 1], words[first - 2]
        )
        left_context = (shapes[first - 1], gaps[first])
        right_context = (gaps[last + 1], shapes[last + 1])
        ends_word = gaps[last + 1] | gaps[last + 2] | (tokens.is_word[last + 2] == 0)
        return _hash_features(
            (np.zeros_like(first),),
            (shape_hash,),
            (format_hash,),
            (symbol_set,),
            (symbol_set, np.minimum(num_digits, 20)),
            (luhn_status,),
            (symbol_set, luhn_status),
            (shape_hash, tokens.exceeds_octet[positions].any(axis=1)),
            (last - first,),
            (marker_mask, num_spaces),
            (marker_mask, num_spaces > 0, gaps[first], ends_word),
            (marker_mask, words[last]),
            (marker_mask, num_digits > 0, np.minimum(num_lowercase_words, 2)),
            (words[first],),
            (words[last],),
            (cue_word,),
            (cue_word, shape_hash),
            (words[first - 2], words[first - 1]),
            (*left_context, shapes[first]),
            (shapes[first - 2], gaps[first - 1], *left_context),
            (shapes[last], *right_context),
            (*right_context, gaps[last + 2], shapes[last + 2]),
        )


def _hash_features(*features: Sequence[np.ndarray]) -> np.ndarray:
    """Return one column per feature: a multiply-shift hash of its component values, using per-feature multipliers."""
    values = np.array(list(chain(*features)), np.int64)
    starts = [0, *accumulate(map(len, features[:-1]))]
    sums = (
        np.add.reduceat(values * _HASH_MULTIPLIERS[: len(values), None], starts).T
        + _HASH_MULTIPLIERS[-len(features) :]
    )
    return (sums >> 48) % NUM_FEATURES
