"""Fixed per-script limits on the fertility metrics of the public vocabularies, independent of the input corpus.

The limits leave a margin around values measured on translated software messages in 96 languages and 26 scripts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from loanlab.llm.characters import NO_SCRIPT


class Limits(NamedTuple):
    min_chars_per_token: float
    max_fallback_share: float
    min_token_entropy: float


# Limits depend on the vocabulary's coverage of a script: subword tokens, or tokens for most, some or few letters.
_SUBWORD_LIMITS = Limits(1.1, 0.4, 0.55)
_HIGH_COVERAGE_LIMITS = Limits(0.6, 0.6, 0.45)
_PARTIAL_COVERAGE_LIMITS = Limits(0.45, 0.85, 0.45)
_LOW_COVERAGE_LIMITS = Limits(0.26, 0.99, 0.35)
_PERMISSIVE_LIMITS = Limits(0.2, 1.0, 0.0)
# Every vocabulary covers digits and punctuation, so text without letters should not need short or fallback tokens.
_NO_SCRIPT_LIMITS = Limits(2.0, 0.1, 0.55)


@dataclass(frozen=True)
class ScriptLimits:
    """Per-script limits for one vocabulary, with ``others`` as the default for unlisted scripts."""

    by_script: Mapping[str, Limits] = field(default_factory=dict)
    others: Limits = _PERMISSIVE_LIMITS

    def table(self, scripts: Sequence[str]) -> np.ndarray:
        return np.array([self.by_script.get(script, self.others) for script in scripts])


def _limits_for_scripts(scripts: str, limits: Limits) -> dict[str, Limits]:
    return dict.fromkeys(scripts.split(), limits)


_SHARED_SCRIPT_LIMITS = {
    NO_SCRIPT: _NO_SCRIPT_LIMITS,
    **_limits_for_scripts("CYRILLIC LATIN", _SUBWORD_LIMITS),
    **_limits_for_scripts(
        "ARABIC CJK GREEK HANGUL HEBREW HIRAGANA KATAKANA TAMIL THAI",
        _HIGH_COVERAGE_LIMITS,
    ),
}
PUBLIC_LIMITS = {
    "pieces": ScriptLimits(
        {
            **_SHARED_SCRIPT_LIMITS,
            **_limits_for_scripts(
                "ARMENIAN DEVANAGARI GEORGIAN KHMER", _HIGH_COVERAGE_LIMITS
            ),
            **_limits_for_scripts(
                "BENGALI KANNADA MYANMAR SINHALA TELUGU TIBETAN",
                _PARTIAL_COVERAGE_LIMITS,
            ),
        },
        others=_LOW_COVERAGE_LIMITS,
    ),
    # Unlisted scripts have no fallback limit here: clean Georgian or Burmese can encode entirely as fallback tokens.
    "bytes": ScriptLimits(
        {
            **_SHARED_SCRIPT_LIMITS,
            **_limits_for_scripts("ARMENIAN DEVANAGARI", _PARTIAL_COVERAGE_LIMITS),
        }
    ),
}


def compute_weighted_limits(
    table: np.ndarray, letter_counts: np.ndarray
) -> tuple[float, float, float]:
    """Compute a text's limits from its per-script ``letter_counts``, weighting scripts by their maximum token count."""
    (script_ids,) = letter_counts.nonzero()
    if len(script_ids) < 2:
        return tuple(table[letter_counts.argmax()])
    max_tokens = letter_counts[script_ids] / table[script_ids, 0]
    return letter_counts.sum() / max_tokens.sum(), *np.average(
        table[script_ids, 1:], axis=0, weights=max_tokens
    )
