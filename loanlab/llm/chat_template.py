r"""Chat template rendering and parsing for typed content parts.

A turn is rendered as ``<|im_start|>role``, a newline, its content, ``<|im_end|>`` and a newline. Images, audio and
documents are represented by placeholders such as ``<|image|>``. All control tokens begin with ``<|``. To prevent token
injection, ``<|`` in message text is escaped as ``<\|``, and already escaped sequences get an additional backslash.
"""

import math
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import quote, unquote

_START, _END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(rf"{re.escape(_START)}([^\n]*)\n(.*?){re.escape(_END)}\n", re.DOTALL)
_PLACEHOLDER = re.compile(r"<\|(image|audio|document)\|>")


def escape(text: str) -> str:
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(?=\\*\|)", "<", text)


@dataclass(frozen=True)
class ChatSettings:
    """Configures which roles contribute to the loss and how many tokens each placeholder type expands to.

    Missing image dimensions and audio durations use the configured defaults. A missing page count defaults to one.
    """

    learned_roles: tuple[str, ...] = ("assistant",)
    patch_pixels: int = 28
    default_side_pixels: int = 448
    tokens_per_second: float = 25.0
    default_seconds: float = 30.0
    tokens_per_page: int = 576


class Attachment(NamedTuple):
    type: str
    uri: str | None
    start: int
    tokens: int


def _positive_or_default(value: float | None, default: float) -> float:
    return value if value is not None and 0 < value < math.inf else default


@dataclass
class Transcript:
    """Visitor that renders turns into a single string. Unknown part types are treated as text."""

    settings: ChatSettings
    turns: int = 0
    length: int = 0
    control_tokens: int = 0
    plain_texts: list[str] = field(default_factory=list)
    loss_spans: list[tuple[int, int]] = field(default_factory=list)
    attachments: list[Attachment] = field(default_factory=list)
    _written: list[str] = field(default_factory=list)
    _waiting: list[str] = field(default_factory=list)
    _is_learned: bool = False

    @property
    def text(self) -> str:
        return "".join(self._written)

    def visit_turn(self, role: str, parts: Iterable[Mapping]) -> None:
        handlers = {
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        self.turns += 1
        self._is_learned = role in self.settings.learned_roles
        self._write_control(_START)
        self._write_plain(f"{quote(role)}\n")
        for part in parts:
            handlers.get(part.get("type"), self.visit_text)(part)
        self._flush_text()
        self._write_control(_END)
        self._write_plain("\n")

    def visit_text(self, part: Mapping) -> None:
        # Buffer adjacent text parts and escape them together, since a control token could span two parts.
        self._waiting.append(part.get("text") or "")

    def visit_image(self, part: Mapping) -> None:
        sizes = (
            _positive_or_default(part.get(dim), self.settings.default_side_pixels)
            for dim in ("width", "height")
        )
        self._attach(
            part,
            math.prod(math.ceil(size / self.settings.patch_pixels) for size in sizes),
        )

    def visit_audio(self, part: Mapping) -> None:
        seconds = _positive_or_default(
            part.get("seconds"), self.settings.default_seconds
        )
        self._attach(part, math.ceil(seconds * self.settings.tokens_per_second))

    def visit_document(self, part: Mapping) -> None:
        self._attach(
            part,
            _positive_or_default(part.get("pages"), 1) * self.settings.tokens_per_page,
        )

    def _attach(self, part: Mapping, num_tokens: int) -> None:
        self._flush_text()
        self.attachments.append(
            Attachment(part["type"], part.get("uri"), self.length, num_tokens)
        )
        self._write_control(f"<|{part['type']}|>", num_tokens)

    def _flush_text(self) -> None:
        text, self._waiting = escape("".join(self._waiting)), []
        if text and self._is_learned:
            self.loss_spans.append((self.length, self.length + len(text)))
        self._write_plain(text)

    def _write_plain(self, text: str) -> None:
        self.plain_texts.append(text)
        self._write(text)

    def _write_control(self, text: str, num_tokens: int = 1) -> None:
        self.control_tokens += num_tokens
        self._write(text)

    def _write(self, text: str) -> None:
        self._written.append(text)
        self.length += len(text)


def parse(formatted_text: str) -> list[tuple[str, list[str], list[str]]]:
    """Parse each turn into its role, its unescaped text segments, and the attachment types between those segments."""
    turns = (
        (role, _PLACEHOLDER.split(content))
        for role, content in _TURN.findall(formatted_text)
    )
    return [
        (unquote(role), [unescape(text) for text in segments[::2]], segments[1::2])
        for role, segments in turns
    ]
