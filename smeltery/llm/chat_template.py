"""Typed content parts and the chat template that renders them as the text of a turn.

A turn consists of ``<turn>``, the role, a newline, the content, ``</turn>`` and a newline.
Attachments are rendered as placeholders such as ``<image>``. Text is escaped by doubling
backslashes and inserting a backslash after the ``<`` of each control string, so it cannot end a
turn or inject a placeholder. Unescaping removes the leading backslash of each escape sequence.
"""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, fields
from typing import Protocol

TURN_START, TURN_END = "<turn>", "</turn>\n"

PLACEHOLDER = re.compile("<(?:image|audio|document)>")
_ESCAPE_PATTERN = re.compile(r"\\|<(?=(?:/?turn|image|audio|document)>)")
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_TURN_PATTERN = re.compile(
    rf"{TURN_START}((?:[^\\\n]|\\.)*+)\n(.*?){TURN_END}", re.DOTALL
)


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def read_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield the unescaped role and text of each turn, with attachment placeholders removed."""
    for role, content in _TURN_PATTERN.findall(formatted_text):
        yield unescape(role), "".join(map(unescape, PLACEHOLDER.split(content)))


class PartVisitor(Protocol):
    def visit_text(self, part: "TextPart") -> None: ...
    def visit_image(self, part: "ImagePart") -> None: ...
    def visit_audio(self, part: "AudioPart") -> None: ...
    def visit_document(self, part: "DocumentPart") -> None: ...


@dataclass(frozen=True)
class TextPart:
    text: str = ""

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class ImagePart:
    uri: str | None = None
    width: int = 0
    height: int = 0

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class AudioPart:
    uri: str | None = None
    seconds: float = 0.0

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class DocumentPart:
    uri: str | None = None
    pages: int = 0

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


Part = TextPart | ImagePart | AudioPart | DocumentPart
_PART_TYPES = {
    "text": TextPart,
    "image": ImagePart,
    "audio": AudioPart,
    "document": DocumentPart,
}


def part_of(row: Mapping) -> Part:
    """Build a part from a row. A missing ``kind`` defaults to text, an unknown one to document."""
    part_type = _PART_TYPES.get(row.get("kind") or "text", DocumentPart)
    field_values = {field.name: row.get(field.name) for field in fields(part_type)}
    return part_type(
        **{name: value for name, value in field_values.items() if value is not None}
    )


@dataclass(frozen=True)
class AttachmentCosts:
    """Encoder settings that determine how many tokens an attachment placeholder expands to."""

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256


def _round_up_units(amount: float) -> int:
    """Round up to an integer, returning 1 for NaN or values outside the range (1, 2**31)."""
    return math.ceil(amount) if 1 < amount < 1 << 31 else 1


class Transcript:
    """Visitor that renders the parts of successive turns into a single string.

    Offsets in ``loss_spans`` and each attachment's ``position`` are measured in code points.
    """

    def __init__(self, costs: AttachmentCosts):
        self._costs = costs
        self._pieces: list[str] = []
        # Buffer adjacent text parts and escape them together, as a control string could span parts.
        self._pending: list[str] = []
        self._trained = False
        self.length = self.turns = 0
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[dict] = []

    @property
    def text(self) -> str:
        return "".join(self._pieces)

    def add_turn(self, role: str, parts: Iterator[Part], include_in_loss: bool) -> None:
        """Append a turn, recording its text in ``loss_spans`` if ``include_in_loss`` is set."""
        self._trained = include_in_loss
        self._emit(TURN_START + escape(role).replace("\n", "\\\n") + "\n")
        for part in parts:
            part.accept(self)
        self._flush()
        self._emit(TURN_END)
        self.turns += 1

    def visit_text(self, part: TextPart) -> None:
        self._pending.append(part.text)

    def visit_image(self, part: ImagePart) -> None:
        patch_size = self._costs.patch_pixels
        self._attach(
            "image",
            part.uri,
            _round_up_units(part.width / patch_size)
            * _round_up_units(part.height / patch_size),
        )

    def visit_audio(self, part: AudioPart) -> None:
        self._attach(
            "audio",
            part.uri,
            _round_up_units(part.seconds * self._costs.tokens_per_second),
        )

    def visit_document(self, part: DocumentPart) -> None:
        self._attach(
            "document",
            part.uri,
            _round_up_units(part.pages) * self._costs.tokens_per_page,
        )

    def _emit(self, piece: str) -> None:
        self._pieces.append(piece)
        self.length += len(piece)

    def _flush(self) -> None:
        start = self.length
        self._emit(escape("".join(self._pending)))
        self._pending.clear()
        if self._trained and self.length > start:
            self.loss_spans.append((start, self.length))

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        self._flush()
        self.attachments.append(
            {"kind": kind, "uri": uri, "position": self.length, "tokens": n_tokens}
        )
        self._emit(f"<{kind}>")
