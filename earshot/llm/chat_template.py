"""The chat template: render turns with typed content parts as text, and parse them back.

    <turn><role>user</role>What is in <image>?</turn>
    <turn><role>assistant</role>A cat.</turn>

Template tags inside a role or text are escaped by inserting a backslash after the ``<``. This prevents
tag injection, leaves all other text unchanged, and is reversed by removing one backslash.
"""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

TURN_START = "<turn><role>"
ROLE_END = "</role>"
TURN_END = "</turn>\n"
TAG_LOOKAHEAD = r"(?=\\*/?(?:turn|role|image|audio|document|attachment)>)"
TAG_START = re.compile(f"<{TAG_LOOKAHEAD}")
ESCAPED_TAG_START = re.compile(rf"<\\{TAG_LOOKAHEAD}")
TURN_PATTERN = re.compile(f"{TURN_START}(.*?){ROLE_END}(.*?){TURN_END}", re.DOTALL)
# The four tags around a turn plus the trailing newline.
TOKENS_PER_TURN = 5
CHARS_PER_TURN = len(TURN_START + ROLE_END + TURN_END)
# Pixel, second or page counts above this limit indicate corrupt data and are treated as unknown.
MAX_ATTACHMENT_DIMENSION = 10**9

MessagePart = Mapping[str, object]


def escape(text: str) -> str:
    """Escape any template tags in a text."""
    return TAG_START.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return ESCAPED_TAG_START.sub("<", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn. Attachments appear as their placeholders."""
    return (
        (unescape(role), unescape(body))
        for role, body in TURN_PATTERN.findall(formatted)
    )


@dataclass(frozen=True)
class AttachmentTokenCosts:
    """How many tokens a model expands each placeholder to. An attachment of unknown size counts as one token."""

    patch_pixels: int = 28
    most_image_tokens: int = 4096
    tokens_per_second: float = 25.0
    tokens_per_page: int = 1024


class TurnWriter:
    """A visitor that renders the parts of one turn as text, in order.

    After ``finish``, ``spans`` holds the ranges of escaped text within the formatted turn,
    and ``attachments`` holds ``(type, uri, start, n_tokens)`` for each placeholder. Offsets are in
    code points.
    """

    def __init__(self, role: str, token_costs: AttachmentTokenCosts) -> None:
        self._expansion, self._pending = token_costs, []
        self._pieces = [f"{TURN_START}{escape(role)}{ROLE_END}"]
        self._length = len(self._pieces[0])
        self.spans: list[tuple[int, int]] = []
        self.attachments: list[tuple[str | None, str | None, int, int]] = []

    def visit(self, part: MessagePart | None) -> None:
        """Dispatch a part to the visitor method for its ``type``. Null parts are skipped."""
        if part is not None:
            getattr(self, f"visit_{part['type']}", self.visit_unknown)(part)

    def visit_text(self, part: MessagePart) -> None:
        """Buffer text before escaping it, since a tag could be split across adjacent parts."""
        self._pending.append(part.get("text") or "")

    def visit_image(self, part: MessagePart) -> None:
        """Write an image placeholder costing one token per patch, capped because models downscale large images."""
        n_cols, n_rows = (
            math.ceil(_get_dimension(part, dim) / self._expansion.patch_pixels)
            for dim in ("width", "height")
        )
        self._attach(
            "<image>", part, min(n_cols * n_rows, self._expansion.most_image_tokens)
        )

    def visit_audio(self, part: MessagePart) -> None:
        """Write an audio placeholder with a token cost proportional to its duration."""
        self._attach(
            "<audio>",
            part,
            _get_dimension(part, "seconds") * self._expansion.tokens_per_second,
        )

    def visit_document(self, part: MessagePart) -> None:
        """Write a document placeholder with a token cost proportional to its page count."""
        self._attach(
            "<document>",
            part,
            _get_dimension(part, "pages") * self._expansion.tokens_per_page,
        )

    def visit_unknown(self, part: MessagePart) -> None:
        """Write a generic placeholder for any other part type, preserving its position and URI."""
        self._attach("<attachment>", part, 1)

    def finish(self) -> str:
        """Close the turn and return its text."""
        self._write(TURN_END)
        return "".join(self._pieces)

    def _attach(self, placeholder: str, part: MessagePart, n_tokens: float) -> None:
        start = self._write(placeholder)
        self.attachments.append(
            (part["type"], part.get("uri"), start, max(1, math.ceil(n_tokens)))
        )

    def _write(self, tag: str) -> int:
        """Flush the buffered text, write a tag, and return the tag's start offset."""
        text, self._pending = escape("".join(self._pending)), []
        if text:
            self.spans.append((self._length, self._length + len(text)))
        self._pieces += [text, tag]
        self._length += len(text) + len(tag)
        return self._length - len(tag)


def _get_dimension(part: MessagePart, name: str) -> float:
    value = part.get(name) or 0
    return value if 0 < value <= MAX_ATTACHMENT_DIMENSION else 0
