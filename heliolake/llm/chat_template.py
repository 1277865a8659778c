r"""Chat template with turn markers, reversible escaping and attachment placeholders.

    <|im_start|>user
    What is in <|image_1|>?<|im_end|>
    <|im_start|>assistant
    A cat.<|im_end|>

Every special token begins with ``<|``. Roles and text are escaped by inserting one extra backslash
between those two characters, so content cannot inject a turn marker or a placeholder.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

START, END = "<|im_start|>", "<|im_end|>"
ATTACHMENT_KINDS = ("image", "audio", "document", "file")
_TURN = re.compile(f"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL)
_OPENER = re.compile(r"<(?=\\*\|)")
_ESCAPED_OPENER = re.compile(r"<\\(?=\\*\|)")


def escape(text: str) -> str:
    """Escape special tokens in the text."""
    return _OPENER.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED_OPENER.sub("<", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse a formatted chat into ``(role, text)`` pairs. Attachments remain as placeholders."""
    for turn in _TURN.finditer(formatted):
        yield unescape(turn[1]).replace("%0A", "\n").replace("%25", "%"), unescape(
            turn[2]
        )


def count_words(text: str) -> int:
    """Count whitespace-separated words, as a token estimate when no tokenizer is available."""
    return len(text.split())


@dataclass(frozen=True)
class ChatTemplate:
    """Chat rendering settings: the roles to train on and the token cost of each content type."""

    count_tokens: Callable[[str], int] = count_words
    trained_roles: tuple[str, ...] = ("assistant",)
    patch_pixels: int = 28
    default_image_pixels: int = 448
    audio_tokens_per_second: float = 25.0
    default_audio_seconds: float = 30.0
    tokens_per_page: int = 1024

    def render(
        self,
        messages: Sequence[Mapping[str, Any]],
        earlier: Mapping[str, int] | None = None,
    ) -> dict[str, Any]:
        """Render ordered messages and return the text, loss spans, attachments and token count.

        Placeholder numbering continues from ``earlier``, the count of prior attachments by kind.
        """
        visitor = _ContentFlattener(self, earlier)
        for message in messages:
            visitor.visit_message(message["role"] or "", message["parts"] or ())
        return {
            "text": "".join(visitor.written),
            "loss_spans": visitor.loss_spans,
            "attachments": visitor.attachments,
            "n_tokens": visitor.n_tokens,
        }


class _ContentFlattener:
    """Visitor that flattens content parts into text, with one method per part type."""

    def __init__(
        self, template: ChatTemplate, earlier: Mapping[str, int] | None
    ) -> None:
        self.written: list[str] = []
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[tuple[str, str | None, int, int, int]] = []
        self.n_tokens = 0
        self._template = template
        self._length = 0
        self._is_trained = False
        # Buffer adjacent text parts and escape them together, as a special token may span two.
        self._texts: list[str] = []
        self._seen: Counter[str] = Counter(earlier)

    def visit_message(
        self, role: str, parts: Sequence[Mapping[str, Any] | None]
    ) -> None:
        self._is_trained = role in self._template.trained_roles
        header = escape(role.replace("%", "%25").replace("\n", "%0A")) + "\n"
        self._write(START + header, 1 + self._template.count_tokens(header))
        for part in filter(None, parts):
            getattr(
                self, f"visit_{part['type'] or 'text'}_part", self.visit_unknown_part
            )(part)
        self._flush_texts()
        self._write(END + "\n", 1 + self._template.count_tokens("\n"))

    def visit_text_part(self, part: Mapping[str, Any]) -> None:
        self._texts.append(part["text"] or "")

    def visit_image_part(self, part: Mapping[str, Any]) -> None:
        default = self._template.default_image_pixels
        dimensions = _get_part_size(part, "width", default), _get_part_size(
            part, "height", default
        )
        n_patches = math.prod(
            math.ceil(dim / self._template.patch_pixels) for dim in dimensions
        )
        self._attach("image", part, n_patches)

    def visit_audio_part(self, part: Mapping[str, Any]) -> None:
        seconds = _get_part_size(part, "seconds", self._template.default_audio_seconds)
        self._attach(
            "audio", part, math.ceil(seconds * self._template.audio_tokens_per_second)
        )

    def visit_document_part(self, part: Mapping[str, Any]) -> None:
        self._attach(
            "document",
            part,
            _get_part_size(part, "pages", 1) * self._template.tokens_per_page,
        )

    def visit_unknown_part(self, part: Mapping[str, Any]) -> None:
        self._attach("file", part, 1)

    def _attach(self, kind: str, part: Mapping[str, Any], n_tokens: int) -> None:
        self._flush_texts()
        self._seen[kind] += 1
        start, end = self._write(f"<|{kind}_{self._seen[kind]}|>", n_tokens)
        self.attachments.append((kind, part.get("uri"), start, end, n_tokens))

    def _flush_texts(self) -> None:
        text = escape("".join(self._texts))
        self._texts.clear()
        span = self._write(text, self._template.count_tokens(text))
        if text and self._is_trained:
            self.loss_spans.append(span)

    def _write(self, text: str, n_tokens: int) -> tuple[int, int]:
        self.written.append(text)
        self.n_tokens += n_tokens
        self._length += len(text)
        return self._length - len(text), self._length


def _get_part_size(part: Mapping[str, Any], field_name: str, default: float) -> float:
    """Return a size field of the part, or ``default`` if it is missing or out of range."""
    value = part.get(field_name)
    return value if value is not None and 0 < value < 2**31 else default
