r"""Chat template grammar, with a renderer that validates every turn with a round-trip parse.

::

    conversation = { opening role separator text closing "\n" }

A control string inside a role or text is literal if preceded by an odd number of backslashes. Backslashes are unescaped
in pairs directly before a control string and are literal everywhere else, so code and paths are left unchanged.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import permutations, product
from typing import NamedTuple

_ESCAPE = "\\"


class Turn(NamedTuple):
    """A single chat message: the speaker's role and the message text."""

    role: str
    text: str


class ChatSyntaxError(ValueError):
    """Raised when text does not match the template's grammar."""


class ChatTemplate:
    """Renders and parses turns delimited by three control strings.

    Raises:
        ValueError: if the control strings contain a backslash or overlap in a way that escaping cannot disambiguate.
    """

    def __init__(
        self, opening: str = "### ", separator: str = ": ", closing: str = "</turn>"
    ) -> None:
        controls = (opening, separator, closing)
        suffixes = tuple(
            control[start:] for control in controls for start in range(1, len(control))
        )
        is_nested = any(inner in outer for inner, outer in permutations(controls, 2))
        if (
            is_nested
            or _ESCAPE in "".join(controls)
            or separator.startswith(suffixes)
            or closing.startswith(suffixes)
        ):
            raise ValueError(
                "control strings must hold no backslash, and neither contain nor overlap each other"
            )
        self._opening, self._closing = opening, closing
        self._role = _DelimitedField(separator, controls)
        self._text = _DelimitedField(closing, (opening, closing))

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered conversation and the ``[start, end)`` span of each turn's escaped text."""
        chunks, spans, offset = [], [], 0
        for turn in turns:
            prefix, text, suffix = next(
                candidate
                for candidate in self._drafts(turn)
                if self._reads_as("".join(candidate), turn)
            )
            chunks += [prefix, text, suffix]
            spans.append((offset + len(prefix), offset + len(prefix) + len(text)))
            offset += len(prefix) + len(text) + len(suffix)
        return "".join(chunks), spans

    def parse(self, formatted: str) -> list[Turn]:
        """Parse a rendered conversation into turns in a single left-to-right pass.

        Raises:
            ChatSyntaxError: if a control string is missing or out of place.
        """
        turns, position = [], 0
        while position < len(formatted):
            role, position = self._role.read(
                formatted, _consume_literal(self._opening, formatted, position)
            )
            text, position = self._text.read(formatted, position)
            position = _consume_literal("\n", formatted, position)
            turns.append(Turn(role, text))
        return turns

    def unescape(self, text: str) -> str:
        """Recover a turn's original text from its escaped form."""
        return self._text.read(text + self._closing, 0)[0]

    def _drafts(self, turn: Turn) -> Iterator[tuple[str, str, str]]:
        """Yield candidate renderings of a turn at increasing escape levels. The last one always round-trips."""
        for role_level, text_level in product(range(_DelimitedField.LEVELS), repeat=2):
            prefix = (
                self._opening
                + self._role.escaped(turn.role, role_level)
                + self._role.terminator
            )
            yield prefix, self._text.escaped(
                turn.text, text_level
            ), self._closing + "\n"

    def _reads_as(self, formatted: str, turn: Turn) -> bool:
        try:
            return self.parse(formatted) == [turn]
        except ChatSyntaxError:
            return False


class _DelimitedField:
    """A free-text field terminated by one control string. Any control string in its content must be escaped."""

    LEVELS = 3

    def __init__(self, terminator: str, controls: tuple[str, ...]) -> None:
        self.terminator = terminator
        self._controls = re.compile(f"({'|'.join(map(re.escape, controls))})")

    def escaped(self, content: str, level: int) -> str:
        """Escape nothing (level 0), control strings (1), or control strings and the backslashes before them (2)."""
        if level == 0:
            return content
        chunks = self._controls.split(content)
        chunks[1::2] = [_ESCAPE + control for control in chunks[1::2]]
        if level == 2:
            chunks[::2] = [
                text + _ESCAPE * _count_trailing_escapes(text) for text in chunks[::2]
            ]
        return "".join(chunks)

    def read(self, formatted: str, position: int) -> tuple[str, int]:
        """Parse the field at ``position`` and return its unescaped content and the position after its terminator."""
        chunks = []
        for control in self._controls.finditer(formatted, position):
            text = formatted[position : control.start()]
            escape_pairs, is_escaped = divmod(_count_trailing_escapes(text), 2)
            chunks.append(text.rstrip(_ESCAPE) + _ESCAPE * escape_pairs)
            position = control.end()
            if is_escaped:
                chunks.append(control[0])
            elif control[0] == self.terminator:
                return "".join(chunks), position
            else:
                raise ChatSyntaxError(f"unexpected {control[0]!r} at {control.start()}")
        raise ChatSyntaxError(f"no {self.terminator!r} after {position}")


def _count_trailing_escapes(text: str) -> int:
    return len(text) - len(text.rstrip(_ESCAPE))


def _consume_literal(expected: str, formatted: str, position: int) -> int:
    if not formatted.startswith(expected, position):
        raise ChatSyntaxError(f"no {expected!r} at {position}")
    return position + len(expected)
