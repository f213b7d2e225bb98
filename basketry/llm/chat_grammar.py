"""A chat template with a deterministic parser, used to pick the lowest escape level at which a turn round-trips."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

ESCAPE_LEVELS = 4


class Turn(NamedTuple):
    role: str
    text: str


class GrammarError(ValueError):
    """Raised when a text is not a sequence of well-formed turns."""


def _regex_alternation(strings: Sequence[str]) -> str:
    return "|".join(map(re.escape, strings))


class _DelimitedField:
    """A field that ends at its terminator and may not contain any other unescaped control string.

    The escape character followed by itself, or by the first character of a control string, decodes to that
    second character. Anywhere else it is a literal.
    """

    def __init__(self, terminator: str, forbidden: Sequence[str], escape: str):
        controls = [terminator, *forbidden]
        escapable = [escape, *(control[0] for control in controls)]
        self.terminator, self.escape = terminator, escape
        self.escaped = re.compile(
            f"{re.escape(escape)}({_regex_alternation(escapable)})"
        )
        self.tokens = re.compile(
            f"{self.escaped.pattern}|{_regex_alternation(controls)}"
        )
        self.conflicts = [
            re.compile(_regex_alternation(strings))
            for strings in (controls, [escape, *controls], escapable)
        ]

    def write(self, content: str, level: int) -> str:
        """Escape `content` at the given level.

        Level 0 escapes nothing, 1 escapes control strings, 2 also escapes the escape character, and 3 escapes
        every character that could start either.
        """
        return (
            self.conflicts[level - 1].sub(lambda match: self.escape + match[0], content)
            if level
            else content
        )

    def unescape(self, text: str) -> str:
        return self.escaped.sub(r"\1", text)

    def end(self, text: str, start: int) -> int:
        """Return the offset of the terminator of the field that begins at `start`."""
        control = next(
            (token for token in self.tokens.finditer(text, start) if token[1] is None),
            None,
        )
        if control is None or control[0] != self.terminator:
            raise GrammarError(
                f"the field at {start} does not end with {self.terminator!r}"
            )
        return control.start()


class ChatTemplate:
    """Renders and parses turns in the format `opening`, role, `separator`, text, `closing`, newline."""

    def __init__(
        self,
        opening: str = "### ",
        separator: str = ": ",
        closing: str = "</turn>",
        escape: str = "\\",
    ):
        if (
            len(escape) != 1
            or not (opening and separator and closing)
            or escape in opening + separator + closing
        ):
            raise ValueError(
                "a template needs three control strings, and one escape character that is in none"
            )
        self.opening = opening
        self.separator = separator
        self.ending = closing + "\n"
        self.role = _DelimitedField(separator, [opening, closing], escape)
        self.body = _DelimitedField(closing, [opening], escape)

    def parse(self, text: str) -> Iterator[tuple[Turn, int, int]]:
        """Yield each turn of a formatted text, with the start and end code point offsets of its escaped body."""
        pos = 0
        while pos < len(text):
            if not text.startswith(self.opening, pos):
                raise GrammarError(f"no turn opens at {pos}")
            role_start = pos + len(self.opening)
            role_end = self.role.end(text, role_start)
            start = role_end + len(self.separator)
            end = self.body.end(text, start)
            if not text.startswith(self.ending, end):
                raise GrammarError(f"the turn at {pos} does not end its line")
            yield Turn(
                self.role.unescape(text[role_start:role_end]),
                self.body.unescape(text[start:end]),
            ), start, end
            pos = end + len(self.ending)

    def render(self, turns: Sequence[Turn]) -> str:
        """Render turns so that `parse` recovers them exactly. Turns that already round-trip are not escaped."""
        candidates = (
            "".join(self._render_turn(turn, level) for turn in turns)
            for level in range(ESCAPE_LEVELS)
        )
        return self._first_faithful(candidates, turns)

    def _render_turn(self, turn: Turn, min_level: int) -> str:
        def render_at_level(level: int) -> str:
            role = self.role.write(turn.role, level)
            text = self.body.write(turn.text, level)
            return f"{self.opening}{role}{self.separator}{text}{self.ending}"

        return self._first_faithful(
            map(render_at_level, range(min_level, ESCAPE_LEVELS)), [turn]
        )

    def _first_faithful(self, candidates: Iterator[str], turns: Sequence[Turn]) -> str:
        for text in candidates:
            try:
                if [turn for turn, _, _ in self.parse(text)] == list(turns):
                    return text
            except GrammarError:
                continue
        raise GrammarError(
            "the template cannot tell its control strings from escaped content"
        )
