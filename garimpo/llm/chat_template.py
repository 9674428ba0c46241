"""Chat template rendering and parsing, with escaping to prevent special token injection."""

from __future__ import annotations

import re

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Every special token starts with "<|". Escaping inserts a backslash between the two characters.
# Prefixes that already have backslashes there also get one more, so escaping is always reversible.
_MARKER_PREFIX_PATTERN = re.compile(r"<(\\*+)\|")
_ESCAPED_MARKER_PREFIX_PATTERN = re.compile(r"<\\(\\*+)\|")
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)


def escape(text: str) -> str:
    """Escape special token prefixes in ``text``, leaving all other text unchanged."""
    return _MARKER_PREFIX_PATTERN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """Reverse ``escape`` and return the original text."""
    return _ESCAPED_MARKER_PREFIX_PATTERN.sub(r"<\1|", text)


def header(role: str) -> str:
    """Return the role header line for a turn. Newlines in the role are percent-encoded."""
    return escape(role).replace("%", "%25").replace("\n", "%0A") + "\n"


def render_turn(body: str) -> str:
    """Wrap ``body`` (the role header and escaped text) in turn markers."""
    return f"{TURN_START}{body}{TURN_END}\n"


def parse_turns(formatted_text: str) -> list[tuple[str, str]]:
    """Parse a formatted window into one unescaped ``(role, text)`` pair per turn."""
    return [
        (unescape(role.replace("%0A", "\n").replace("%25", "%")), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted_text)
    ]
