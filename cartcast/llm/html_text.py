"""Decode character references in HTML text."""

import re
from html import unescape

# Python rejects integer strings with thousands of digits. The first eight significant digits are
# enough to determine the character.
_LONG_NUMERIC_REFERENCE = re.compile(r"&#0*+([0-9]{0,8})[0-9]*+(?<=[0-9]{9})")


def unescape_html(text: str) -> str:
    """Decode character references. Out-of-range code points of any length become U+FFFD."""
    if "&" not in text:
        return text
    return unescape(_LONG_NUMERIC_REFERENCE.sub(r"&#0\1", text))
