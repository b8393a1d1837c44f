"""Words of letters and digits, for operators that compare texts by their vocabulary."""

from __future__ import annotations

#: A to Z become a to z; every other ASCII character that isn't a letter or a digit becomes a space.
_LOWERED = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else 0x20 for c in range(256))


def vocabulary_words(text: str | None) -> list[bytes]:
    """The words of a whole text in UTF-8: runs of ASCII letters, digits and any other characters beyond ASCII.

    Only A to Z are lower-cased. A null text has no words.
    """
    return (text or "").encode().translate(_LOWERED).split()
