"""Cutting texts into words of ASCII letters, digits and all other characters."""

from __future__ import annotations

#: Lower-cases A-Z and turns every other ASCII character but digits and a-z into a blank.
_FOLD = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def fold(text: str | None) -> bytes:
    """The words of a text in lower case, with one blank between them."""
    return b" ".join((text or "").encode().translate(_FOLD).split())
