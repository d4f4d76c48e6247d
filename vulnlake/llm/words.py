"""Normalisation of UTF-8 text into lowercase words."""

from __future__ import annotations

import re
import unicodedata

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_ASCII_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_NON_ASCII_SYMBOL_RE = re.compile(r"[^\x00-\x7f\w]")


def normalize_ascii(text: bytes) -> bytes:
    """Lowercase A-Z and replace non-alphanumeric ASCII with spaces; other bytes are unchanged."""
    return text.translate(_ASCII_TRANSLATION_TABLE)


def normalize_unicode(text: bytes) -> bytes:
    """Apply NFKC normalisation and case folding, and replace each symbol with a space."""
    if not text.isascii():
        casefolded = unicodedata.normalize(
            "NFKC", text.decode(errors="replace")
        ).casefold()
        text = _NON_ASCII_SYMBOL_RE.sub(" ", casefolded).encode()
    return normalize_ascii(text)
