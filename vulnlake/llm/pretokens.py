"""Pre-tokenization: splitting text into the pieces that a BPE tokenizer encodes independently."""

from __future__ import annotations

import functools
import os
import re
import sys
from collections.abc import Callable, Iterable
from operator import itemgetter
from pathlib import Path
from typing import Any

import numpy as np
import tiktoken

# Pre-tokenization regex for the byte-level vocabularies.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_CHAR_CLASS_RE = re.compile(r"\\[pP]\{\w+\}|\\[sSdDwW]")
_ESCAPE_RE = re.compile(rf"{_CHAR_CLASS_RE.pattern}|\\.")
_SET_OR_ESCAPE_RE = re.compile(rf"\[(?:\\.|[^\]\\])+\]|{_ESCAPE_RE.pattern}")
_MAX_BMP_CODE_POINT = 0xFFFF
_NON_BMP_RE = re.compile(r"[\U00010000-\U0010FFFF]")
# Longer texts are matched lazily, which is slower but avoids holding all matches in memory.
_LONG_TEXT_THRESHOLD = 1_000_000


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def build_pretokenizer(
    pattern: str = BYTE_LEVEL_PATTERN,
) -> Callable[[str], Iterable[str]]:
    """Build a function that splits text into pre-tokens using a tokenizer's split pattern.

    Regex engines use different Unicode versions and disagree on thousands of letters, so each
    character class in the pattern is expanded to the code points that tiktoken matches.

    Raises:
        ValueError: The pattern has a capturing group.
    """
    unicode_regex = re.compile(_expand_char_classes(pattern, sys.maxunicode))
    # Classes within the Basic Multilingual Plane compile to bitmaps and match several times faster.
    bmp_regex = re.compile(_expand_char_classes(pattern, _MAX_BMP_CODE_POINT))
    if unicode_regex.groups:
        raise ValueError("the split pattern must not have capturing groups")

    def pretokenize(text: str) -> Iterable[str]:
        regex = unicode_regex if _NON_BMP_RE.search(text) else bmp_regex
        if len(text) > _LONG_TEXT_THRESHOLD:
            return map(itemgetter(0), regex.finditer(text))
        return regex.findall(text)

    return pretokenize


class BoundedCache(dict):
    """A cache that memoizes ``compute`` for short keys and resets when it reaches capacity.

    The initial entries in ``known`` are never evicted.
    """

    _LONGEST_KEY = 48

    def __init__(
        self,
        compute: Callable[[Any], Any],
        known: dict | None = None,
        capacity: int = 600_000,
    ) -> None:
        self._compute, self._known = compute, known or {}
        self._limit = capacity + len(self._known)
        super().__init__(self._known)

    def __missing__(self, key: str | tuple) -> Any:
        if len(self) >= self._limit:
            self.clear()
            self.update(self._known)
        value = self._compute(key)
        if len(key) <= self._LONGEST_KEY:
            self[key] = value
        return value


def _expand_char_classes(pattern: str, max_code_point: int) -> str:
    """Expand the pattern's character classes into explicit ranges up to ``max_code_point``."""

    def expand_escape(escape: re.Match) -> str:
        if not _CHAR_CLASS_RE.fullmatch(escape[0]):
            return escape[0]
        ranges = (
            bounds
            for bounds in _get_code_point_ranges(escape[0])
            if bounds[0] <= max_code_point
        )
        return "".join(
            rf"\U{low:08x}-\U{min(high, max_code_point):08x}" for low, high in ranges
        )

    def expand_match(match: re.Match) -> str:
        expanded = _ESCAPE_RE.sub(expand_escape, match[0])
        return f"[{expanded}]" if _CHAR_CLASS_RE.fullmatch(match[0]) else expanded

    return _SET_OR_ESCAPE_RE.sub(expand_match, pattern)


@functools.cache
def _get_code_point_ranges(escape: str) -> list[tuple[int, int]]:
    """Find a character class's code point ranges using a tokenizer that matches only that class."""
    all_code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    tokenizer = tiktoken.Encoding(
        "sieve", pat_str=escape, mergeable_ranks=byte_ranks, special_tokens={}
    )
    matched = bytes(
        tokenizer.encode_ordinary(all_code_points.tobytes().decode("utf-32-le"))
    ).decode()
    code_points = np.frombuffer(matched.encode("utf-32-le"), "<u4")
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return [(int(run[0]), int(run[-1])) for run in runs]
