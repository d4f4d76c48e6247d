"""Detect licence notices by looking up each text's rarest licence words in a positional index.

The index contains every word of every key phrase. A match requires all of its template's key
phrases, so intersecting the start positions implied by any two of their words misses no matches.
Using the two rarest words leaves the fewest candidates to verify.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from difflib import SequenceMatcher

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.llm.documents import apply_text_udf, with_struct_fields
from vulnlake.llm.license_templates import (
    FAMILY_NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from vulnlake.llm.words import normalize_ascii

_RESULT_SCHEMA = """struct<
    n_words: long,
    licenses: array<struct<start: long, template: int, label: string, score: double>>
>"""
# Number of a text's words whose postings are intersected for each template.
_MIN_MATCHING_WORDS = 2

# The gap between two key phrases may vary by this many words, plus half the gap in the template.
_POSITION_TOLERANCE = 3


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = (*FAMILY_NAME_TEMPLATES, *NOTICE_TEMPLATES),
    min_score: float = 0.6,
    rarity: Mapping[bytes, float] | None = None,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all template matches in the text.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
    A match has a ``start`` (the 0-based word offset of its first key phrase), a ``template`` index,
    a ``label`` and a ``score`` (the IDF-weighted fraction of the template that matched). Matches
    are ordered by start, then by template. The index has no false negatives: the result equals a
    brute-force scan of every template at every position.

    A null or empty text has no words and no matches, and ``doc_id`` is not read. See
    :mod:`vulnlake.llm.documents` for the other rules.

    Args:
        docs: The corpus.
        templates: The licence templates to search for.
        min_score: The minimum score of a match.
        rarity: Precomputed weights from :func:`compute_word_idf`. By default they are computed
            from ``docs``.

    Raises:
        ValueError: A template has no words, or does not contain one of its key phrases.
    """
    index = LicenseIndex(
        templates, rarity or compute_word_idf(docs, templates), min_score
    )
    return with_struct_fields(
        docs, apply_text_udf(_RESULT_SCHEMA, lambda: index.search)
    )


def compute_word_idf(
    docs: DataFrame, templates: Iterable[LicenseTemplate]
) -> dict[bytes, float]:
    """Compute the inverse document frequency (IDF) of each template word over ``docs``."""
    vocabulary = frozenset(
        word for template in templates for word in _words(template.text.encode())
    )

    def extract_terms(text: bytes) -> list[bytes]:
        # Emit an empty token for every text to count the documents in the same pass.
        return [b"", *vocabulary.intersection(_words(text))]

    words = docs.select(
        F.explode(apply_text_udf("array<binary>", lambda: extract_terms)).alias("word")
    )
    counts = Counter(
        {bytes(word): n for word, n in words.groupBy("word").count().collect()}
    )
    return {
        word: 1 + math.log((1 + counts[b""]) / (1 + counts[word]))
        for word in vocabulary
    }


class LicenseIndex:
    """An inverted index from each key phrase word to its templates and allowed offsets."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        rarity: Mapping[bytes, float],
        min_score: float,
    ) -> None:
        self._rarity, self._min_score = rarity, min_score
        self._wordings = [_CompiledTemplate(template, rarity) for template in templates]
        self._postings = defaultdict(list)
        for template_id, compiled in enumerate(self._wordings):
            for word, offsets in compiled.mandatory.items():
                self._postings[word].append((template_id, offsets))
        self._indexed = frozenset(self._postings)

    def search(self, text: bytes) -> tuple[int, list[tuple[int, int, str, float]]]:
        """Return the text's word count and licence matches."""
        words = _words(text)
        return len(words), self.verified(words, self._candidates(words))

    def verified(
        self, words: list[bytes], candidates: Iterable[tuple[int, int]]
    ) -> list[tuple[int, int, str, float]]:
        """Score the ``(start, template_id)`` candidates and return those that match."""
        return [
            (start, template_id, self._wordings[template_id].label, score)
            for start, template_id in sorted(candidates)
            if (score := self._wordings[template_id].score(words, start))
            and score >= self._min_score
        ]

    def _candidates(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        matched_words = self._indexed.intersection(words)
        probes_by_template = {}
        for word in sorted(matched_words, key=self._rarity.get, reverse=True):
            for template_id, offsets in self._postings[word]:
                if template_id not in probes_by_template:
                    probes_by_template[template_id] = (
                        []
                        if self._wordings[template_id].mandatory.keys() <= matched_words
                        else None
                    )
                if (
                    probes_by_template[template_id] is not None
                    and len(probes_by_template[template_id]) < _MIN_MATCHING_WORDS
                ):
                    probes_by_template[template_id].append((word, offsets))
        positions = {
            word: []
            for probes in probes_by_template.values()
            for word, _ in probes or ()
        }
        for position, word in enumerate(words if positions else ()):
            if word in positions:
                positions[word].append(position)
        for template_id, probes in probes_by_template.items():
            starts = [
                {pos - offset for pos in positions[word] for offset in word_offsets}
                for word, word_offsets in probes or ()
            ]
            yield from (
                (start, template_id) for start in set.intersection(*starts or [set()])
            )


class _CompiledTemplate:
    """A tokenized template, with each ``mandatory`` word's offsets from the first key phrase."""

    def __init__(
        self, template: LicenseTemplate, rarity: Mapping[bytes, float]
    ) -> None:
        self.label = template.label
        self._words = _words(template.text.encode())
        self.mandatory: dict[bytes, range] = {}
        self._weights = [rarity[word] for word in self._words]
        self._phrases: list[tuple[int, list[bytes], int]] = []
        end = total_tolerance = 0
        for text in template.key_phrases or (template.text,):
            phrase = _words(text.encode())
            position = _find_first_occurrence(
                phrase, self._words, range(end, len(self._words))
            )
            if not phrase or position is None:
                raise ValueError(
                    f"{text!r} is no phrase of the template for {template.label}"
                )
            tolerance = (
                _POSITION_TOLERANCE + (position - end) // 2 if self._phrases else 0
            )
            self._phrases.append((position, phrase, tolerance))
            end = position + len(phrase)
            total_tolerance = total_tolerance + tolerance
            for offset, word in enumerate(phrase, position - self._phrases[0][0]):
                self.mandatory.setdefault(
                    word, range(offset - total_tolerance, offset + total_tolerance + 1)
                )

    def score(self, words: list[bytes], start: int) -> float:
        """Return the template's weighted fraction matched in order, or 0 if a key phrase is missing."""
        offset = start - self._phrases[0][0]
        segments, template_end, text_end = [], 0, max(offset - _POSITION_TOLERANCE, 0)
        for position, phrase, tolerance in self._phrases:
            starts = (
                offset + position + shift
                for shift in sorted(range(-tolerance, tolerance + 1), key=abs)
            )
            match_start = _find_first_occurrence(
                phrase, words, (pos for pos in starts if pos >= text_end)
            )
            if match_start is None:
                return 0.0
            segments.append((template_end, position, words[text_end:match_start]))
            offset, template_end, text_end = (
                match_start - position,
                position + len(phrase),
                match_start + len(phrase),
            )
        stop = len(self._words)
        segments.append(
            (template_end, stop, words[text_end : offset + stop + _POSITION_TOLERANCE])
        )
        return 1 - math.fsum(
            self._missing(*segment) for segment in segments
        ) / math.fsum(self._weights)

    def _missing(self, start: int, stop: int, text_words: list[bytes]) -> float:
        """Sum the weights of the words in a template segment that ``text_words`` does not match."""
        weights = self._weights[start:stop]
        opcodes = SequenceMatcher(
            None, self._words[start:stop], text_words, autojunk=False
        ).get_opcodes()
        return math.fsum(
            sum(weights[low:high]) for tag, low, high, *_ in opcodes if tag != "equal"
        )


def _words(text: bytes) -> list[bytes]:
    return normalize_ascii(text).split()


def _find_first_occurrence(
    phrase: list[bytes], words: list[bytes], starts: Iterable[int]
) -> int | None:
    matches = (pos for pos in starts if words[pos : pos + len(phrase)] == phrase)
    return next(matches, None)
