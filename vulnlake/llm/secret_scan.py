"""Secret detection using regex rules and entropy thresholds, in pure Spark SQL.

The whole scan is one expression per row, so it needs no shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake.llm.documents import evaluate_once, text_or_empty, with_struct_fields


@dataclass(frozen=True)
class SecretRule:
    """Flags matches of ``pattern`` whose capture ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Flags runs of ``alphabet`` whose :func:`max_window_entropy` is at least ``min_entropy``.

    A class with ``is_fallback`` set applies only to candidates that no primary class flags.
    """

    kind: str
    alphabet: str
    window: int
    min_entropy: float
    is_fallback: bool = False


SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)

# Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("random_hex", string.hexdigits, 32, 3.3),
    CharacterClass("random_upper", string.ascii_uppercase + string.digits, 20, 3.45),
    CharacterClass(
        "random_base64", string.ascii_letters + string.digits + "+/_-", 32, 4.3
    ),
    CharacterClass(
        "random_mixed", string.ascii_letters + string.digits, 24, 3.95, True
    ),
    CharacterClass(
        "random_lower", string.ascii_lowercase + string.digits, 24, 3.65, True
    ),
)

# Common false positives for the entropy check: text without digits, UUIDs, path segments containing
# a placeholder or sequential characters, integrity checksums, and identifiers or paths made of
# words and numbers.
ALLOW_LIST = (
    r"^\D*$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i)(?<![^/])[^/]*?(?:example|sample|dummy|placeholder|changeme|abcdefgh|01234567)[^/]*+",
    r"^sha(1|256|384|512)-.*",
    r"^[a-z]*+(?:[A-Z][a-z]{2,}+\d*+){3,}+$",
    r"^[a-z]*+\d++[a-z]*+$",
    r"^(?:(?:[A-Z]?[a-z]++\d?|\d++)?+(?:[/_-]|$))++$",
)

# Fixed-point units per bit. Summing entropy as integers avoids accumulating rounding error.
_FIXED_POINT_SCALE = 2**32

# Long runs are scanned in chunks of this many windows, stopping at the first high-entropy chunk.
_WINDOWS_PER_CHUNK = 128


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = SECRET_RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each suspected secret.

    Each rule reports its leftmost non-overlapping matches. Each character class reports runs with
    any high-entropy window, so padding around a key does not hide it. Parts of a candidate string
    that match ``allow_list`` are masked for the entropy check, but never for the rules.

    Offsets are 0-based code point positions, with ``end`` exclusive. Spans are sorted by ``start``,
    then by rule and class order. Null or empty text produces no spans, and ``doc_id`` is not
    read. See :mod:`vulnlake.llm.documents` for the other conventions.
    """
    text = text_or_empty()
    kinds = F.lit([detector.kind for detector in (*rules, *classes)])
    spans = [_find_rule_spans(text, rule, order) for order, rule in enumerate(rules)]
    if classes:
        spans.append(
            _find_high_entropy_spans(text, classes, allow_list, first_order=len(rules))
        )
    secrets = F.transform(
        F.sort_array(F.concat(*spans)),
        lambda span: F.struct(
            kinds[span["order"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return with_struct_fields(docs, F.struct(secrets.alias("secrets")))


def max_window_entropy(run: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all sliding windows.

    A window's entropy is ``log2(window) - term_sum / window``, where ``term_sum`` is the sum of
    ``c * log2(c)`` over its character counts. Each step updates two counts, and so two terms.
    ``run`` must contain only ``alphabet`` characters. Returns null if it is shorter than ``window``.
    """
    float_terms = (count * math.log2(count or 1) for count in range(window + 1))
    terms = F.lit([round(term * _FIXED_POINT_SCALE) for term in float_terms]).cast(
        "array<long>"
    )
    # The window starts before the run, filled with a padding symbol that is not in the alphabet.
    pad_symbol = len(alphabet)

    def build_state(counts: Column, term_sum: Column, min_sum: Column) -> Column:
        return F.struct(
            counts.alias("counts"), term_sum.alias("load"), min_sum.alias("least")
        )

    def update_count(
        state: Column, symbol: Column, delta: int, is_full: Column
    ) -> Column:
        counts = state["counts"]
        count = state["counts"][symbol]
        head = F.slice(counts, 1, symbol)
        tail = F.slice(counts, symbol + 2, pad_symbol)
        term_sum = state["load"] + terms[count + delta] - terms[count]
        min_sum = F.least(state["least"], F.when(is_full, term_sum))
        return build_state(
            F.concat(head, F.array(count + delta), tail), term_sum, min_sum
        )

    def min_term_sum(symbols: Column) -> Column:
        def slide_window(acc: Column, i: Column) -> Column:
            outgoing = F.coalesce(F.get(symbols, i - window), F.lit(pad_symbol))
            return evaluate_once(
                update_count(acc, outgoing, -1, F.lit(False)),
                lambda state: update_count(state, symbols[i], 1, i >= window - 1),
            )

        initial_state = build_state(
            F.lit([0] * pad_symbol + [window]), terms[window], F.lit(None).cast("long")
        )
        return F.aggregate(
            F.transform(symbols, lambda _, i: i), initial_state, slide_window
        )["least"]

    symbols = F.transform(
        F.split(run, ""), lambda char: F.position(char, F.lit(alphabet)) - 1
    )
    return math.log2(window) - evaluate_once(symbols, min_term_sum) / (
        window * _FIXED_POINT_SCALE
    )


def _find_rule_spans(text: Column, rule: SecretRule, order: int) -> Column:
    def filter_by_min_length(matches: Column) -> Column:
        groups = F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
        spans = F.zip_with(
            matches,
            F.when(F.size(matches) > 0, groups).otherwise(F.array()),
            lambda match, group: F.when(
                F.length(group) >= rule.min_length, _build_span(match, order)
            ),
        )
        return F.array_compact(spans)

    return evaluate_once(
        _find_matches_with_offsets(text, rule.pattern), filter_by_min_length
    )


def _find_high_entropy_spans(
    text: Column,
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    first_order: int,
) -> Column:
    """Extract candidate strings in one pass, then check only those against each character class."""

    def find_class_spans(
        candidate: Column, char_class: CharacterClass, order: int
    ) -> Column:
        runs = _find_matches_with_offsets(
            candidate["value"],
            _build_run_pattern(char_class.alphabet, char_class.window),
        )
        high_entropy_runs = F.filter(
            runs, lambda run: _is_high_entropy(run["value"], char_class)
        )
        return F.transform(
            high_entropy_runs, lambda run: _build_span(run, order, candidate["start"])
        )

    def scan_candidate(candidate: Column) -> Column:
        spans: dict[bool, list[Column]] = {False: [], True: []}
        for order, char_class in enumerate(classes, first_order):
            spans[char_class.is_fallback].append(
                find_class_spans(candidate, char_class, order)
            )
        primary, fallback = (
            F.concat(F.array(), *spans[is_fallback]) for is_fallback in (False, True)
        )
        return evaluate_once(
            primary, lambda hits: F.when(F.size(hits) > 0, hits).otherwise(fallback)
        )

    alphabet = "".join(char_class.alphabet for char_class in classes)
    min_window = min(char_class.window for char_class in classes)
    candidates = _find_matches_with_offsets(
        text, _build_run_pattern(alphabet, min_window)
    )
    if allow_list:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
        candidates = F.transform(
            candidates,
            lambda match: match.withField(
                "value", _mask_matches(match["value"], allow_pattern)
            ),
        )
    return F.flatten(F.transform(candidates, scan_candidate))


def _is_high_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return whether any window of ``run`` reaches the class's entropy threshold.

    Chunks overlap to cover every window. Chunks with too few distinct characters are skipped.
    """
    chunk_length = _WINDOWS_PER_CHUNK + char_class.window - 1
    chunk_pattern = (
        f"(?s)(?=(.{{{char_class.window},{chunk_length}}})).{{1,{_WINDOWS_PER_CHUNK}}}"
    )
    return F.exists(
        F.regexp_extract_all(run, F.lit(chunk_pattern), 1),
        lambda chunk: (
            F.log2(F.size(F.array_distinct(F.split(chunk, ""))))
            >= char_class.min_entropy
        )
        & (
            max_window_entropy(chunk, char_class.alphabet, char_class.window)
            >= char_class.min_entropy
        ),
    )


def _mask_matches(text: Column, pattern: str) -> Column:
    """Replace each matched character with a space, preserving offsets."""
    parts = F.zip_with(
        F.split(text, pattern),
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda gap, match: F.concat_ws("", gap, F.repeat(F.lit(" "), F.length(match))),
    )
    return F.array_join(parts, "")


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    return f"[{re.escape(''.join(sorted(set(alphabet))))}]{{{min_length},}}"


def _build_span(match: Column, order: int, offset: Column | int = 0) -> Column:
    start = match["start"] + offset
    end = start + F.length(match["value"])
    return F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"))


def _find_matches_with_offsets(text: Column, pattern: str) -> Column:
    """Return each match's ``start`` and ``value``, deriving offsets from match and gap lengths."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        matches = F.zip_with(
            evaluate_once(lengths, _prefix_sums),
            values,
            lambda end, value: F.struct(
                (end - F.length(value)).alias("start"), value.alias("value")
            ),
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan; appending totals one by one is quadratic."""

    def add_shifted(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc, lambda total, i: total + F.coalesce(F.get(acc, i - stride), F.lit(0))
        )

    powers = F.lit([2**power for power in range(31)])
    strides = F.filter(powers, lambda stride: stride < F.size(numbers))
    return F.aggregate(strides, numbers, add_shifted)
