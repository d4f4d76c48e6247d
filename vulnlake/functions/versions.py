"""Parse and compare plain numeric versions, requirements and vulnerable version ranges.

A *plain version* is one to four dot-separated numbers; spaces are ignored everywhere. It is stored
as a *point*: an array of four numbers and a trailing 0, so Spark's array ordering matches version
ordering. A trailing 1 sorts just after that version and before every higher one. This lets every
comparison, inclusive or exclusive, be expressed as a half-open *interval* ``low <= point < high``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM_VERSION_PARTS = 4
_PLAIN_VERSION_PATTERN = r"\d{1,9}(?:\.\d{1,9}){0,3}"
_COMPARISON_PATTERN = rf"(?:[<>]=?|=){_PLAIN_VERSION_PATTERN}"
_VERSION_UPPER_BOUND = "1000000000"


def normalize_requirement(text: Column) -> Column:
    """Return a requirement as stored on a dependency edge: verbatim, or null if empty."""
    return F.nullif(text, F.lit(""))


def parse_plain_version(text: Column) -> Column:
    """Parse a plain version into a point; null for any other text."""
    return _to_version_point(_parse_prefixed_version("", _remove_spaces(text)))


def parse_pinned_version(requirement: Column) -> Column:
    """Parse an exact pin (``=`` and a plain version) into a point; null for other requirements."""
    return _to_version_point(_parse_prefixed_version("=", _remove_spaces(requirement)))


def format_version(point: Column) -> Column:
    """Format a point as a four-part version string, such as ``2.10.0.0``."""
    return F.array_join(
        F.slice(point, 1, _NUM_VERSION_PARTS).cast("array<string>"), "."
    )


def bound_above_version(point: Column) -> Column:
    """Return a bound that sorts after a version and before every higher version."""
    return F.array_append(
        F.slice(point, 1, _NUM_VERSION_PARTS), F.lit(1).cast("bigint")
    )


def parse_version_range(text: Column) -> Column:
    """Parse comma-separated comparisons like ``>= 1.2, < 2`` into an interval; null if invalid."""
    stripped = _remove_spaces(text)

    def parse_comparison(comparison: Column) -> Column:
        op = F.regexp_extract(comparison, "^[<>=]+", 0)
        point = _to_version_point(_split_version(F.ltrim(comparison, F.lit("<>="))))
        return F.struct(op.alias("sign"), point.alias("at"))

    def intersect(interval: Column, comparison: Column) -> Column:
        op = comparison.sign
        point = comparison.at
        above_point = bound_above_version(comparison.at)
        low = F.when(op.isin(">=", "="), point).when(op == ">", above_point)
        high = F.when(op.isin("<=", "="), above_point).when(op == "<", point)
        return _make_interval(
            F.greatest(interval.low, low), F.least(interval.high, high)
        )

    is_valid = stripped.rlike(rf"^{_COMPARISON_PATTERN}(?:,{_COMPARISON_PATTERN})*+\z")
    comparisons = F.transform(F.split(stripped, ","), parse_comparison)
    return F.when(is_valid, F.aggregate(comparisons, _unbounded_interval(), intersect))


def parse_requirement_range(requirement: Column) -> Column:
    """Parse a requirement into the interval it allows; null unless it uses only plain versions.

    In addition to ranges, this supports a missing requirement, ``=N.*.*``, ``^V`` (which fixes
    the first non-zero part) and ``~>V`` (which lets only the last part increase).
    """
    stripped = F.coalesce(_remove_spaces(requirement), F.lit(""))
    parts = _split_version(F.regexp_substr(stripped, F.lit(_PLAIN_VERSION_PATTERN)))
    first_nonzero_pos = F.nullif(
        F.array_position(F.transform(parts, lambda n: n > 0), True), F.lit(0)
    )
    num_fixed_parts = (
        F.when(stripped.rlike(r"^=\d{1,9}\.\*\.\*\z"), 1)
        .when(
            stripped.rlike(rf"^\^{_PLAIN_VERSION_PATTERN}\z"),
            F.coalesce(first_nonzero_pos, F.size(parts)),
        )
        .when(
            stripped.rlike(rf"^~>{_PLAIN_VERSION_PATTERN}\z"),
            F.greatest(F.size(parts) - 1, F.lit(1)),
        )
        .cast("int")
    )
    next_series = F.array_append(
        F.slice(parts, 1, num_fixed_parts - 1), F.element_at(parts, num_fixed_parts) + 1
    )
    return (
        F.when(stripped == "", _unbounded_interval())
        .when(
            num_fixed_parts.isNotNull(),
            _make_interval(_to_version_point(parts), _to_version_point(next_series)),
        )
        .otherwise(parse_version_range(requirement))
    )


def interval_contains(interval: Column, point: Column) -> Column:
    """Return whether an interval contains a version; null if either is null."""
    return (interval.low <= point) & (point < interval.high)


def overlap(allowed: Column, vulnerable: Column) -> Column:
    """Classify whether allowed versions are vulnerable: ``never``, ``possible`` or ``always``.

    Returns ``unreadable`` if either interval is null.
    """
    is_disjoint = F.greatest(allowed.low, vulnerable.low) >= F.least(
        allowed.high, vulnerable.high
    )
    return (
        F.when(allowed.isNull() | vulnerable.isNull(), "unreadable")
        .when(is_disjoint, "never")
        .when(
            (vulnerable.low <= allowed.low) & (allowed.high <= vulnerable.high),
            "always",
        )
        .otherwise("possible")
    )


def classify_requirement(requirement: Column) -> Column:
    """Classify a requirement by constraint type, such as ``open``, ``pin`` or ``commit``."""
    stripped = F.coalesce(_remove_spaces(requirement), F.lit(""))
    return (
        F.when(stripped == "", "open")
        .when(stripped.rlike(r"^=\p{XDigit}{40}\z"), "commit")
        .when(stripped.rlike(rf"^={_PLAIN_VERSION_PATTERN}\z"), "pin")
        .when(stripped.contains("||"), "alternatives")
        .when(stripped.contains("*"), "wildcard")
        .when(stripped.rlike(r"^[\^~]"), "compatible")
        .when(stripped.rlike("^[<>]"), "range")
        .otherwise("other")
    )


def _remove_spaces(text: Column) -> Column:
    return F.replace(text, F.lit(" "))


def _split_version(version: Column) -> Column:
    return F.split(version, r"\.").cast("array<bigint>")


def _parse_prefixed_version(prefix: str, text: Column) -> Column:
    version = F.substr(text, F.lit(len(prefix) + 1))
    return F.when(
        text.rlike(rf"^{prefix}{_PLAIN_VERSION_PATTERN}\z"), _split_version(version)
    )


def _to_version_point(parts: Column) -> Column:
    zeros = F.array_repeat(F.lit(0).cast("bigint"), _NUM_VERSION_PARTS)
    return F.slice(F.concat(parts, zeros), 1, _NUM_VERSION_PARTS + 1)


def _make_interval(low: Column, high: Column) -> Column:
    return F.struct(low.alias("low"), high.alias("high"))


def _unbounded_interval() -> Column:
    return _make_interval(
        _to_version_point(_split_version(F.lit("0"))),
        _to_version_point(_split_version(F.lit(_VERSION_UPPER_BOUND))),
    )
