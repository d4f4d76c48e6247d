"""String sort keys that reproduce each ecosystem's version ordering.

A key consists of the epoch and release numbers, zero-padded and without trailing zeros, then a
space, then the rank of the suffix. The published orderings of PEP 440, Maven, RubyGems and
Composer are supported; every other ecosystem follows Semantic Versioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOWEST_KEY = ""
HIGHEST_KEY = "~"

# Ranks of suffix tokens. Qualifiers rank from 0 to 8, and an empty rank is equivalent to the
# final release. "*" is the fallback rank in ecosystems that allow unlisted qualifiers.
_END_MARKER = "6"
_ABOVE_POSTRELEASE_MARKER = "8"
_NUMBER_MARKER = "9"
_QUALIFIER_RANKS = {
    "pypi": "dev=0 a=1 alpha=1 b=2 beta=2 c=4 rc=4 pre=4 preview=4 post=7 rev=7 r=7",
    "maven": "a=1 alpha=1 b=2 beta=2 m=3 milestone=3 rc=4 cr=4 snapshot=5 "
    "ga= final= release= sp=7 *=8",
    "rubygems": "*=1",
    "packagist": "dev=0 a=1 alpha=1 b=2 beta=2 rc=4 stable= p=7 pl=7 patch=7",
}

# Captures epoch, release and suffix. Ignores build metadata after "+" and rejects commit hashes.
_VERSION_PATTERN = (
    r"^(?!\p{XDigit}{40}\z)[vV]?(?:(\d{1,18})!)?(\d{1,18}(?:\.\d{1,18})*+)(?!\d)"
    r"([\w.-]*)(?:\+[\w.-]+)?\z"
)
_PADDED_WIDTH = 19


def version_key(ecosystem: Column, version: Column) -> Column:
    """Return the sort key of a version, or null if it is not valid in the ecosystem."""
    suffix = _extract_version_group(version, 3)
    suffix_key = F.when(
        ecosystem.isin(*_QUALIFIER_RANKS), _qualifier_sort_key(ecosystem, suffix)
    )
    suffix_key = suffix_key.otherwise(_semver_prerelease_sort_key(suffix))
    return F.concat(series_lower_bound(version, release_numbers(version)), suffix_key)


def release_numbers(version: Column) -> Column:
    """Extract a version's leading dot-separated numbers as written; null if it is invalid."""
    return F.split(F.nullif(_extract_version_group(version, 2), F.lit("")), r"\.").cast(
        "array<bigint>"
    )


def is_bare_release(version: Column) -> Column:
    """Return whether a version has no suffix after its release numbers."""
    return _extract_version_group(version, 3) == ""


def series_lower_bound(version: Column, numbers: Column) -> Column:
    """Return the bound just below release ``numbers`` and its pre-releases in ``version``'s epoch."""
    release = F.array_join(numbers.cast("array<string>"), ".")
    epoch_and_release = F.concat(
        F.lit("0"), _extract_version_group(version, 1), F.lit("."), release
    )
    return F.concat(
        _zero_pad_numbers(F.regexp_replace(epoch_and_release, r"(?:\.0)++\z", "")),
        F.lit(" "),
    )


def bound_above_key(key: Column) -> Column:
    """Return a bound that sorts after ``key`` and before every higher key."""
    return F.concat(key, F.lit(" "))


def bound_below_prereleases(key: Column) -> Column:
    """Return a bound that sorts before a release and all its pre-releases."""
    return F.left(key, F.length(key) - len(_END_MARKER))


def bound_above_postreleases(key: Column) -> Column:
    """Return a bound that sorts after a Python version and all its post-releases."""
    return F.concat(bound_below_prereleases(key), F.lit(_ABOVE_POSTRELEASE_MARKER))


def release_key(bound: Column) -> Column:
    """Return the key of the final release with the same release numbers as a key or bound."""
    return F.concat(F.substring_index(bound, " ", 1), F.lit(f" {_END_MARKER}"))


def is_prerelease(key: Column) -> Column:
    """Return whether a bound is the key of a version that sorts before its final release."""
    return key.rlike(r" \S") & (key < release_key(key))


def _extract_version_group(version: Column, group: int) -> Column:
    return F.regexp_extract(version, _VERSION_PATTERN, group)


def _zero_pad_numbers(text: Column) -> Column:
    padded = F.regexp_replace(text, r"\d+", "0" * _PADDED_WIDTH + "$0")
    return F.regexp_replace(padded, rf"\d*(\d{{{_PADDED_WIDTH}}})", "$1")


def _qualifier_sort_key(ecosystem: Column, suffix: Column) -> Column:
    """Build a key that compares alphabetic and numeric tokens in order, ignoring zero tokens."""
    ranks_by_ecosystem = F.create_map(
        *(F.lit(text) for pair in _QUALIFIER_RANKS.items() for text in pair)
    )
    ranks = F.str_to_map(
        F.try_element_at(ranks_by_ecosystem, ecosystem), F.lit(" "), F.lit("=")
    )
    normalized_suffix = (
        F.when(ecosystem == "pypi", F.regexp_replace(suffix, r"(?<!\D)-(?=\d)", "post"))
        .when(ecosystem == "rubygems", F.replace(suffix, F.lit("-"), F.lit(".pre.")))
        .otherwise(suffix)
    )

    def append_token_rank(acc: Column, token: Column) -> Column:
        qualifier_rank = F.coalesce(
            ranks[token], F.concat(ranks["*"], token, F.lit("!"))
        )
        rank = (
            F.when(token.rlike(r"^0+\z"), "")
            .when(
                token.rlike(r"^\d"),
                F.concat(F.lit(_NUMBER_MARKER), _zero_pad_numbers(token)),
            )
            .otherwise(qualifier_rank)
        )
        return F.concat(acc, rank)

    tokens = F.regexp_extract_all(F.lower(normalized_suffix), F.lit(r"[a-z]+|\d+"), 0)
    return F.concat(
        F.aggregate(tokens, F.lit(""), append_token_rank), F.lit(_END_MARKER)
    )


def _semver_prerelease_sort_key(suffix: Column) -> Column:
    """Build a key that compares dot-separated identifiers: numbers first, others in ASCII order."""

    def encode_identifier(identifier: Column) -> Column:
        numeric_key = F.concat(F.lit("0"), _zero_pad_numbers(identifier))
        alphanumeric_key = F.concat(F.lit("1"), identifier)
        return F.when(identifier.rlike(r"^\d+\z"), numeric_key).otherwise(
            alphanumeric_key
        )

    identifiers = F.split(F.regexp_replace(suffix, "^[-.]", ""), r"\.")
    return F.when(suffix == "", _END_MARKER).otherwise(
        F.array_join(F.transform(identifiers, encode_identifier), "!")
    )
