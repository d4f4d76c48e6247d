"""Names, URLs and identifiers of repositories and packages."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base URL of the crawled repositories.
REPOSITORY_HOST = "https://github.com/"

_UUID_PATTERN = (
    r"^\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z"
)


def full_name(owner: Column, repo: Column) -> Column:
    """Return the ``owner/repo`` string that identifies a repository."""
    return F.concat(owner, F.lit("/"), repo)


def source_repository_name(owner: Column, repo: Column) -> Column:
    """Return a package's source repository as ``owner/repo``; null if a part is null or empty."""
    return F.when((owner != "") & (repo != ""), full_name(owner, repo))


def repository_url(name: Column) -> Column:
    """Return the URL of the repository named ``owner/repo``."""
    return F.concat(F.lit(REPOSITORY_HOST), name)


def package_url(ecosystem: Column, name: Column) -> Column:
    """Build the purl ``pkg:ecosystem/name``, without version, escaping or case folding."""
    return F.concat(F.lit("pkg:"), ecosystem, F.lit("/"), name)


def component_id(purl: Column) -> Column:
    """Return the UUIDv5 of a package URL in the URL namespace (RFC 4122, section 4.3)."""
    digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), purl.cast("binary")))
    variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    dash = F.lit("-")
    return F.concat(
        digest.substr(1, 8),
        dash,
        digest.substr(9, 4),
        F.lit("-5"),
        digest.substr(14, 3),
        dash,
        variant,
        digest.substr(18, 3),
        dash,
        digest.substr(21, 12),
    )


def is_uuid(text: Column) -> Column:
    """Return whether ``text`` is in the 8-4-4-4-12 hexadecimal UUID format, ignoring case."""
    return text.rlike(_UUID_PATTERN)


def canonical_uuid(text: Column, *, strict: bool = False) -> Column:
    """Lowercase a UUID. Malformed input yields null, or fails the job if ``strict`` is set."""
    canonical = F.when(is_uuid(text), F.lower(text))
    if not strict:
        return canonical
    return canonical.when(
        text.isNotNull(), F.raise_error(F.concat(F.lit("not a UUID: "), text))
    )


def surrogate_key(*parts: Column) -> Column:
    """Return the first 8 MD5 bytes of the concatenated parts as an unsigned little-endian integer.

    The result is ``decimal(20,0)`` because half of the possible values overflow a signed long.
    """
    digest = F.md5(F.concat(*parts))
    big_endian = F.concat(*(digest.substr(start, 2) for start in range(15, 0, -2)))
    return F.conv(big_endian, 16, 10).cast("decimal(20,0)")


def dependency_key(dependency_id: Column, version: Column) -> Column:
    """Return the surrogate key of a package and requirement; null and empty requirements match."""
    return surrogate_key(dependency_id, F.coalesce(version, F.lit("")))


def set_digest(column_name: str) -> Column:
    """Aggregate distinct values into an order-independent 128-bit hash without collecting them."""
    return F.concat_ws(
        "/",
        *(F.hex(F.bit_xor(F.xxhash64(F.lit(seed), column_name))) for seed in (1, 2)),
    )
