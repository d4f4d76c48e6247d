"""Classify manifests by package ecosystem and map the advisory feed's ecosystem names."""

from __future__ import annotations

import operator
import string
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"
REPOSITORY_ECOSYSTEM = "github"

ManifestRules = Sequence[tuple[str, Sequence[str]]]

# Ecosystems and the manifest path substrings that identify them. The first match wins.
MANIFEST_RULES: ManifestRules = (
    ("pypi", ("requirements.txt", "pyproject", "setup.py", "pipfile")),
    ("npm", ("package.json", "yarn.lock")),
    ("maven", ("pom.xml",)),
    ("rubygems", ("gemfile",)),
    ("packagist", ("composer.json",)),
    ("golang", ("go.mod",)),
    ("githubactions", (".github/workflows",)),
)

# Maps ecosystem names in the advisory feed to the equivalent names used by components.
FEED_ALIASES = {"pip": "pypi", "composer": "packagist", "actions": "githubactions"}


def classify_ecosystem(
    manifest: Column, rules: ManifestRules = MANIFEST_RULES
) -> Column:
    """Return the ecosystem of the first rule matching the lowercased path, or ``unknown``."""
    path = F.lower(manifest)
    case_expr = F.when(path.isNull(), UNKNOWN)
    for ecosystem, substrings in rules:
        is_match = reduce(
            operator.or_, (path.contains(substring.lower()) for substring in substrings)
        )
        case_expr = case_expr.when(is_match, ecosystem)
    return case_expr.otherwise(UNKNOWN)


def accepted_ecosystems(
    feed_ecosystem: Column, aliases: Mapping[str, str] = FEED_ALIASES
) -> Column:
    """Return the component ecosystems a feed entry applies to: its own name and any alias."""
    accepted = F.array(feed_ecosystem)
    for feed_name, alias in aliases.items():
        equivalent_names = F.lit(sorted({feed_name, alias}))
        accepted = F.when(feed_ecosystem == feed_name, equivalent_names).otherwise(
            accepted
        )
    return accepted


def loose_name(name: Column) -> Column:
    """Normalize a package name: lowercase ASCII, collapse ``-``, ``_`` and ``.`` runs to ``-``."""
    lowercased = F.translate(name, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_replace(lowercased, "[-_.]+", "-")
