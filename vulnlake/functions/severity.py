"""Severity labels and CVSS scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels in ascending order of severity; a label's rank is its 1-based position.
SEVERITY_LABELS = ("low", "moderate", "high", "critical")


def parse_severity(text: Column) -> Column:
    """Parse a severity label, ignoring case but without trimming; null if unrecognized."""
    label = F.lower(text)
    return F.when(label.isin(*SEVERITY_LABELS), label).when(
        label == "medium", "moderate"
    )


def normalize_severity(text: Column) -> Column:
    """Parse a severity label from free text, defaulting to ``low``."""
    return F.coalesce(parse_severity(text), F.lit("low"))


def severity_rank(label: Column) -> Column:
    """Rank a label from 1 (``low``) to 4 (``critical``), as string order is not severity order."""
    return F.array_position(F.lit(list(SEVERITY_LABELS)), label).cast("int")


def severity_from_rank(rank: Column) -> Column:
    """Return the label for a rank from 1 to 4."""
    return F.get(F.lit(list(SEVERITY_LABELS)), rank - 1)


def is_severe(label: Column) -> Column:
    """Return whether a label is ``high`` or ``critical``."""
    return label.isin("high", "critical")


def valid_score_or_null(score: Column) -> Column:
    """Return the score if it is in (0, 10], otherwise null. The feed uses 0 for "not rated"."""
    return F.when((score > 0) & (score <= 10), score)


def score_band(score: Column) -> Column:
    """Map a score to its label on the CVSS rating scale, or ``unrated``."""
    return (
        F.when(valid_score_or_null(score).isNull(), "unrated")
        .when(score < 4, "low")
        .when(score < 7, "moderate")
        .when(score < 9, "high")
        .otherwise("critical")
    )
