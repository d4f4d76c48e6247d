"""Parsing of ecosystem-specific version constraints into interval sets for range joins.

An interval is ``low <= key < high`` over the keys of :mod:`vulnlake.functions.version_order`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.functions.version_order import (
    HIGHEST_KEY,
    LOWEST_KEY,
    bound_above_postreleases,
    bound_below_prereleases,
    is_bare_release,
    is_prerelease,
    bound_above_key,
    release_key,
    release_numbers,
    series_lower_bound,
    version_key,
)
from vulnlake.operators.evaluation import with_columns_no_pushdown

# Ecosystems where a requirement like "4" or "1.2" means the whole series, not 4.0.0 or 1.2.0.
_FLOATING_ECOSYSTEMS = ("npm", "githubactions")

# Regex rewrites, applied in order, that convert bracket and hyphen ranges to comparisons and "||".
_NOTATION_REWRITES = (
    (r"([\])])\s*,\s*([\[(])", "$1||$2"),
    (r"\[([^,\]]+)\]", "=$1"),
    (r"[\[(]\s*,", ","),
    (r",\s*[\])]", ""),
    (r",([^,|]+)\]", ",<=$1"),
    (r",([^,|]+)\)", ",<$1"),
    (r"\[", ">="),
    (r"\(", ">"),
    (r"([^\s|]+)\s+-\s+([^\s|]+)", ">=$1,<=$2"),
    (r"([<>=~^])\s+", "$1"),
)
_PYTHON_POST_OR_DEV_PATTERN = r"(?i)dev|post|rev|(?<![a-z])r(?![a-z])|\d-\d"
_WILDCARD_PATTERN = r"(?:^|\.)[*xX](?:\.[*xX])*+\z"


def parse_constraint_intervals(constraints: DataFrame) -> DataFrame:
    """Parse each constraint into its allowed intervals, one row per interval.

    Supports alternatives, comparisons, exclusions, wildcards, bracket and hyphen ranges, and the
    caret, tilde and compatible-release operators. In a Python or Composer requirement, ``<V``
    excludes pre-releases of release V, and in Python ``>V`` excludes its post-releases.
    For npm's stricter rule, see :func:`next_installable_version`.

    Args:
        constraints: Distinct ``ecosystem``, ``text`` and ``is_requirement`` (false for advisory
            ranges, in which versions never float).

    Returns:
        The input columns plus ``low`` and ``high``. An unparseable constraint yields no rows, and
        an unsatisfiable one yields only empty intervals (``low >= high``).
    """
    key_cols = constraints.columns
    text = F.col("text")
    for pattern, replacement in _NOTATION_REWRITES:
        text = F.regexp_replace(text, pattern, replacement)
    exploded_alternatives = F.posexplode(F.split(text, r"\|\|?")).alias(
        "number", "alternative"
    )
    tokens = F.regexp_extract_all("alternative", F.lit(r"[^,\s]+"), 0)
    clauses = (
        constraints.select(*key_cols, exploded_alternatives)
        .withColumn("clause", F.explode_outer(tokens))
        .fillna({"clause": "*"})
    )

    is_exclusion = F.col("sign") == "!="
    bounds = F.col("bounds")
    sentinel = F.array(_interval(F.lit(HIGHEST_KEY), F.lit(HIGHEST_KEY)))
    alternatives = (
        _with_bounds(clauses)
        .groupBy(*key_cols, "number")
        .agg(
            F.bool_and(bounds.low.isNotNull() & bounds.high.isNotNull()).alias(
                "is_readable"
            ),
            F.max(F.when(is_exclusion, LOWEST_KEY).otherwise(bounds.low)).alias("low"),
            F.min(F.when(is_exclusion, HIGHEST_KEY).otherwise(bounds.high)).alias(
                "high"
            ),
            F.concat(
                F.sort_array(F.collect_list(F.when(is_exclusion, bounds))), sentinel
            ).alias("holes"),
        )
        .withColumn(
            "is_readable", F.bool_and("is_readable").over(Window.partitionBy(*key_cols))
        )
        .filter("is_readable")
    )

    def interval_before(exclusion: Column, index: Column) -> Column:
        prev_max_high = F.array_max(F.slice("holes.high", 1, index))
        return _interval(
            F.greatest("low", prev_max_high), F.least("high", exclusion.low)
        )

    return alternatives.select(
        *key_cols, F.inline(F.transform("holes", interval_before))
    )


def next_installable_version(bound: Column) -> Column:
    """Advance a bound past the versions that the row's allowed interval could never install.

    npm skips every pre-release unless the requirement itself names one of the same release.
    The row must have ``ecosystem`` and the interval's ``low`` and ``high``.
    """
    release = release_key(bound)
    low_opts_in, high_opts_in = (
        is_prerelease(end) & (release_key(end) == release)
        for end in (F.col("low"), F.col("high"))
    )
    skips_prereleases = (F.col("ecosystem") == "npm") & ~(low_opts_in | high_opts_in)
    return F.when(
        skips_prereleases & bound.contains(" "), F.greatest(bound, release)
    ).otherwise(bound)


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent or overlapping intervals for each key, dropping empty ones."""
    window = Window.partitionBy(*keys).orderBy("low", "high")
    prev_max_high = F.max("high").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.filter(F.col("low") < F.col("high"))
        .select(*keys, "low", "high")
        .distinct()
        .withColumn("opens", F.col("low") > prev_max_high)
        .withColumn("part", F.count_if("opens").over(window))
        .groupBy(*keys, "part")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .drop("part")
    )


def _with_bounds(clauses: DataFrame) -> DataFrame:
    """Add each clause's operator (``sign``) and ``bounds``, the excluded interval for ``!=``."""
    ecosystem = F.col("ecosystem")
    op = F.col("sign")
    version = F.col("version")
    segments = F.col("numbers")
    lower = F.col("at")
    upper = F.col("after")
    operand = F.regexp_replace("clause", "^[<>=!~^]+", "")
    num_segments = F.size(segments)

    is_floating = F.col("is_requirement") & ecosystem.isin(*_FLOATING_ECOSYSTEMS)
    is_series = operand.rlike(_WILDCARD_PATTERN) | (
        is_floating & (num_segments < 3) & is_bare_release(version)
    )
    first_nonzero = F.array_position(
        F.transform(segments, lambda segment: segment > 0), True
    )
    prefix_len_expr = (
        F.when(
            op == "^", F.when(first_nonzero > 0, first_nonzero).otherwise(num_segments)
        )
        .when((op == "~") & (ecosystem != "packagist"), F.least(num_segments, F.lit(2)))
        .when(op.isin("~", "~>", "~="), F.greatest(num_segments - 1, F.lit(1)))
        .when(is_series, num_segments)
    )
    prefix_len = F.col("fixed")
    next_series = F.array_append(
        F.slice(segments, 1, prefix_len - 1), F.element_at(segments, prefix_len) + 1
    )
    min_key = F.lit(LOWEST_KEY)
    max_key = F.lit(HIGHEST_KEY)
    # Advisories use ">= 0" to mean every version, including pre-releases of 0.0.0.
    allows_all = F.col("clause").rlike(r"^(?:>=0\z|(?:>?=|==)?[*xX](?:\.[*xX])*+\z)")
    is_python_req = F.col("is_requirement") & (ecosystem == "pypi")
    is_composer_req = F.col("is_requirement") & (ecosystem == "packagist")
    is_unstable = is_prerelease(lower) | version.rlike("(?i)dev")
    skips_prereleases = (is_python_req | is_composer_req) & ~is_unstable
    skips_postreleases = is_python_req & ~version.rlike(_PYTHON_POST_OR_DEV_PATTERN)
    is_python_prefix = is_python_req & is_series & op.isin("==", "!=")
    bounds = (
        F.when(allows_all, _interval(min_key, max_key))
        .when(is_python_prefix, _interval(bound_below_prereleases(lower), upper))
        .when(
            op.isin("", "=", "==", "===", "!=", "^", "~", "~>", "~="),
            _interval(lower, upper),
        )
        .when(op == ">=", _interval(lower, max_key))
        .when(
            (op == ">") & skips_postreleases,
            _interval(bound_above_postreleases(lower), max_key),
        )
        .when(op == ">", _interval(upper, max_key))
        .when(op == "<=", _interval(min_key, upper))
        .when(
            (op == "<") & skips_prereleases,
            _interval(min_key, bound_below_prereleases(lower)),
        )
        .when(op == "<", _interval(min_key, lower))
    )
    split_clauses = clauses.withColumns(
        {
            "sign": F.regexp_extract("clause", "^[<>=!~^]*", 0),
            "version": F.regexp_replace(operand, _WILDCARD_PATTERN, ""),
        }
    )
    parsed = with_columns_no_pushdown(
        split_clauses,
        numbers=release_numbers(version),
        at=version_key(ecosystem, version),
    )
    upper_expr = F.when(prefix_len.isNull(), bound_above_key(lower)).otherwise(
        series_lower_bound(version, next_series)
    )
    with_prefix = parsed.withColumn(
        "fixed", F.when(lower.isNotNull(), prefix_len_expr.cast("int"))
    )
    return with_columns_no_pushdown(
        with_prefix.withColumn("after", upper_expr), bounds=bounds
    )


def _interval(low: Column, high: Column) -> Column:
    return F.struct(low.alias("low"), high.alias("high"))
