"""Tests for column functions against known values and standard library results."""

from __future__ import annotations

import hashlib
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.comparison import records
from tests.support.rows import purl_id
from tests.support.sessions import evaluate_column_function, create_df
from vulnlake.functions import ecosystems, identity, severity, times, versions
from vulnlake.operators.dimensions import build_date_spine, dim_date


def assert_maps(spark, function, expected, input_type="string"):
    assert (
        dict(
            zip(
                expected,
                evaluate_column_function(spark, function, list(expected), input_type),
            )
        )
        == expected
    )


def test_component_id_matches_uuid5(spark):
    purls = [f"pkg:npm/é\U0001f600{number}" for number in range(300)] + [""]
    assert evaluate_column_function(spark, identity.component_id, [*purls, None]) == [
        *map(purl_id, purls),
        None,
    ]


def test_surrogate_key_is_unsigned_md5_prefix(spark):
    texts = [f"päckage {number}" for number in range(300)]
    expected_keys = [
        int.from_bytes(hashlib.md5(text.encode()).digest()[:8], "little")
        for text in texts
    ]
    assert max(expected_keys) > 2**63
    assert (
        evaluate_column_function(spark, identity.surrogate_key, texts) == expected_keys
    )


def test_canonical_uuid(spark):
    valid_uuid = purl_id("x")
    expected = {
        valid_uuid.upper(): valid_uuid,
        valid_uuid[:-1]: None,
        valid_uuid + "\n": None,
        None: None,
    }
    assert_maps(spark, identity.canonical_uuid, expected)
    with pytest.raises(PySparkException, match="not a UUID: abc"):
        spark.range(1).select(
            identity.canonical_uuid(F.lit("abc"), strict=True)
        ).collect()


def test_classify_ecosystem_uses_first_literal_match(spark):
    expected = {
        "Pipfile.lock": "pypi",
        ".github/workflows/pyproject.yml": "pypi",
        "web/YARN.LOCK": "npm",
        "package-lock.json": "unknown",
        "requirements-dev.txt": "unknown",
        "": "unknown",
        None: "unknown",
    }
    assert_maps(spark, ecosystems.classify_ecosystem, expected)


def test_manifest_rules_can_be_extended(spark):
    rules = (*ecosystems.MANIFEST_RULES, ("cargo", ("cargo.toml",)))
    expected = {"Cargo.toml": "cargo", "go.mod": "golang"}
    assert_maps(
        spark, lambda path: ecosystems.classify_ecosystem(path, rules), expected
    )


def test_ecosystem_aliases_are_unidirectional(spark):
    expected = {"pip": ["pip", "pypi"], "pypi": ["pypi"], "go": ["go"], "PIP": ["PIP"]}
    assert_maps(spark, ecosystems.accepted_ecosystems, expected)


def test_unknown_severities_default_to_low(spark):
    expected = {
        "Medium": "moderate",
        "CRITICAL": "critical",
        "high ": "low",
        "": "low",
        None: "low",
    }
    assert_maps(spark, severity.normalize_severity, expected)


def test_timestamps_parse_as_iso_8601_and_default_to_utc(spark):
    noon = datetime(2026, 3, 1, 12, tzinfo=UTC)
    expected = {
        "2026-03-01T12:00:00Z": noon,
        "2026-03-01T12:00:00": noon,
        "2026-03-01T12:00": noon,
        "2026-03-01T14:00+02:00": noon,
        "2026-03-01T06:30:00-0530": noon,
        "2026-03-01T13:00:00+01": noon,
        "2026-03-01T12Z": noon,
        "20260301T120000Z": noon,
        "20260301T1330+0130": noon,
        "2026-03-01T12:00:00,5Z": noon.replace(microsecond=500000),
        "20260301T120000.25": noon.replace(microsecond=250000),
        "2026-03-01T12:00:00.123456789Z": noon.replace(microsecond=123456),
        **dict.fromkeys(
            ["2026-02-30T00:00:00Z", "2026-03-01T25:00:00", "2026-03-01", "2026"]
        ),
        **dict.fromkeys(
            ["12:00:00", "now", "epoch", "2026-03-01T12:00:00Z\n", "", None]
        ),
    }
    assert_maps(spark, times.try_parse_timestamp, expected)


def test_strict_timestamp_parsing_truncates_to_milliseconds_or_raises(spark):
    truncated = datetime(2026, 3, 1, 23, 59, 59, 123000, tzinfo=UTC)
    assert_maps(
        spark,
        times.parse_timestamp,
        {"2026-03-01T23:59:59.123956+00:00": truncated, None: None},
    )
    with pytest.raises(PySparkException, match="not an ISO-8601 time: soon"):
        spark.range(1).select(times.parse_timestamp(F.lit("soon"))).collect()


def test_date_keys_use_utc(spark):
    expected = {
        "2026-03-01T00:30:00+02:00": 20260228,
        "1969-12-31T23:59:59.9Z": 19691231,
    }
    assert_maps(
        spark,
        lambda text: times.date_key(times.utc_day(times.parse_timestamp(text))),
        expected,
    )


def test_default_date_dimension(spark):
    days = records(dim_date(build_date_spine(spark)).orderBy("date_id"))
    assert len(days) == 1500
    assert tuple(days[0].values()) == (
        20240101,
        date(2024, 1, 1),
        2024,
        1,
        1,
        1,
        "Monday",
        "January",
        0,
    )
    assert days[-1]["full_date"] == date(2028, 2, 8)
    assert sum(day["is_weekend"] for day in days) == 428


def test_pinned_versions_compare_numerically_by_segment(spark):
    def is_in_range(pinned_version):
        vulnerable_range = versions.parse_version_range(F.lit("> 1.2, <= 1.10"))
        return versions.interval_contains(
            vulnerable_range, versions.parse_pinned_version(pinned_version)
        )

    expected = {
        "= 1.9": True,
        "=1.10.0": True,
        "= 1.2.0": False,
        "= 1.10.0.1": False,
        "^ 1.9": None,
    }
    assert_maps(spark, is_in_range, expected)


def test_overlap_of_requirements_and_ranges(spark):
    expected = {
        ("^0.3.1", "< 0.4"): "always",
        ("~> 0.3.1", ">= 0.4"): "never",
        ("~> 0.3", ">= 0.4"): "possible",
        ("^0.0", "< 0.1"): "always",
        ("= 4.*.*", ">= 4, < 5"): "always",
        ("> 1, < 1.0.0.1", "> 1"): "always",
        ("<= 2", ">= 2"): "possible",
        ("< 2", ">= 2"): "never",
        ("> 2, < 1", ">= 0"): "never",
        (None, ">= 0"): "always",
        ("= main", ">= 0"): "unreadable",
        ("= 1", None): "unreadable",
    }
    overlap_col = versions.overlap(
        versions.parse_requirement_range(F.col("a")),
        versions.parse_version_range(F.col("b")),
    )
    pairs_df = create_df(spark, "a string, b string", list(expected)).withColumn(
        "verdict", overlap_col
    )
    assert {(row.a, row.b): row.verdict for row in pairs_df.collect()} == expected
