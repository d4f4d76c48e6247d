"""Tests for ecosystem-specific version ordering and constraint syntax."""

from __future__ import annotations

import itertools

import pytest
from packaging.specifiers import Specifier
from packaging.version import Version
from pyspark.sql import functions as F

from tests.support import rows
from tests.support.comparison import run_reference_sql, records
from tests.support.sessions import evaluate_column_function, create_df
from vulnlake.functions.version_order import version_key
from vulnlake.operators.constraints import parse_constraint_intervals
from vulnlake.plans.versions.native import (
    native_notation_findings,
    native_version_matching,
)

# Versions in ascending order; those joined by "=" compare equal.
VERSION_ORDERINGS = {
    "npm": "0.9.9 1.0.0-0 1.0.0-alpha 1.0.0-alpha.1 1.0.0-alpha.beta 1.0.0-beta 1.0.0-beta.2 "
    "1.0.0-beta.11 1.0.0-rc.1 1.0.0-rc10 1.0.0-rc9 1.0.0=v1.0.0=1.0.0+build.5 1.0.1 1.9.0 1.10.0",
    "golang": "v0.0.0-20230101000000-abcdef123456 v0.0.0-20240101000000-123456abcdef v0.1.0 "
    "v2.0.0+incompatible=2.0.0",
    "maven": "1.0-alpha-1=1.0-a1 1.0-beta2 1.0-M1 1.0-rc1-SNAPSHOT 1.0-rc1=1.0-CR1 1.0-rc10 "
    "1.0-SNAPSHOT 1=1.0.0=1.0.Final=1.0-ga=1.0.RELEASE 1.0-sp1 1.0-android 1.0-jre 1.0-1 1.0.1",
    "rubygems": "0.9 1.0.a 1.0.a9 1.0.a10 1.0.b1 1.0.pre 1.0.rc1 1.0=1.0.0 1.0.0.1",
    "packagist": "1.0-dev 1.0-alpha1=1.0a1 1.0-beta2 1.0-RC1 1.0=v1.0.0-stable "
    "1.0-p1=1.0-patch1 1.0.1",
}

VERDICT_CASES = (
    ("npm", "^1.2.3", ">= 1.0.0, < 2.0.0", "affected"),
    ("npm", "^1.2.3", "< 1.5.0", "possibly_affected"),
    ("npm", "^0.2.3", ">= 0.3.0-alpha", "safe"),
    ("npm", "~1.2", ">= 1.3.0", "safe"),
    ("packagist", "~1.2", ">= 1.3.0", "possibly_affected"),
    ("npm", "= 1.2", "= 1.2.7", "possibly_affected"),
    ("pypi", "= 1.2", "= 1.2.7", "safe"),
    ("npm", "1.2.x || >=3.0.0 <3.1.0", ">= 2.0.0, < 3.0.0", "safe"),
    ("npm", "1.2.x || >=3.0.0 <3.1.0", "< 3.1.0", "affected"),
    ("npm", "1.0.0 - 1.4", "= 1.4.9", "possibly_affected"),
    ("npm", ">1.2", "< 1.2.9", "safe"),
    ("npm", "*", "< 1.0.0", "possibly_affected"),
    ("npm", "= 2.0.0-rc1", "< 2.0.0", "affected"),
    ("npm", None, ">= 0", "affected"),
    ("npm", ">2.0.0 <1.0.0", ">= 0", "safe"),
    ("npm", ">=1.0.0 <2.0.0", ">= 2.0.0-beta.1, < 2.0.1", "safe"),
    ("npm", "^1.0.0", ">= 1.5.0-beta.1, < 1.5.0", "safe"),
    ("npm", "^1.5.0-alpha", ">= 1.5.0-beta.1, < 1.5.0", "possibly_affected"),
    ("npm", ">1.2", ">= 1.3.0", "affected"),
    ("packagist", "<2.0", ">= 2.0.0-RC1", "safe"),
    ("pypi", "<2.0", ">= 2.0.0a1, < 2.0.1", "safe"),
    ("pypi", ">1.0", "<= 1.0.post1", "safe"),
    ("pypi", "= 2.0.0-rc1", ">= 2.0.0b1, < 2.0.0", "affected"),
    ("pypi", "== 2.0.post1", "<= 2.0", "safe"),
    ("pypi", "~= 1.4.2", ">= 1.5", "safe"),
    ("pypi", ">=1.0,!=1.5.*,<2", ">= 1.5.1, < 1.5.9", "safe"),
    ("pypi", ">=1.0,!=1.5", "= 1.5.0", "safe"),
    ("pypi", "== 1!0.1", "< 99", "safe"),
    ("pypi", ">= 1, < 3", ("< 2", ">= 2, < 4"), "affected"),
    ("pypi", "= 5", ("< 2", "every release"), "unreadable_range"),
    ("pypi", "= 1", ("< 2", None), "affected"),
    ("pypi", "= 1", "", "unreadable_range"),
    ("pypi", "= 1", "> 2, < 1", "safe"),
    ("maven", "[1.0,2.0)", ">= 2.0", "safe"),
    ("maven", "[1.0,2.0]", ">= 2.0", "possibly_affected"),
    ("maven", "(,1.0],[1.2,)", "> 1.0, < 1.2", "safe"),
    ("maven", "[1.5]", "< 1.5-sp1", "affected"),
    ("rubygems", "~> 3.1", ">= 3.0, < 4.0.a", "affected"),
    ("rubygems", "~> 3.1", ">= 3.0, < 3.9", "possibly_affected"),
    ("rubygems", "~> 3.1.4", ">= 3.2.0.rc1", "safe"),
    ("githubactions", "v4", "< 4.1.0", "possibly_affected"),
    ("githubactions", "= 4.*.*", "< 5", "affected"),
    ("githubactions", "= " + "12ab" * 10, "< 5", "unversioned"),
    ("githubactions", "= release/v1", "< 5", "unversioned"),
)


def compute_version_keys(spark, ecosystem, versions):
    return dict(
        zip(
            versions,
            evaluate_column_function(
                spark, lambda col: version_key(F.lit(ecosystem), col), versions
            ),
        )
    )


@pytest.mark.parametrize("ecosystem", VERSION_ORDERINGS)
def test_version_keys_follow_published_ordering(spark, ecosystem):
    groups = [group.split("=") for group in VERSION_ORDERINGS[ecosystem].split()]
    keys = compute_version_keys(
        spark, ecosystem, [version for group in groups for version in group]
    )
    assert all(len({keys[version] for version in group}) == 1 for group in groups)
    assert [
        (a, b) for a, b in itertools.pairwise(groups) if keys[a[0]] >= keys[b[0]]
    ] == []


def test_pypi_ordering_matches_packaging(spark):
    segments = (
        ("0", "1.0", "1", "1.0.1", "1.10", "1!0.5"),
        ("", "a0", "a1", "-beta.2", "rc1", "c10"),
        ("", ".post0", "-2"),
        ("", ".dev0", ".dev3"),
    )
    keys = compute_version_keys(
        spark, "pypi", ["".join(parts) for parts in itertools.product(*segments)]
    )
    parsed = {version: Version(version) for version in keys}
    pairs = itertools.product(keys, repeat=2)
    assert [
        (a, b) for a, b in pairs if (keys[a] < keys[b]) != (parsed[a] < parsed[b])
    ] == []


def test_pypi_specifiers_match_packaging(spark):
    suffixes = (
        "",
        ".dev1",
        "a1",
        "a1.post1",
        "a2",
        "rc1",
        ".post1",
        ".post1.dev1",
        ".post2",
    )
    versions = [
        release + suffix
        for release in ("1.0", "1.0.1", "1.1", "2.0")
        for suffix in suffixes
    ]
    operators = ("<", "<=", ">", ">=", "==", "!=", "~=")
    specifiers = [op + version for op in operators for version in versions] + [
        "==1.0.*",
        "!=1.1.*",
    ]
    schema = "ecosystem string, text string, is_requirement boolean"
    requirements_df = create_df(
        spark, schema, [("pypi", spec, True) for spec in specifiers]
    )
    keys = compute_version_keys(spark, "pypi", versions)
    allowed = {
        (row.text, version)
        for row in parse_constraint_intervals(requirements_df).collect()
        for version in versions
        if row.low <= keys[version] < row.high
    }
    pairs = itertools.product(specifiers, versions)
    assert allowed == {
        pair for pair in pairs if Specifier(pair[0]).contains(pair[1], True)
    }


def test_native_notation_findings_have_parseable_versions(spark, sample_dir):
    findings_df = native_notation_findings(spark, sample_dir)
    native_df = findings_df.filter(F.col("version").rlike(r"^(==|~=|\[|v?\d+\.\d)"))
    verdicts = [row.verdict for row in native_df.collect()]
    assert {"safe", "affected"} <= set(verdicts) and verdicts.count("unversioned") == 0


def test_unparseable_versions_have_null_key(spark):
    invalid_versions = ["main", "1.0-nightly", "", "1" * 40, None]
    assert compute_version_keys(spark, "pypi", invalid_versions) == dict.fromkeys(
        invalid_versions
    )


def test_version_matching_returns_expected_verdicts(spark, tmp_path):
    components, edges, vulnerabilities = [], [], []
    for i, (ecosystem, requirement, ranges, _) in enumerate(VERDICT_CASES):
        components.append(rows.component(ecosystem, f"p{i}", rows.at()))
        edges.append(rows.edge(str(i), components[-1]["id"], rows.at(), requirement))
        package = {
            "_parent_id": "r",
            "package__ecosystem": ecosystem,
            "package__name": f"p{i}",
        }
        range_specs = ranges if isinstance(ranges, tuple) else (ranges,)
        vulnerabilities += [
            package | {"vulnerable_version_range": spec} for spec in range_specs
        ]
    data_dir = rows.write_tables(
        tmp_path,
        components=components,
        dependency_relations=edges,
        advisories=[{"_row_id": "r", "ghsa_id": "GHSA-1", "updated_at": rows.at()}],
        advisories_vulnerabilities=vulnerabilities,
    )
    verdicts = {
        int(row.repo_id): row.verdict
        for row in native_version_matching(spark, data_dir).collect()
    }
    assert [(*case[:3], verdicts[i]) for i, case in enumerate(VERDICT_CASES)] == list(
        VERDICT_CASES
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_verdicts_cover_open_findings_and_match_reference_on_full_pins(
    request, spark, folder
):
    def index_verdicts(table):
        key_columns = ("repo_id", "dependency_id", "version", "advisory_id")
        return {
            tuple(row[name] for name in key_columns): row["verdict"]
            for row in records(table)
        }

    data_dir = request.getfixturevalue(folder)
    result = native_version_matching(spark, data_dir).toArrow()
    actual = index_verdicts(result)
    expected = index_verdicts(run_reference_sql(data_dir, "version_aware_findings"))
    assert result.num_rows == len(expected) and actual.keys() == expected.keys()
    conclusive_keys = [
        key
        for key in expected
        if expected[key] in ("affected", "safe") and key[2].count(".") >= 2
    ]
    assert conclusive_keys and all(
        actual[key] == expected[key] for key in conclusive_keys
    )
