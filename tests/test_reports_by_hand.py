"""Test the reports against hand-computed results for a synthetic three-repository warehouse.

``web`` depends on a package from ``app``, and ``app`` on one from ``lib``. Advisory G1 is revised
from moderate to high, G2 is critical, and G3 is withdrawn and has no exact package matches.
"""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.comparison import to_multiset, comparable
from tests.support.rows import (
    at,
    edge,
    entry,
    make_crawl_request,
    snapshot,
    write_tables,
)
from vulnlake.catalog import all_queries
from vulnlake.schemas import SILVER_SCHEMAS

APP, LIB, WEB = ("-".join(digit * size for size in (8, 4, 4, 4, 12)) for digit in "abc")
JANUARY, FEBRUARY = 202601, 202602


def day(offset):
    return at(offset).date()


def table(name, *rows):
    return [dict(zip(SILVER_SCHEMAS[name].names, row)) for row in rows]


def response(response_id, repo, day_offset, status):
    metadata = {
        "response_id": response_id,
        "owner": "acme",
        "repo": repo,
        "fetched_at": at(day_offset),
    }
    return metadata | {"http_status": status, "body": "{}"}


TABLES = {
    "components": table(
        "components",
        (APP, "pkg:github/acme/app", "app", "github", "u/app", at(0)),
        (LIB, "pkg:github/acme/lib", "lib", "github", "u/lib", at(0)),
        (LIB, "pkg:github/acme/lib", "lib", "github", "u/moved", at(1)),
        (WEB, "pkg:github/zeta/web", "web", "github", None, at(0)),
        ("core", "pkg:pypi/core", "core", "pypi", "u/old", at(0)),
        ("core", "pkg:pypi/core", "core", "pypi", None, at(1)),
        ("core", "pkg:pypi/core", "core", "pypi", "u/lib", at(2)),
        ("util", "pkg:npm/util", "util", "npm", None, at(0)),
        ("mod", "pkg:golang/mod", "mod", "golang", "u/app", at(0)),
    ),
    "dependency_relations": [
        *[edge(APP, "core", at(0), "= 1.0")] * 2,
        edge(APP, "util", at(0), "^ 2.0"),
        edge(APP, "core", at(2), "= 1.5"),
        edge(APP, "core", at(2), "= 1.0", depth=2),
        edge(APP, "ghost", at(2)),
        edge(LIB, "util", at(0), "= 2.1"),
        edge(LIB, "util", at(31), "= 3.0"),
        edge(WEB, "mod", at(2), ""),
    ],
    "advisories": table(
        "advisories",
        ("r1", "G1", "CVE-1", "medium", "", 5.0, at(-1)),
        ("r2", "G1", "CVE-1", "high", "", 7.5, at(1)),
        ("r3", "G2", None, "critical", "", 9.5, at(1)),
        ("r4", "G3", "CVE-1", "unknown", "", None, at(0), None, at(0)),
    ),
    "advisories_cwes": table(
        "advisories_cwes",
        ("r2", "CWE-79"),
        ("r2", "CWE-79"),
        ("r3", "CWE-79"),
        ("r3", "CWE-20"),
    ),
    "advisories_vulnerabilities": table(
        "advisories_vulnerabilities",
        ("r1", "pip", "core", None, "< 1.2"),
        ("r2", "pip", "core", "1.2", "< 1.2"),
        ("r3", "npm", "util", "3.0", "< 3.0"),
        ("r4", "go", "mod"),
        ("r4", "pip", "Core"),
    ),
    "dependency_responses": [
        response(*args)
        for args in [(1, "app", 0, 200), (2, "lib", 0, 502), (3, "lib", 0.5, 200)]
        + [(4, "bad", 0, None), (5, "bad", 0.9, 502), (6, "bad", 1, 200)]
    ],
    "crawl_requests": [
        make_crawl_request(1, "acme/app"),
        make_crawl_request(2, "acme/lib", 1),
    ],
    "dependency_snapshots": [
        snapshot(
            1,
            "acme/app",
            {
                "requirements.txt": [entry("core", source="acme/lib")],
                "web/Cargo.TOML": [entry("core", source="gone/away"), entry(None)],
                "package-lock.json": [entry("util")],
            },
            fetched_at=at(9),
        ),
        snapshot(
            2,
            "acme/lib",
            {
                "package.json": [entry("util", source="acme/bad")],
                ".github/workflows/requirements.txt": [entry("core")],
            },
        ),
        snapshot(3, "acme/bad", {}, errors=[]),
    ],
}

# (day offset, severity) -> counts of (findings, repositories, newly exposed repositories).
ACTIVE_DAY_COUNTS = {
    **{(0, severity): (2, 1, 1) for severity in ("moderate", "high")},
    **{(2, severity): (2, 1, 0) for severity in ("moderate", "high")},
    (0, "critical"): (2, 2, 2),
    (31, "critical"): (1, 1, 0),
}

EXPECTED = {
    "advisory_blast_radius": [
        ("G1", "high", 1, 1, 0, 2),
        ("G2", "critical", 1, 1, 1, 3),
    ],
    "dependency_removal_impact": [
        (1, "acme/lib", 1, 1, False, ["G1", "G2"], "critical", 0),
        (1, "gone/away", 1, 1, False, [], None, 2),
        (2, "acme/bad", 1, 0, False, ["G2"], "critical", 1),
    ],
    "fetch_reliability": [(day(0), 5, 1, 1, 1), (day(1), 1, 1, 0, 0)],
    "outdated_pins": [(APP, "core", "= 1.0", "1.5.0.0", 1, 0)],
    "superseded_findings": [("G1", 4, 0, 4), ("G2", 3, 0, 0)],
    "advisory_revision_history": [
        ("G1", at(-1), at(1), 1, "r1", "moderate", 5.0, False, "first"),
        ("G1", at(1), None, 2, "r2", "high", 7.5, False, "raised"),
        ("G2", at(1), None, 1, "r3", "critical", 9.5, False, "first"),
        ("G3", at(0), None, 1, "r4", "low", None, True, "first"),
    ],
    "current_dependencies": [
        (APP, "core", day(2), ["= 1.0", "= 1.5"], True, 1, at(0)),
        (APP, "ghost", day(2), [], False, 1, at(2)),
        (LIB, "util", day(31), ["= 3.0"], False, 1, at(0)),
        (WEB, "mod", day(2), [""], False, 1, at(2)),
    ],
    "daily_exposure_trend": [
        (
            day(offset),
            severity,
            int(day(offset).weekday() >= 5),
            *ACTIVE_DAY_COUNTS.get((offset, severity), (0, 0, 0)),
            sum(
                ACTIVE_DAY_COUNTS.get((offset - lag, severity), (0,))[0]
                for lag in range(7)
            ),
        )
        for offset in range(32)
        for severity in ("low", "moderate", "high", "critical")
    ],
    "dependency_changes": [
        (APP, day(2), "core", day(0), "changed", ["= 1.0"], ["= 1.0", "= 1.5"]),
        (APP, day(2), "util", day(0), "removed", ["^ 2.0"], []),
        (APP, day(2), "ghost", day(0), "added", [], [""]),
        (LIB, day(31), "util", day(0), "changed", ["= 2.1"], ["= 3.0"]),
    ],
    "duplicate_advisories": [("CVE-1", ["G1", "G3"], 1, True, 7.5)],
    "export_bill_of_materials": [
        (
            APP,
            "pkg:github/acme/app",
            day(2),
            ["pkg:pypi/core@= 1.0", "pkg:pypi/core@= 1.5"],
            1,
        ),
        (LIB, "pkg:github/acme/lib", day(31), ["pkg:npm/util@= 3.0"], 0),
        (WEB, "pkg:github/zeta/web", day(2), ["pkg:golang/mod"], 0),
    ],
    "exposure_by_severity": [
        ("low", 1, 0, 0, 0, 0, None),
        ("moderate", 2, 4, 0, 1, 1, 5.0),
        ("high", 3, 4, 4, 1, 1, 7.5),
        ("critical", 4, 3, 3, 2, 1, 9.5),
    ],
    "exposure_cube": [
        (0, JANUARY, "pypi", "moderate", 4, 1, 1, 0.0),
        (0, JANUARY, "pypi", "high", 4, 1, 1, 1.0),
        (0, JANUARY, "npm", "critical", 2, 2, 1, 1.0),
        (0, FEBRUARY, "npm", "critical", 1, 1, 1, 1.0),
        (1, JANUARY, "pypi", None, 8, 1, 1, 0.5),
        (1, JANUARY, "npm", None, 2, 2, 1, 1.0),
        (1, FEBRUARY, "npm", None, 1, 1, 1, 1.0),
        (2, JANUARY, None, "moderate", 4, 1, 1, 0.0),
        (2, JANUARY, None, "high", 4, 1, 1, 1.0),
        (2, JANUARY, None, "critical", 2, 2, 1, 1.0),
        (2, FEBRUARY, None, "critical", 1, 1, 1, 1.0),
        (3, JANUARY, None, None, 10, 2, 2, 0.6),
        (3, FEBRUARY, None, None, 1, 1, 1, 1.0),
        (4, None, "pypi", "moderate", 4, 1, 1, 0.0),
        (4, None, "pypi", "high", 4, 1, 1, 1.0),
        (4, None, "npm", "critical", 3, 2, 1, 1.0),
        (5, None, "pypi", None, 8, 1, 1, 0.5),
        (5, None, "npm", None, 3, 2, 1, 1.0),
        (6, None, None, "moderate", 4, 1, 1, 0.0),
        (6, None, None, "high", 4, 1, 1, 1.0),
        (6, None, None, "critical", 3, 2, 1, 1.0),
        (7, None, None, None, 11, 2, 2, 7 / 11),
    ],
    "exposure_episodes": [
        (APP, "G1", day(0), day(2), 2, None, None),
        (LIB, "G2", day(0), day(0), 1, day(31), 31),
    ],
    "finding_change_log": [
        (APP, "core", "G1", day(0), "opened", "repository"),
        (APP, "util", "G2", day(1), "opened", "advisory"),
        (APP, "util", "G2", day(2), "closed", "repository"),
        (LIB, "util", "G2", day(1), "opened", "advisory"),
    ],
    "findings_as_of_detection": [
        (APP, "core", day(0), "r1", "G1", "moderate"),
        (APP, "core", day(2), "r2", "G1", "high"),
        (LIB, "util", day(31), "r3", "G2", "critical"),
    ],
    "gold_key_audit": [
        ("dim_repository", 0, 2, 13, 1, 0),
        ("dim_dependency", 0, 0, 11, 0, 1),
        ("dim_advisory", 0, 8, 19, 1, 1),
        ("dim_date", 0, 0, 11, 0, 1497),
    ],
    "inherited_severity": [(APP, 3, 4, LIB), (LIB, 4, 4, LIB), (WEB, 0, 4, LIB)],
    "missed_matches": [
        ("golang", "mod", "G3", True, 1),
        ("pypi", "core", "G3", False, 1),
    ],
    "owner_exposure": [("acme", 2, 2, 1, 2, "G1"), ("zeta", 1, 0, 0, 0, None)],
    "package_adoption_trend": [
        *((package, JANUARY, 1, 1 / 3, 1, 1) for package in ("core", "ghost", "mod")),
        ("util", JANUARY, 2, 2 / 3, 2, 2),
        ("util", FEBRUARY, 1, 1.0, 0, 2),
    ],
    "patch_latency": [
        ("pip", 0, 1, 1, 2.0, 2.0),
        ("npm", 1, 0, 0, None, None),
        ("go", 0, 0, 1, None, None),
    ],
    "recrawl_backlog": [
        ("acme/lib", "stale", at(0), 1, 1),
        ("gone/away", "missing", None, 0, 1),
        ("acme/bad", "failed", None, 0, 1),
    ],
    "repository_risk_scorecard": [
        (LIB, day(31), 1, 1, 1, 0, 0, 0, 0, 9.5, 1),
        (APP, day(2), 2, 1, 0, 1, 0, 0, 0, 7.5, 2),
        (WEB, day(2), 1, 0, 0, 0, 0, 0, 0, None, 3),
    ],
    "requirement_styles": [
        ("pypi", "pin", 4, 1, 1.0),
        ("npm", "compatible", 1, 1, 1 / 3),
        ("npm", "pin", 2, 1, 2 / 3),
        ("missing", "open", 1, 1, 1.0),
        ("golang", "open", 1, 1, 1.0),
    ],
    "rule_change_impact": [
        ("acme/app", "core", "G1", "high", ["pypi"], ["pypi"], "kept"),
        ("acme/app", "util", "G2", "critical", [], ["npm"], "gained"),
        ("acme/lib", "util", "G2", "critical", ["npm"], ["npm"], "kept"),
        ("acme/lib", "core", "G1", "high", ["pypi"], [], "lost"),
    ],
    "severity_score_agreement": [
        *(
            (severity, False, severity, 1, 1)
            for severity in ("moderate", "high", "critical")
        ),
        ("low", True, "unrated", 1, 1),
    ],
    "source_url_changes": [("core", at(2), at(0), "u/old", "u/lib")],
    "top_exposed_packages": [
        ("pypi", "core", 1, 1, 1, 8, "high"),
        ("npm", "util", 1, 2, 1, 3, "critical"),
    ],
    "transitive_exposure": [
        (1, "G1", "high", 2, 1, "acme/app"),
        (1, "G2", "critical", 1, 2, "acme/lib"),
        (2, "G1", "high", 1, 1, "acme/lib"),
        (2, "G2", "critical", 1, 1, "acme/lib"),
    ],
    "unknown_manifest_report": [
        ("cargo.toml", 2, 1, 1, 2),
        ("package-lock.json", 1, 1, 1, 1),
    ],
    "upgrade_targets": [("core", "= 1.0", 1, 1, "1.2", False)],
    "warehouse_repository_links": [(APP, LIB, 1), (WEB, APP, 1)],
    "weakness_exposure": [
        ("CWE-79", 7, 7, 2, 2, 9.5),
        ("CWE-20", 3, 3, 2, 1, 9.5),
        ("none", 4, 0, 1, 1, 5.0),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the reports concurrently, since small queries spend most of their time waiting."""
    data_dir = write_tables(tmp_path_factory.mktemp("by-hand"), **TABLES)
    queries = all_queries()

    def run_report(name):
        return to_multiset(queries[name](spark, data_dir))

    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {name: pool.submit(run_report, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert results[name].result() == Counter(
        comparable(list(row)) for row in EXPECTED[name]
    )
