"""Generate a small dataset with a high density of edge cases.

Values are drawn from short lists, so ties, duplicates, nulls and near-matches are common. The
malformed JSON and identifiers are synthetic.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime
from random import Random

from tests.support import rows
from tests.support.rows import at, purl_id

_OWNERS = ("acme", "Acme", "öko", "z\U0001f600", "z～")
_REPOSITORIES = [f"{owner}/r{number}" for owner in _OWNERS for number in range(5)]
_NAMES = (
    *(
        "liba",
        "Liba",
        "libb",
        "lib",
        "lib-a",
        "lib_.a",
        "ilba",
        "libé",
        "lib\U0001f600",
    ),
    *("", "unknown"),
    *(f"tool{number}" for number in range(9)),
)
_TYPO_PATTERNS = ("{name}s", "\U0001f600{name}", "{stem}", "{stem}é", "{name}xy")
_ECOSYSTEMS = (
    "pypi",
    "pypi",
    "npm",
    "packagist",
    "golang",
    "githubactions",
    "unknown",
    "pip",
)
_FEED_ECOSYSTEMS = (
    "pip",
    "pip",
    "npm",
    "pypi",
    "composer",
    "go",
    "actions",
    "PIP",
    "unknown",
    None,
)
_PATHS = (
    *(
        "requirements.txt",
        "a/PyProject.toml",
        "package.json",
        "composer.json",
        "go.mod",
        "Gemfile",
    ),
    *(
        ".github/workflows/ci.yml",
        ".github/workflows/pom.xml",
        "x/Cargo.TOML ",
        "dir/",
        "",
        None,
    ),
)
_REQUIREMENTS = (
    *(
        "= 1.2",
        "=1.2.0",
        " = 1. 9 ",
        "= 1.10",
        "= 0.3.1",
        "= 2.0.0.1",
        "= 007",
        "= 999999999",
    ),
    *(
        "= 1.2.3.4.5",
        "= 1234567890",
        "= 1.2\n",
        "= 1.2-rc1",
        "== 1.2",
        "= " + "aB3d" * 10,
    ),
    *("= 0", "= main"),
    *(
        "^ 0.3.1",
        "^0.0",
        "^ 1.2",
        "~> 1",
        "~> 1.9",
        "~>0.3.1",
        "= 1.*.*",
        "= 1.*",
        "^999999999",
    ),
    *(
        ">= 1.2,< 2",
        "> 2, < 1",
        "> 1.2, <= 1.2",
        "< 0",
        "<= 1.9 || > 3",
        ">= 1,",
        "",
        " ",
        None,
    ),
)
_RANGES = (
    *(
        "< 1.10",
        "<= 1.2.0",
        ">= 1.2, < 1.9",
        "> 1.2",
        "= 1.9",
        ">= 0",
        "> 0.3.1, < 2",
        ">=2,<1",
    ),
    *("<0.4", ">= 1, >= 1.9, <= 7", "< 1.2-rc1", "all", "", None),
)
_PATCHED_VERSIONS = (
    "1.10",
    "1.10.0",
    " 1.9",
    "2",
    "0.4",
    "8.0",
    "1.2.0",
    "soon",
    "",
    None,
    None,
)
_SEVERITIES = (
    "low",
    "Medium",
    "moderate",
    "HIGH",
    "high",
    "critical",
    "high ",
    "",
    "unknown",
    None,
)
_SCORES = (0.0, 3.9, 4.0, 7.0, 8.9, 9.0, 10.0, 10.5, -1.0, float("nan"), None)
_TIMESTAMP_STRINGS = (
    *(
        "2026-07-01T10:00:00Z",
        "2026-07-01T12:00:00.123456+02:00",
        "2026-03-29T02:30:00",
    ),
    *(
        "2026-07-01T23:30:00.5-05:30",
        "1969-12-31T23:59:59.999Z",
        "2026-07-02T00:00:00+00:00",
    ),
    *("2026-02-30T00:00:00Z", "2026", "not recorded", 5, None),
)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all ten input tables, keyed by table name."""
    random = Random(seed)
    packages = sorted({(random.choice(_ECOSYSTEMS), name) for name in _NAMES * 2})
    revisions = _random_revisions(random)
    row_ids = [revision["_row_id"] for revision in revisions] + ["orphan"]
    return {
        "crawl_requests": [
            rows.make_crawl_request(
                request_id, random.choice([*_REPOSITORIES[:9], "no/such"]), depth
            )
            for request_id, depth in enumerate(
                (None, -1, 0, 1, 2, 3, 4, 30, None, 3, 2, 2)
            )
        ],
        "dependency_snapshots": [
            _random_snapshot(random, index) for index in range(45)
        ],
        "dependency_responses": [
            _random_response(random, index) for index in range(60)
        ],
        "advisory_pages": _random_pages(random),
        "bronze_lines": [
            _random_bronze_line(random, index, packages) for index in range(500)
        ],
        "components": _random_components(random, packages),
        "dependency_relations": _random_edges(random, packages),
        "advisories": revisions,
        "advisories_cwes": [
            {
                "_parent_id": random.choice(row_ids),
                "cwe_id": random.choice(("CWE-9", "CWE-10", "none", "", None)),
            }
            for _ in range(90)
        ],
        "advisories_vulnerabilities": [
            {
                "_parent_id": random.choice(row_ids),
                "package__ecosystem": random.choice(_FEED_ECOSYSTEMS),
                "package__name": random.choice((*_NAMES[:13], None)),
                "first_patched_version": random.choice(_PATCHED_VERSIONS),
                "vulnerable_version_range": random.choice(_RANGES),
            }
            for _ in range(220)
        ],
    }


def _random_timestamp(random: Random) -> datetime:
    day = random.choice((0, 1, 9, 30, 31, 45, 119, 120, 150, 151, 170, 900))
    if random.random() < 0.04:
        return datetime(1970, 1, 1, tzinfo=UTC)
    return at(
        day,
        minutes=random.choice((0, 0, 10, 20, 59, 60, 1439)),
        microseconds=random.choice((0, 0, 1)),
    )


def _random_graphql_data(random: Random) -> dict | None:
    def random_entry() -> dict | None:
        source = random.choice(
            (*_REPOSITORIES, "no/such", "/nameless", "acme/", *[None] * 8)
        )
        entry = rows.entry(
            random.choice((*_NAMES, None)), random.choice(_REQUIREMENTS), source
        )
        return (
            None
            if random.random() < 0.05
            else entry | {"hasDependencies": random.choice((True, False, None))}
        )

    def random_manifest() -> dict | None:
        entries = [random_entry() for _ in range(random.randrange(9))]
        if random.random() < 0.06:
            entries = [rows.entry(f"many{index}") for index in range(103)]
        complete_manifest = rows.manifest(random.choice(_PATHS), entries)
        return random.choice(
            (
                *[complete_manifest] * 12,
                None,
                {"filename": "go.mod"},
                rows.manifest("go.mod", None),
            )
        )

    padding = [None] * random.choice((0, 0, 0, 0, 0, 99))
    complete_data = rows.answer(
        padding + [random_manifest() for _ in range(random.randrange(5))]
    )
    return random.choice(
        (
            *[complete_data] * 20,
            None,
            {"repository": None},
            {"repository": {}},
            rows.answer(None),
        )
    )


def _random_errors(random: Random) -> list | None:
    return random.choice((*[None] * 10, [], [{"message": "timed out"}], [None]))


def _random_snapshot(random: Random, index: int) -> dict:
    fields = {
        "data": _random_graphql_data(random),
        "errors": _random_errors(random),
        "fetched_at": at(random.choice((0, 4, 9)), microseconds=7),
    }
    return rows.snapshot(
        index * 7 % 45, random.choice(_REPOSITORIES[:22]), {}, **fields
    )


def _maybe_corrupt_json(random: Random, value: object, corruption_rate: float) -> str:
    text = json.dumps(value, ensure_ascii=random.random() < 0.5)
    if random.random() >= corruption_rate:
        return random.choice((text, f" {text}\t"))
    return random.choice(
        (
            text[:-1],
            text + "x",
            text + text,
            text + "]",
            "",
            " ",
            "null",
            "7",
            "<html>",
            "{'a': 1}",
        )
    )


def _random_response(random: Random, response_id: int) -> dict:
    body = {
        random.choice(("data",) * 9 + ("Data",)): _random_graphql_data(random),
        "errors": _random_errors(random),
        "cost": 1,
    }
    text = random.choice(
        (
            *[_maybe_corrupt_json(random, body, 0.2)] * 8,
            json.dumps(body, indent=1),
            "[{}]",
            None,
        )
    )
    status = random.choice((*[200] * 8, 502, None))
    return {
        "response_id": response_id,
        "owner": "acme",
        "repo": f" r{response_id % 7}",
        "fetched_at": at(hours=response_id // 2 * 3),
        "http_status": status,
        "body": text,
    }


def _random_pages(random: Random) -> list[dict]:
    def random_record(day: int) -> dict | None:
        affected = [
            (
                random.choice(_FEED_ECOSYSTEMS),
                random.choice(_NAMES),
                random.choice(_PATCHED_VERSIONS),
            )
            for _ in range(random.randrange(5))
        ]
        fields = {
            "severity": random.choice(_SEVERITIES),
            "summary": random.choice(("a flaw", 'says "x":null,} \\', "", None)),
            "cvss": random.choice(
                ({"score": 5}, {"score": 9.8}, {"score": None}, None)
            ),
            "cwes": random.choice(([{"cwe_id": "CWE-1"}] * 2, [None, {}], [], None)),
            "withdrawn_at": random.choice((None, None, None, "2026-01-01T00:00:00Z")),
        }
        if random.random() < 0.15:
            fields["updated_at"] = random.choice(
                (None, "soon", "2026", "2025-12-31T23:59:59Z")
            )
        advisory_id = random.choice(
            (*(f"GHSA-{number}" for number in range(15, 30)), None)
        )
        return (
            None
            if random.random() < 0.03
            else rows.make_feed_record(advisory_id, at(day), *affected, **fields)
        )

    def random_duplicate(record: dict | None) -> dict | None:
        reordered = record and {
            name: value for name, value in reversed(record.items()) if value is not None
        }
        return random.choice((record, reordered, record and record | {"extra": 1}))

    pages, history = [], []
    for run, days in enumerate(
        ((0,), (0, 1, 9), (1, 9), (9, 170), (9, 30), (), (30, 31))
    ):
        for _ in range(3):
            new_records = [
                random_record(random.choice(days))
                for _ in range(random.randrange(6) if days else 0)
            ]
            duplicates = [
                random_duplicate(record)
                for record in random.sample(history, min(len(history), 5 * len(days)))
            ]
            history += new_records
            pages.append(
                rows.make_feed_page(
                    90 - len(pages), at(200, hours=2 * run), new_records + duplicates
                )
            )
    failures = [
        ("[]", 503),
        ('{"message": "slow down"}', 200),
        ("[{}] []", 200),
        ("[{", 200),
    ]
    return pages + [
        rows.make_feed_page(100 + n, at(200, hours=6), *failure)
        for n, failure in enumerate(failures)
    ]


def _random_bronze_line(
    random: Random, line_id: int, packages: list[tuple[str, str]]
) -> dict:
    def random_component_id() -> str:
        valid_id = rows.component(
            *random.choice(packages[:3] + [("npm", "fresh")]), at()
        )["id"]
        return random.choice(
            (valid_id, valid_id, valid_id, valid_id.upper(), valid_id[:8])
        )

    timestamp = random.choice(_TIMESTAMP_STRINGS)
    name = random.choice(_NAMES)
    records_by_folder = {
        "components": rows.component(
            "npm", name, timestamp, random.choice(("", "u", None))
        )
        | {"id": random_component_id()},
        "dependency_relations": rows.edge(
            random_component_id(),
            random_component_id(),
            timestamp,
            random.choice(("", "= 1", None)),
            random.choice((*[1, -2] * 6, "3", 2.0, 2**31, True, None)),
        ),
        "advisories": {
            "_row_id": name,
            "ghsa_id": "GHSA-1",
            "summary": "",
            "updated_at": timestamp,
            "cvss__score": random.choice((7, 7.5, "high", None)),
            "published_at": "long ago",
        },
        "advisories_cwes": {"_parent_id": name, "cwe_id": "CWE-1"},
        "advisories_vulnerabilities": {"_parent_id": name, "package__name": name},
        "other folder/=": {"a.b": 1, "A.b": {"c": None}, "_load_id": [], "": 1.5},
    }
    folder = random.choice([*records_by_folder, "components", "dependency_relations"])
    record = records_by_folder[folder] | random.choice(
        ({}, {}, {"stars": 1}, {"stars": "1+"}, {"ID": True, "gone": None})
    )
    if random.random() < 0.1:
        del record[random.choice(list(record))]
    load_id = random.randrange(3)
    return {
        "line_id": line_id,
        "folder": folder,
        "file_name": f"{load_id}.a"
        + random.choice((*[".jsonl", ".jsonl.gz"] * 4, ".tmp")),
        "load_id": load_id,
        "landed_at": _random_timestamp(random),
        "line": _maybe_corrupt_json(random, record, 0.1),
    }


def _random_components(random: Random, packages: list[tuple[str, str]]) -> list[dict]:
    urls = [f"https://forge.example/{name}" for name in _REPOSITORIES]
    components = [
        rows.component(
            "github",
            name,
            _random_timestamp(random),
            random.choice((url, url, url, urls[0], None)),
        )
        for name, url in [
            *zip(_REPOSITORIES[:-2], urls, strict=False),
            ("ownerless", ""),
        ]
        * 2
    ]
    for package in packages[:-2]:
        package_urls = (
            random.sample((*urls, ""), 2) + [None] if random.random() < 0.5 else [None]
        )
        components += [
            rows.component(
                *package, _random_timestamp(random), random.choice(package_urls)
            )
            for _ in range(8)
        ]
    for _ in range(5):
        field = random.choice(("id", "name", "ecosystem", "purl"))
        components.append(
            random.choice(components) | {field: random.choice(components)[field]}
        )
    return components + [
        _make_typo_component(packages, pattern) for pattern in _TYPO_PATTERNS
    ]


def _make_typo_component(packages: list[tuple[str, str]], pattern: str) -> dict:
    ecosystem, name = packages[0]
    return rows.component(ecosystem, pattern.format(name=name, stem=name[:-1]), at())


def _random_edges(random: Random, packages: list[tuple[str, str]]) -> list[dict]:
    parent_ids = [purl_id(f"pkg:github/{name}") for name in _REPOSITORIES[1:]]
    child_ids = [rows.component(*package, at())["id"] for package in packages]
    shared_child_ids = random.sample(child_ids, 12)
    edges = []
    for index, parent_id in enumerate(
        [
            *parent_ids,
            parent_ids[0].upper(),
            parent_ids[1][:8],
            parent_ids[2] + "\n",
            "",
        ]
    ):
        base_child_ids = (
            shared_child_ids[index % 3 :]
            if index % 4 == 0
            else random.sample(child_ids, 2)
        )
        for detected_at in [
            _random_timestamp(random) for _ in range(random.randrange(1, 9))
        ]:
            for child_id in base_child_ids + random.sample(
                child_ids, random.randrange(2)
            ):
                version = random.choice(_REQUIREMENTS[: random.choice((5, None))])
                edges.append(
                    rows.edge(
                        parent_id,
                        child_id,
                        detected_at,
                        version,
                        random.randrange(1, 4),
                    )
                )
    edges += [rows.edge(parent_id, child_ids[0], at()) for parent_id in parent_ids]
    edges += [
        rows.edge(parent_ids[3], _make_typo_component(packages, pattern)["id"], at())
        for pattern in _TYPO_PATTERNS
    ]
    return edges + [
        row | {"version": random.choice((row["version"], *_REQUIREMENTS))}
        for row in edges
    ]


def _random_revisions(random: Random) -> list[dict]:
    return [
        {
            "_row_id": f"r{index}",
            "ghsa_id": f"GHSA-{random.randrange(random.choice((2, 25)))}",
            "cve_id": random.choice(("CVE-1", "CVE-2", "cve-1", "", None)),
            "severity": random.choice(_SEVERITIES),
            "summary": random.choice(("", "a flaw", "Another FLAW")),
            "cvss__score": random.choice(_SCORES),
            "updated_at": _random_timestamp(random),
            "withdrawn_at": random.choice((*[None] * 5, at())),
        }
        for index in range(50)
    ]
