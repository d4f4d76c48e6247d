"""Synthetic repositories and advisories, small enough to compute expected results by hand."""

from __future__ import annotations

from tests.support.rows import at, entry, make_feed_record, make_feed_page, snapshot

FETCHED_AT = at(59, hours=12, microseconds=123456)

_MANIFESTS = {
    "acme/app": {
        "requirements.txt": [entry("liba", "= 1.0.0", "acme/liba"), entry("libb", "")],
        "docs/requirements.txt": [entry("liba", "= 1.0.0", "acme/liba")],
        "requirements-dev.txt": [entry("liba", "= 2.0.0", "acme/liba")],
        ".github/workflows/ci.yml": [
            entry("acme/checkout", "= 4.*.*", "acme/checkout")
        ],
        "go.mod": [entry("mod", "= 0.1.0")],
        "composer.json": [entry("acme/php", "^ 1.2", "acme/empty")],
    },
    "acme/liba": {
        "package.json": [
            entry("leaf", "^ 1.0.4", "acme/leaf"),
            entry("app", "= 1.0.0", "acme/app"),
        ]
    },
    "acme/leaf": {"pyproject.toml": [entry("liba", "= 9.9.9", "acme/liba")]},
    "acme/empty": {},
}

SNAPSHOTS = [
    snapshot(0, "acme/checkout", {"package.json": [entry("unseen")]}, errors=[]),
    *(
        snapshot(n, *item, fetched_at=FETCHED_AT)
        for n, item in enumerate(_MANIFESTS.items(), start=1)
    ),
]

_MULTI_ECOSYSTEM_PACKAGES = (
    ("actions", "acme/checkout", "4.1"),
    ("composer", "acme/php", "1.3"),
    ("go", "mod", "1"),
)
_RECORD_AT_CURSOR = make_feed_record(
    "GHSA-4", at(3), ("npm", "leaf", "1.1"), ("npm", "Leaf", "1.1"), severity="high"
)

FIRST_RUN_PAGE = make_feed_page(
    1,
    at(10),
    [
        make_feed_record("GHSA-0", at(-1), severity="low"),
        make_feed_record(
            "GHSA-1",
            at(1),
            ("pip", "liba", "1.0.1"),
            ("pip", "liba", None),
            severity="medium",
        ),
        make_feed_record("GHSA-2", at(2), ("pip", "libb", None)),
        make_feed_record(
            "GHSA-3",
            at(2),
            *_MULTI_ECOSYSTEM_PACKAGES,
            severity="CRITICAL",
            cwes=[{"cwe_id": "CWE-94"}],
        ),
        _RECORD_AT_CURSOR,
    ],
)

# A duplicate, a new advisory at the cursor timestamp, a revision, and a late-arriving advisory.
SECOND_RUN_PAGE = make_feed_page(
    2,
    at(11),
    [
        _RECORD_AT_CURSOR,
        make_feed_record("GHSA-5", at(3)),
        make_feed_record("GHSA-2", at(4), ("pip", "libb", "2")),
        make_feed_record("GHSA-6", at(1)),
    ],
)
