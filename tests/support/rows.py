"""Builders for small input tables. All names, advisories and URLs in the tests are synthetic."""

from __future__ import annotations

import json
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from vulnlake.schemas import TABLE_SCHEMAS


def at(days: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from 2026-01-01 00:00 UTC."""
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(days, **timedelta_kwargs)


def purl_id(purl: str) -> str:
    """Compute the UUIDv5 of a package URL using the standard library."""
    return str(uuid.uuid5(uuid.NAMESPACE_URL, purl))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table in ``folder``. Missing fields are null."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_dir.iterdir()))
        table = pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))
        pq.write_table(table, table_dir / f"part-{part_number}.parquet")
    return str(folder)


def entry(
    name: str | None, requirement: str | None = None, source: str | None = None
) -> dict:
    """Build a manifest entry; ``source`` is the package's repository as ``owner/repo``."""
    owner, _, repo = (source or "").partition("/")
    repository = {"name": repo, "owner": {"login": owner}} if source else None
    return {"packageName": name, "requirements": requirement, "repository": repository}


def answer(manifests: list[dict | None] | None) -> dict:
    """Build the ``data`` field of a GraphQL dependency response."""
    return {"repository": {"dependencyGraphManifests": {"nodes": manifests}}}


def manifest(path: str | None, entries: list[dict | None] | None) -> dict:
    """Build a manifest with the given dependency entries."""
    return {"filename": path, "dependencies": {"nodes": entries}}


def snapshot(
    number: int, name: str, manifests: dict[str, list[dict]], **fields: object
) -> dict:
    """Build a dependency snapshot row; ``name`` is the repository as ``owner/repo``."""
    owner, repo = name.split("/")
    data = answer([manifest(path, entries) for path, entries in manifests.items()])
    return {
        "snapshot_id": number,
        "owner": owner,
        "repo": repo,
        "fetched_at": at(),
        "data": data,
    } | fields


def make_crawl_request(number: int, name: str, max_depth: int | None = None) -> dict:
    """Build a crawl request row; ``name`` is the repository as ``owner/repo``."""
    owner, repo = name.split("/")
    return {
        "request_id": number,
        "owner": owner,
        "repo": repo,
        "max_depth": max_depth,
        "requested_at": at(),
    }


def make_feed_record(
    advisory_id: str | None,
    updated: datetime | None,
    *affected: tuple,
    **fields: object,
) -> dict:
    """Build a feed record; each affected package is ``(ecosystem, name, patched_version)``."""
    return {
        "ghsa_id": advisory_id,
        "summary": "a flaw",
        "updated_at": updated and updated.isoformat(),
        "vulnerabilities": [
            {
                "package": {"ecosystem": ecosystem, "name": name},
                "first_patched_version": patched,
            }
            for ecosystem, name, patched in affected
        ],
    } | fields


def make_feed_page(
    number: int, run_at: datetime, body: list | str, status: int = 200
) -> dict:
    """Build a feed page row from a list of records or a raw response body."""
    text = body if isinstance(body, str) else json.dumps(body)
    return {
        "page_id": number,
        "run_at": run_at,
        "page_no": number,
        "http_status": status,
        "body": text,
    }


def edge(
    parent_id: str,
    child_id: str,
    detected_at: datetime,
    version: str | None = None,
    depth: int = 1,
) -> dict:
    """Build a row of the silver ``dependency_relations`` table."""
    return {
        "parent_id": parent_id,
        "child_id": child_id,
        "version": version,
        "depth": depth,
        "detected_at": detected_at,
    }


def component(
    ecosystem: str, name: str, last_update: datetime, url: str | None = None
) -> dict:
    """Build a ``components`` row, which records one observation of a package."""
    purl = f"pkg:{ecosystem}/{name}"
    return {
        "id": purl_id(purl),
        "purl": purl,
        "name": name,
        "ecosystem": ecosystem,
        "github_url": url,
        "last_update": last_update,
    }


def json_line(row: dict) -> str:
    """Serialize a row as one line of a bronze JSONL file."""
    return json.dumps(row, default=datetime.isoformat)
