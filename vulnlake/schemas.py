"""Schema definitions for the raw inputs and silver tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()


def record(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``bases``, followed by ``fields`` as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _build_response_schema(**entry_fields: DataType) -> StructType:
    entries = record(nodes=ArrayType(record(**entry_fields)))
    manifests = record(nodes=ArrayType(record(filename=STRING, dependencies=entries)))
    return record(
        errors=ArrayType(record(message=STRING)),
        data=record(repository=record(dependencyGraphManifests=manifests)),
    )


_FETCH_METADATA_SCHEMA = record(
    snapshot_id=BIGINT, owner=STRING, repo=STRING, fetched_at=TIMESTAMP
)
_SOURCE_REPOSITORY_SCHEMA = record(name=STRING, owner=record(login=STRING))

# The body of a dependency API response.
DEPENDENCY_RESPONSE_SCHEMA = _build_response_schema(
    packageName=STRING,
    requirements=STRING,
    hasDependencies=BOOLEAN,
    repository=_SOURCE_REPOSITORY_SCHEMA,
)

# The subset of snapshot fields used to build the repository graph.
SNAPSHOT_SOURCES_SCHEMA = record(
    _FETCH_METADATA_SCHEMA, _build_response_schema(repository=_SOURCE_REPOSITORY_SCHEMA)
)

# A single record in an advisory feed page. Timestamps are ISO-8601 strings.
ADVISORY_RECORD_SCHEMA = record(
    ghsa_id=STRING,
    cve_id=STRING,
    severity=STRING,
    summary=STRING,
    description=STRING,
    published_at=STRING,
    updated_at=STRING,
    withdrawn_at=STRING,
    cvss=record(score=DOUBLE),
    cwes=ArrayType(record(cwe_id=STRING)),
    vulnerabilities=ArrayType(
        record(
            package=record(ecosystem=STRING, name=STRING),
            first_patched_version=STRING,
            vulnerable_version_range=STRING,
        )
    ),
)

LANDED_SCHEMAS = {
    "crawl_requests": record(
        request_id=BIGINT,
        owner=STRING,
        repo=STRING,
        max_depth=INT,
        requested_at=TIMESTAMP,
    ),
    "dependency_snapshots": record(_FETCH_METADATA_SCHEMA, DEPENDENCY_RESPONSE_SCHEMA),
    "dependency_responses": record(
        response_id=BIGINT,
        owner=STRING,
        repo=STRING,
        fetched_at=TIMESTAMP,
        http_status=INT,
        body=STRING,
    ),
    "advisory_pages": record(
        page_id=BIGINT, run_at=TIMESTAMP, page_no=INT, http_status=INT, body=STRING
    ),
    "bronze_lines": record(
        line_id=BIGINT,
        folder=STRING,
        file_name=STRING,
        load_id=BIGINT,
        landed_at=TIMESTAMP,
        line=STRING,
    ),
}

SILVER_SCHEMAS = {
    "components": record(
        id=STRING,
        purl=STRING,
        name=STRING,
        ecosystem=STRING,
        github_url=STRING,
        last_update=TIMESTAMP,
    ),
    "dependency_relations": record(
        parent_id=STRING,
        child_id=STRING,
        version=STRING,
        depth=INT,
        detected_at=TIMESTAMP,
    ),
    "advisories": record(
        _row_id=STRING,
        ghsa_id=STRING,
        cve_id=STRING,
        severity=STRING,
        summary=STRING,
        cvss__score=DOUBLE,
        updated_at=TIMESTAMP,
        published_at=TIMESTAMP,
        withdrawn_at=TIMESTAMP,
        description=STRING,
    ),
    "advisories_cwes": record(_parent_id=STRING, cwe_id=STRING),
    "advisories_vulnerabilities": record(
        _parent_id=STRING,
        package__ecosystem=STRING,
        package__name=STRING,
        first_patched_version=STRING,
        vulnerable_version_range=STRING,
    ),
}

GRAPH_TABLES = ("components", "dependency_relations")
ADVISORY_TABLES = ("advisories", "advisories_cwes", "advisories_vulnerabilities")

# Additional edges and affected-package entries in each ecosystem's native version syntax.
NATIVE_SCHEMAS = {
    "native_requirements": SILVER_SCHEMAS["dependency_relations"],
    "native_ranges": SILVER_SCHEMAS["advisories_vulnerabilities"],
}

TABLE_SCHEMAS = LANDED_SCHEMAS | SILVER_SCHEMAS | NATIVE_SCHEMAS

# Writer ID used in the feed loader's bronze file names: ``<load id>.<FEED_WRITER>.jsonl``.
FEED_WRITER = "feed-loader"
