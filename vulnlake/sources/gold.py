"""The gold layer: a star schema published in versioned releases and queried by table name.

A release's commit marker lists the directory of every table, whether new or carried over. All
tables therefore switch atomically, so a crash cannot expose new dimensions with a stale fact table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vulnlake.session import write_and_reread
from vulnlake.sources.files import Folder, CommitMetadata
from vulnlake.sources.stores import scan_folders

FACT_TABLE = "fact_vulnerability_scan"
QUARANTINED_EDGES = "quarantined_edges"

# Columns with this prefix are stored with a table but are not published.
AUDIT_PREFIX = "_audit_"

# Star schema tables and their join keys.
GOLD_KEYS = {
    "dim_repository": "repo_id",
    "dim_dependency": "unique_id",
    "dim_advisory": "internal_id",
    "dim_date": "date_id",
    FACT_TABLE: "scan_id",
}

_RELEASE_PREFIX = "release="
_RELEASE_VIEW = "current_release"


class Release:
    """A snapshot of the gold tables at construction time, unaffected by later releases."""

    def __init__(self, spark: SparkSession, gold: str) -> None:
        self.root = Folder(spark, gold)
        self.number = self.root.last_commit(_RELEASE_PREFIX)
        metadata = (
            self.root.note(f"{_RELEASE_PREFIX}{self.number}")
            if self.number
            else {"tables": {}}
        )
        self.contents: dict[str, CommitMetadata] = metadata["tables"]

    def stored(self, name: str) -> DataFrame:
        """Read a table, including its audit columns.

        Raises:
            FileNotFoundError: The table has never been published.
        """
        if name not in self.contents:
            raise FileNotFoundError(
                f"no table {name} has been published at {self.root.path}"
            )
        table_metadata = self.contents[name]
        schema = StructType.fromJson(table_metadata["schema"])
        return scan_folders(
            self.root.spark, schema, [self.root / table_metadata["folder"]]
        )

    def read(self, name: str) -> DataFrame:
        """Read a table without its audit columns."""
        return _drop_audit_columns(self.stored(name))

    def built_from(self, name: str) -> CommitMetadata | None:
        """Return the input lineage recorded by the job that published a table."""
        return self.contents.get(name, {}).get("built_from")

    def is_built_from(self, inputs: CommitMetadata, names: Iterable[str]) -> bool:
        """Return whether the lineage of every named table includes all of ``inputs``."""
        return all(
            inputs.items() <= (self.built_from(name) or {}).items() for name in names
        )

    def register(self, names: Iterable[str], database: str | None = None) -> None:
        """Create temp views for ``names`` and, given a database, persistent views for all tables."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)
        if database:
            _create_persistent_views(self, database)


class StagedRelease:
    """New versions of gold tables, hidden from readers until the release is committed."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self.tables: dict[str, DataFrame] = {}

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Stage a table and read it back for use by downstream tables."""
        self.tables[name] = write_and_reread(rows, (self._folder / name).path)
        return self.tables[name]


@contextmanager
def publishing(
    previous: Release,
    database: str | None = None,
    built_from: CommitMetadata | None = None,
) -> Iterator[StagedRelease]:
    """Yield a staged release and, on success, atomically publish it as the next release.

    Each staged table is then registered as a temp view of the same name. If ``database`` is set,
    all tables also get persistent views there, visible to sessions that share the catalog.

    Raises:
        FileExistsError: Another release has been committed since ``previous``.
    """
    table_metadata = dict(previous.contents)
    with previous.root.creating(
        f"{_RELEASE_PREFIX}{previous.number + 1}", {"tables": table_metadata}
    ) as folder:
        staged = StagedRelease(folder)
        yield staged
        for name, df in staged.tables.items():
            relative_path, schema = f"{folder.name}/{name}", df.schema.jsonValue()
            table_metadata[name] = {
                "folder": relative_path,
                "schema": schema,
                "built_from": built_from,
            }
    for name, df in staged.tables.items():
        _drop_audit_columns(df).createOrReplaceTempView(name)
    if database:
        _create_persistent_views(
            Release(previous.root.spark, previous.root.path), database
        )


def replace_table(
    rows: DataFrame, gold: str, name: str, database: str | None = None
) -> DataFrame:
    """Replace one gold table with ``rows`` in a new release, and return the written data."""
    with publishing(Release(rows.sparkSession, gold), database) as staged:
        return staged.write(name, rows)


def read_gold(spark: SparkSession, gold: str, name: str) -> DataFrame:
    """Read a gold table's current version. Use :class:`Release` for consistent multi-table reads."""
    return Release(spark, gold).read(name)


def register_gold(spark: SparkSession, gold: str) -> None:
    """Register the current star schema as temp views in a session that did not build it."""
    Release(spark, gold).register(GOLD_KEYS)


def _create_persistent_views(release: Release, database: str) -> None:
    """Create or replace the persistent views in ``database`` to point at ``release``.

    A catalog cannot update multiple views atomically, so one view unions all tables, each in its
    own struct column. The per-table views select from it; the optimizer prunes the other branches.
    """
    spark = release.root.spark
    union_view = _quote_identifier(database, _RELEASE_VIEW)

    def build_branch_sql(name: str) -> str:
        struct_sql = (
            f"struct({', '.join(map(_quote_identifier, release.read(name).columns))})"
        )
        columns = (
            f"{struct_sql if table == name else 'NULL'} AS {_quote_identifier(table)}"
            for table in release.contents
        )
        quoted_path = _quote_identifier(
            (release.root / release.contents[name]["folder"]).location()
        )
        return f"SELECT {_text(name)} AS _table, {', '.join(columns)} FROM parquet.{quoted_path}"

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    union_sql = " UNION ALL ".join(map(build_branch_sql, release.contents))
    spark.sql(f"CREATE OR REPLACE VIEW {union_view} AS {union_sql}")
    for name in release.contents:
        view_sql = f"SELECT {_quote_identifier(name)}.* FROM {union_view} WHERE _table = {_text(name)}"
        spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(database, name)} AS {view_sql}"
        )


def _drop_audit_columns(df: DataFrame) -> DataFrame:
    audit_columns = [name for name in df.columns if name.startswith(AUDIT_PREFIX)]
    return df.drop(*audit_columns) if audit_columns else df


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
