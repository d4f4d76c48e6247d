"""User-configurable warehouse settings and their TOML loader."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from pathlib import Path

from vulnlake.functions.ecosystems import FEED_ALIASES, MANIFEST_RULES, ManifestRules
from vulnlake.operators.dimensions import CALENDAR_DAYS, CALENDAR_START
from vulnlake.operators.feed import INITIAL_CURSOR


@dataclass(frozen=True)
class Settings:
    """Settings shared by all jobs. Each job reads only the ones it needs.

    Attributes:
        manifest_rules: Ecosystems paired with the manifest path substrings that identify them.
            The first matching rule applies.
        aliases: Mapping from the feed's ecosystem names to the names used by components.
        first_cursor: Initial feed cursor, used until a cursor has been saved.
        whole_records: Land all fields and arrays of a feed record, not only the declared ones.
        calendar_start: First day of the date dimension.
        calendar_days: Number of days in the date dimension.
        database: Database for persistent gold views, visible to sessions that share the catalog.
    """

    manifest_rules: ManifestRules = MANIFEST_RULES
    aliases: Mapping[str, str] = field(default_factory=FEED_ALIASES.copy)
    first_cursor: datetime = INITIAL_CURSOR
    whole_records: bool = False
    calendar_start: date = CALENDAR_START
    calendar_days: int = CALENDAR_DAYS
    database: str | None = None

    def __post_init__(self) -> None:
        if self.first_cursor.tzinfo is None:
            raise ValueError("first_cursor needs a time zone")

    def extended(
        self, manifest_rules: ManifestRules, aliases: Mapping[str, str]
    ) -> Settings:
        """Return a copy with extra rules and aliases, which take precedence over existing ones."""
        return replace(
            self,
            manifest_rules=(*manifest_rules, *self.manifest_rules),
            aliases={**self.aliases, **aliases},
        )


def read_settings(path: str | Path) -> Settings:
    """Load settings from TOML. The file's ``manifest_rules`` and ``aliases`` extend the defaults."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    rules = config.pop("manifest_rules", {})
    aliases = config.pop("aliases", {})
    if not all(patterns and isinstance(patterns, list) for patterns in rules.values()):
        raise ValueError("each manifest rule needs a list of texts")
    return Settings(**config).extended(list(rules.items()), aliases)
