"""Storage paths for the warehouse layers."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Lake:
    """Output directories used by the jobs.

    Attributes:
        bronze: Raw JSON Lines, one directory per table.
        silver: Typed tables, with their quarantine and ingestion checkpoints.
        gold: The star schema.
        state: The feed cursor, and reports on failed fetches, failed runs and undated records.
    """

    bronze: str
    silver: str
    gold: str
    state: str

    @property
    def answers(self) -> str:
        """Directory where dependency API responses are stored after parsing."""
        return f"{self.state}/answers"

    @classmethod
    def under(cls, root: str) -> Lake:
        """Build the default layout, with one subdirectory of ``root`` per layer."""
        return cls(f"{root}/bronze", f"{root}/silver", f"{root}/gold", f"{root}/state")
