"""Advisory-level reports."""
