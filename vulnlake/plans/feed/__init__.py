"""Ingestion of advisory feed pages into the bronze advisory tables."""
