"""Vulnerability exposure evaluated by version rather than by package name alone."""
