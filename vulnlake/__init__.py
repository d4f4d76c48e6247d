"""Pipelines that turn raw dependency and security advisory API responses into a star schema."""

__version__ = "0.1.0"
