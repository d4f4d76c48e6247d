"""Batch jobs that load, compact and validate the silver layer."""
