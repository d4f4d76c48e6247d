"""Inventory of declared dependencies and their changes over time."""
