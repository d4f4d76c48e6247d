"""Approximate queries using bounded-size summaries where exact results are too expensive."""
