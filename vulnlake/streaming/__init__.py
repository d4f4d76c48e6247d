"""Structured Streaming jobs. None uses a watermark, so late-arriving rows are never dropped."""
