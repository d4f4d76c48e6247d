"""Jobs that build the bronze graph tables from dependency API responses and crawl requests."""
