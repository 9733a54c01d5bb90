"""Jobs that write tables: the nightly refresh, publishing, and incremental merges."""
