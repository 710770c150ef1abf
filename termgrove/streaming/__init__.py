"""Incremental and streaming jobs: path-keyed index upserts, streaming builds,
streaming log scraping and streaming search."""
