"""DataFrame-to-DataFrame operators: postings, search, statistics, quality checks, run logs."""
