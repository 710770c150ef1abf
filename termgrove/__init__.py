"""termgrove: inverted-index building and keyword search as Spark DataFrame jobs.

Layout:

* ``functions``  column expressions: decoding, tokenising, stop lists, stemmers,
  tolerant number parsing.
* ``sources``    readers and writers: table folders, corpus listings, index text,
  stop-word files, run records.
* ``operators``  DataFrame-to-DataFrame operators: postings, search, statistics,
  quality reports, benchmark-log analytics.
* ``plans``      end-to-end jobs that read a folder of tables and return a result.
* ``streaming``  incremental and streaming index maintenance and search.
"""

__version__ = "0.1.0"
