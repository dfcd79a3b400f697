"""millrace: warehouse pipelines as Spark DataFrame plans.

The library turns landed JSON and CSV into typed tables, loads them in full or
incrementally, checks data quality before publishing, keeps type-2 history,
builds reporting marts, forecasts many price series at once and searches text
by vector similarity.  Every transform takes and returns DataFrames so that
Catalyst sees one plan per result; only a few thin functions write.

Layout:

* ``sources``    - readers for landed tables, CSV files and JSON API responses
* ``functions``  - Column expressions (title case, partial dates, hashes, ...)
* ``operators``  - reusable relational steps (dedup, checks, retention,
  snapshots, forecasting, vector search, versioned tables)
* ``plans``      - the named models and end-to-end flows of each domain
* ``streaming``  - file-arrival loads and joins with Structured Streaming
* ``jobs``       - ``(spark, source_dir)`` entry points, one per result
"""

__version__ = "0.1.0"
