"""webframes: a batch web-crawl toolkit built from Spark DataFrame jobs.

The package turns the pieces of a breadth-first crawler into composable
DataFrame operations: seed intake and deduplication, host layout, replayed
or live fetching, link extraction, frontier computation, document merging,
metadata and XML export, plus reports, graph analytics and streaming
variants over the same tables.

Layout:

* ``functions``  column expressions (URLs, links, HTML, stamps, bodies)
* ``sources``    readers and writers for the stored tables and text forms
* ``operators``  DataFrame -> DataFrame transformations
* ``plans``      whole jobs (fetch, parse, frontier, merge, export, crawl)
* ``streaming``  Structured Streaming versions of the incremental jobs
* ``queries``    ready-made queries of ``(spark, table_dir)``
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "queries"]
