"""Ready-made queries over a folder of crawl tables.

Each query is a function of ``(spark, table_dir)`` that reads the tables it
needs from ``table_dir`` and returns a DataFrame; jobs that store results
write under the session's checkpoint folder and return what they stored.
"""
