"""Structured Streaming versions of the incremental crawl jobs.

Every stream records its progress in a checkpoint folder, so a restart
neither skips nor reapplies a micro-batch.  Results are kept in stored
tables written from ``foreachBatch`` with the batch id in the path, so a
replayed batch overwrites its own output instead of adding to it.
"""
