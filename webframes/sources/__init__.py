"""Readers and writers for the crawl's stored tables and their text forms."""
