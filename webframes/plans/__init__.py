"""Whole jobs of the crawl, each reading stored inputs and storing its output."""
