"""DataFrame -> DataFrame operators of the crawl: chain them with ``df.transform``."""
