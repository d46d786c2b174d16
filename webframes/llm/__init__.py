"""Operators that prepare a document corpus for language-model training:
scoring, deduplication, mixing, packing and sharding of documents, and
searches over their embeddings.  Nothing else in the library imports it."""
