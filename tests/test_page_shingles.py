"""Shingles of stored pages."""

from webframes.operators.near_duplicates import shingle_sets


def test_words_of_different_rows_never_meet(spark):
    rows = [("u", "<b>one two three</b> four five SIX"), ("u", "seven eight nine ten eleven"), ("v", "one two"), ("w", None), (None, "1 2 3 4 5")]
    found = [(r.url, len(r.sh)) for r in shingle_sets(spark.createDataFrame(rows, "url string, html string")).collect()]
    assert sorted(found, key=str) == [("u", 1), ("u", 2), (None, 1)]
