"""Link and robots rules on malformed tags (all pages made up for the tests)."""

from pyspark.sql import functions as F

from webframes.functions.html import robots_allows
from webframes.functions.links import extract_links


def links_of(spark, page):
    df = spark.createDataFrame([(page,)], "html string")
    return df.select(extract_links("html", F.lit("http://h.example/d/"))).first()[0]


def test_markup_inside_quoted_values_is_text(spark):
    assert links_of(spark, "<img alt=\"<a href='http://x.example/'>\">") == []
    assert links_of(spark, "<a href='/p' title='<!-- x'>t</a><a href='/q'>") == ["http://h.example/p", "http://h.example/q"]
    assert links_of(spark, "<!-- <a href='/no'> --><a title=\"a > b\" href=/yes>") == ["http://h.example/yes"]


def test_a_tag_with_very_many_attributes(spark):
    assert links_of(spark, "<a " + "word " * 100_000 + "href='/end'><a href='/next'>") == ["http://h.example/end", "http://h.example/next"]
    assert links_of(spark, "<a " + "word " * 100_000) == []


def test_only_a_name_equal_to_robots_counts(spark):
    pages = ['<meta name="robots x" content="noindex">', '<meta name="a" data-x=" name=robots " content="noindex">',
             "<META content='noindex' NAME=Robots>"]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "i int, html string").orderBy("i")
    assert [r[0] for r in df.select(robots_allows("html", "index")).collect()] == [True, True, False]
