"""The XML page export keeps titles whatever characters they hold."""

from __future__ import annotations

from webframes.plans.jobs import export_pages_xml


def test_titles_with_unusual_line_separators(spark, tmp_path):
    titles = ["a\u2028b", "a\u2029b", "a\u0085b", "plain", ""]
    docs = spark.createDataFrame([(t, f"<title>{t}</title>") for t in titles] + [("none", "<TITLE>x</TITLE>")],
                                 "url string, html string")
    found = {r.url: r.title for r in export_pages_xml(spark, docs, str(tmp_path / "pages")).collect()}
    assert found == {**{t: t for t in titles}, "none": None}
