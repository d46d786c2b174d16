"""Main text of invented pages, of which the tests know the article."""

from __future__ import annotations

import random

from webframes.llm.html_text import extract_text
from webframes.llm.page_blocks import plain_text, read_page

WORDS = "river stone light early morning quiet harbour garden window letter winter paper road bread silver".split()


def sentences(rng: random.Random, n: int) -> str:
    return " ".join(" ".join(rng.choices(WORDS, k=9)).capitalize() + f" {rng.random():.4f}." for _ in range(n))


def page_of_blog(rng: random.Random) -> tuple[str, str]:
    """A page whose tags name everything around the article, and its text."""
    title, parts = sentences(rng, 1), [sentences(rng, rng.randint(1, 5)) for _ in range(rng.randint(1, 6))]
    around, number = sentences(rng, 3), rng.random()
    html = f"""<!doctype html><html><head><title>{title}</title><style>p > a {{}}</style></head>
      <BODY class="has-sidebar"><header class="site-header"><a href='/'>Home</a> {around}</header>
      <nav><ul><li><a href="/a">{around}</a><li><a href="/b">b</a></ul></nav>
      <div class="cookie-notice">{around}</div><form><label>{around}</label><button>Go</button></form>
      <main><article><h1>{title}</h1>{''.join(f'<p>{p}' for p in parts)}
      <div class="ad"><p>{around}</div><blockquote>5 &lt; {number} &amp; <b>bo</b>ld<br>next&nbsp;line</blockquote>
      <script>document.write("<p>{around}</p>")</script><!-- {around} --></article>
      <section id="comments"><article class="comment"><p>{around}</p></article></section></main>
      <aside>{around}</aside><footer>&copy; {around}</footer></body></html>"""
    return html, " ".join([title, *parts, f"5 < {number} & bold next line"])


def page_of_plain_site(rng: random.Random, i: int) -> tuple[str, str]:
    """A page whose boxes have names without meaning.  The same line stands in
    every article, and readers' boxes come in any number."""
    parts = [sentences(rng, rng.randint(2, 5)) for _ in range(rng.randint(2, 6))]
    html = (f"<body><div class=q1>{sentences(rng, 1)}</div><div class=q2>"
            + "".join(f"<div class=q{3 + i % 2}><p>{p}</p></div>" for p in parts)
            + f"<p>This line stands on every page of the site.</p></div><div class=q9>{sentences(rng, 1)}</div></body>")
    return html, " ".join(parts)


def test_articles_of_labelled_and_unlabelled_sites(spark):
    rng = random.Random(5)
    rows, want = [], {}
    for i in range(60):
        blog = i % 2 == 0
        html, want[i] = page_of_blog(rng) if blog else page_of_plain_site(rng, i)
        rows.append((i, f"https://{'blog' if blog else 'plain'}.example/{i}", html, "x"))
    rows += [(100, None, rows[0][2], "x"), (101, "ftp://no.example/", rows[2][2], None), (102, "https://blog.example/none", None, "x"),
             (103, "https://alone.example/", rows[4][2], "x"), (104, "https://blog.example/", "", "x"), rows[6]]
    want |= {100: want[0], 101: want[2], 102: "", 103: want[4], 104: ""}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_text(pages).collect()
    assert sorted(r["page_id"] for r in found) == sorted(r[0] for r in rows)
    for r in found:
        assert r["text"] == want[r["page_id"]], r["page_id"]
        assert r["n_chars"] == len(r["text"])


def test_copies_of_one_page_are_no_template(spark):
    html, want = page_of_blog(random.Random(1))
    pages = spark.createDataFrame([(i, f"https://copies.example/{i}", html) for i in range(30)],
                                  "page_id long, url string, html string")
    assert {r["text"] for r in extract_text(pages).collect()} == {want}
    assert extract_text(pages.limit(0)).count() == 0


def test_odd_markup():
    def text(page):
        return [plain_text(b.text) for b in read_page(page)[0]]

    assert text("<p>a<p>b < c</p>tail <b") == ["a", "b < c", "tail"]
    assert text("<div title='a > b'>x</div></div></p>y<!-- never closed <p>z") == ["x", "y"]
    assert text("<article><nav><p>menu</article>after") == ["after"]
    assert text("<form id=all><div><p>Everything is in a form.</div></form>") == ["Everything is in a form."]
    assert text("<p>" + "long " * 500_000)[0].count("long") == 500_000
    assert text("<div>" * 5_000 + "deep") == ["deep"]
