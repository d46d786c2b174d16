"""Plain-Python statements of the crawl's page rules, used as independent
checks of the Spark expressions (they share no regular expression for
links: tags come from the standard library's HTML tokenizer)."""

from __future__ import annotations

import html.parser
import re

_SCHEME = re.compile(r"^([A-Za-z][A-Za-z0-9+.\-]*):")
_URI = re.compile(r"^(?:([^:/?#]+):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?$", re.S)


class _Anchors(html.parser.HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            for k, v in attrs:
                if k == "href":
                    self.hrefs.append(v if v is not None else "")
                    break


def hrefs(page: str) -> list[str]:
    original = html.parser.unescape
    html.parser.unescape = lambda s: s.replace("&amp;", "&")
    try:
        p = _Anchors()
        p.feed(page)
        p.close()
    finally:
        html.parser.unescape = original
    return p.hrefs


def remove_dot_segments(path: str) -> str:
    out: list[str] = []
    s = path
    while s:
        if s.startswith("../"):
            s = s[3:]
        elif s.startswith("./"):
            s = s[2:]
        elif s.startswith("/./"):
            s = s[2:]
        elif s == "/.":
            s = "/"
        elif s.startswith("/../"):
            s = s[3:]
            if out:
                out.pop()
        elif s == "/..":
            s = "/"
            if out:
                out.pop()
        elif s in (".", ".."):
            s = ""
        else:
            i = s.find("/", 1 if s.startswith("/") else 0)
            seg, s = (s, "") if i < 0 else (s[:i], s[i:])
            out.append(seg)
    return "".join(out)


def resolve(ref: str, base: str) -> str:
    m = _SCHEME.match(ref)
    if m:
        rs, rest = m.group(1), ref[len(m.group(1)) + 1:]
    else:
        rs, rest = None, ref
    rm = _URI.match(rest if rs is None else "x:" + rest)
    _, ra, rp, rq, rf = rm.groups()
    ra = ra if rest.startswith("//") else None
    if rs is None and rest.startswith("//") is False and ra is None:
        pass
    bs, ba, bp, bq, _ = _URI.match(base).groups()
    if rs is not None:
        t = (rs, ra, remove_dot_segments(rp), rq)
    elif ra is not None:
        t = (bs, ra, remove_dot_segments(rp), rq)
    elif rp == "":
        t = (bs, ba, bp, rq if rq is not None else bq)
    else:
        if rp.startswith("/"):
            path = remove_dot_segments(rp)
        else:
            if ba is not None and bp == "":
                merged = "/" + rp
            else:
                merged = bp[: bp.rfind("/") + 1] + rp
            path = remove_dot_segments(merged)
        t = (bs, ba, path, rq)
    s, a, p, q = t
    out = (s + ":" if s else "") + ("//" + a if a is not None else "") + p
    out += ("?" + q if q is not None else "") + ("#" + rf if rf is not None else "")
    return out


def links(page: str | None, url: str) -> list[str]:
    if page is None:
        return []
    base = re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", url)
    found = set()
    for v in hrefs(page):
        if v == "" or v.startswith("#"):
            continue
        m = _SCHEME.match(v)
        if m and m.group(1).lower() not in ("http", "https"):
            continue
        found.add(resolve(v, base))
    return sorted(found)
