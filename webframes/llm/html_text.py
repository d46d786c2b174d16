"""Extract the main text of web pages by deducing the template of each host.

Tokens are the containers of a page (articles, sections, boxes) and its blocks
of text.  Tokens that occur equally often on every page of a host have the same
occurrence vector and form an equivalence class: what the site's template puts
on a page together.  A class is valid if it holds a container and another
token.  The containers of valid classes nest into the template, and each leaves
a slot for text.  Containers outside the template, such as boxes that an author
repeats at will, belong to the slot around them.

The slot that holds most text over all pages of the host is the article.  Text
that the template itself puts there, since its vector is that of a container, is
left out.  What remains of the slot is the main text.

Occurrence vectors are compared by sums of hashes, so Spark adds them up like
any other number, and no task holds all pages of a host.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from webframes.functions.urls import url_host
from webframes.llm.page_blocks import Block, plain_text, read_page
from webframes.llm.word_tables import in_slices
from webframes.operators.joins import join_small
from webframes.session import checkpoint_root

#: Pages that a text must be on before it can be part of a template.
LEAST_PAGES = 10
#: Template tokens are on this share of a host's pages at least.
LEAST_PERCENT = 1
SEPARATOR = "\t"
Place = tuple[str, ...]


def _token(place: Place, text: str = "") -> int:
    """A signed 64-bit number for a container or a text in it."""
    return xxh3_64_intdigest(f"{SEPARATOR.join(place)}\n{text}".encode("utf-8", "replace")) - (1 << 63)


def _count_tokens(pages: DataFrame) -> DataFrame:
    """(host, token, place, pages, first, second, chars) for each host and
    token: ``first`` and ``second`` stand for the occurrence vector, ``place``
    is null for texts, and ``chars`` is the text in a container but for links."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in in_slices(batches):
            sums: dict[tuple[int, int], list] = {}
            for host, page, html in zip(*(some.column(c).to_pylist() for c in ("_host", "_page", "html"))):
                blocks, containers = read_page(html)
                chars: Counter[Place] = Counter()
                for block in blocks:
                    chars[block.place] += len(block.text) - block.linked
                found = {(_token(place), SEPARATOR.join(place)): (n, chars[place])
                         for place, n in Counter([(), *containers]).items()}
                texts = Counter(_token(block.place, plain_text(block.text)) for block in blocks)
                found.update({(token, None): (n, 0) for token, n in texts.items()})
                for (token, place), (n, own) in found.items():
                    # Both halves of one hash of the page and the number of occurrences.
                    mark = xxh3_64_intdigest(b"%d" % n, page & 0xFFFFFFFFFFFFFFFF)
                    row = sums.setdefault((host, token), [place, 0, 0, 0, 0])
                    row[1] += 1
                    row[2] += mark >> 33
                    row[3] += mark & 0x7FFFFFFF
                    row[4] += own
            hosts, tokens = zip(*sums) if sums else ((), ())
            columns = list(zip(*sums.values())) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.int64()), pa.array(tokens, pa.int64()), pa.array(columns[0], pa.string()),
                 *(pa.array(c, pa.int64()) for c in columns[1:])],
                names=["host", "token", "place", "pages", "first", "second", "chars"])

    return (pages.filter(F.col("_host").isNotNull())
            .mapInArrow(count, "host long, token long, place string, pages long, first long, second long, chars long")
            .groupBy("host", "token").agg(F.max("place").alias("place"), *(F.sum(c).alias(c) for c in (
                "pages", "first", "second", "chars"))))


def host_templates(pages: DataFrame) -> DataFrame:
    """(_host, slots, texts) of each host, both as JSON: its containers with
    the text in them and whether they are in the template, and the tokens of
    fixed texts.
    Every token is on one page in a hundred at least, so the lists are bounded
    by the length of the pages."""
    tokens = _count_tokens(pages).filter(F.col("place").isNotNull() | (F.col("pages") >= LEAST_PAGES))
    hosts = tokens.filter(F.col("place") == "").select("host", F.col("pages").alias("all"))
    common = tokens.join(hosts, "host").filter(F.col("pages") * 100 >= F.col("all") * LEAST_PERCENT)
    together = Window.partitionBy("host", "pages", "first", "second")
    valid = (F.count("place").over(together) > 0) & (F.count(F.lit(1)).over(together) > 1)
    slot = F.struct("place", "chars", F.col("valid").alias("valid"))
    return (common.withColumn("valid", valid).groupBy(F.col("host").alias("_host"))
            .agg(F.to_json(F.collect_list(F.when(F.col("place").isNotNull(), slot))).alias("slots"),
                 F.to_json(F.collect_list(F.when(F.col("place").isNull() & F.col("valid"), F.col("token")))).alias("texts")))


def _rank_slots(slots: list[dict]) -> dict[Place, int]:
    """Characters of text in each slot of the template over all pages."""
    places = {tuple(s["place"].split(SEPARATOR)) if s["place"] else (): s for s in slots}
    weights = {place: 0 for place, s in places.items() if s["valid"] or not place}
    for place, s in places.items():
        while place not in weights:
            place = place[:-1]
        weights[place] += s["chars"]
    return weights


def _is_article(place: Place) -> bool:
    return bool(place) and place[-1].split(".")[0] in ("article", "main")


def _main_place(blocks: list[Block], containers: list[Place], weights: dict[Place, int]) -> Place:
    """The article's slot: marked as such if any is, then that with most text
    on the host, or on the page if the host has no slot that is on it."""
    here = {(), *containers}
    known = {place: n for place, n in weights.items() if place in here and place}
    if not known or not max(known.values()):
        known = dict.fromkeys(here, 0)
        for block in blocks:
            known[block.place] += len(block.text) - block.linked
    return max(known, key=lambda place: (_is_article(place), known[place], -len(place), place))


def main_text(html: str | None, weights: dict[Place, int], fixed: frozenset[int] = frozenset()) -> str:
    """The text of one page given its host's slots and fixed texts."""
    blocks, containers = read_page(html)
    if not blocks:
        return ""
    main = _main_place(blocks, containers, weights)
    own = [(b.place, plain_text(b.text)) for b in blocks if b.place[:len(main)] == main]
    # Where all text of a page is on the host's other pages too, these are copies, not a template.
    varied = [text for place, text in own if not fixed or _token(place, text) not in fixed]
    return " ".join(filter(None, varied or [text for _, text in own]))


@lru_cache(1_000)
def _template(slots: str, texts: str) -> tuple[dict[Place, int], frozenset[int]]:
    """A host's template as ``main_text`` takes it."""
    return _rank_slots(json.loads(slots)), frozenset(json.loads(texts))


def extract_text(pages: DataFrame, key: str = "page_id") -> DataFrame:
    """The main text of each row of ``pages`` (``key``, url, html).

    Returns the key, url, text and n_chars, one row per input row.  The text
    is that of the article: its blocks in page order, joined by one space, with
    character references decoded.  It is empty if there is none or html is null.

    Pages without a host (url null or not http) are judged by themselves.
    Repeated rows give equal results.  Other columns are ignored.
    """
    key_type = pages.schema[key].dataType.simpleString()
    host = F.when(url_host("url").isNotNull(), F.xxhash64(url_host("url")))
    read = pages.select(F.col(key).alias("_key"), "url", "html", host.alias("_host"), F.xxhash64(key, "url").alias("_page"))
    checkpoint_root(pages.sparkSession)
    templates = host_templates(read).checkpoint()
    # Pages without a host meet no template, so they are spread over all tasks.
    known = join_small(read.withColumn("_host", F.coalesce("_host", "_page")), templates, "_host", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in in_slices(batches):
            texts = [main_text(html, *_template(slots or "[]", fixed or "[]"))
                     for html, slots, fixed in zip(*(some.column(c).to_pylist() for c in ("html", "slots", "texts")))]
            yield pa.RecordBatch.from_arrays(
                [some.column("_key"), some.column("url"), pa.array(texts, pa.string()),
                 pa.array(np.fromiter(map(len, texts), np.int64, len(texts)))], names=[key, "url", "text", "n_chars"])

    return known.select("_key", "url", "html", "slots", "texts").mapInArrow(
        extract, f"`{key}` {key_type}, url string, text string, n_chars long")
