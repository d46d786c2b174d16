"""Fill-in-the-middle examples against a plain version that splits texts."""

from __future__ import annotations

import hashlib
import re

import pytest

from webframes.llm.fill_middle import fill_in_middle, restored_text

SPLIT = {"lines": r"[^\n]*\n|[^\n]+", "words": r"[^\s]*\s|[^\s]+", "sentences": r"[^.!?\n]*[.!?\n]|[^.!?\n]+"}
TEXTS = ["one\ntwo\nthree", "one\ntwo\n", "", None, "\n\n\n", "no end", "marks <S> inside\nstay plain", "é\nüü\n\n語 🙂\nx",
         "A b. C d! E?\nF", "long line " * 20_000 + "\nend", *(f"{i}\n" * (i % 7) + "tail " * (i % 3) for i in range(60))]


def plainly(doc_id, text, unit="lines", percent=100):
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    text = text or ""
    units = re.findall(SPLIT[unit], text, re.S)
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 50:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit,percent", [("lines", 100), ("words", 100), ("sentences", 60)])
def test_equals_plain_splitting_and_can_be_undone(spark, unit, percent):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(None, "a\nb\nc"), (0, TEXTS[0])]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, form string, draw0 int")
    made = fill_in_middle(docs, unit, percent).withColumn("restored", restored_text()).collect()
    want = sorted(((i, *plainly(i, t, unit, percent), t or "") for i, t in rows), key=repr)
    assert sorted((tuple(r) for r in made), key=repr) == want


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
