"""Spelling variants against a comparison of all words with one another."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from webframes.llm import spelling


def test_only_basic_latin_letters_are_put_in_lower_case():
    text = "".join(map(chr, [*range(0x500), 0x1E9E, 0x2126, 0x212A, 0x1F600]))
    basic = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
    assert spelling.lower_latin(text) == text.translate(basic)
    assert spelling.lower_latin(None) == ""


def edits_one(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    same = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def plainly(texts, least_length=5, least_count=3):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    near = {w: sorted((v for v in counts if edits_one(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] if v and counts[v[0]] >= 2 * counts[w] else None for w, v in near.items()}
    rows = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return sorted(rows)


def texts(seed: int, stems: int) -> list[str | None]:
    """Sentences of made-up words of few letters, many of them misspelt."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeÉéàn", k=rng.randint(1, 9))) for _ in range(stems)]
    out: list[str | None] = []
    for _ in range(400):
        line = []
        for w in rng.choices(words, [1 / (i + 1) for i in range(stems)], k=30):
            at = rng.randrange(len(w))
            line.append(w if rng.random() < 0.6 else w[:at] + rng.choice(["", "a", "Z", w[at] * 2]) + w[at + 1:])
        out.append(rng.choice([" ", ", ", "-1", "\n"]).join(line))
    return [*out, None, "", "x" * 200_000 + " " + "x" * 200_001, *["x" * 200_000 + "y"] * 3, *["x" * 200_000] * 9]


def run(spark, rows):
    docs = spark.createDataFrame([(t, "clash", 1) for t in rows], "text string, word string, n int").repartition(3)
    return sorted(tuple(r) for r in spelling.spelling_variants(docs).collect())


def test_equals_comparison_of_all_words(spark):
    rows = texts(3, 150)
    assert run(spark, rows) == plainly(rows)


def test_blocks_of_large_branches(spark, monkeypatch):
    rows = texts(4, 80)
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 20)
    monkeypatch.setattr(spelling, "BLOCK_SEARCHES", 50)
    assert run(spark, rows) == plainly(rows)


def test_no_words(spark):
    assert run(spark, [None, "", "to be"]) == []
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []


def test_no_word_is_near_itself_in_any_order():
    words = ["apple", "apply", "house", "house", "apply", "apple", "apple", "zebra"]
    for homes in ([0, 0, 0, 1, 1, 1, 0, 1], [1, 1, 1, 0, 0, 0, 0, 0]):
        found = spelling.near_pairs(words, np.zeros(8, np.int64), np.array(homes, bool))
        pairs = {(words[i], words[j]) for a, b in found for i, j in zip(a, b)}
        assert pairs == {("apple", "apply"), ("apply", "apple")}
