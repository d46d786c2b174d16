"""Word and phrase models against the same counts made in plain Python.

All words and labels are made up for the tests."""

import math
import random
from collections import Counter

import pytest

from webframes.llm.expressions import DISCOUNT, LEVELS, chains, expression_weights, speaking, word_rows, words_of


def plain_chain(words, i):
    """The expressions of one word as (level, what), shortest first."""
    found = [(k - 4, words[i][:k]) for k in range(4, min(8, len(words[i]) - 1) + 1)]
    return found + [(5 + back, tuple(words[i - back:i + 1])) for back in range(3) if i >= back]


def plain_weights(texts):
    counts, documents, parents = (Counter(), Counter()), Counter(), {}
    for text, toxic in texts:
        met, words = set(), words_of(text)
        for i in range(len(words)):
            parent = None
            for one in plain_chain(words, i):
                counts[toxic][one] += 1
                parents[one], parent = parent, one
                met.add(one)
        documents.update(met)
    kept = [one for one, n in documents.items() if n > 1]
    for kind in counts:
        kind[None] = sum(kind[one] for one in kept if parents[one] is None)
    weights = {None: 0.0}
    for one in sorted(kept, key=lambda one: one[0]):
        parent, chances = parents[one], []
        shared = sum(kind[one] for kind in counts) / sum(kind[parent] for kind in counts)
        for kind in counts:
            used = sum(max(kind[other] - DISCOUNT, 0) for other in kept if parents[other] == parent)
            total = kind[parent]
            chances.append((max(kind[one] - DISCOUNT, 0) + (total - used) * shared) / total if total else shared)
        weights[one] = weights[parent] + math.log(chances[1] / chances[0])
    return weights


def test_weights_equal_plain_counting(spark):
    rng = random.Random(4)
    words = ["zwib", "zwibbel", "zwibbels", "groxification", "groxifications", "a", "réeux", "réeuxment", "die", "大きな言葉です"]
    texts = [(" ".join(rng.choices(words[:5] if rng.random() < 0.2 + 0.5 * (i % 2) else words[3:], k=12)), i % 2) for i in range(30)]
    wanted = plain_weights(texts)
    labelled = spark.createDataFrame([*texts, ("", 1), (" !", 0)], "text string, toxic int").repartition(4)
    found = {r.gram: r.weight for r in expression_weights(labelled, clear=0.0).collect()}
    assert len(found) == len(wanted) - 1
    for text, _ in texts:
        own = words_of(text)
        rows = chains(word_rows(own)).view("int64")
        for i in range(len(own)):
            levels = {one[0]: one for one in plain_chain(own, i)}
            for level in range(LEVELS):
                if level not in levels:
                    assert rows[i, level] == 0
                elif levels[level] in wanted:
                    assert found[int(rows[i, level])] == pytest.approx(wanted[levels[level]], abs=1e-9)


def test_a_text_is_judged_by_its_longest_known_expressions(spark):
    rows = chains(word_rows(["groxies", "and", "groxier"])).view("int64")
    table = [(int(rows[0, 0]), 3.0), (int(rows[0, 5]), 5.0), (int(rows[1, 5]), -0.5)]
    weights = spark.createDataFrame(table, "gram long, weight double")
    docs = spark.createDataFrame([(1, "Groxies and groxier!"), (1, "new"), (None, None)], "doc_id long, text string")
    out = sorted((r.average, r.strongest, r.clearly, r.clear_share) for r in speaking(docs, weights).collect())
    assert out[:2] == [(0.0, 0.0, 0.0, 0.0)] * 2
    assert out[2] == pytest.approx((7.5 / 3, 5.0, math.log(7), 2.0))
