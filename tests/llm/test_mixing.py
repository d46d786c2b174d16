"""Mixing: targets against repeated resharing, seats against dealing them one by one."""

import random
import re
from collections import defaultdict

import pytest

from webframes.llm.mixing import apportion, mix_sources, mixed_documents

SCHEMA = "doc_id long, source string, text string, size string, n_chars int"


def one_by_one(votes, seats):
    won = [0] * len(votes)
    for _ in range(seats):
        best = max(range(len(votes)), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))
        won[best] += 1
    return won


def test_apportion_deals_to_the_highest_quotients(spark):
    rng, cases = random.Random(3), {}
    for group in range(25):
        votes = [float(rng.choice([0, 1, 7, rng.randint(1, 10_000)])) for _ in range(rng.randint(1, 12))]
        cases[group] = ([*votes, 5.0], rng.choice([0, 1, 5, 100, 1234]))
    rows = [(g, p, v, n) for g, (votes, n) in cases.items() for p, v in enumerate(votes)]
    out = apportion(spark.createDataFrame(rows, "g int, p int, v double, n long"), "g", "p", "v", "n").collect()
    for group, (votes, seats) in cases.items():
        assert [r.won for r in sorted(out) if r.g == group] == one_by_one(votes, seats)


def reshared(sizes, weights, most):
    """Targets by sharing the excess again until no source is above its limit."""
    targets, full = [0.0] * len(sizes), set()
    while len(full) < len(sizes):
        left = sum(sizes) - sum(most * sizes[i] for i in full)
        open_weight = sum(w for i, w in enumerate(weights) if i not in full)
        over = {i for i in range(len(sizes)) if i not in full
                and left * weights[i] / open_weight > most * sizes[i] + 1e-9}
        if not over:
            return [most * s if i in full else left * weights[i] / open_weight for i, s in enumerate(sizes)]
        full |= over
    return [most * s for s in sizes]


def made_up(rng):
    rows = [(i, rng.choice(["b", "b", "b", "a", None, "é", ""]), " w\t\n" * rng.randint(0, 400), "x", 0)
            for i in range(400)]
    return rows + [(1000, "tiny", "one two", "x", 0), (1001, "none", None, "x", 0), (1001, "none", None, "x", 0),
                   (None, "b", "no id", "x", 0), (1002, "b", "w " * 50_000, "x", 0)]


def test_mix_meets_targets_and_limits(spark):
    rows = made_up(random.Random(4))
    docs = spark.createDataFrame(rows, SCHEMA)
    out = mix_sources(docs).collect()
    assert sorted(map(str, out)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))
    assert len(out) == len(rows)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in out:
        assert 0 <= r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.taken == r.copies * r.size + r.part_words
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = reshared([sizes[s] for s in order], [(5, 2, 1)[i % 3] for i in range(len(order))], 3)
    for source, target in zip(order, want):
        assert targets[source] == pytest.approx(target)
        assert abs(taken[source] - target) <= 1
        assert all(r.source_size == sizes[source] for r in out if r.source == source)


def test_mixed_documents_holds_the_taken_words(spark):
    docs = spark.createDataFrame(made_up(random.Random(9)), SCHEMA)
    plan = {(r.doc_id, r.source): r.taken for r in mix_sources(docs).collect()}
    words = defaultdict(int)
    out = mixed_documents(docs)
    assert out.dtypes == docs.dtypes
    for r in out.collect():
        words[r.doc_id, r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
    assert {k: v for k, v in plan.items() if v} == dict(words)


def test_a_small_source_stays_beside_a_very_large_one(spark):
    docs = spark.sql("""SELECT id AS doc_id, 'large' AS source, repeat('w ', 3000000) AS text FROM range(4)
                        UNION ALL SELECT 9, 'small', 'word'""")
    assert [(r.target, r.taken) for r in mix_sources(docs).collect() if r.source == "small"] == [(3, 3)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mix_sources(docs).collect() == [] and mixed_documents(docs).collect() == []


def test_shares_of_a_very_large_source(spark):
    words, shards = 10**13, 40
    parties = spark.createDataFrame([("big", i, 2_000_000 + i, words) for i in range(shards)], "g string, p int, votes long, seats long")
    won = {r["p"]: r["won"] for r in apportion(parties, "g", "p", "votes", "seats").collect()}
    total = sum(2_000_000 + i for i in range(shards))
    assert sum(won.values()) == words
    assert all(abs(n - words * (2_000_000 + i) / total) <= 1 for i, n in won.items())
