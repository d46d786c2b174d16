"""Near-duplicate documents against all pairs compared in plain Python."""

import random
import re

from webframes.llm.near_documents import distinct_documents, near_duplicate_documents
from webframes.llm.repeated_passages import without_repeated_passages

SCHEMA = "doc_id long, text string, component string, key string"


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_up(rng):
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 5))) for _ in range(800)]
    texts = []
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.choice([3, 5, 9, 60, 300]))
        for _ in range(rng.choice([1, 2, 6, 30])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4, 9])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n", "  "]).join(w.upper() if rng.random() < 0.1 and w.isascii() else w for w in copy))
    # A chain in which only neighbours are similar enough.
    line = rng.choices(vocabulary, k=400)
    texts += [" ".join(line[i:i + 200]) for i in range(0, 200, 20)]
    rng.shuffle(texts)
    return texts + [None, "", " \t\n", "one", "ONE", "word " * 30_000, "word " * 6]


def test_components_equal_all_pairs(spark):
    texts = made_up(random.Random(6))
    sets = [shingle_set(t) for t in texts]
    home = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * shared >= 75 * len(sets[i] | sets[j]) and home[i] != home[j]:
                old, new = max(home[i], home[j]), min(home[i], home[j])
                home = [new if h == old else h for h in home]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)] + [(None, texts[0], "x", None)] * 2, SCHEMA)
    out = near_duplicate_documents(docs).collect()
    assert len(out) == len(texts) + 2
    for r in out:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), home[r.doc_id], home[r.doc_id] == r.doc_id)
    left = distinct_documents(docs)
    assert left.dtypes == docs.dtypes
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == sorted(set(home))


def test_repeated_rows_and_empty_table(spark):
    twice = spark.createDataFrame([(4, "a b c d e f", "", ""), (4, "a b c d e f", "", ""), (4, "x", "", ""), (7, "x", "", "")], SCHEMA)
    assert sorted((r.doc_id, r.component_id, r.kept) for r in near_duplicate_documents(twice).collect()) == [
        (4, 4, True), (4, 4, True), (4, 4, True), (7, 4, False)]
    assert near_duplicate_documents(twice.limit(0)).collect() == []


def test_repeated_long_rows_stay_once_and_whole(spark):
    rng = random.Random(8)
    twice, unnamed, both, other = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(120)) for _ in range(4))
    rows = [(1, twice), (1, twice), (None, unnamed), (None, unnamed), (None, both), (3, both), (5, both), (1, other)]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA).repartition(3)
    left = without_repeated_passages(distinct_documents(docs)).collect()
    assert sorted(((r.doc_id, r.text) for r in left), key=str) == sorted(
        [(1, twice), (None, unnamed), (3, both), (1, other)], key=str)
