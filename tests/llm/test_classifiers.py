"""Classifiers: accuracy on documents kept apart, and odd rows.

All texts, insults and labels are made up for the tests."""

import random

import numpy as np
import pytest

from webframes.llm.language import identify_language, word_grams
from webframes.llm.quality import FactorisationMachine, good_documents, score_quality
from webframes.llm.toxicity import score_toxicity

SCHEMA = "doc_id long, text string, lang string, score string, n_chars int"
SYLLABLES = {"aa": "ka to mi ru sen ola".split(), "bb": "sch ung eil ver ätz pf".split(), "cc": "eau que oir lé ment ai".split()}


def prose(rng, lang="aa", words=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def odd_rows():
    return [(900, None, None, "x", None), (901, "", "aa", "x", 0), (902, " \n\t", None, None, 3), (903, "12 !! 34", None, None, 8),
            (None, "kato miru", None, None, 9), (904, "kato " * 60_000, None, None, 300_000), (904, "kato", None, None, 4)]


def held_out(labels, scores, threshold=0.5):
    return np.mean([(scores[i] >= threshold) == bool(y) for i, y in labels.items() if i % 4 == 0])


def test_toxicity_finds_insults_in_documents_kept_apart(spark):
    rng, rows, labels = random.Random(1), [], {}
    for i in range(400):
        words, labels[i] = prose(rng, words=rng.choice([20, 60, 2000])).split(), int(rng.random() < 0.3)
        for _ in range(labels[i] * max(1, len(words) // 50)):
            words.insert(rng.randint(0, len(words)), rng.choice(["zwibbel", "Zwibbels!", "groxy", "groxies"]))
        rows.append((i, " ".join(words), "aa", "x", 1))
    known = spark.createDataFrame([*labels.items(), (1, None), (None, 1), (5000, 1)], "doc_id long, toxic int")
    docs = spark.createDataFrame(rows + odd_rows(), SCHEMA)
    out = score_toxicity(docs, known, "doc_id % 4 != 0").collect()
    assert len(out) == len(rows) + len(odd_rows()) and all(0 <= r.score <= 1 for r in out)
    assert held_out(labels, {r.doc_id: r.score for r in out}) > 0.97
    none = score_toxicity(docs, known.limit(0)).collect()
    assert {r.score for r in none} == {0.0}
    assert score_toxicity(docs.limit(0), known).collect() == []


def test_quality_finds_junk_in_documents_kept_apart(spark):
    rng, rows, labels = random.Random(2), [], {}
    for i in range(400):
        labels[i], text = int(rng.random() < 0.7), prose(rng)
        if not labels[i]:
            text = rng.choice([text.replace(" ", "### "), " ".join(w + " " + w for w in text.split()), text.replace(" ", " | ")])
        rows.append((i, text, "aa", "x", len(text)))
    known = spark.createDataFrame([*labels.items(), (2, None)], "doc_id long, quality int")
    docs = spark.createDataFrame(rows + odd_rows(), SCHEMA)
    out = score_quality(docs, known, "doc_id % 4 != 0", metadata=["n_chars"]).collect()
    assert len(out) == len(rows) + len(odd_rows()) and all(0 <= r.score <= 1 for r in out)
    assert held_out(labels, {r.doc_id: r.score for r in out}) > 0.95
    kept = good_documents(docs, known)
    assert kept.dtypes == docs.dtypes
    assert np.mean([labels[r.doc_id] for r in kept.collect() if r.doc_id is not None and r.doc_id < 900]) > 0.95
    assert {r.score for r in score_quality(docs, known.limit(0)).collect()} != set()
    assert score_quality(docs.limit(0), known).collect() == []


def test_pair_sum_equals_the_sum_over_pairs():
    """A step on one document must follow the gradient of the explicit pairwise form."""
    at, x = np.array([1, 4, 6]), np.array([0.5, 1.0, 0.3])
    machine = FactorisationMachine(8)
    v = machine.table[at, 1:] * x[:, None]
    pairs = sum(v[i] @ v[j] for i in range(3) for j in range(i))
    assert pairs == pytest.approx(((v.sum(0) ** 2).sum() - (v ** 2).sum()) / 2)
    for _ in range(200):
        machine.learn(np.concatenate([at, at[:1]]), np.concatenate([x, x[:1]]), np.array([0, 3]), np.array([1.0, 0.0]))
    score = [machine.bias + (machine.table[a, 0] * b).sum() + (((machine.table[a, 1:] * b[:, None]).sum(0) ** 2).sum()
             - ((machine.table[a, 1:] * b[:, None]) ** 2).sum()) / 2 for a, b in ((at, x), (at[:1], x[:1]))]
    assert score[0] > 1 and score[1] < -1


def test_language_of_documents_kept_apart(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, lang, rng.choice([5, 80])), lang, "x", 1) for i in range(450) for lang in [rng.choice(["aa", "bb", "cc"])]]
    docs = spark.createDataFrame(rows + odd_rows(), SCHEMA)
    out = identify_language(docs, "doc_id % 4 != 0").collect()
    assert len(out) == len(rows) + len(odd_rows()) and all(0 <= r.score <= 1 for r in out)
    found = {r.doc_id: r.lang_pred for r in out}
    assert np.mean([found[i] == lang for i, _, lang, _, _ in rows if i % 4 == 0]) > 0.97
    assert [found[i] for i in (900, 901, 902, 903)] == ["und"] * 4
    assert {r.lang_pred for r in identify_language(docs.withColumn("lang", docs.score)).collect()} == {"und", "x"}
    assert identify_language(docs.limit(0)).collect() == []


def test_word_grams_stay_within_words():
    grams, owners = word_grams(["ab", "c"])
    alone = [sorted(word_grams([w])[0]) for w in ("ab", "c")]
    assert [sorted(grams[owners == i]) for i in (0, 1)] == alone
    assert len(alone[0]) == 2 + 3 + 2
