"""Repeated passages against a plain count of all 400-byte strings."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from webframes.llm.repeated_passages import HASHED_BYTES, PASSAGE, remove_repeated_passages, repeated_spans, without_repeated_passages
from webframes.llm.suffix_arrays import suffix_array
from webframes.llm.word_tables import in_slices

SCHEMA = "doc_id long, text string, key string, n_chars int, removed string"


def test_suffix_array_equals_sorting():
    rng = random.Random(1)
    for _ in range(1500):
        s = [rng.randint(0, rng.choice([0, 1, 2, 5])) for _ in range(rng.randint(0, 25))]
        assert suffix_array(s) == sorted(range(len(s)), key=lambda i: s[i:])


def made_up(rng):
    def text(n):
        return "".join(rng.choices("abcdefgé ß\n", k=n))
    shared = [text(n) for n in (340, 360, 420, 600, 1500)]
    texts = [text(rng.choice([0, 50, 500])) + rng.choice(shared) + text(rng.choice([0, 30, 700])) + rng.choice(shared + [""])
             for _ in range(60)]
    base = text(3000)
    for _ in range(12):  # near copies with a few changed letters
        copy = list(base)
        for _ in range(rng.randint(1, 5)):
            copy[rng.randrange(3000)] = "Z"
        texts.append("".join(copy))
    return texts + [None, "", "x" * 399, "x" * 400, "y" * 401, "z" * 2500, "ab" * 900, texts[0], text(450), text(450), "word " * 20_000]


def removed_bytes(raws, passage=PASSAGE):
    times = Counter(r[i:i + passage] for r in raws for i in range(len(r) - passage + 1))
    out = []
    for r in raws:
        gone = bytearray(len(r))
        for i in range(len(r) - passage + 1):
            if times[r[i:i + passage]] > 1:
                gone[i:i + passage] = b"\1" * passage
        out.append(gone)
    return out


def test_removal_equals_counting_every_string(spark):
    texts = made_up(random.Random(5))
    rows = [(i, t, "x", 0, None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    raws = [(t or "").encode() for t in texts]
    gone = removed_bytes(raws)
    out = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert len(out) == len(texts)
    for i, (raw, mask) in enumerate(zip(raws, gone)):
        r = out[i]
        assert (r.n_bytes, r.removed) == (len(raw), sum(mask)), i
        assert bytes(r.kept) == bytes(b for b, m in zip(raw, mask) if not m)
        assert len(r.removed_spans) == sum(b and not a for a, b in zip([0, *mask], mask))
    left = without_repeated_passages(docs)
    assert left.dtypes == docs.dtypes
    kept = {r.doc_id: r for r in left.collect()}
    for i, (raw, mask) in enumerate(zip(raws, gone)):
        rest = bytes(b for b, m in zip(raw, mask) if not m).decode("utf-8", "ignore")
        if not any(mask):
            assert kept[i].text == texts[i]
        elif rest.strip():
            assert (kept[i].text, kept[i].n_chars) == (rest, len(rest))
        else:
            assert i not in kept


def test_repeated_rows_and_empty_table(spark):
    text = "".join(random.Random(3).choices("abcdef", k=500))
    twice = spark.createDataFrame([(1, text, "", 0, ""), (1, text, "", 0, ""), (None, "short", "", 0, "")], SCHEMA)
    assert sorted(r.removed for r in remove_repeated_passages(twice).collect()) == [0, 500, 500]
    assert remove_repeated_passages(twice.limit(0)).collect() == []


def test_no_task_gathers_the_surroundings_of_a_common_line(spark):
    rng = random.Random(12)
    line, shared = ("".join(rng.choices("abcdefgh", k=n)) for n in (250, 300))
    texts = ["".join(rng.choices("abcdefgh", k=400)) + line + (shared if i < 2 else "".join(rng.choices("abcdefgh", k=400)))
             for i in range(300)]
    docs = spark.createDataFrame([(i, t, "", 0, "") for i, t in enumerate(texts)], SCHEMA)
    gone = removed_bytes([t.encode() for t in texts])
    out = remove_repeated_passages(docs)
    assert "FlatMapGroups" not in out._jdf.queryExecution().toString()
    assert {r.doc_id: r.removed for r in out.collect()} == {i: sum(g) for i, g in enumerate(gone)}


def test_shorter_passages_of_about_50_words_are_cut(spark):
    """Words are made up; the shared passage has fewer than 400 bytes."""
    rng = random.Random(8)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)) + " "
    shared, tail = prose(55), prose(15)
    assert 200 < len(shared) < 400
    texts = [prose(80) + shared + (tail if i % 3 else "") + prose(60) for i in range(12)] + [prose(150) for _ in range(5)]
    docs = spark.createDataFrame([(i, t, "x", len(t), None) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    gone = removed_bytes([t.encode() for t in texts], 200)
    left = {r.doc_id: r.text for r in without_repeated_passages(docs, 200).collect()}
    assert left == {i: "".join(c for c, g in zip(t, gone[i]) if not g) for i, t in enumerate(texts)}
    assert not any(shared in t for t in left.values())
    assert {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()} == left


def test_joins_only_choose_rows(spark):
    """A stretch that very many texts share must not be matched with each of them."""
    text = "".join(random.Random(4).choices("abcdef", k=500))
    docs = spark.createDataFrame([(i, text, "", 0, "") for i in range(20)], SCHEMA)
    plan = repeated_spans(docs.withColumn("_row", F.col("doc_id")))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan and "Join Inner" not in plan


def test_texts_are_hashed_in_small_pieces():
    batch = pa.RecordBatch.from_pydict({"text": ["a" * 100_000] * 7 + ["b" * 600_000]})
    assert [some.num_rows for some in in_slices([batch], HASHED_BYTES)] == [2, 2, 2, 1, 1]
